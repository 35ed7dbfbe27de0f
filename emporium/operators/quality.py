"""Data-quality checks. Each returns its violating rows; an empty result passes.

Parquet tables carry no primary-key, unique or check constraints, so the
source database's write-time constraints become read-time checks here.
Every check is an aggregate or an anti-join over whole tables; child keys are
reduced to distinct values before any join, which also removes key skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import columns as C
from emporium.sources.tables import spread_by_key


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    return (
        spread_by_key(df.where(F.col(col).isNotNull()).select(col), col, rows=df.count())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that repeat or have a NULL part, single or composite, with counts.

    Grouping treats NULLs as equal, so rows whose stored key is the same
    NULL-bearing value collapse into one result row.
    """
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return (
        spread_by_key(df.select(*cols), *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.max(any_null).alias("_null_part"))
        .where((F.col("occurrences") > 1) | F.col("_null_part"))
        .drop("_null_part")
    )


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values with no parent row, and how many child rows hold each."""
    keys = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
    return keys.join(parents, col, "left_anti")


def check_predicate(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows breaking ``predicate``; NULL passes, as in an SQL check constraint."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_max_length(df: DataFrame, col: str, n: int = 50) -> DataFrame:
    """Rows whose text has more than ``n`` Unicode code points, counted as stored."""
    return df.where(F.char_length(F.col(col)) > n)


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Values outside ``values`` (exact, case-sensitive; NULL is outside) with row counts."""
    c = F.col(col)
    return (
        df.where(~F.coalesce(c.isin(list(values)), F.lit(False)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_positive_revenue(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("revenue") <= 0)


def check_unique_sales_id(sales: DataFrame) -> DataFrame:
    """Repeated fact keys with their counts; NULL keys do form a group here."""
    return (
        sales.groupBy("sales_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def check_freshness(orders: DataFrame, ts: str, as_of, max_age_seconds: int) -> DataFrame:
    """Age in whole seconds (rounded down) of the newest row at ``as_of``, and staleness."""
    newest = orders.agg(F.max(ts).alias("newest_order_timestamp"))
    diff = F.timestamp_diff("MICROSECOND", F.col("newest_order_timestamp"), C.ntz_literal(as_of))
    age = F.floor(diff.cast("double") / 1e6).cast("long")
    return newest.select(
        "newest_order_timestamp",
        age.alias("age_seconds"),
        (age > F.lit(max_age_seconds)).alias("stale"),
    )


# --- source-level reports -----------------------------------------------------------------

PRIMARY_KEYS = {
    "shop_users": ("id",),
    "shop_products": ("id",),
    "shop_orders": ("id",),
    "order_lines": ("order_id", "product_id"),
}


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, cols in PRIMARY_KEYS.items():
        bad = check_primary_key(tables[name], cols)
        key_2 = F.col(cols[1]) if len(cols) > 1 else F.lit(None)
        parts.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.col(cols[0]).cast("long").alias("key_1"),
                key_2.cast("long").alias("key_2"),
                "occurrences",
            )
        )
    return _union(parts)


FOREIGN_KEYS = (
    ("orders_users", "shop_orders", "user_id", "shop_users", "id"),
    ("lines_orders", "order_lines", "order_id", "shop_orders", "id"),
    ("lines_products", "order_lines", "product_id", "shop_products", "id"),
)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        check_foreign_key(tables[child], col, tables[parent], key).select(
            F.lit(rel).alias("relationship"), F.col(col).cast("long").alias("orphan_key"), "child_rows"
        )
        for rel, child, col, parent, key in FOREIGN_KEYS
    ]
    return _union(parts)


def positive_values_report(products: DataFrame, lines: DataFrame) -> DataFrame:
    bad_prices = check_predicate(products, F.col("price") > 0).select(
        F.lit("shop_products").alias("table_name"),
        F.col("id").alias("id_1"),
        F.lit(None).cast("long").alias("id_2"),
        F.col("price").cast("decimal(18,2)").alias("bad_value"),
    )
    bad_quantities = check_predicate(lines, F.col("quantity") > 0).select(
        F.lit("order_lines").alias("table_name"),
        F.col("order_id").alias("id_1"),
        F.col("product_id").alias("id_2"),
        F.col("quantity").cast("decimal(18,2)").alias("bad_value"),
    )
    return bad_prices.unionByName(bad_quantities)


TEXT_LIMITS = (
    ("shop_users", ("name", "surname", "email")),
    ("shop_products", ("name", "category")),
    ("shop_orders", ("delivery_city",)),
)


def max_length_report(tables: dict[str, DataFrame], n: int = 50) -> DataFrame:
    parts = []
    for name, cols in TEXT_LIMITS:
        df = tables[name]
        for col in cols:
            parts.append(
                check_max_length(df, col, n).select(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col("id").alias("row_id"),
                    F.char_length(F.col(col)).cast("int").alias("char_length"),
                )
            )
    return _union(parts)


def accepted_values_report(models: dict[str, DataFrame]) -> DataFrame:
    """Derived labels outside their sets in the staging views and the customer dimension."""
    rules = (
        ("stg_products", "price_category", C.PRICE_BANDS),
        ("stg_orders", "season", C.SEASONS),
        ("stg_users", "age_group", C.AGE_GROUPS),
        ("dim_users", "customer_segment", C.SEGMENTS),
    )
    parts = [
        check_accepted_values(models[model], col, values).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "rows"
        )
        for model, col, values in rules
    ]
    return _union(parts)


# The declared tests, in the order they are reported.
NOT_NULL_TESTS = (
    ("shop_users", ("id", "name", "email")),
    ("shop_products", ("id", "price")),
    ("shop_orders", ("id", "user_id", "order_timestamp")),
    ("order_lines", ("order_id", "product_id", "quantity")),
)
UNIQUE_TESTS = (("shop_users", "id"), ("shop_products", "id"), ("shop_products", "name"), ("shop_orders", "id"))


def quality_report(tables: dict[str, DataFrame], sales: DataFrame, sales_rows: int | None = None) -> DataFrame:
    """The 17 tests: one row each of ``test_name, table_name, column_name, failures, passed``.

    NOT NULL tests of one table share a single conditional aggregate (one scan
    per table); each unique test is one grouped count; both fact tests come
    from one aggregate per sales_id, so the fact is read once. ``sales_rows`` is
    about how many rows it has; give it when the fact is not stored yet.
    """
    parts = []
    for name, cols in NOT_NULL_TESTS:
        counts = tables[name].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
            ).alias("t")
        )
        parts.append(
            stacked.select(
                F.lit("not_null").alias("test_name"), F.lit(name).alias("table_name"), "t.column_name", "t.failures"
            )
        )
    for name, col in UNIQUE_TESTS:
        parts.append(
            check_unique(tables[name], col).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit("unique").alias("test_name"), F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"), "failures",
            )
        )
    # The ids are hex text; as bytes they take half the room on their way to their task.
    keys = sales.select(F.unhex("sales_id").alias("_key"), (F.col("revenue") <= 0).alias("_bad"))
    per_key = spread_by_key(keys, "_key", rows=sales.count() if sales_rows is None else sales_rows).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("_bad"), 1)).alias("_non_positive")
    )
    fact_tests = per_key.agg(
        F.coalesce(F.sum("_non_positive"), F.lit(0)).alias("positive_revenue"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("unique_sales_id"),
    )
    parts.append(
        fact_tests.select(
            F.explode(F.array(
                F.struct(F.lit("positive_revenue").alias("test_name"), F.col("positive_revenue").alias("failures")),
                F.struct(F.lit("unique_sales_id").alias("test_name"), F.col("unique_sales_id").alias("failures")),
            )).alias("t")
        ).select(
            "t.test_name", F.lit("fct_sales").alias("table_name"), F.lit(None).cast("string").alias("column_name"),
            "t.failures",
        )
    )
    report = _union(parts)
    return report.select(
        "test_name", "table_name", "column_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


# --- label hygiene -------------------------------------------------------------------------


def _folded(col: str):
    return F.lower(F.trim(F.col(col)))


def label_variants(df: DataFrame, col: str) -> DataFrame:
    """Raw labels that differ from another label only by case or surrounding spaces.

    One row per (folded label, raw label) where the folded label has more
    than one raw spelling, with the rows holding that spelling.
    """
    spellings = df.where(F.col(col).isNotNull()).groupBy(_folded(col).alias("folded_label"), F.col(col).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    crowded = spellings.groupBy("folded_label").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1)
    return spellings.join(crowded, "folded_label").select("folded_label", "label", "rows", "spellings")


def email_case_conflicts(users: DataFrame) -> DataFrame:
    """Customers whose e-mail equals another customer's after trimming and lower-casing.

    The loads compare e-mails exactly, so such pairs pass them; this lists
    one row per customer in each colliding group, without collecting groups.
    """
    keyed = users.where(F.col("email").isNotNull()).select("id", "email", _folded("email").alias("folded_email"))
    groups = keyed.groupBy("folded_email").agg(
        F.count(F.lit(1)).alias("group_size"), F.count_distinct("email").alias("spellings")
    ).where(F.col("spellings") > 1)
    return keyed.join(groups, "folded_email").select(
        "folded_email", F.col("id").alias("user_id"), "email", "group_size"
    )


def lines_outside_fact(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines that get no fact row, by reason, with their item counts.

    Reasons, first that applies: ``unknown_order`` (no stored order),
    ``unknown_product`` (no catalogue row), ``unpriced_product`` (price NULL,
    zero or negative).
    """
    known_orders = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_order")).distinct()
    catalogue = products.select(F.col("id").alias("product_id"), (F.col("price") > 0).alias("_priced"))
    reason = (
        F.when(F.col("_order").isNull(), "unknown_order")
        .when(F.col("_priced").isNull() & F.col("_known_product").isNull(), "unknown_product")
        .when(~F.coalesce(F.col("_priced"), F.lit(False)), "unpriced_product")
    )
    joined = lines.join(known_orders, "order_id", "left").join(
        catalogue.withColumn("_known_product", F.lit(True)), "product_id", "left"
    )
    return (
        joined.select(reason.alias("reason"), F.col("quantity"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("items"))
    )
