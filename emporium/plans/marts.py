"""Intermediate models and marts: order aggregates, customer metrics, the
customer dimension, the sales fact and the two KPI tables.

Shape of the plans at scale:

* Order aggregates are a ``groupBy(order_id)`` over *all* lines (priced or
  not) with partial aggregation on the map side; the distinct product count is
  planned by Catalyst as a two-level aggregate on (order, product) first, so a
  very large order never lands whole in one task.
* The catalogue join carries only id, name, category, band and price. Spark
  broadcasts it when its measured size is under
  ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
  runtime size) and otherwise moves both sides by product, for many lines in a
  hash join that does not sort them; skewed product keys (one product in a
  tenth of all lines) are then split by AQE skew join.
  Such a join moves the lines, so they are dealt out by order again after it;
  Spark leaves that step out where the lines have stayed in place.
* The fact joins lines to orders and to order aggregates on the same key,
  ``order_id``, so both joins share one hash partitioning.
* Per-customer metrics aggregate below the join to the customer dimension.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import columns as C
from emporium.plans import staging
from emporium.sources.tables import Sources, is_broadcast


def _dealt_out(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` over ``tasks`` tasks by key; as they are when the number is not given."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def _looked_up(products: DataFrame, tasks: int | None) -> DataFrame:
    """``products`` as the right side of a join with lines that fill ``tasks`` tasks.

    Where the catalogue is not broadcast, Spark would sort the lines by product, in
    ``spark.sql.shuffle.partitions`` tasks however many lines there are. If that is too few
    for them, a hash join is asked for: its tasks hold their share of the catalogue and let the lines pass.
    """
    crowded = tasks is not None and tasks > int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return products.hint("shuffle_hash") if crowded and not is_broadcast(products) else products


def int_order_aggregates(items: DataFrame, products: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per order that has lines: priced total, distinct products, items, mean unit price.

    Lines whose product is missing or unpriced still count in the distinct
    products and the items, but add nothing to the total, so the aggregate is
    taken over the left join *before* the fact's inner join drops them.
    ``avg_product_price`` is unweighted: each priced line counts once.
    ``tasks`` is the number of tasks that ``items`` are dealt out over by order.
    """
    priced = products.select("product_id", "price")
    lines = items.select("order_id", "product_id", "cleaned_quantity").join(
        _looked_up(priced, tasks), "product_id", "left")
    return _dealt_out(lines, tasks, "order_id").groupBy("order_id").agg(
        C.money_sum(C.line_revenue(F.col("cleaned_quantity"), F.col("price"))).alias("order_total"),
        F.count_distinct("product_id").alias("unique_products_count"),
        F.sum("cleaned_quantity").cast("long").alias("total_items_count"),
        C.mean_double(F.col("price")).alias("avg_product_price"),
    )


def int_user_metrics(orders: DataFrame, order_aggs: DataFrame) -> DataFrame:
    """Per ordering customer: distinct orders, spend, mean order value, first and last dates.

    Every order row counts (a repeated row adds its total twice); orders
    without a priced line count in ``total_orders`` but not in the mean.
    """
    rows = orders.select("order_id", "customer_id", "order_date").join(
        order_aggs.select("order_id", "order_total"), "order_id", "left"
    )
    return (
        rows.groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            C.money_sum(F.col("order_total")).alias("total_spent"),
            C.mean_double(F.col("order_total")).alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("last_order_month", C.month_start_utc(F.col("last_order_date")))
    )


def dim_users(users_stg: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every stored customer with metrics defaulted to 0 and a spend segment.

    The segment reads the spend *before* the default, so a customer whose
    orders have no priced line is 'No purchases' with orders above 0.
    """
    m = metrics.select(
        F.col("customer_id").alias("user_id"),
        "total_orders", "total_spent", "avg_order_value", "first_order_date", "last_order_date",
    )
    joined = users_stg.join(m, "user_id", "left")
    return joined.select(
        "user_id", "first_name", "last_name", "full_name", "email", "birthdate", "age", "age_group",
        C.default_zero(F.col("total_orders")).cast("long").alias("total_orders"),
        C.default_zero(F.col("total_spent")).cast("decimal(38,2)").alias("total_spent"),
        C.default_zero(F.col("avg_order_value")).cast("double").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        C.customer_segment(F.col("total_spent")).alias("customer_segment"),
        "loaded_at",
    )


FCT_SALES_COLUMNS = (
    "sales_id", "order_id", "customer_id", "order_timestamp", "order_date", "order_hour",
    "order_day_of_week", "season", "delivery_city", "product_id", "product_name", "category",
    "price_category", "quantity", "unit_price", "revenue", "order_total", "unique_products_count",
    "total_items_count", "updated_at",
)


def fct_sales(
    orders_stg: DataFrame, items_stg: DataFrame, products_stg: DataFrame, order_aggs: DataFrame, now,
    tasks: int | None = None,
) -> DataFrame:
    """One row per order line whose order exists and whose product is priced.

    Repeated rows on either side multiply. Order-level figures are joined
    back from the aggregates rather than windowed over fact rows, because the
    aggregates also count lines that have no fact row. ``tasks`` is the number
    of tasks that ``items_stg`` are dealt out over by order.
    """
    catalogue = products_stg.select("product_id", "product_name", "category", "price_category", "price")
    lines = items_stg.select("order_id", "product_id", "cleaned_quantity").join(
        _looked_up(catalogue, tasks), "product_id")
    orders = orders_stg.select(
        "order_id", "customer_id", "order_timestamp", "order_date", "order_hour",
        "order_day_of_week", "season", "delivery_city",
    )
    joined = _dealt_out(lines, tasks, "order_id").join(orders, "order_id").join(
        order_aggs.select("order_id", "order_total", "unique_products_count", "total_items_count"),
        "order_id", "left",  # every line's order has aggregates; a left join can be dropped when they are not used
    )
    q = F.col("cleaned_quantity")
    return joined.select(
        C.surrogate_key(F.col("order_id"), F.col("product_id")).alias("sales_id"),
        "order_id", "customer_id", "order_timestamp", "order_date", "order_hour",
        "order_day_of_week", "season", "delivery_city", "product_id", "product_name", "category",
        "price_category",
        q.alias("quantity"),
        F.col("price").alias("unit_price"),
        C.line_revenue(q, F.col("price")).alias("revenue"),
        "order_total", "unique_products_count", "total_items_count",
        C.audit_stamp(now).alias("updated_at"),
    )


def computed_columns() -> dict[str, Column]:
    """Fact columns that follow from others of the same row, so that fact rows can be moved without them."""
    return {
        "sales_id": C.surrogate_key(F.col("order_id"), F.col("product_id")),
        "revenue": C.line_revenue(F.col("quantity"), F.col("unit_price")),
        "order_date": C.order_date(F.col("order_timestamp")),
        "order_hour": C.order_hour(F.col("order_timestamp")),
        "order_day_of_week": C.day_of_week(F.col("order_timestamp")),
        "season": C.season(F.col("order_timestamp")),
        "price_category": C.price_category(F.col("unit_price")),
    }


def customer_grain_totals(sales: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Fact rows folded to one row per (keys, customer), for keys that are properties of the order.

    Lines fold into one row per order first (an order has one date, city and
    customer, as copies of an order are identical), then orders into one row
    per (keys, customer). Each row carries its order count and exact sums and
    non-NULL counts of revenue and quantity, so distinct orders and customers
    per key, sums and per-line means all follow from one more aggregate.
    This replaces expanding every fact row once per distinct column, and
    each step shrinks what the next shuffle moves. With ``tasks`` the orders are
    dealt out over so many tasks, so that none holds more customers as the fact grows.
    """
    per_order = sales.groupBy(*keys, "customer_id", "order_id").agg(
        F.sum("revenue").alias("_rev"), F.count("revenue").alias("_n_rev"),
        F.sum("quantity").alias("_qty"), F.count("quantity").alias("_n_qty"),
    )
    return _dealt_out(per_order, tasks, *keys, "customer_id").groupBy(*keys, "customer_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum("_rev").alias("_rev"), F.sum("_n_rev").alias("_n_rev"),
        F.sum("_qty").alias("_qty"), F.sum("_n_qty").alias("_n_qty"),
    )


def kpi_daily_sales(sales: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per order date with sales, newest first.

    ``avg_revenue_per_order`` and ``avg_items_per_order`` are means over fact
    *lines*, as these KPIs are defined, despite their names. Distinct
    counts come from :func:`customer_grain_totals`.
    """
    agg = customer_grain_totals(sales, ["order_date"], tasks).groupBy("order_date").agg(
        F.sum("_orders").cast("long").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        C.money_sum(F.col("_rev")).alias("total_revenue"),
        F.sum("_qty").cast("long").alias("total_items_sold"),
        F.try_divide(F.sum("_rev").cast("double"), F.sum("_n_rev").cast("double")).alias("avg_revenue_per_order"),
        F.try_divide(F.sum("_qty").cast("double"), F.sum("_n_qty").cast("double")).alias("avg_items_per_order"),
    )
    return agg.withColumn(
        "revenue_per_customer", C.safe_ratio(F.col("total_revenue"), F.col("unique_customers"))
    ).orderBy(F.desc_nulls_first("order_date"))


def kpi_category_sales(sales: DataFrame) -> DataFrame:
    """Per category label (exact; NULL its own group), highest revenue first, NULL first, ties by label.

    Lines fold into one row per (category, order) and one per (category,
    product), so each distinct count is a plain count of a smaller table.
    """
    per_order = sales.groupBy("category", "order_id").agg(
        F.sum("revenue").alias("_rev"), F.count("revenue").alias("_n_rev"), F.sum("quantity").alias("_qty"),
    ).groupBy("category").agg(
        F.count("order_id").alias("total_orders"),
        C.money_sum(F.col("_rev")).alias("total_revenue"),
        F.sum("_qty").cast("long").alias("total_items_sold"),
        F.try_divide(F.sum("_rev").cast("double"), F.sum("_n_rev").cast("double")).alias("avg_revenue_per_order"),
    )
    products = sales.select("category", "product_id").distinct().groupBy(F.col("category").alias("_label")).agg(
        F.count("product_id").alias("unique_products"))
    agg = per_order.join(products, F.col("category").eqNullSafe(F.col("_label"))).select(
        "category", "total_orders", "total_revenue", "total_items_sold", "avg_revenue_per_order", "unique_products")
    return agg.withColumn(
        "avg_price_per_item", C.safe_ratio(F.col("total_revenue"), F.col("total_items_sold"))
    ).orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("category"))


@dataclass(frozen=True)
class Models:
    """All models over one set of sources and one clock, built lazily."""

    users: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    order_aggs: DataFrame
    user_metrics: DataFrame
    line_tasks: int | None = None

    def dim_users(self) -> DataFrame:
        return dim_users(self.users, self.user_metrics)

    def fct_sales(self, now) -> DataFrame:
        return fct_sales(self.orders, self.items, self.products, self.order_aggs, now, self.line_tasks)

    def sharing_order_aggregates(self, materialize) -> "Models":
        """The same models with the order aggregates computed once by ``materialize``.

        The fact and the customer metrics both read the aggregates; when both
        are built in one run, this keeps the lines from being aggregated twice.
        """
        aggs = materialize(self.order_aggs)
        return replace(self, order_aggs=aggs, user_metrics=int_user_metrics(self.orders, aggs))


def build_models(src: Sources, as_of, now) -> Models:
    users = staging.stg_users(src.users, as_of, now)
    products = staging.stg_products(src.products, now)
    orders = staging.stg_orders(src.orders, now)
    items = staging.stg_order_items(src.lines, now)
    order_aggs = int_order_aggregates(items, products, src.line_tasks)
    user_metrics = int_user_metrics(orders, order_aggs)
    return Models(users, products, orders, items, order_aggs, user_metrics, src.line_tasks)
