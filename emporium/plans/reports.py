"""Reports over the marts and the raw catalogue.

Every report is a grouped aggregate over a fact or dimension with map-side
partial aggregation. Windows appear only over small, bounded inputs: the
per-date KPI table, per-customer month or date lists (bounded by the
calendar), a category's products (bounded by the catalogue) or a top-k that
has already been cut to k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import columns as C
from emporium.plans.marts import customer_grain_totals


def catalog_profile(products: DataFrame) -> DataFrame:
    """Per raw category label: product count, min, max and whole-number mean price.

    Reads every catalogue row, unpriced and non-positive prices included;
    largest category first (ties by label, NULL first). The mean is the exact sum over the count (kept
    to twelve places by decimal division) before rounding halves away from
    zero, so no intermediate six-place rounding can move a half.
    """
    return (
        products.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            C.round_whole(F.try_divide(F.sum("price"), F.count("price"))).cast("decimal(22,0)").alias("avg_price"),
        )
        .orderBy(F.desc("product_count"), F.asc_nulls_first("category"))
    )


def first_products_by_id(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue rows with the smallest ids, whatever their price (a top-k, not a sort)."""
    return products.select("id", "name", "category", "price").orderBy("id").limit(k)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows for a quick look; which ones is not specified."""
    return df.limit(n)


def table_stats(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count and smallest non-NULL key per table: ``{name: (df, key_column)}``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.min(key).cast("long").alias("min_id"))
        .select(F.lit(name).alias("table_name"), "row_count", "min_id")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sales_measures() -> list:
    aggs = [F.count_distinct("order_id").alias("total_orders")]
    aggs += [
        C.money_sum(F.col("revenue")).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_items_sold"),
    ]
    return aggs


def revenue_by_city(sales: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per exact delivery-city label (case, spaces and Unicode form all count).

    The city is a property of the order, so distinct orders and customers come
    from customer-grain pre-aggregation rather than expanded fact rows.
    """
    return customer_grain_totals(sales, ["delivery_city"], tasks).groupBy("delivery_city").agg(
        F.sum("_orders").cast("long").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        C.money_sum(F.col("_rev")).alias("total_revenue"),
        F.sum("_qty").cast("long").alias("total_items_sold"),
    )


def season_category_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("season", "category").agg(*_sales_measures())


def monthly_category_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.trunc("order_date", "month").alias("order_month"), "category").agg(
        *_sales_measures()
    )


def weekday_hour_profile(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_day_of_week", "order_hour").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("sales_lines"),
        C.money_sum(F.col("revenue")).alias("total_revenue"),
    )


def segment_summary(dim: DataFrame) -> DataFrame:
    agg = dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("total_orders") > 0, 1)).alias("customers_with_orders"),
        C.money_sum(F.col("total_spent")).alias("total_spent"),
        C.mean_double(F.col("total_orders")).alias("avg_orders"),
    )
    return agg.select(
        "customer_segment", "customers", "customers_with_orders", "total_spent",
        C.safe_ratio(F.col("total_spent"), F.col("customers")).alias("avg_spent"),
        "avg_orders",
    )


def age_group_sales(sales: DataFrame, users_stg: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sales per customer age group; fact rows of unknown customers get a NULL group.

    The age group is a property of the customer, so the fact first folds to
    one row per customer (order count and exact revenue), and only those rows
    are joined to the customers' (user_id, age_group): the join moves one row
    per customer instead of one per line, and a customer with a large share
    of all orders is a single row in it. The dimension takes its age group
    unchanged from the staging view, so the join reads the view.
    """
    groups = users_stg.select(F.col("user_id").alias("customer_id"), "age_group")
    per_customer = customer_grain_totals(sales, [], tasks).join(groups, "customer_id", "left")
    return per_customer.groupBy("age_group").agg(
        F.count("customer_id").alias("unique_customers"),
        F.sum("_orders").cast("long").alias("total_orders"),
        C.money_sum(F.col("_rev")).alias("total_revenue"),
    )


def price_band_mix(sales: DataFrame) -> DataFrame:
    """Lines, items and revenue per price band, with each band's share of all revenue.

    The share's denominator is a window over the grouped result, which has
    one row per band (four at most), never over fact rows.
    """
    agg = sales.groupBy("price_category").agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.sum("quantity").cast("long").alias("total_items_sold"),
        C.money_sum(F.col("revenue")).alias("total_revenue"),
    )
    everything = Window.partitionBy()
    return agg.withColumn(
        "revenue_share",
        C.safe_ratio(F.col("total_revenue"), F.sum("total_revenue").over(everything)),
    )


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders no line names, one row per id (copies of an order are identical)."""
    named = lines.select(F.col("order_id").alias("id")).distinct()
    return orders.join(named, "id", "left_anti").dropDuplicates(["id"]).select(
        "id", "user_id", "order_timestamp", "delivery_city"
    )


def reconcile_mart_revenue(
    sales: DataFrame, kpi_daily: DataFrame, kpi_category: DataFrame, dim: DataFrame
) -> DataFrame:
    """Total revenue as each mart states it, one row per mart, 0 when nothing is summed."""

    def total(df: DataFrame, col: str, measure: str) -> DataFrame:
        return df.agg(
            F.coalesce(C.money_sum(F.col(col)), F.lit(0).cast("decimal(38,2)")).alias("total_revenue")
        ).select(F.lit(measure).alias("measure"), "total_revenue")

    return (
        total(sales, "revenue", "fct_sales")
        .unionByName(total(kpi_daily, "total_revenue", "kpi_daily_sales"))
        .unionByName(total(kpi_category, "total_revenue", "kpi_category_sales"))
        .unionByName(total(dim, "total_spent", "dim_users"))
    )


def top_customers_by_spend(dim: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest spenders, ties by user id; ranked after the top-k cut."""
    order = [F.desc("total_spent"), F.asc("user_id")]
    top = dim.select("user_id", "full_name", "total_spent", "total_orders", "customer_segment").orderBy(
        *order
    ).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("spend_rank"),
        "user_id", "full_name", "total_spent", "total_orders", "customer_segment",
    )


def top_products_per_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` products by revenue within each exact category label.

    The window runs over per-product totals, at most the catalogue's size, and
    Spark applies the rank limit inside each partition before the final sort.
    """
    per_product = sales.groupBy("category", "product_id").agg(
        F.first("product_name").alias("product_name"),
        C.money_sum(F.col("revenue")).alias("product_revenue"),
        F.sum("quantity").cast("long").alias("items_sold"),
    )
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("product_revenue"), F.asc("product_id"))
    ranked = per_product.withColumn("product_rank", F.row_number().over(w))
    return ranked.where(F.col("product_rank") <= k).select(
        "category", "product_rank", "product_id", "product_name", "product_revenue", "items_sold"
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly first-order cohorts and how many of each order again in later months.

    Orders shrink first to distinct (customer, month) pairs; each customer
    then has at most one row per calendar month, so the per-customer window
    is bounded however many orders a customer places.
    """
    months = orders.select(
        "user_id", F.trunc(F.col("order_timestamp").cast("date"), "month").alias("order_month")
    ).distinct()
    with_cohort = months.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("user_id"))
    )
    active = with_cohort.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    cohort = Window.partitionBy("cohort_month")
    return active.select(
        "cohort_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers")))
        .over(cohort)
        .alias("cohort_size"),
    )


def daily_revenue_trend(kpi_daily: DataFrame) -> DataFrame:
    """Daily revenue with running total and trailing seven-calendar-day sum.

    The input has one row per date, so one ordered window over it is small;
    the trailing frame is a range over day numbers, so missing dates add 0.
    """
    rev = F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(38,2)"))
    days = kpi_daily.select(
        "order_date", "total_revenue", rev.alias("_rev"), F.unix_date("order_date").alias("_day")
    )
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        "order_date",
        "total_revenue",
        F.sum("_rev").over(running).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.sum("_rev").over(trailing).cast("decimal(38,2)").alias("trailing_7d_revenue"),
    )


def new_vs_returning_customers(orders: DataFrame) -> DataFrame:
    """Per order date: ordering customers, first-timers and returning ones.

    Distinct (customer, date) pairs come first, so the per-customer window
    holds at most one row per calendar date.
    """
    days = orders.select("user_id", F.col("order_timestamp").cast("date").alias("order_date")).distinct()
    first = days.withColumn("_first", F.min("order_date").over(Window.partitionBy("user_id")))
    agg = first.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("order_date") == F.col("_first"), 1)).alias("new_customers"),
    )
    return agg.withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders and mean days between consecutive orders.

    The mean of consecutive gaps telescopes to (latest - earliest) / (n - 1),
    so a plain aggregate replaces a sort of each customer's orders.
    """
    agg = orders.groupBy("user_id").agg(
        F.count_distinct("id").alias("order_count"),
        F.min("order_timestamp").alias("_first"),
        F.max("order_timestamp").alias("_last"),
    )
    span_days = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")).cast("double") / 86400e6
    return agg.select(
        "user_id",
        "order_count",
        F.when(F.col("order_count") > 1, span_days / (F.col("order_count") - 1)).alias("mean_gap_days"),
    )


def basket_size_distribution(order_aggs: DataFrame) -> DataFrame:
    return order_aggs.groupBy("unique_products_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_items_count").cast("long").alias("items"),
    )
