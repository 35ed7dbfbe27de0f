"""Runnable report and data-quality jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.jobs.models import kpi_daily_sales, models
from emporium.operators import quality as Q
from emporium.operators.key_counts import check_load_keys
from emporium.params import FRESHNESS_AS_OF, FRESHNESS_MAX_AGE_SECONDS, REPORT_DATE, REPORT_TIME
from emporium.plans import marts
from emporium.plans import reports as R
from emporium.sources.schemas import SOURCE_TABLES
from emporium.sources.tables import fresh_dir, materialize, scan_source


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: scan_source(spark, source_dir, name) for name in SOURCE_TABLES}


def _fact(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return models(spark, source_dir, now=now).fct_sales(now)


def catalog_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.catalog_profile(scan_source(spark, source_dir, "shop_products"))


def first_products_by_id(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return R.first_products_by_id(scan_source(spark, source_dir, "shop_products"), k)


def preview_sales(spark: SparkSession, source_dir: str, now=REPORT_TIME, n: int = 20) -> DataFrame:
    return R.preview(_fact(spark, source_dir, now), n)


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _sources(spark, source_dir)
    return R.table_stats(
        {
            "shop_users": (t["shop_users"], "id"),
            "shop_products": (t["shop_products"], "id"),
            "shop_orders": (t["shop_orders"], "id"),
            "order_lines": (t["order_lines"], "order_id"),
        }
    )


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return R.revenue_by_city(m.fct_sales(REPORT_TIME), m.line_tasks)


def season_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.season_category_revenue(_fact(spark, source_dir))


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.weekday_hour_profile(_fact(spark, source_dir))


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_category_revenue(_fact(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    return R.segment_summary(models(spark, source_dir, as_of, now).dim_users())


def age_group_sales(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    m = models(spark, source_dir, as_of, now)
    return R.age_group_sales(m.fct_sales(now), m.users, m.line_tasks)


def price_band_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.price_band_mix(_fact(spark, source_dir))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.orders_without_lines(
        scan_source(spark, source_dir, "shop_orders"), scan_source(spark, source_dir, "order_lines")
    )


def reconcile_mart_revenue(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    m = models(spark, source_dir, as_of, now)
    sales = materialize(m.fct_sales(now).select(
        "order_date", "customer_id", "order_id", "product_id", "category", "quantity", "revenue"))
    return R.reconcile_mart_revenue(
        sales, marts.kpi_daily_sales(sales), marts.kpi_category_sales(sales), m.dim_users()
    )


def top_customers_by_spend(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return R.top_customers_by_spend(models(spark, source_dir).dim_users(), k)


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return R.top_products_per_category(_fact(spark, source_dir), k)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_cohort_retention(scan_source(spark, source_dir, "shop_orders"))


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.daily_revenue_trend(kpi_daily_sales(spark, source_dir))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.new_vs_returning_customers(scan_source(spark, source_dir, "shop_orders"))


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.repeat_purchase_gaps(scan_source(spark, source_dir, "shop_orders"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.basket_size_distribution(models(spark, source_dir).order_aggs)


# --- data quality --------------------------------------------------------------------------


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.primary_key_report(_sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.foreign_key_report(_sources(spark, source_dir))


def check_positive_values(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _sources(spark, source_dir)
    return Q.positive_values_report(t["shop_products"], t["order_lines"])


def check_max_length(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    return Q.max_length_report(_sources(spark, source_dir), n)


def check_accepted_values(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    m = models(spark, source_dir, as_of, now)
    return Q.accepted_values_report(
        {"stg_products": m.products, "stg_orders": m.orders, "stg_users": m.users, "dim_users": m.dim_users()}
    )


def check_freshness(
    spark: SparkSession, source_dir: str, as_of=FRESHNESS_AS_OF, max_age_seconds: int = FRESHNESS_MAX_AGE_SECONDS
) -> DataFrame:
    return Q.check_freshness(scan_source(spark, source_dir, "shop_orders"), "order_timestamp", as_of, max_age_seconds)


def quality_report(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    tables = _sources(spark, source_dir)
    return Q.quality_report(tables, _fact(spark, source_dir, now), tables["order_lines"].count())


def category_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.label_variants(scan_source(spark, source_dir, "shop_products"), "category")


def city_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.label_variants(scan_source(spark, source_dir, "shop_orders"), "delivery_city")


def email_case_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.email_case_conflicts(scan_source(spark, source_dir, "shop_users"))


def lines_outside_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _sources(spark, source_dir)
    return Q.lines_outside_fact(t["order_lines"], t["shop_orders"], t["shop_products"])


def repeated_keys_in_new_lines(spark: SparkSession, source_dir: str, counts_root: str | None = None) -> DataFrame:
    """Arriving lines whose (order, product) is stored already or arrives repeatedly, checked without reading stored lines again."""
    counts_root = counts_root or fresh_dir(spark, "line-key-counts")
    keys = ["order_id", "product_id"]
    check_load_keys(scan_source(spark, source_dir, "order_lines"), counts_root, 0, keys)
    return check_load_keys(scan_source(spark, source_dir, "line_arrivals"), counts_root, 1, keys)
