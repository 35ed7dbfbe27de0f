"""Runnable change-capture and arrival-stream jobs.

Each job runs its stream with an ``availableNow`` trigger - everything present
is processed in micro-batches, then the query stops - and returns what its
sink holds afterwards. A scheduled deployment runs the same query with a
processing-time trigger against the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.params import REPORT_DATE, REPORT_TIME
from emporium.operators.buckets import read_buckets
from emporium.plans import marts, staging
from emporium.sources import sinks
from emporium.sources.tables import Sources, fresh_dir, materialize, scan_source, spread_by_key, table_path
from emporium.streaming import arrivals as A
from emporium.streaming import cdc, history

CDC_DATABASE = "emporium_cdc"


def land_changes(spark: SparkSession, source_dir: str, work: str | None = None) -> str:
    """Land ``order_changes`` into ``<work>/landed`` and ``<work>/rejected``; returns ``work``."""
    work = work or fresh_dir(spark, "cdc")
    records = cdc.cdc_read(spark, table_path(source_dir, "order_changes"))
    cdc.cdc_land(records, f"{work}/landed", f"{work}/rejected", f"{work}/_checkpoint").awaitTermination()
    return work


def cdc_land_order_changes(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    return cdc.read_landed(spark, f"{land_changes(spark, source_dir, work)}/landed")


def cdc_rejected_records(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    return cdc.read_rejected(spark, f"{land_changes(spark, source_dir, work)}/rejected")


def _current_orders(spark: SparkSession, work: str) -> str:
    current = cdc.cdc_latest_state(cdc.read_landed(spark, f"{work}/landed"))
    return sinks.publish_table(current, work, "cdc_current_orders", CDC_DATABASE)


def cdc_current_orders(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = land_changes(spark, source_dir, work)
    return spark.read.parquet(_current_orders(spark, work))


def keep_order_state(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """The current row of each changed order, from a stored table that changes are merged into bucket by bucket."""
    work = work or fresh_dir(spark, "order-state")
    records = cdc.cdc_read(spark, table_path(source_dir, "order_changes"))
    cdc.keep_latest_state(records, f"{work}/state", f"{work}/_checkpoint").awaitTermination()
    return read_buckets(spark, f"{work}/state", cdc.CURRENT_ORDERS)


def _merged_orders(spark: SparkSession, source_dir: str, work: str | None) -> DataFrame:
    work = land_changes(spark, source_dir, work)
    current = spark.read.parquet(_current_orders(spark, work))
    merged = cdc.upsert_orders(scan_source(spark, source_dir, "shop_orders"), current)
    return spark.read.parquet(sinks.publish_table(merged, work, "shop_orders", CDC_DATABASE))


def upsert_orders_from_changes(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    return _merged_orders(spark, source_dir, work)


def daily_sales_after_changes(spark: SparkSession, source_dir: str, work: str | None = None, now=REPORT_TIME) -> DataFrame:
    """Daily KPIs rebuilt after the orders were brought up to date from the change log."""
    orders = _merged_orders(spark, source_dir, work)
    src = Sources(
        users=scan_source(spark, source_dir, "shop_users"),
        products=scan_source(spark, source_dir, "shop_products"),
        orders=orders,
        lines=spread_by_key(scan_source(spark, source_dir, "order_lines"), "order_id"),
    )
    return marts.kpi_daily_sales(marts.build_models(src, REPORT_DATE, now).fct_sales(now))


def order_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order with the time span it was valid."""
    return history.order_versions(history.order_changes(scan_source(spark, source_dir, "order_changes")))


def audit_replicated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored orders that are missing, outdated or deleted at the source, by the change log."""
    changes = history.order_changes(scan_source(spark, source_dir, "order_changes"))
    return history.audit_orders(scan_source(spark, source_dir, "shop_orders"), changes)


def cdc_hourly_change_counts(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = work or fresh_dir(spark, "cdc-hourly")
    records = cdc.cdc_read(spark, table_path(source_dir, "order_changes"))
    counts = cdc.hourly_change_counts(records)
    cdc.write_updates(counts, f"{work}/counts", f"{work}/_checkpoint", ["change_hour", "op"]).awaitTermination()
    return cdc.read_latest_updates(spark, f"{work}/counts", ["change_hour", "op"], ["changes"])


def _priced_arrivals(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    arrivals = A.read_arrivals(spark, table_path(source_dir, "line_arrivals"))
    products = staging.stg_products(scan_source(spark, source_dir, "shop_products"), now)
    keys = materialize(A.order_keys(scan_source(spark, source_dir, "shop_orders")), "order-keys")
    return A.price_lines(arrivals, keys, products)


def stream_line_revenue(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = work or fresh_dir(spark, "line-revenue")
    priced = _priced_arrivals(spark, source_dir)
    A.append_stream(priced, f"{work}/sink", f"{work}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/sink").select(*A.LINE_REVENUE_COLUMNS)


def stream_daily_revenue(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = work or fresh_dir(spark, "daily-revenue")
    totals = A.daily_totals(_priced_arrivals(spark, source_dir))
    cdc.write_updates(totals, f"{work}/totals", f"{work}/_checkpoint", ["order_date"]).awaitTermination()
    return cdc.read_latest_updates(spark, f"{work}/totals", ["order_date"], ["arrivals", "items", "revenue"])


def stream_load_signups(
    spark: SparkSession, signups_path: str, users_path: str, work: str | None = None
) -> DataFrame:
    """Load registrations from a stream into the users table at ``users_path``."""
    work = work or fresh_dir(spark, "signups")
    signups = A.read_signups(spark, signups_path)
    A.load_signups_stream(signups, users_path, f"{work}/added", f"{work}/_checkpoint").awaitTermination()
    added = cdc.read_if_present(spark, f"{work}/added")
    if added is None:
        return spark.createDataFrame([], "id bigint, name string, surname string, email string, birthdate date, arrival_seq bigint")
    return added.select("id", "name", "surname", "email", "birthdate", "arrival_seq")
