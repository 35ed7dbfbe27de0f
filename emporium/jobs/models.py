"""Runnable jobs for the staging views, intermediate models and marts.

Each job takes a session and a source folder (``<folder>/<table>.parquet``)
and returns a lazy DataFrame; the caller decides whether to show, write or
count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.params import REPORT_DATE, REPORT_TIME
from emporium.plans import marts, staging
from emporium.sources.tables import read_sources, scan_source


def models(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> marts.Models:
    return marts.build_models(read_sources(spark, source_dir), as_of, now)


def stg_users(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    return staging.stg_users(scan_source(spark, source_dir, "shop_users"), as_of, now)


def stg_products(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return staging.stg_products(scan_source(spark, source_dir, "shop_products"), now)


def stg_orders(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return staging.stg_orders(scan_source(spark, source_dir, "shop_orders"), now)


def stg_order_items(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return staging.stg_order_items(scan_source(spark, source_dir, "order_lines"), now)


def int_order_aggregates(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return models(spark, source_dir, now=now).order_aggs


def int_user_metrics(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return models(spark, source_dir, now=now).user_metrics


def dim_users(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    return models(spark, source_dir, as_of, now).dim_users()


def fct_sales(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return models(spark, source_dir, now=now).fct_sales(now)


def kpi_daily_sales(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    m = models(spark, source_dir, now=now)
    return marts.kpi_daily_sales(m.fct_sales(now), m.line_tasks)


def kpi_category_sales(spark: SparkSession, source_dir: str, now=REPORT_TIME) -> DataFrame:
    return marts.kpi_category_sales(fct_sales(spark, source_dir, now))
