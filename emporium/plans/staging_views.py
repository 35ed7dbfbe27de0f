"""The four staging models as live SQL views.

A view defined by SQL text is re-analysed on every query, so it lists its
source folder again and sees rows appended since it was registered; a view
registered from a DataFrame would keep the file listing of its creation.
The rules are those of :mod:`emporium.plans.staging`, in Spark SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.tables import table_path

STAGING_VIEWS = ("stg_users", "stg_products", "stg_orders", "stg_order_items")


def _now_sql(now: dt.datetime) -> str:
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return f"TIMESTAMP'{now.astimezone(dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S.%f')}+00:00'"


def staging_view_sql(source_dir: str, as_of: dt.date, now: dt.datetime) -> dict[str, str]:
    """``CREATE VIEW`` bodies of the staging models over the source folder."""
    a = f"DATE'{as_of.isoformat()}'"
    ts = _now_sql(now)
    src = {name: f"parquet.`{table_path(source_dir, name)}`"
           for name in ("shop_users", "shop_products", "shop_orders", "order_lines")}
    md_a = f"(month({a}) * 100 + day({a}))"
    md_b = "(month(birthdate) * 100 + day(birthdate))"
    return {
        "stg_users": f"""
            SELECT user_id, first_name, last_name, full_name, email, birthdate, age,
              CASE WHEN birthdate IS NULL THEN 'Unknown' WHEN age < 18 THEN 'Under 18'
                   WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
                   WHEN age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END AS age_group,
              loaded_at
            FROM (
              SELECT CAST(id AS BIGINT) AS user_id, name AS first_name, surname AS last_name,
                concat_ws('', name, ' ', surname) AS full_name, email, CAST(birthdate AS DATE) AS birthdate,
                CAST(CASE WHEN birthdate IS NULL THEN NULL
                  WHEN birthdate <= {a} THEN year({a}) - year(birthdate) - CASE WHEN {md_a} < {md_b} THEN 1 ELSE 0 END
                  ELSE year({a}) - year(birthdate) + CASE WHEN {md_a} > {md_b} THEN 1 ELSE 0 END END AS INT) AS age,
                {ts} AS loaded_at
              FROM {src['shop_users']})""",
        "stg_products": f"""
            SELECT CAST(id AS BIGINT) AS product_id, name AS product_name, category,
              CAST(price AS DECIMAL(18,2)) AS price, description,
              CASE WHEN price < 1000 THEN 'Budget' WHEN price BETWEEN 1000 AND 5000 THEN 'Standard'
                   WHEN price BETWEEN 5001 AND 20000 THEN 'Premium' ELSE 'Luxury' END AS price_category,
              {ts} AS loaded_at
            FROM {src['shop_products']} WHERE price > 0""",
        "stg_orders": f"""
            SELECT CAST(id AS BIGINT) AS order_id, CAST(user_id AS BIGINT) AS customer_id, order_timestamp,
              CAST(order_timestamp AS DATE) AS order_date, hour(order_timestamp) AS order_hour,
              dayofweek(order_timestamp) - 1 AS order_day_of_week, delivery_city,
              CASE WHEN month(order_timestamp) IN (12, 1, 2) THEN 'Winter'
                   WHEN month(order_timestamp) IN (3, 4, 5) THEN 'Spring'
                   WHEN month(order_timestamp) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
              {ts} AS loaded_at
            FROM {src['shop_orders']}""",
        "stg_order_items": f"""
            SELECT CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id,
              CAST(quantity AS INT) AS quantity,
              CASE WHEN quantity <= 0 THEN 1 ELSE CAST(quantity AS INT) END AS cleaned_quantity,
              {ts} AS loaded_at
            FROM {src['order_lines']}""",
    }


def publish_staging_views(spark: SparkSession, source_dir: str, as_of: dt.date, now: dt.datetime) -> list[str]:
    """Register the four staging views (session-scoped); the intermediate models stay unregistered."""
    for name, body in staging_view_sql(source_dir, as_of, now).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {body}")
    return list(STAGING_VIEWS)


def view_row_counts(spark: SparkSession, names) -> DataFrame:
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
