"""Runnable load, publish and generation jobs.

Jobs that write take an output location; when none is given they write to a
fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.jobs.journal import RunJournal
from emporium.jobs.models import models
from emporium.operators import constraints as K
from emporium.operators import generate as G
from emporium.operators import loading as L
from emporium.operators import quality as Q
from emporium.params import REPORT_DATE, REPORT_TIME
from emporium.plans import marts, staging
from emporium.plans import staging_views as V
from emporium.sources import sinks
from emporium.sources.schemas import SCHEMAS, SOURCE_TABLES, ddl
from emporium.sources.tables import (
    Sources,
    fresh_dir,
    lines_by_order,
    materialize,
    read_catalog_sources,
    read_sources,
    scan_parquet,
    scan_source,
    table_path,
)
from emporium.streaming import cdc

MARTS_DATABASE = "emporium_marts"


def create_shop_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the four typed source tables if they are missing.

    Key and check constraints are not declared (Parquet tables cannot hold
    them); the data-quality checks enforce them at read time instead.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in SOURCE_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl(SCHEMAS[name])}) USING parquet")
    return list(SOURCE_TABLES)


def seed_catalog_if_empty(spark: SparkSession, source_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """Load a seed catalogue into ``shop_products`` only if that table is empty.

    Without an explicit seed the stored catalogue serves as its own seed,
    which can only matter for an empty table, where it is empty too.
    """
    path = table_path(source_dir, "shop_products")
    seed = seed if seed is not None else scan_source(spark, source_dir, "shop_products")
    return L.seed_if_empty(spark, path, seed)


def land_raw_batch(spark: SparkSession, source_dir: str, base_uri: str | None = None) -> DataFrame:
    base = base_uri or fresh_dir(spark, "raw")
    tables = {name: scan_source(spark, source_dir, name) for name in SOURCE_TABLES}
    return sinks.land_raw_batch(spark, tables, base)


CO_LOCATED_KEYS = {"shop_orders": "id", "order_lines": "order_id"}


def land_co_located(
    spark: SparkSession, source_dir: str, base_uri: str | None = None, database: str = "emporium_raw",
    buckets: int = 64,
) -> DataFrame:
    """Land the four sources with orders and lines bucketed by order key, for shuffle-free marts.

    Read them back with :func:`emporium.sources.tables.read_catalog_sources`
    and build the models from those. Returns ``table_name, rows_written``.
    """
    base = base_uri or fresh_dir(spark, "co-located")
    tables = {name: scan_source(spark, source_dir, name) for name in SOURCE_TABLES}
    paths = sinks.land_co_located(spark, tables, base, database, CO_LOCATED_KEYS, buckets)
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(n).alias("table_name"), "rows_written")
        for n, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_fact_clustered(
    spark: SparkSession, source_dir: str, target: str | None = None, buckets: int = 16, now=REPORT_TIME
) -> DataFrame:
    target = target or fresh_dir(spark, "fct_sales_clustered")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{MARTS_DATABASE}` LOCATION '{fresh_dir(spark, 'catalog')}'")
    table = f"`{MARTS_DATABASE}`.`fct_sales_clustered_{zlib.crc32(target.encode())}`"
    return sinks.write_clustered(
        models(spark, source_dir, now=now).fct_sales(now), target, table, buckets=buckets, together=["order_id"],
        computed=marts.computed_columns())


def publish_staging_views(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, now=REPORT_TIME) -> DataFrame:
    names = V.publish_staging_views(spark, source_dir, as_of, now)
    return V.view_row_counts(spark, names)


def _publish_all(jobs: dict[str, tuple[DataFrame, str, str, str | None]]) -> dict[str, str]:
    """Publish independent tables concurrently; Spark runs jobs from several threads at once."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(sinks.publish_table, *args) for name, args in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def _rebuild_marts(
    spark: SparkSession, src: Sources, out: str, as_of, now, database: str, tested: Sources | None = None
) -> dict[str, str]:
    """Publish the four marts and the quality report; return the folder of each mart.

    ``tested`` are the same sources as the quality report is to read them, by default ``src``.
    """
    m = marts.build_models(src, as_of, now).sharing_order_aggregates(materialize)
    paths = _publish_all({
        "fct_sales": (m.fct_sales(now), out, "fct_sales", database),
        "dim_users": (m.dim_users(), out, "dim_users", database),
    })
    written_fact = spark.read.parquet(paths["fct_sales"])
    paths.update(_publish_all({
        "kpi_daily_sales": (marts.kpi_daily_sales(written_fact), out, "kpi_daily_sales", database),
        "kpi_category_sales": (marts.kpi_category_sales(written_fact), out, "kpi_category_sales", database),
    }))
    raw = tested or src
    tables = {"shop_users": raw.users, "shop_products": raw.products, "shop_orders": raw.orders, "order_lines": raw.lines}
    sinks.publish_table(Q.quality_report(tables, written_fact), out, "quality_report", database)
    return paths


def publish_marts(
    spark: SparkSession, src: Sources, out: str, as_of=REPORT_DATE, now=REPORT_TIME, database: str = MARTS_DATABASE,
) -> DataFrame:
    """Rebuild and publish fct_sales and dim_users, then both KPI tables from the written fact.

    Each mart is replaced in full (new version folder, then a catalog
    switch). The fact and the dimension are independent and are written at
    the same time, as are the two KPI tables. The quality report runs after
    publishing and is written beside the marts; its failures never withhold
    them. Returns ``mart, row_count``.
    """
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, p in _rebuild_marts(spark, src, out, as_of, now, database).items()
    ])


def refresh_marts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=REPORT_DATE, now=REPORT_TIME,
    database: str = MARTS_DATABASE,
) -> DataFrame:
    """Rebuild all four marts from the source folder; see :func:`publish_marts`."""
    out = out_dir or fresh_dir(spark, "marts")
    return publish_marts(spark, read_sources(spark, source_dir), out, as_of, now, database)


def refresh_marts_from_catalog(
    spark: SparkSession, source_database: str, out_dir: str | None = None, as_of=REPORT_DATE, now=REPORT_TIME,
    database: str = MARTS_DATABASE,
) -> DataFrame:
    """Rebuild all four marts from sources landed by :func:`land_co_located`.

    With orders and lines bucketed by order key, the fact and the order
    aggregates are built without shuffling the lines.
    """
    out = out_dir or fresh_dir(spark, "marts")
    return publish_marts(spark, read_catalog_sources(spark, source_database), out, as_of, now, database)


REVENUE_COLUMNS = {
    "fct_sales": "revenue", "dim_users": "total_spent", "kpi_daily_sales": "total_revenue", "kpi_category_sales": "total_revenue",
}


def load_and_refresh_marts(
    journal: RunJournal, stored: dict[str, str], signups: DataFrame, changes_path: str, arrivals: DataFrame, out: str,
    as_of=REPORT_DATE, now=REPORT_TIME, database: str = MARTS_DATABASE,
) -> DataFrame:
    """One whole cycle: load what waits, rebuild the four marts from the result, and test it.

    ``stored`` names the folders of the four source tables. New customers and
    order lines are appended to theirs; the orders, brought up to date from the
    change log, are published below ``out`` as a table of their own. Rows to append are
    staged before any is appended, so a run that was stopped anywhere and is
    started again with the same journal ends with the tables of an uninterrupted one.
    Returns ``table_name, row_count, total_revenue`` of the three loaded sources and the marts.
    """
    spark, step = journal.spark, journal.step

    def stage(name: str, make) -> str:
        path = f"{journal.folder}/rows/{name}"

        def write() -> str:
            make().write.mode("overwrite").parquet(path)
            return path

        return step(f"stage_{name}", write)

    def append(name: str, staged: str, keys: list[str]) -> None:
        step(f"append_{name}", lambda: L.append_missing(spark.read.parquet(staged), stored[name], keys))

    def current_orders() -> str:
        landed = f"{journal.folder}/changes"
        cdc.cdc_land(cdc.cdc_read(spark, changes_path), f"{landed}/landed", f"{landed}/rejected", f"{landed}/_checkpoint").awaitTermination()
        newest = cdc.cdc_latest_state(cdc.read_landed(spark, f"{landed}/landed"))
        merged = cdc.upsert_orders(scan_parquet(spark, stored["shop_orders"], "shop_orders"), newest)
        return sinks.publish_table(merged, out, "shop_orders", database)

    users = stage("shop_users", lambda: L.new_users(spark, stored["shop_users"], signups))
    append("shop_users", users, ["id"])
    paths = stored | {"shop_orders": step("shop_orders", current_orders)}
    lines = stage("order_lines", lambda: L.new_order_lines(spark, stored["order_lines"], arrivals))
    append("order_lines", lines, ["order_id", "product_id"])

    def source(name: str) -> DataFrame:
        return scan_parquet(spark, paths[name], name)

    src = Sources(source("shop_users"), source("shop_products"), source("shop_orders"), source("order_lines"))
    paths |= step("marts", lambda: _rebuild_marts(spark, lines_by_order(src), out, as_of, now, database, src))

    def describe(name: str) -> DataFrame:
        table = spark.read.parquet(paths[name])
        revenue = F.coalesce(F.sum(REVENUE_COLUMNS[name]), F.lit(0)) if name in REVENUE_COLUMNS else F.lit(None)
        return table.agg(F.count(F.lit(1)).alias("row_count"), revenue.cast("decimal(38,2)").alias("total_revenue")).select(
            F.lit(name).alias("table_name"), "row_count", "total_revenue")

    return reduce(DataFrame.unionByName, map(describe, ("shop_users", "shop_orders", "order_lines", *REVENUE_COLUMNS)))


def refresh_daily_kpis(
    spark: SparkSession, orders: DataFrame, lines_path: str, products: DataFrame, arrivals: DataFrame,
    kpi_base: str, database: str, now=REPORT_TIME,
) -> DataFrame:
    """Load arriving lines into the line table, then bring the stored daily KPI table up to date.

    Only the order dates of orders that received lines are recomputed, from
    the fact restricted to orders on those dates; all other stored rows are
    carried over unchanged. The new table is published as a new version.
    """
    L.load_new_order_lines(spark, lines_path, arrivals)
    # All arrivals count, not only rows just added: after a stop between the two steps a rerun adds none.
    touched_orders = arrivals.select(F.col("order_id").alias("id")).distinct()
    touched_dates = (
        orders.join(touched_orders, "id", "left_semi")
        .select(F.col("order_timestamp").cast("date").alias("order_date")).distinct()
    )
    stored = sinks.read_published(spark, database, "kpi_daily_sales")
    lines = scan_parquet(spark, lines_path, "order_lines")
    day_orders = orders.join(
        touched_dates, orders["order_timestamp"].cast("date") == touched_dates["order_date"], "left_semi"
    )
    products_stg = staging.stg_products(products, now)
    items = staging.stg_order_items(lines.join(day_orders.select(F.col("id").alias("order_id")).distinct(),
                                               "order_id", "left_semi"), now)
    orders_stg = staging.stg_orders(day_orders, now)
    aggs = marts.int_order_aggregates(items, products_stg)
    fresh = marts.kpi_daily_sales(marts.fct_sales(orders_stg, items, products_stg, aggs, now))
    kept = stored.join(touched_dates, "order_date", "left_anti")
    updated = kept.unionByName(fresh).orderBy(F.desc_nulls_first("order_date"))
    path = sinks.publish_table(updated, kpi_base, "kpi_daily_sales", database)
    return spark.read.parquet(path)


def generate_users(
    spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 42, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """New synthetic customers continuing the stored ids; e-mails already stored are skipped.

    By default as many as are stored, so the synthetic load doubles the base.
    """
    users = scan_source(spark, source_dir, "shop_users")
    stats = users.agg(F.max("id"), F.count(F.lit(1))).first()
    fresh = G.generate_users(spark, n if n is not None else stats[1], seed, as_of, (stats[0] or 0) + 1)
    return L.insert_if_absent(users, fresh, ["email"], "id").select("id", "name", "surname", "email", "birthdate")


def generate_products(spark: SparkSession, source_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """New synthetic products continuing the stored catalogue, or a seed catalogue for an empty one."""
    return G.generate_products(scan_source(spark, source_dir, "shop_products"), n, seed)


def enforce_source_constraints(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Split the source tables by their constraints and list the rejected rows.

    Writes accepted rows to ``<base>/accepted/<table>`` and rejected ones, in
    full and with the reason, to ``<base>/quarantine/<table>``.
    """
    base = base or fresh_dir(spark, "constraints")
    accepted, listed = {}, []

    def split(name: str, key: list[str], fault, parents=None, nulls_repeat=True, ids=("id",)) -> None:
        kept, rejected = K.split_by_constraints(
            scan_source(spark, source_dir, name), key, fault,
            {column: accepted[parent] for column, parent in (parents or {}).items()}, nulls_repeat)
        sinks.write_raw(kept, f"{base}/accepted/{name}")
        sinks.write_raw(rejected, f"{base}/quarantine/{name}")
        accepted[name] = kept
        second = F.col(ids[1]) if len(ids) > 1 else F.lit(None).cast("long")
        listed.append(spark.read.schema(rejected.schema).parquet(f"{base}/quarantine/{name}").select(
            F.lit(name).alias("table_name"), F.col(ids[0]).alias("id_1"), second.alias("id_2"), "reason"))

    split("shop_users", ["email"], K.row_fault(("name", "surname", "email")), nulls_repeat=False)
    split("shop_products", ["name"], K.row_fault(("name", "category"), "price"), nulls_repeat=False)
    split("shop_orders", ["id"], K.row_fault(("delivery_city",)), {"user_id": "shop_users"})
    split("order_lines", ["order_id", "product_id"], K.row_fault(amount="quantity"),
          {"order_id": "shop_orders", "product_id": "shop_products"}, ids=("order_id", "product_id"))
    return reduce(DataFrame.unionByName, listed)


def generate_orders(
    spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 42,
    as_of: dt.datetime = dt.datetime(2027, 1, 1),
) -> DataFrame:
    """Synthetic orders for stored customers; by default one draw per stored customer."""
    users = scan_source(spark, source_dir, "shop_users")
    return G.generate_orders(users, n if n is not None else users.count(), seed, as_of)


def generate_order_lines(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Synthetic lines for stored orders and products; by default one draw per stored order row."""
    orders = scan_source(spark, source_dir, "shop_orders")
    return G.generate_order_lines(
        orders, scan_source(spark, source_dir, "shop_products"), n if n is not None else orders.count(), seed
    )
