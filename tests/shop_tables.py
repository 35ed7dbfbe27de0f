"""Small source tables that tests build from rows."""

import datetime as dt
from decimal import Decimal

from emporium.sources import schemas


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.SCHEMAS[name])


def write_sources(spark, folder, tables):
    """Write {name: rows} as ``<folder>/<name>.parquet`` tables."""
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


D = Decimal
T = dt.datetime


def add_marts(con, spark, source_dir, folder):
    """Let DuckDB read the marts that the library builds from ``source_dir``."""
    from emporium.jobs import models

    for name in ("int_order_aggregates", "dim_users", "fct_sales", "kpi_daily_sales", "kpi_category_sales"):
        getattr(models, name)(spark, source_dir).write.parquet(f"{folder}/{name}")
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}/*.parquet')")
    return con
