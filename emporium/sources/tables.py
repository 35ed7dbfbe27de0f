"""Reading the shop's tables and finding a shared folder for a run's output.

A *source folder* holds one Parquet table per name, ``<folder>/<name>.parquet``
(a file or a directory of part files). Paths always come from the caller.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.schemas import SCHEMAS

ROWS_PER_TASK = 1_000_000
# Of written tables. Keys that are hashes in hex shrink to half with it, and not at all with Spark's default.
COMPRESSION = "zstd"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    The explicit schema skips footer-based inference, and Catalyst still
    prunes columns and pushes filters into the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def scan_parquet(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet table at ``path``, typed as source ``name`` when given."""
    reader = spark.read
    if name is not None:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` rows out over: one for each ``ROWS_PER_TASK``, at least ``spark.sql.shuffle.partitions``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def spread_by_key(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Deal rows out by key, over one task for each ``ROWS_PER_TASK`` rows.

    A scan task of a well-compressed file may read tens of millions of rows, and an
    aggregate by a nearly unique key then holds them all. After this each task
    holds its share of the keys, however large the table, and joins and aggregates
    by these keys need no other shuffle. There are at least as many tasks as
    ``spark.sql.shuffle.partitions`` says. ``rows`` is about how many rows there are; without it they
    are counted, which for a stored table reads only the files' footers.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(tasks_for(df.sparkSession, rows), *keys)


def is_broadcast(df: DataFrame) -> bool:
    """Whether Spark broadcasts ``df`` in a join because its estimated size is under the session's threshold."""
    session = df.sparkSession
    limit = session._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


@dataclass(frozen=True)
class Sources:
    """The four operational tables the marts read.

    ``line_tasks`` is the number of tasks that the lines are dealt out over by order, if they are.
    """

    users: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    line_tasks: int | None = None


def lines_by_order(src: Sources) -> Sources:
    """The same sources with the lines of an order in one task."""
    tasks = tasks_for(src.lines.sparkSession, src.lines.count())
    return replace(src, lines=src.lines.repartition(tasks, "order_id"), line_tasks=tasks)


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The four sources from a folder, with the lines of an order in one task."""
    return lines_by_order(Sources(
        users=scan_source(spark, source_dir, "shop_users"),
        products=scan_source(spark, source_dir, "shop_products"),
        orders=scan_source(spark, source_dir, "shop_orders"),
        lines=scan_source(spark, source_dir, "order_lines"),
    ))


def read_catalog_sources(spark: SparkSession, database: str) -> Sources:
    """The four sources as catalog tables, keeping any bucket layout they were landed with."""
    def table(name: str) -> DataFrame:
        df = spark.table(f"`{database}`.`{name}`")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])

    return Sources(
        users=table("shop_users"), products=table("shop_products"),
        orders=table("shop_orders"), lines=table("order_lines"),
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, ``spark.checkpoint.dir``.

    A session without that setting gets a fresh local folder only when Spark
    runs in local mode (tests, a laptop); on a cluster the setting is required,
    because executors cannot see each other's local disks.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="emporium-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` available, writing under the shared root."""
    shared_root(spark)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end; a write that was stopped leaves no such mark."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def materialize(df: DataFrame, label: str = "stage", **options: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where one job reads the same intermediate in several branches, so
    the intermediate is not recomputed per branch. Writing a table cuts the
    lineage as a checkpoint does, in one pass and in compressed columnar
    form, and the shared folder survives the loss of any executor. ``options``
    go to the Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.options(**{"compression": COMPRESSION} | options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
