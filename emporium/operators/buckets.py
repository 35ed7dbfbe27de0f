"""Stored tables in key buckets, into which small batches are merged.

A merge reads and writes only the buckets that its batch has keys in. Under the
table's folder, ``data/at=<n>`` holds the buckets that version ``n`` changed and
``map/at=<n>`` names, for every bucket, the version with its newest rows. The map
has one row per bucket and is written last, so a merge that stopped half-way is done
again from the version before and gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 32


def _newest(spark: SparkSession, root: str, version: int) -> dict[int, int]:
    rows = spark.read.schema("bucket int, version int").parquet(f"{root}/map/at={version}").collect()
    return {row.bucket: row.version for row in rows}


def _read(spark: SparkSession, root: str, newest: dict[int, int], schema: StructType) -> DataFrame:
    paths = [f"{root}/data/at={version}/_in={bucket}" for bucket, version in sorted(newest.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into_buckets(
    batch: DataFrame, root: str, version: int, keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS,
) -> None:
    """Store version ``version`` of the table: the version before with ``batch`` merged in.

    ``reduce`` brings rows down to one per key; it is applied to the batch alone and then to
    the batch with the stored rows, so it must accept its own output. Versions count from 0,
    which starts an empty table. Every version needs the same ``buckets``; choose them so
    that the rows of one bucket fit in a task.
    """
    spark = batch.sparkSession
    reduced = reduce(batch).persist()
    try:
        place = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        touched = {row[0] for row in reduced.select(place).distinct().collect()}
        newest = _newest(spark, root, version - 1) if version else {}
        stored = _read(spark, root, {b: v for b, v in newest.items() if b in touched}, reduced.schema)
        merged = reduce(reduced.unionByName(stored)).withColumn("_in", place)
        merged.repartition("_in").write.mode("overwrite").partitionBy("_in").parquet(f"{root}/data/at={version}")
    finally:
        reduced.unpersist()
    newest |= dict.fromkeys(touched, version)
    spark.createDataFrame(sorted(newest.items()), "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/map/at={version}")


def newest_version(spark: SparkSession, root: str) -> int | None:
    """The last version stored, or None when the table never had a row."""
    return spark.read.schema("bucket int, version int, at int").parquet(f"{root}/map").agg(F.max("at")).first()[0]


def read_buckets(
    spark: SparkSession, root: str, schema: StructType | str, version: int | None = None, changed_only: bool = False,
) -> DataFrame:
    """The table as of ``version``, by default the newest; with ``changed_only`` just the buckets which that version wrote."""
    if version is None:
        version = newest_version(spark, root)
    newest = {} if version is None else _newest(spark, root, version)
    if changed_only:
        newest = {b: v for b, v in newest.items() if v == version}
    return _read(spark, root, newest, StructType.fromDDL(schema) if isinstance(schema, str) else schema)
