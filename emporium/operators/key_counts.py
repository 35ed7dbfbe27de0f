"""Uniqueness checks of growing tables that read only the new load.

How often each key has been loaded is kept beside the table, in key buckets. A new load
adds its own counts, and the keys it repeats, within itself or from any load
before, are found without reading the table again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.buckets import BUCKETS, merge_into_buckets, read_buckets
from emporium.sources.tables import spread_by_key


def check_load_keys(load: DataFrame, counts_root: str, number: int, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Count load ``number`` (from 0, without gaps) and return its keys that are not unique or have a NULL part.

    Returns the key columns and ``occurrences`` over all loads so far. Equal keys with
    NULLs count as one key. Checking the same load again changes nothing.
    """
    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"), F.max("last_load").alias("last_load"))

    counted = load.select(*keys, F.lit(1).cast("long").alias("occurrences"), F.lit(number).alias("last_load"))
    merge_into_buckets(spread_by_key(counted, *keys), counts_root, number, keys, total, buckets)
    null_part = F.lit(False)
    for key in keys:
        null_part = null_part | F.col(key).isNull()
    seen = read_buckets(load.sparkSession, counts_root, total(counted).schema, number, changed_only=True)
    return seen.where((F.col("last_load") == number) & ((F.col("occurrences") > 1) | null_part)).drop("last_load")
