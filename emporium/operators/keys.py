"""Dense, gap-free integer keys in a given order, assigned in parallel.

A global ``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are range
partitioned on the ordering column and sorted inside each slice, and the
slices are checkpointed so their contents and order can no longer change on
recomputation (persisted first, so the checkpoint writes what was computed
once instead of running the plan again). Each row's position inside its slice then comes from
``monotonically_increasing_id`` (slice number in the upper bits, position in
the lower 33), and a running count over the per-slice sizes - one row per
slice, a table bounded by the number of shuffle partitions - gives the
offset of each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.sources.tables import ensure_checkpointing

_POSITION_BITS = 33


def assign_dense_ids(df: DataFrame, order_col: str, start: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ascending ``order_col``.

    ``order_col`` must be unique and non-NULL, so that the order is total.
    """
    ensure_checkpointing(df.sparkSession)
    sliced = df.repartitionByRange(F.col(order_col)).sortWithinPartitions(order_col).persist()
    ranged = sliced.checkpoint(eager=True)
    sliced.unpersist()
    pos = F.monotonically_increasing_id()
    located = ranged.select(
        "*",
        F.shiftright(pos, _POSITION_BITS).alias("_slice"),
        pos.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_local"),
    )
    sizes = located.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return located.join(F.broadcast(offsets), "_slice").select(
        *[F.col(c) for c in df.columns],
        (F.lit(start) + F.col("_offset") + F.col("_local") + 1).cast("long").alias(id_col),
    )
