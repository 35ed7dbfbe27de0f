"""Every version of each order from the change log, with the time it was valid.

An order may have any number of changes, so its versions are not ordered in one
task. The changes are range-partitioned by order and log position; each slice
finds the next change within itself, and the last change an order has in a slice
takes the order's first change in a later slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import columns as C
from emporium.sources.tables import materialize


def order_changes(records: DataFrame, schema: str = "shop", table: str = "orders") -> DataFrame:
    """One row per change (lsn) of the captured table, deletes included; other records play no part."""
    def field(path: str, kind: str):
        return F.try_variant_get("_v", path, kind)

    op = field("$.op", "string")
    changes = records.select(F.try_parse_json("msg_value").alias("_v")).where(
        (field("$.source.schema", "string") == schema) & (field("$.source.table", "string") == table)
        & op.isin("r", "c", "u", "d")
    ).select(
        F.when(op == "d", field("$.before.id", "bigint")).otherwise(field("$.after.id", "bigint")).alias("id"),
        field("$.source.lsn", "bigint").alias("lsn"),
        field("$.after.user_id", "bigint").alias("user_id"),
        C.micros_to_local(field("$.after.order_timestamp", "bigint")).alias("order_timestamp"),
        field("$.after.delivery_city", "string").alias("delivery_city"),
        F.timestamp_millis(field("$.source.ts_ms", "bigint")).alias("valid_from"),
        op.alias("op"),
    )
    return changes.where("id IS NOT NULL AND lsn IS NOT NULL").dropDuplicates(["lsn"])


def order_versions(changes: DataFrame) -> DataFrame:
    """Versions from distinct changes; ``valid_to`` and ``ended_by`` come from the order's next change.

    A delete ends the version before it and makes none; the newest version is open.
    """
    sliced = materialize(
        changes.repartitionByRange("id", "lsn").withColumn("_slice", F.spark_partition_id()), "order-changes")
    following = F.struct("lsn", "valid_from", "op")
    within = Window.partitionBy("id", "_slice").orderBy("lsn")
    across = Window.partitionBy("id").orderBy("_slice")
    heads = sliced.groupBy("id", "_slice").agg(F.min(following).alias("_head")).select(
        "id", "_slice", F.lead("_head").over(across).alias("_later"))
    ends = sliced.withColumn("_next", F.lead(following).over(within)).join(heads, ["id", "_slice"])
    end = F.coalesce("_next", "_later")
    return ends.where("op != 'd'").select(
        "id", "lsn", "user_id", "order_timestamp", "delivery_city", "valid_from",
        end["valid_from"].alias("valid_to"), end["op"].alias("ended_by"),
    )


def audit_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders whose last change in the log disagrees with the stored table.

    ``changes`` are :func:`order_changes`. Returns one row per such order: ``id``,
    ``finding`` (``deleted``, ``missing`` or ``outdated``), for outdated ones the names of
    the ``differing`` columns, and the last change's ``lsn`` and time ``changed_at``.
    Repeated copies of an order count once; orders the log never names are left out.
    """
    columns = ("user_id", "order_timestamp", "delivery_city")
    last = changes.groupBy("id").agg(F.max_by(F.struct("op", "valid_from", "lsn", *columns), "lsn").alias("last"))
    stored = orders.groupBy("id").agg(F.first(F.struct(*columns)).alias("stored"))
    both = last.join(stored, "id", "left")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"last.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in columns]))
    deleted, present = F.col("last.op") == "d", F.col("stored").isNotNull()
    finding = F.when(deleted & present, "deleted").when(~deleted & ~present, "missing").when(
        ~deleted & (F.size(differing) > 0), "outdated")
    return both.withColumn("finding", finding).filter("finding IS NOT NULL").select(
        "id", "finding", F.when(F.col("finding") == "outdated", differing).alias("differing"),
        F.col("last.lsn").alias("lsn"), F.col("last.valid_from").alias("changed_at"))
