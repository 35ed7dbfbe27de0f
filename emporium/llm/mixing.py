"""Mixing sources to target weights, exactly and repeatably.

Every source gets a budget of words. Its texts are put in a random order that
depends on their keys only, prefix sums of their sizes run along that order, and
the budget is cut off at its exact word. A budget beyond the source's size first
takes the whole source as often as it fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.keys import assign_dense_ids
from emporium.sources.tables import materialize

MAX_REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, source_col: str = "source", cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh distinct sources by ``cycle``, repeated along their code-point order, NULL last."""
    named = assign_dense_ids(sources.filter(F.col(source_col).isNotNull()).select(source_col), source_col, 0, "nth")
    last = sources.filter(F.col(source_col).isNull()).select(source_col).crossJoin(
        named.agg((F.count("*") + 1).alias("nth")))  # one row with one row
    weight = F.element_at(F.array(*map(F.lit, cycle)), ((F.col("nth") - 1) % len(cycle) + 1).cast("int"))
    return named.unionByName(last).select(source_col, weight.cast("double").alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, source_col: str = "source", max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Share all words among sources by weight, none above ``max_repeats`` times its own size.

    ``sizes`` has (source, source_size), ``weights`` (source, weight). What a
    source cannot take goes to the others by weight. Only sums reach the driver.
    """
    shares = materialize(
        sizes.join(weights, sizes[source_col].eqNullSafe(weights[source_col])).select(
            sizes[source_col], "source_size", "weight", (F.col("source_size") * max_repeats).cast("double").alias("most")),
        "sources")
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level != before:  # the level only rises, and each time at least one more source is full
        full = F.col("most") <= F.col("weight") * level
        left = shares.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        before = level
        if left.weight:
            level = max(level, (total - left.taken) / left.weight)
    return shares.select(source_col, "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mix_sources(
    texts: DataFrame, weights: DataFrame | None = None, key_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", max_repeats: int = MAX_REPEATS, seed: int = 17,
    draw_cols: tuple[str, ...] | None = None,
) -> DataFrame:
    """How much of each text a mix of the sources takes.

    Returns (key, size, source_size, target, taken): ``taken`` counts words,
    repeats included, so it can exceed ``size``, at most ``max_repeats`` times.
    The words taken from a source add up to its target, rounded. Texts without words count 0 and
    are taken 0 times. NULL is a source of its own. Without ``weights``
    (source, weight), ``cycling_weights`` are used. Keys must be unique. The
    random order depends on ``draw_cols``, by default the key.
    """
    sized = texts.select(
        F.col(key_col).alias("key"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), *(draw_cols or (key_col,))).alias("draw"))
    # Range slices split large sources over tasks; storing them fixes their limits.
    slices = materialize(
        sized.repartitionByRange("source", "draw", "key")
        .withColumn("slice", F.spark_partition_id()), "slices")
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weights = cycling_weights(sizes.select("source"))
    else:
        weights = weights.withColumnRenamed(source_col, "source")
    targets = materialize(source_targets(sizes, weights, "source", max_repeats), "targets")

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.groupBy("source", "slice").agg(F.sum("size").alias("n")).select(
        "source", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    limits = offsets.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.struct("source", "slice").alias("part"), "offset", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        limits, F.struct("source", "slice").eqNullSafe(F.col("part")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("offset") - F.col("before")
    return placed.select(
        F.col("key").alias(key_col), "size", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long").alias("taken"))
