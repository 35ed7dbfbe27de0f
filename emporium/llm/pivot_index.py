"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points, the pivots, in order. Near
vectors have near pivots in common. Every pivot has an inverted list of the
vectors it is near to; pairs in a list that share enough pivots are verified by
their exact cosine. A pair is verified in the list of the first pivot it shares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.graph import connected_components, local_roots
from emporium.llm.vectors import matrix, usable
from emporium.sources.tables import materialize

NEAREST = 8
SHARED = 2
BLOCK_ROWS = 1024
MIN_PIVOTS, MAX_PIVOTS = 64, 4096


def _unit(column: pd.Series) -> np.ndarray:
    vectors = matrix(column)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # so that squares stay in range
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def spread_out(pivots: np.ndarray, apart: float = 0.7) -> np.ndarray:
    """Leave out pivots near to an earlier one: a dense group must not hold all pivots nearest to its vectors."""
    kept = np.zeros(len(pivots), bool)
    for i in range(len(pivots)):
        kept[i] = not (pivots[kept] @ pivots[i] > apart).any()
    return pivots[kept]


def compare_block(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Verify the pairs of one part of a list with another part, or with itself."""
    pivot, left_part, right_part = (int(rows[c].iloc[0]) for c in ("pivot", "left", "right"))
    units, near = _unit(rows["vector"]), np.stack(rows["pivots"].to_numpy())
    used, at = np.unique(near, return_inverse=True)
    has = np.zeros((len(rows), len(used)), np.float32)
    has[np.arange(len(rows))[:, None], at.reshape(near.shape)] = 1
    part, ids, copies = (rows[c].to_numpy() for c in ("part", "id", "copies"))
    a, b = np.flatnonzero(part == left_part), np.flatnonzero(part == right_part)
    earlier = used < pivot
    linked = (
        (units[a] @ units[b].T >= least) & (has[a] @ has[b].T >= SHARED)
        & (has[a][:, earlier] @ has[b][:, earlier].T == 0) & (ids[a][:, None] != ids[b]))
    links = np.zeros(len(rows), np.int64)
    links[a] += linked @ copies[b]
    if left_part != right_part:
        links[b] += copies[a] @ linked
    i, j = np.nonzero(linked)
    nodes, roots = local_roots(ids[a[i]], ids[b[j]])
    root = pd.Series(roots, nodes)
    some = links > 0
    return pd.DataFrame({"id": ids[some], "links": links[some], "root": root.reindex(ids[some]).to_numpy()})


def link_near_vectors(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """Link vectors of the same group whose cosine is at least ``least``.

    Returns for every vector (id, n_links, component_id, kept): the other vectors
    linked to it directly, the smallest id it is linked to in any way, and
    whether that is its own. Vectors without a group or direction (NULL, zero, NULL or
    non-finite components) link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once and counted as often as they occur.

    No pair below ``least`` is ever linked. A pair at 0.93 is found with a
    probability over 0.99, one at 0.95 or more practically always. The number of
    pivots grows with the table, which keeps the lists short.
    """
    same = ["group", "vector"]
    all_rows = vectors.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("group"),
        F.col(vector_col).alias("vector"))
    valid = all_rows.filter(usable(F.col("vector")) & F.col("group").isNotNull())
    firsts = materialize(valid.groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    n = firsts.count()
    size = int(min(MAX_PIVOTS, max(MIN_PIVOTS, 2 * n**0.5)))
    pivots = firsts.select("vector").orderBy(F.xxhash64("vector", "id")).limit(size).toPandas()["vector"]
    by_length = {length: spread_out(_unit(group)) for length, group in pivots.groupby(pivots.map(len))} if n else {}

    def describe(batches):
        for batch in batches:
            for length, rows in batch.groupby(batch["vector"].map(len)):
                if length in by_length:
                    near = np.argsort(-_unit(rows["vector"]) @ by_length[length].T, axis=1, kind="stable")[:, :NEAREST]
                else:
                    near = np.zeros((len(rows), 1), np.int64)
                if near.shape[1] < SHARED:
                    near = np.tile(np.arange(SHARED), (len(rows), 1))  # too few pivots to tell vectors apart
                yield rows.assign(pivots=list(near.astype(np.int32)))

    schema = T.StructType([*firsts.schema.fields, T.StructField("pivots", T.ArrayType(T.IntegerType()))])
    key = ["group", "length", "pivot"]
    lists = firsts.mapInPandas(describe, schema).withColumns(
        {"pivot": F.explode("pivots"), "length": F.size("vector")})
    # Long lists are cut into parts, and every two parts are compared in a task of their own.
    parts = lists.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"), F.count("*").alias("n"))
    dealt = lists.join(parts.filter("n > 1").drop("n"), key).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumns(
        {"left": F.least("part", "other"), "right": F.greatest("part", "other")})
    found = materialize(
        pairs.groupBy(*key, "left", "right").applyInPandas(
            lambda rows: compare_block(rows, least), "id long, links long, root long"), "links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    placed = firsts.join(links, "id", "left").join(components, "id", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = valid.join(placed, same).select("id", "n_links", "component_id")
    alone = all_rows.filter(~usable(F.col("vector")) | F.col("group").isNull()).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
