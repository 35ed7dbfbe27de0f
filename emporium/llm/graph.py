"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node points its larger
neighbours at its smallest neighbour, then its smaller ones. Both need only
each node's smallest neighbour, which Spark combines before the shuffle, so a
node with very many links is no problem. Each task first replaces its own
links by a spanning forest, which leaves few rounds to do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.tables import materialize

_LINKS = "src long, dst long"


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a[i]-b[i] and, for each, the smallest node of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = local_roots(batch.column("src").to_numpy(), batch.column("dst").to_numpy())
        keep = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array(roots[keep])], ["src", "dst"])


def _point_at_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` go from the larger to the smaller node, without repeats."""
    around = links
    if larger:
        around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = around.groupBy("src").agg(F.min("dst").alias("low"))
    smallest = smallest.select("src", F.least("src", "low").alias("low"))
    joined = around.join(smallest, "src")
    if larger:
        moved = joined.filter("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(
            F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
    return moved.filter("src != dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component): the smallest node reachable from each linked node.

    ``links`` holds two BIGINT columns, in any direction, repeats and self-links
    allowed. Nodes without a link to another node are not in the result.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).filter("src != dst")
    current = materialize(links.mapInArrow(_forest, _LINKS).distinct(), "links")
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found[0] == 0 or found == state:
            break
        state = found
        current = materialize(
            _point_at_smallest(_point_at_smallest(current, larger=True), larger=False), "links")
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
