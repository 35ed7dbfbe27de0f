"""Searching pairs of sets within neighbourhoods of any size, in tasks of bounded memory.

The sets are sorted by neighbourhood and, within it, by size. A small neighbourhood is searched
where it lies. One that is larger than a piece, or that the sort cut between
two tasks, becomes several pieces; pairs of pieces are then searched in tasks of
their own, except those that the roots of their signature trees rule out. Small
pieces of a neighbourhood are put together first, so that the number of pairs depends on
its size and not on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.signature_tree import Level, candidate_pairs, equal_width, raise_levels
from emporium.llm.wide_rows import materialize_wide

PIECE_SETS = 1024
PIECE_WORDS = 1 << 17  # 1 MB
GROUP_PIECES = 4096
FOUND_ROWS = 1 << 16

_PAYLOAD = ("keys", "sizes", "lengths", "words")
_SCHEMA = (
    "a long, b long, piece long, hood long, low long, high long, slack long, bits binary, "
    "keys binary, sizes binary, lengths binary, words binary"
)


@dataclass(frozen=True)
class Piece:
    """Some sets of one neighbourhood."""

    keys: np.ndarray
    sizes: np.ndarray  # tokens of each set
    sets: list[np.ndarray]  # tokens or bitmap of each set, as 64-bit words


Find = Callable[[Piece, Piece | None], tuple[np.ndarray, np.ndarray]]


def pack_words(words: np.ndarray) -> bytes:
    """Words as their first bytes, then their second ones and so on, which compress far better."""
    return np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_words(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _pack(piece: Piece) -> dict[str, bytes]:
    lengths = np.array([len(s) for s in piece.sets], np.int64)
    numbers = (x.tobytes() for x in (piece.keys, piece.sizes, lengths))
    return dict(zip(_PAYLOAD, (*numbers, pack_words(np.concatenate(piece.sets)))))


def _unpack(keys: bytes, sizes: bytes, lengths: bytes, words: bytes) -> Piece:
    ends = np.cumsum(np.frombuffer(lengths, np.int64))
    return Piece(np.frombuffer(keys, np.int64), np.frombuffer(sizes, np.int64),
                 np.split(unpack_words(words), ends[:-1]))


def _runs(batches) -> Iterator[tuple[int, Piece, bool]]:
    """Yield (hood, piece, whether it is the whole hood) from sorted sets."""
    hood, rows, held, whole = None, [], 0, False
    piece = lambda: Piece(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64), [r[2] for r in rows])
    for batch in batches:
        for own, key, n, words in zip(*(batch.column(c).to_pylist() for c in ("hood", "set_key", "n", "words"))):
            words = unpack_words(words)
            full = len(rows) >= PIECE_SETS or held + len(words) > PIECE_WORDS
            if rows and (own != hood or full):
                same = own == hood
                yield hood, piece(), whole and not same
                rows, held, whole = [], 0, not same
            hood = own
            rows.append((key, n, words))
            held += len(words)
    if rows:
        yield hood, piece(), False  # the next task may hold more of it


def _describe(number: int, hood: int, piece: Piece, tree: Callable[[Piece], list[Level]]) -> dict:
    root = tree(piece)[-1]
    return {"piece": number, "hood": hood, "low": int(root.low[0]), "high": int(root.high[0]),
            "slack": int(root.slack[0]), "bits": root.bits[0].tobytes(), **_pack(piece)}


def _put_together(pieces: DataFrame, tree: Callable[[Piece], list[Level]], schema: pa.Schema) -> DataFrame:
    """The same sets in fewer pieces: small ones of a neighbourhood, about one per task, are joined up to the usual size."""
    weighed = pieces.withColumn("weight", F.length("keys") / (8 * PIECE_SETS) + F.length("words") / (8 * PIECE_WORDS))
    small = weighed.filter("weight < 0.5")
    before = Window.partitionBy("hood").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    bundles = small.select("piece", F.floor(F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("bundle"))

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["piece"])
        parts = [_unpack(*(r[c] for c in _PAYLOAD)) for r in rows]
        whole = Piece(np.concatenate([p.keys for p in parts]), np.concatenate([p.sizes for p in parts]),
                      [s for p in parts for s in p.sets])
        return pa.Table.from_pylist([_describe(rows[0]["piece"], rows[0]["hood"], whole, tree)], schema=schema)

    joined = small.select("hood", "piece", *_PAYLOAD).join(bundles, "piece").groupBy("hood", "bundle").applyInArrow(join, _SCHEMA)
    return materialize_wide(weighed.filter("weight >= 0.5").drop("weight").unionByName(joined), "pieces")


def _piece_pairs(pieces: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different pieces of a neighbourhood that their trees' roots don't rule out.

    The pieces of a very large neighbourhood are dealt into groups, and each pair of groups is a task's work.
    """
    nodes = pieces.select("hood", "piece", "low", "high", "slack", "bits")
    groups = nodes.groupBy("hood").agg(F.count("*").alias("n")).filter("n > 1").select(
        "hood", F.ceil(F.col("n") / GROUP_PIECES).alias("groups"))
    dealt = nodes.join(groups, "hood").withColumn("own", F.pmod(F.xxhash64("piece"), "groups")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    keyed = dealt.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def tree(rows: list[dict]) -> list[Level]:
        return raise_levels(Level(
            equal_width([np.frombuffer(r["bits"], np.uint64) for r in rows]),
            *(np.array([r[c] for r in rows]) for c in ("low", "high", "slack"))))

    def traverse(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["piece"])
        left = [r for r in rows if r["own"] == r["i"]]
        right = left if rows[0]["i"] == rows[0]["j"] else [r for r in rows if r["own"] == r["j"]]
        x = tree(left) if left else None
        y = x if right is left else tree(right) if right else None
        i, j = candidate_pairs(x, y, percent) if x and y else ([], [])
        return pa.table({"a": pa.array([left[k]["piece"] for k in i], pa.int64()),
                         "b": pa.array([right[k]["piece"] for k in j], pa.int64())})

    return keyed.groupBy("hood", "i", "j").applyInArrow(traverse, "a long, b long")


def search_neighbourhoods(
    sets: DataFrame, tree: Callable[[Piece], list[Level]], find: Find, percent: int,
) -> DataFrame:
    """Apply ``find`` so that every pair of sets of a neighbourhood that may be similar is looked at.

    ``sets`` holds hood, n, set_key and words (packed), one row per set. ``find`` gets
    one piece, to be searched within, or two, to be searched across, and returns
    pairs of keys. Returns all of them as (a, b).
    """
    order = ("hood", "n", "set_key")
    ordered = sets.select(*order, "words").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = pa.schema([(c, pa.binary() if kind == "binary" else pa.int64())
                        for c, kind in (field.split() for field in _SCHEMA.split(", "))])

    def found(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        a, b = (np.concatenate(x) for x in zip(*pairs))
        nothing = [pa.nulls(len(a), field.type) for field in schema][2:]
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), *nothing], schema=schema)

    def search(batches):
        task, made, pairs, size = TaskContext.get().partitionId(), 0, [], 0
        for hood, piece, whole in _runs(batches):
            if whole:
                pairs.append(find(piece, None))
                size += len(pairs[-1][0]) + 1
                if size >= FOUND_ROWS:
                    yield found(pairs)
                    pairs, size = [], 0
                continue
            yield pa.RecordBatch.from_pylist([_describe((task << 32) + made, hood, piece, tree)], schema=schema)
            made += 1
        if pairs:
            yield found(pairs)

    searched = materialize_wide(ordered.mapInArrow(search, _SCHEMA), "searched")
    pieces = _put_together(searched.filter("piece IS NOT NULL"), tree, schema)
    left = pieces.select(F.col("piece").alias("i"), *[F.col(c).alias(f"{c}_a") for c in _PAYLOAD])
    right = pieces.select(F.col("piece").alias("j"), *[F.col(c).alias(f"{c}_b") for c in _PAYLOAD])
    pairs = _piece_pairs(pieces, percent).select(F.col("a").alias("i"), F.col("b").alias("j"))
    payload = [f"{c}_{side}" for side in "ab" for c in _PAYLOAD]
    across = pairs.join(left, "i").join(right, "j").select(*payload)
    within = left.select(*payload[:4], *[F.lit(None).cast("binary").alias(c) for c in payload[4:]])

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = [batch.column(c)[k].as_py() for c in payload]
                a, b = find(_unpack(*row[:4]), None if row[4] is None else _unpack(*row[4:]))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    cut = materialize_wide(within.unionByName(across).mapInArrow(compare, "a long, b long"), "compared")
    return searched.filter("piece IS NULL").select("a", "b").unionByName(cut)
