"""Similarity join of texts on their word shingles, exact at any corpus size.

Texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The join runs in four steps:

1. Two similar sets must share a token among the first fifth or so of their
   tokens, in any fixed order of all tokens. Tokens that repeat across texts
   go last in that order, so passages quoted in many texts bring few unrelated
   texts together.
2. Those leading tokens are sorted with the set sizes. Neighbours with the same
   token and near sizes are connected, and components of these connections are
   neighbourhoods: similar sets are always in the same one.
3. Signature trees (``signature_tree``) over each neighbourhood rule out pairs by
   the largest overlap they could have. The pairs left connect far smaller
   neighbourhoods, whose sets are read again in full and compared token by
   token. Both searches cut large neighbourhoods into pieces of bounded size
   (``neighbourhoods``).
4. Components of the links found are the groups of near-duplicates.

Equal sets are compared once, whatever their number. No step gathers a token's
texts, a group of copies or a neighbourhood in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import shingle_sets
from emporium.llm.bit_filter import build_bit_filter, contains, rows_in
from emporium.llm.graph import connected_components
from emporium.llm.neighbourhoods import Piece, pack_words, search_neighbourhoods
from emporium.llm.signature_tree import build_tree, possible_links, sets_tree, similar_pairs, token_bitmap
from emporium.llm.wide_rows import materialize_wide

CHUNK_TOKENS = 1 << 17
COUNTED_TOKENS = 1 << 22
# 48 bits tell the shingles of two texts apart; the other bits would only add to what is shuffled.
_COMPARED_BITS = np.uint64((1 << 64) - (1 << 16))


def _chunks(batches, words: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield (ids, shingle sets) with a bounded number of tokens at once."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        rows, sets, held = [], [], 0
        for row, tokens in shingle_sets(batch.column(1), words):
            rows.append(row)
            sets.append(tokens)
            held += len(tokens) + 1
            if held >= CHUNK_TOKENS:
                yield ids[rows], sets
                rows, sets, held = [], [], 0
        if rows:
            yield ids[rows], sets


def _set_key(tokens: np.ndarray) -> int:
    return int(tokens.sum(dtype=np.uint64).view(np.int64))


def _signed(tokens: np.ndarray) -> pa.Array:
    return pa.array(tokens.view(np.int64))


def _short(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(32)).astype(np.uint32)


def _repeated_tokens(texts: DataFrame, words: int) -> np.ndarray:
    """Bit table of the tokens, by their upper half, that repeat often across different texts."""
    def repeats(held):
        tokens = np.concatenate(held)
        tokens.sort()
        again = np.unique(tokens[1:][tokens[1:] == tokens[:-1]])
        return pa.RecordBatch.from_arrays([pa.array(again.astype(np.int64))], ["token"])

    def count(batches):
        seen, held, size = set(), [], 0
        for _, sets in _chunks(batches, words):
            for tokens in sets:
                if (key := _set_key(tokens)) not in seen:
                    seen.add(key)
                    held.append(_short(tokens))
                    size += len(tokens)
            if size >= COUNTED_TOKENS:
                yield repeats(held)
                held, size = [], 0
        if held:
            yield repeats(held)

    return build_bit_filter(materialize_wide(texts.mapInArrow(count, "token long").distinct(), "tokens"))


def _signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: its id, set size, set key, bitmap, and the leading tokens (once per set and task)."""
    common = texts.sparkSession.sparkContext.broadcast(_repeated_tokens(texts, words))

    def sign(batches):
        seen: set[int] = set()
        for ids, sets in _chunks(batches, words):
            keys, leading = [], []
            for tokens in sets:
                key, n = _set_key(tokens), len(tokens)
                keys.append(key)
                if key in seen or not n:
                    leading.append(None)
                    continue
                seen.add(key)
                late = contains(common.value, _short(tokens).astype(np.int64))
                leading.append(np.concatenate([tokens[~late], tokens[late]])[: n + (-percent * n) // 100 + 1])
            ends = np.cumsum([0] + [0 if x is None else len(x) for x in leading]).astype(np.int32)
            present = [x for x in leading if x is not None]
            values = _signed(np.concatenate(present)) if present else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), values),
                 pa.array([pack_words(token_bitmap(s)) for s in sets], pa.binary())],
                ["id", "n_shingles", "set_key", "leading", "bits"])

    return texts.mapInArrow(sign, "id long, n_shingles long, set_key long, leading array<long>, bits binary")


def _neighbour_links(signatures: DataFrame, percent: int) -> DataFrame:
    """Connect sets of near sizes that share a leading token, by sorting alone."""
    # Most tokens belong to one set only and connect nothing. Their upper halves tell which ones may be shared.
    halves = signatures.select(F.explode("leading").alias("token")).select(F.shiftright("token", 32).alias("token"))
    repeated = materialize_wide(halves.repartition("token").groupBy("token").count().filter("count > 1").select("token"), "shared")
    shared = signatures.sparkSession.sparkContext.broadcast(build_bit_filter(repeated, 32))

    def connecting(batches):
        for batch in batches:
            lists, owners = batch.column(0), np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch.column(0)), 0))
            tokens = lists.flatten().to_numpy()
            kept = contains(shared.value, tokens >> 32)
            owners = pa.array(owners[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[kept]), batch.column(1).take(owners), batch.column(2).take(owners)], ["token", "n", "set_key"])

    leading = signatures.select("leading", "n_shingles", "set_key").mapInArrow(connecting, "token long, n long, set_key long")
    ordered = leading.repartitionByRange("token", "n", "set_key").sortWithinPartitions("token", "n", "set_key")

    def connect(batches):
        task, edge, first = TaskContext.get().partitionId(), None, True
        for batch in batches:
            token, n, key = (batch.column(i).to_numpy() for i in range(3))
            if not len(token):
                continue
            if first:
                yield _rows(task, token[:1], n[:1], key[:1], key[:1])
                first = False
            if edge is not None:
                token, n, key = (np.concatenate(x) for x in zip(edge, (token, n, key)))
            near = (token[1:] == token[:-1]) & (100 * n[:-1] >= percent * n[1:]) & (key[1:] != key[:-1])
            pairs = np.unique(np.stack([key[:-1][near], key[1:][near]]), axis=1)
            yield _rows(-1, pairs[0], pairs[0], pairs[0], pairs[1])
            edge = token[-1:], n[-1:], key[-1:]
        if edge is not None:
            yield _rows(task, *edge, edge[2])

    def _rows(task, token, n, a, b):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), task)), *(pa.array(x) for x in (token, n, a, b))], ["task", "token", "n", "a", "b"])

    found = materialize_wide(ordered.mapInArrow(connect, "task long, token long, n long, a long, b long"), "neighbours")
    # Two rows a task: its first and last. They close the gaps between tasks.
    ends = Window.orderBy("task", "token", "n", "a")
    gaps = found.filter("task >= 0").select(
        F.lag("token").over(ends).alias("t"), F.lag("n").over(ends).alias("m"), F.lag("a").over(ends).alias("a"),
        "token", "n", "b",
    ).filter((F.col("t") == F.col("token")) & (100 * F.col("m") >= percent * F.col("n")))
    return found.filter("task < 0").select("a", "b").unionByName(gaps.select("a", "b")).filter("a != b").distinct()


def _possible_links(percent: int):
    def find(x: Piece, y: Piece | None) -> tuple[np.ndarray, np.ndarray]:
        tree = build_tree(x.sets, x.sizes)
        i, j = possible_links(tree, tree if y is None else build_tree(y.sets, y.sizes), percent)
        keys = x.keys if y is None else np.concatenate([x.keys, y.keys])
        return keys[i], keys[j]

    return find


def _links(percent: int):
    def find(x: Piece, y: Piece | None) -> tuple[np.ndarray, np.ndarray]:
        i, j = similar_pairs(x.sets, None if y is None else y.sets, percent)
        return x.keys[i], (x if y is None else y).keys[j]

    return find


def _in_hoods(firsts: DataFrame, links: DataFrame) -> DataFrame:
    """The sets that have links, with the neighbourhood that these make."""
    hoods = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("hood"))
    return materialize_wide(firsts.join(hoods, "set_key"), "members")


def group_similar_texts(
    texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar word shingles.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text's
    set holds its distinct shingles of ``words`` words, or all its words as one
    shingle if it has fewer. Two texts link when their sets share at least
    ``percent`` % of their union. Returns, for every text, ``id_col`` (BIGINT,
    unique), ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    NULL, empty and blank texts have no shingles and link with nothing. Equal
    texts always link. Rows without an id are left out, other columns ignored;
    an empty table gives an empty result.
    """
    texts = texts.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize_wide(_signatures(texts, words, percent), "signatures")
    firsts = signed.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.min("n_shingles").alias("n"))
    members = _in_hoods(firsts, _neighbour_links(signed, percent))
    bitmaps = members.join(rows_in(
        signed.select("id", F.col("bits").alias("words")), "id", build_bit_filter(members.select("id"), 64)), "id")
    members = _in_hoods(firsts, search_neighbourhoods(
        bitmaps, lambda x: build_tree(x.sets, x.sizes), _possible_links(percent), percent))
    wanted = texts.sparkSession.sparkContext.broadcast(build_bit_filter(members.select("id"), 64))

    def reread(batches):
        needed = (batch.filter(pa.array(contains(wanted.value, batch.column(0).to_numpy()))) for batch in batches)
        for ids, sets in _chunks(needed, words):
            packed = [pack_words(s & _COMPARED_BITS) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(packed, pa.binary())], ["id", "words"])

    sets = texts.mapInArrow(reread, "id long, words binary").join(members, "id")
    links = search_neighbourhoods(sets, lambda x: sets_tree(x.sets), _links(percent), percent)
    groups = connected_components(links).withColumnRenamed("node", "set_key")

    heads = firsts.join(groups, "set_key", "left").select(
        "set_key", "id", F.coalesce("component", "set_key").alias("component"))
    smallest = heads.groupBy("component").agg(F.min("id").alias("component_id"))
    placed = heads.join(smallest, "component").select("set_key", "component_id")
    return signed.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(
        placed, "set_key", "left",
    ).select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
