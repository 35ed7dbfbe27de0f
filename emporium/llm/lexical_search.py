"""Ranked lexical search of a whole corpus for many queries at once.

Only the queries' own terms matter for a score. So each document is reduced to
its counts of these terms and a length figure; documents that agree in both
make a class, whose score is computed once and holds for all its members. The
best classes of each query are then expanded to documents.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.terms import gap_pattern, term_lists, term_pattern
from emporium.llm.wide_rows import materialize_wide

BLOCK_CHARS = 1 << 23  # of query texts searched in one pass
SCORED_CLASSES = 256
_LETTERS_AND_DIGITS = b"a-z0-9"
_TERM, _GAP = term_pattern(_LETTERS_AND_DIGITS), gap_pattern(_LETTERS_AND_DIGITS)


class Best:
    """The best classes found so far for each query: highest score first, then smallest document id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)  # a score has to reach this to count

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` is classes x queries."""
        for q in np.flatnonzero((scores >= self.least).any(0)):
            fit = scores[:, q] >= self.least[q]
            all_scores = np.concatenate([self.scores[q], scores[fit, q]])
            all_ids = np.concatenate([self.ids[q], ids[fit]])
            top = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[q], self.ids[q] = all_scores[top], all_ids[top]
            if len(top) == self.k:
                self.least[q] = self.scores[q][-1]


def reduce_documents(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: id, its number of terms, and its counts of the vocabulary's terms as packed pairs."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches):
        known = shared.value
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1).cast(pa.binary()):
                n, counts = 0, Counter()
                for terms in term_lists(text.as_py(), _TERM, _GAP):
                    n += len(terms)
                    counts.update([known[t] for t in terms if t in known])
                sizes.append(n)
                bags.append(np.array(sorted(counts.items()), np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return documents.mapInArrow(restrict, "doc_id long, n long, bag binary")


def _document_counts(reduced: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def count(batches):
        seen = np.zeros(terms, np.int64)
        for batch in batches:
            for bag in batch.column(0).to_pylist():
                seen[np.frombuffer(bag, np.int32)[::2]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["term", "docs"])

    counts = np.zeros(terms, np.int64)
    rows = reduced.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    counts[rows["term"].to_numpy()] = rows["docs"].to_numpy()
    return counts


def _score_classes(classes: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, k: int) -> DataFrame:
    """The k best classes of every query in each task, as (query, score, first)."""
    # For each term, the queries that hold it and how often.
    held = sorted((term, q, times) for q, terms in enumerate(queries) for term, times in terms.items())
    postings = np.array(held, np.int64).reshape(-1, 3)
    starts = np.searchsorted(postings[:, 0], np.arange(len(weights) + 1))
    shared = classes.sparkSession.sparkContext.broadcast((postings, starts, weights))

    def score(batches):
        postings, starts, weights = shared.value
        best = Best(len(queries), k)
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_CLASSES):
                part = batch.slice(at, SCORED_CLASSES)
                bags = [np.frombuffer(b, np.int32).reshape(-1, 2) for b in part.column(1).to_pylist()]
                owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
                term, tf = np.concatenate(bags).astype(np.int64).T
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * part.column(2).to_numpy()[owner]))
                times = starts[term + 1] - starts[term]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                hit = postings[np.repeat(starts[term], times) + nth]
                scores = np.zeros((len(bags), len(queries)), np.int64)
                np.add.at(scores, (np.repeat(owner, times), hit[:, 1]), np.repeat(gain, times) * hit[:, 2])
                best.add(scores, part.column(0).to_numpy())
        sizes = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), sizes)), pa.array(np.concatenate(best.scores)),
             pa.array(np.concatenate(best.ids))], ["query", "score", "first"])

    return classes.select("first", "bag", "m").mapInArrow(score, "query long, score long, first long")


def _search_block(documents: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    queries = []
    for row in items:
        found = Counter(t for terms in term_lists((row.text or "").encode(), _TERM, _GAP) for t in terms)
        queries.append({vocabulary.setdefault(t, len(vocabulary)): times for t, times in found.items()})
    reduced = materialize_wide(reduce_documents(documents, vocabulary), "reduced")
    totals = reduced.filter("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    counts = _document_counts(reduced, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * int(df) + 1))) for df in counts], np.int64)

    m = F.lit(25) + F.call_function(
        "div", F.lit(75).cast("decimal(3,0)") * F.col("n").cast("decimal(16,0)") * F.lit(totals.docs).cast("decimal(16,0)"),
        F.lit(totals.terms or 1).cast("decimal(18,0)"))
    # The hash keeps the sort cheap; the bag itself verifies that a class's documents agree.
    same = Window.partitionBy("hash", "m", "bag").orderBy("doc_id")
    members = materialize_wide(
        reduced.filter("octet_length(bag) > 0 AND doc_id IS NOT NULL").select(
            "doc_id", "bag", m.alias("m"), F.xxhash64("bag").alias("hash"))
        .withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k)
        .withColumn("first", F.min("doc_id").over(Window.partitionBy("hash", "m", "bag"))), "classes")
    scored = _score_classes(members.filter("nth = 1"), queries, weights, k)
    ahead = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first"))
    best = scored.withColumn("ahead", ahead).filter(F.col("ahead") <= k).drop("ahead")
    ranked = best.join(members.select("first", "doc_id"), "first").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).filter(F.col("rank") <= k)
    ids = documents.sparkSession.createDataFrame(
        [(q, row.item_id) for q, row in enumerate(items)], f"query long, item_id {id_type}")
    return ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def search_items(
    documents: DataFrame, items: DataFrame, k: int = 10, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each item (item_id, text) best.

    Terms are runs of letters and digits, where A-Z is lower-cased and
    everything beyond ASCII counts as a letter. Rare terms weigh more, further
    occurrences of a term in a document count less and less, more so in long
    documents; a term that an item repeats counts as often. Only documents with
    a score above 0 are returned; equal scores rank by doc_id.

    The items are searched in blocks of about ``block_chars`` characters of text,
    each in one pass over the documents, so memory does not grow with their
    number. An item that has several texts is searched by the first of them in order. NULL
    and empty texts match nothing. Documents without an id count in the
    statistics but are not returned; repeated ids are documents of their own.
    """
    id_type = dict(items.dtypes)["item_id"]
    texts = materialize_wide(items.groupBy("item_id").agg(F.min(F.col("text").cast("string")).alias("text")), "items")
    size = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for block in range(blocks):
        rows = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            found.append(_search_block(documents, rows, id_type, k))
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
