"""How the sources of a language differ in their words, in exact integer arithmetic.

Within a language the terms are put in order of frequency and cut into blocks.
For each source and each count that occurs in a block, a bitmap says which terms
have that count there. The AND of two bitmaps of different sources gives, by its
number of set bits, how many terms have one count here and the other there; all
these terms add the same amount to the divergence of the two sources, so it is
computed once. Terms that a source lacks follow by complement.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.terms import gap_pattern, term_lists, term_pattern
from emporium.llm.wide_rows import materialize_wide

SCALE = 1_000_000_000
BLOCK_TERMS = 256
HELD_TERMS = 400_000
_LETTERS = b"a-z"


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of every term, by (lang, source); one term may have several rows."""
    pattern, gap = term_pattern(_LETTERS), gap_pattern(_LETTERS)

    def rows(counts, docs) -> pa.RecordBatch:
        keys = [(*group, term, n, docs[group][term]) for group, found in counts.items() for term, n in found.items()]
        lang, source, term, n, in_docs = zip(*keys)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(in_docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    def count(batches):
        counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for group, text in zip(groups, batch.column(2).cast(pa.binary())):
                own, before = set(), len(counts[group])
                for terms in term_lists(text.as_py(), pattern, gap):
                    counts[group].update(terms)
                    own.update(terms)
                docs[group].update(own)
                held += len(counts[group]) - before
                if held >= HELD_TERMS:
                    yield rows(counts, docs)
                    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        if held:
            yield rows(counts, docs)

    return documents.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def _levels(rows: list[dict], at: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of a block's terms by (source, count): sources, counts and the bitmaps, in this order."""
    source = np.array([at[s["source"]] for r in rows for s in r["sources"]])
    count = np.array([s["n"] for r in rows for s in r["sources"]], np.int64)
    term = np.repeat(np.arange(len(rows)), [len(r["sources"]) for r in rows])
    levels, level = np.unique(np.stack([source, count]), axis=1, return_inverse=True)
    flags = np.zeros((levels.shape[1], BLOCK_TERMS), np.uint8)
    flags[level.ravel(), term] = 1
    return levels[0], levels[1], np.packbits(flags, axis=1).view(np.uint64)


def _gain(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def block_divergence(rows: list[dict], at: dict[str, int], totals: np.ndarray, kept: int) -> np.ndarray:
    """What a block's terms add to the divergence of each source from each other one (sources x sources).

    ``totals`` are the sources' occurrences of all ``kept`` terms of the language.
    """
    share = lambda count, total: 1 + SCALE * (int(count) + 1) // (int(total) + kept)
    source, count, bits = _levels(rows, at)
    p = np.array([share(c, totals[s]) for s, c in zip(source, count)], np.int64)
    p_none = np.array([share(0, total) for total in totals], np.int64)
    size = np.bitwise_count(bits).sum(1, dtype=np.int64)
    n = len(totals)
    out = np.zeros((n, n), np.int64)
    shared = np.zeros((len(source), n), np.int64)  # terms of a level that another source has at all
    for first in range(0, len(source), 64):
        part = slice(first, first + 64)
        joint = np.bitwise_count(bits[part, None] & bits[None]).sum(2, dtype=np.int64)
        i, j = np.nonzero(joint)
        cells, i = joint[i, j], i + first
        np.add.at(out, (source[i], source[j]), cells * _gain(p[i], p[j]))
        np.add.at(shared, (i, source[j]), cells)
    lacking = size[:, None] - shared
    np.add.at(out, source, lacking * _gain(p[:, None], p_none))
    np.add.at(out.T, source, lacking * _gain(p_none, p[:, None]))
    has, both = np.zeros(n, np.int64), np.zeros((n, n), np.int64)
    np.add.at(has, source, size)
    np.add.at(both, source, shared)
    return out + (len(rows) - has[:, None] - has + both) * _gain(p_none[:, None], p_none)


def _pair_sums(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of the sources of each language from one another, in parts that are still to be added up."""
    # One row for each source of a language. The result has the square of that many, so they fit in memory.
    known: dict[str, tuple[list[str], np.ndarray, int]] = {}
    for row in groups.groupBy("lang", "kept").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("s")).collect():
        known[row.lang] = [s.source for s in row.s], np.array([s.total for s in row.s], np.int64), row.kept
    shared = terms.sparkSession.sparkContext.broadcast(known)

    def blocks(batches) -> Iterator[list[dict]]:
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and (len(rows) == BLOCK_TERMS or row["lang"] != rows[0]["lang"]):
                    yield rows
                    rows = []
                rows.append(row)
        if rows:
            yield rows

    def compare(batches):
        sums: dict[str, np.ndarray] = {}
        for rows in blocks(batches):
            sources, totals, kept = shared.value[rows[0]["lang"]]
            found = block_divergence(rows, {s: k for k, s in enumerate(sources)}, totals, kept)
            sums[rows[0]["lang"]] = sums.get(rows[0]["lang"], 0) + found
        for lang, found in sums.items():
            names = pa.array(shared.value[lang][0], pa.string())
            i, j = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(i), pa.string()), names.take(pa.array(i)), names.take(pa.array(j)),
                 pa.array(found[i, j])], ["lang", "source", "item", "value"])

    order = (F.col("lang"), F.desc("total"), F.col("term"))
    ordered = terms.select("lang", "term", "total", "sources").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(compare, "lang string, source string, item string, value long")


def _share(count: Column, total: Column, kept: Column) -> Column:
    wide = lambda c: c.cast("decimal(28,0)")
    return F.lit(1) + F.call_function("div", F.lit(SCALE) * wide(count + 1), wide(total + kept))


def audit_sources(documents: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the word use of every source with that of the other sources of its language.

    Terms are runs of letters, where A-Z is lower-cased and everything beyond
    ASCII counts as a letter. A language keeps the terms that at least
    ``least_docs`` of its documents hold. A source gives a term the smoothed share
    p of its occurrences, in billionths, and a term adds (p - q)^2 / q to the
    source's divergence from shares q.

    Returns lang, source, part, item, value and rank. Part ``pair`` holds the
    divergence from each other source of the language, part ``term`` the
    ``top_terms`` terms that set the source most apart from its language as a
    whole. NULL texts, languages and sources count as empty ones. A source
    without terms still has its pairs; an empty table gives an empty result.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt out by term, so that the sums by source and over all sources need no further shuffle.
    by_source = count_terms(documents).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = materialize_wide(
        by_source.groupBy("lang", "term").agg(
            F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .filter(F.col("docs") >= least_docs).drop("docs"), "terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_total"))
    uses = terms.select("lang", "term", "total", F.inline("sources"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize_wide(
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0), "groups")

    sums = _pair_sums(terms, groups).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter(
        "source != item").join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    shares = uses.drop("total").withColumnRenamed("n", "uses").join(groups, ["lang", "source"]).join(
        terms.select("lang", "term", F.col("total").alias("lang_uses")), ["lang", "term"]).select(
        "lang", "source", F.col("term").alias("item"),
        _share(F.col("uses"), F.col("total"), F.col("kept")).alias("p"),
        _share(F.col("lang_uses"), F.col("lang_total"), F.col("kept")).alias("q"))
    apart = shares.filter("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div q AS value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.withColumn("rank", rank).select(*columns("pair")).unionByName(
        apart.withColumn("rank", rank).filter(F.col("rank") <= top_terms).select(*columns("term")))
