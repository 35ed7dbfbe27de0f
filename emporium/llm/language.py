"""Language identification by cross-parsing against a suffix automaton per language.

A text is read greedily as the longest phrases that occur anywhere in a sample
of a language. The better the sample knows the text's language, the longer the
phrases, so the language that needs the fewest phrases per byte wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import text_slices
from emporium.llm.worker_memory import release_memory

SAMPLE_TEXTS = 64
SAMPLE_CHARS = 500
UNDETERMINED = "und"
WINDOW = 256
_NEW_PHRASE = np.uint32(1 << 31)

# ASCII letters fold to lower case, other ASCII bytes to a space; the rest stay.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 32
_FOLDED[65:91] = _FOLDED[97:123] = np.arange(97, 123)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    edges: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for byte in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = new
            state = link[state]
        if state >= 0:
            target = edges[state][byte]
            if length[target] > length[state] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and edges[state].get(byte) == target:
                    edges[state][byte] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return edges


def parse_tables(samples: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Byte classes and, per language, a table (state, class) -> next state.

    Where a state has no transition, the table holds the one from the start
    with a flag that a new phrase began. Class 0 stands for unknown bytes.
    """
    known = np.unique(np.frombuffer(b"".join(samples), np.uint8))
    classes = np.zeros(256, np.uint8)
    classes[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    tables = []
    for sample in samples:
        edges = suffix_automaton(sample)
        table = np.zeros((len(edges), width), np.uint32)
        for state, out in enumerate(edges):
            table[state, classes[list(out)]] = list(out.values())
        table = np.where(table == 0, table[0] | _NEW_PHRASE, table)
        tables.append(np.multiply(table & ~_NEW_PHRASE, width, dtype=np.uint32).ravel() | (table & _NEW_PHRASE).ravel())
    return classes, tables


def phrase_counts(
    parsers: tuple[np.ndarray, list[np.ndarray]], data: np.ndarray, offsets: np.ndarray,
) -> np.ndarray:
    """Phrases that each text of a slice needs in each language (languages x texts), by ``parse_tables``.

    Texts are cut into windows that are parsed side by side; a window's start
    ends a phrase in every language alike.
    """
    classes, tables = parsers
    lengths = np.diff(offsets)
    windows = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = offsets[:-1][owner] + nth * WINDOW
    size = np.minimum(WINDOW, offsets[1:][owner] - start)
    order = np.argsort(-size, kind="stable")
    owner, start, size = owner[order], start[order], size[order]
    codes = classes[_FOLDED[data]]
    active = np.searchsorted(-size, -np.arange(WINDOW), "left")
    totals = np.zeros((len(tables), len(lengths)), np.int64)
    states = [np.zeros(len(owner), np.uint32) for _ in tables]
    phrases = [np.ones(len(owner), np.uint32) for _ in tables]
    for t in range(WINDOW):
        n = int(active[t])
        if n == 0:
            break
        code = codes[start[:n] + t]
        for state, found, table in zip(states, phrases, tables):
            step = table[state[:n] + code]
            found[:n] += step >> np.uint32(31)
            state[:n] = step & ~_NEW_PHRASE
    for k, found in enumerate(phrases):
        totals[k] = np.bincount(owner, found, len(lengths))
    return totals


def sample_languages(
    labelled: DataFrame, text_col: str, lang_col: str,
    sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS,
) -> dict[str, bytes]:
    """For each language, ``sample_chars`` characters from each of at most ``sample_texts`` different texts."""
    texts = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("draw"), F.col(text_col).alias("text"))
    # Copies of a text share its hash, so they are reduced to one before the draw, without moving any text.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = texts.select("lang", "draw").distinct().withColumn("nth", nth).filter(F.col("nth") <= sample_texts)
    spare = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    excerpt = F.col("text").substr((F.pmod("draw", spare) + 1).cast("int"), F.lit(sample_chars))
    rows = texts.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "nth").agg(F.min(excerpt).alias("text")).collect()
    samples: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.nth)):
        folded = _FOLDED[np.frombuffer(f"{row.text}\n".encode(), np.uint8)].tobytes()
        samples[row.lang] = samples.get(row.lang, b"") + folded
    return samples


def identify_languages(
    texts: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
    pred_col: str = "lang_pred", score_col: str = "score",
) -> DataFrame:
    """Add the predicted language of every text and a score from 0 to 1.

    ``labelled`` holds the texts to learn from; a bounded sample of them is
    read (see ``sample_languages``), so memory grows with the number of languages,
    some 10 MB each, and not with the data. The score is the share of phrases
    the winner saves against the runner-up. Texts that are NULL or have no
    letter get ``und`` and 0, as does every text when nothing is labelled. Ties
    go to the language that sorts first. All other columns are kept; columns
    named like the two new ones are replaced.
    """
    samples = sample_languages(labelled, text_col, lang_col)
    names, known = list(samples), texts.sparkSession.sparkContext.broadcast(tuple(samples.values()))
    kept = texts.drop(pred_col, score_col)
    if not names:
        return kept.withColumns({pred_col: F.lit(UNDETERMINED), score_col: F.lit(0.0)})

    @F.arrow_udf("struct<best int, score double>")
    def parse(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parsers = parse_tables(known.value)  # some 10 MB a language, freed when the task ends
        for column in columns:
            best, score = [np.zeros(0, np.int32)], [np.zeros(0)]
            for _, _, data, offsets in text_slices(column):
                counts = phrase_counts(parsers, data, offsets)
                best.append(counts.argmin(0).astype(np.int32))
                ranked = np.sort(counts, axis=0)
                second = ranked[1] if len(names) > 1 else np.full(counts.shape[1], 0)
                score.append(np.where(second > 0, 1 - ranked[0] / np.maximum(second, 1), 1.0 if len(names) == 1 else 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(best)), pa.array(np.concatenate(score))], ["best", "score"])
        del parsers
        release_memory()

    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    # The parse result waits under the name of the prediction, so that no other column can clash with it.
    found = F.col(pred_col)
    return kept.withColumn(pred_col, parse(F.col(text_col))).withColumns({
        pred_col: F.when(readable, F.element_at(F.array(*map(F.lit, names)), found["best"] + 1))
        .otherwise(UNDETERMINED),
        score_col: F.when(readable, found["score"]).otherwise(0.0),
    })
