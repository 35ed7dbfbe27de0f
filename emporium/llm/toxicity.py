"""Toxicity scoring by weak supervision.

Many weak voters each look for one thing: a word out of a lexicon, the beginning
that several such words share, or a pattern such as shouting. In scripts without
spaces between words, and for symbols such as emoji, short runs of characters at
any position take the place of words. A generative label model estimates from their votes
alone how often each one fires on toxic and on clean texts, and which of them
repeat each other. Its posterior labels train a linear classifier over the same
votes, and that classifier scores texts.

The lexicon is built from labelled texts: all stems far more frequent in toxic
texts than chance allows. Only a bounded sample of labelled texts is read.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import byte_range_hashes, text_slices
from emporium.sources.tables import materialize

SAMPLE_PER_CLASS = 10_000
STEM_CHARS = (4, 5, 6, 8, 10, 12)
UNSPACED_CHARS = (1, 2, 3, 4, 6)

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True
_IS_UPPER = np.zeros(256, bool)
_IS_UPPER[65:91] = True

_GAP, _LETTER, _UNSPACED = 0, 1, 2
# Thai and Lao, Burmese, Khmer, Tai and Balinese scripts, kana, Chinese characters, and their extensions.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF),
    (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))

PATTERNS = ("mostly capitals", "many exclamation marks", "words masked with stars")


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(flags)])
    return running[offsets[1:]] - running[offsets[:-1]]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """For each code point beyond ASCII: gap between words, letter, or character of a script without spaces."""
    category = np.array([unicodedata.category(chr(code))[0] for code in range(0x40000)])
    kinds = np.full(len(category), _GAP, np.uint8)
    kinds[np.isin(category, ["L", "M"])] = _LETTER
    kinds[[0x200C, 0x200D]] = _LETTER  # joiners within words
    kinds[0xFE00:0xFE10] = _GAP  # they only choose how the symbol before them looks
    for first, last in _UNSPACED_BLOCKS:
        kinds[first : last + 1][~np.isin(category[first : last + 1], ["P", "Z", "C"])] = _UNSPACED
    kinds[category == "S"] = _UNSPACED
    return kinds


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    kinds = np.where(_IS_LETTER[data], _LETTER, _GAP).astype(np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = _character_sizes(data[lead])
        code = data[lead].astype(np.int32) & (0x7F >> size)
        for k in range(1, 4):
            at = lead[size > k]
            code[size > k] = code[size > k] << 6 | data[np.minimum(at + k, len(data) - 1)] & 0x3F
        table = _character_kinds()
        found = np.where(code < len(table), table[np.minimum(code, len(table) - 1)], _GAP)
        for k in range(4):
            within = (size > k) & (lead + k < len(data))
            kinds[lead[within] + k] = found[within]
    return kinds


def _character_sizes(lead: np.ndarray) -> np.ndarray:
    """Bytes of the UTF-8 characters that begin with the given bytes."""
    return 1 + (lead >= 0xC0).astype(np.int32) + (lead >= 0xE0) + (lead >= 0xF0)


def _lower(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a slice in lower case by Unicode's rules."""
    texts = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    _, ends, low = pc.utf8_lower(texts).buffers()
    ends = np.frombuffer(ends, np.int64)[: len(offsets)]
    return np.frombuffer(low, np.uint8)[: ends[-1]], ends


def _unspaced_stems(low: np.ndarray, offsets: np.ndarray, unspaced: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text, stem) arrays: every run of UNSPACED_CHARS characters in scripts without spaces."""
    begin = np.flatnonzero(unspaced & ((low & 0xC0) != 0x80))
    if not len(begin):
        return
    end = np.minimum(begin + _character_sizes(low[begin]), len(low))
    text = np.searchsorted(offsets, begin, "right") - 1
    run = np.concatenate([[0], np.cumsum((begin[1:] != end[:-1]) | (text[1:] != text[:-1]))])
    for n in UNSPACED_CHARS:
        whole = np.flatnonzero(run[n - 1 :] == run[: max(len(run) - n + 1, 0)])
        yield text[whole], byte_range_hashes(low, begin[whole], end[whole + n - 1])


def _stems(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text, stem, word) arrays: whole words and their beginnings of STEM_CHARS characters, in lower case.

    ``word`` is the word a beginning was taken from; for anything else it is 0.
    Scripts without spaces between words give stems at every character.
    """
    if not len(data):
        return
    low, offsets = _lower(data, offsets)
    kinds = _kinds(low)
    for text, stem in _unspaced_stems(low, offsets, kinds == _UNSPACED):
        yield text, stem, np.zeros(len(stem), np.uint64)
    letter = kinds == _LETTER
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = offsets[:-1][offsets[:-1] < len(low)]
    begins[inner] = letter[inner]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = letter[last]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, begin, "right") - 1
    word = byte_range_hashes(low, begin, end)
    yield text, word, np.zeros(len(word), np.uint64)
    characters = np.append(np.flatnonzero((low & 0xC0) != 0x80), np.full(max(STEM_CHARS) + 1, len(low) + 1))
    at = np.searchsorted(characters, begin)
    for n in STEM_CHARS:
        longer = characters[at + n] < end
        # One is added so that a beginning is never taken for the whole word of the same letters.
        yield text[longer], byte_range_hashes(low, begin[longer], characters[at[longer] + n]) + np.uint64(1), word[longer]


def _patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Votes (texts x PATTERNS)."""
    letters = _sums(_IS_LETTER[data], offsets)
    words = 1 + _sums(data == 32, offsets)
    starred = np.zeros(len(data), bool)
    if len(data) > 2:
        starred[1:-1] = (data[1:-1] == 42) & _IS_LETTER[data[:-2]] & _IS_LETTER[data[2:]]
    return np.stack([
        (2 * _sums(_IS_UPPER[data], offsets) > letters) & (letters >= 20),
        (4 * _sums(data == 33, offsets) > words) & (words >= 5),
        _sums(starred, offsets) > 0,
    ], axis=1)


def votes(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which voters fire on which texts of a slice: (text, voter), each pair once.

    The voters are the sorted lexicon and, after it, the PATTERNS.
    """
    size = len(lexicon) + len(PATTERNS)
    text, pattern = np.nonzero(_patterns(data, offsets))
    found = [text * size + len(lexicon) + pattern]
    for text, stem, _ in _stems(data, offsets) if len(lexicon) else ():
        at = np.minimum(np.searchsorted(lexicon, stem), len(lexicon) - 1)
        hit = lexicon[at] == stem
        found.append(text[hit] * size + at[hit])
    return np.divmod(np.unique(np.concatenate(found)), size)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: np.ndarray  # sorted stems
    weights: np.ndarray  # one for each voter
    intercept: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of being toxic of each text of a slice."""
        text, voter = votes(data, offsets, self.lexicon)
        said = np.bincount(text, self.weights[voter], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(said + self.intercept, -30, 30)))


def build_lexicon(sample: DataFrame) -> np.ndarray:
    """The stems of ``sample`` (text, toxic) that speak clearly for toxic texts.

    A beginning counts only if it is that of several words; else its one word says as much and no more.
    """
    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(0)):
                for text, stem, word in _stems(data, offsets):
                    if not len(stem):
                        continue
                    pairs = np.unique(np.stack([stem, text.astype(np.uint64)]), axis=1)
                    stems, at = np.unique(pairs[0], return_inverse=True)
                    bad = np.bincount(at, toxic[first + pairs[1].astype(np.int64)], len(stems))
                    words = np.unique(np.stack([stem, word]), axis=1)
                    ends = np.searchsorted(words[0], stems, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(stems.view(np.int64)), pa.array(bad), pa.array(np.bincount(at) - bad),
                         pa.array(words[1][np.searchsorted(words[0], stems)].view(np.int64)), pa.array(words[1][ends].view(np.int64))],
                        ["stem", "toxic", "clean", "word", "other"])

    n = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not n.toxic or not n.clean:
        return np.zeros(0, np.uint64)
    per_stem = sample.mapInArrow(count, "stem long, toxic double, clean double, word long, other long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
        F.least(F.min("word"), F.min("other")).alias("word"), F.greatest(F.max("word"), F.max("other")).alias("other"))
    seen = F.col("toxic") + F.col("clean")
    share = n.toxic / (n.toxic + n.clean)
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (seen * share))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0))
    # The more texts, the more stems are tried, and the more evidence chance brings forth.
    least = 2 * math.log(100 * (n.toxic + n.clean))
    precise = F.col("toxic") * n.clean >= 100 * F.col("clean") * n.toxic
    best = (
        per_stem.filter((F.col("toxic") > 0) & precise & ((F.col("word") != F.col("other")) | (F.col("word") == 0)))
        .filter(evidence >= least).select("stem").toArrow())
    return np.sort(best.column("stem").to_numpy().view(np.uint64))


def posterior_labels(fired: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Label model: P(toxic) of each text from the votes alone, by expectation-maximisation.

    It starts from "some voter fired". A silent voter abstains; only the silence
    of all of them together speaks for a clean text. Voters that fire together
    within the toxic texts share their evidence.
    """
    some = fired.any(1)
    p = np.where(some, 0.9, 0.01)
    for _ in range(rounds):
        on, off = weight * p, weight * (1 - p)
        fires_toxic = (on @ fired + 0.5) / (on.sum() + 1)
        fires_clean = (off @ fired + 0.5) / (off.sum() + 1)
        centred = (fired - fires_toxic) * np.sqrt(on / max(on.sum(), 1e-9))[:, None]
        covariance = centred.T @ centred
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        correlation = covariance / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1)
        share = 1 / np.where(correlation > 0.5, correlation, 0).sum(1).clip(1)
        silent = np.log(((on * ~some).sum() + 0.5) / (on.sum() + 1) / (((off * ~some).sum() + 0.5) / (off.sum() + 1)))
        logit = np.log((on.sum() + 0.5) / (off.sum() + 0.5)) + np.where(
            some, fired @ (np.log(fires_toxic / fires_clean) * share), silent)
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        moved, p = np.abs(new - p).max(), new
        if moved < 1e-4:
            break
    return p


def fit_linear(fired: np.ndarray, labels: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last coefficient is the intercept."""
    x = np.hstack([fired, np.ones((len(fired), 1))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - ridge * beta
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train_toxicity(
    texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
    sample_per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel:
    """Learn from at most ``sample_per_class`` toxic and as many clean labelled texts.

    Labels other than 0 and 1 are ignored. A text with both labels teaches
    neither; without any usable label all texts score close to 0.
    """
    known = labels.filter(F.col(toxic_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.min(toxic_col).alias("toxic"), F.max(toxic_col).alias("most")).filter("toxic = most").drop("most")
    drawn = [
        known.filter(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(sample_per_class) for k in (0, 1)]
    # At most 2 x sample_per_class short rows, so broadcasting them is safe.
    chosen = F.broadcast(materialize(drawn[0].unionByName(drawn[1]).distinct(), "chosen"))
    sample = materialize(
        texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
        .select("text", F.col("toxic").cast("double").alias("toxic")), "labelled")
    lexicon = build_lexicon(sample)

    def vote(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                fired = np.zeros((end - first, len(lexicon) + len(PATTERNS)), bool)
                fired[votes(data, offsets, lexicon)] = True
                rows = [np.packbits(v).tobytes() for v in fired]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)[first:end]], ["votes", "toxic"])

    rows = sample.mapInArrow(vote, "votes binary, toxic double").toArrow()
    size = len(lexicon) + len(PATTERNS)
    if not len(rows):
        return ToxicityModel(lexicon, np.zeros(size), -5.0)
    fired = np.array([np.unpackbits(np.frombuffer(v, np.uint8), count=size) for v in rows["votes"].to_pylist()], np.float32)
    toxic = rows["toxic"].to_numpy() > 0
    # Each class counts as often as it occurs among all labels.
    total = {k: known.filter(F.col("toxic") == k).count() for k in (0, 1)}
    weight = np.where(toxic, total[1] / max(toxic.sum(), 1), total[0] / max((~toxic).sum(), 1))
    # A pattern that is no likelier in toxic than in clean texts has nothing to tell.
    rate = [(weight * k) @ fired / max((weight * k).sum(), 1) for k in (toxic, ~toxic)]
    useful = rate[0] > 5 * rate[1]
    fired *= useful
    beta = fit_linear(fired, posterior_labels(fired, weight), weight)
    return ToxicityModel(lexicon, beta[:-1] * useful, float(beta[-1]))


def score_toxicity(
    texts: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score",
) -> DataFrame:
    """Add each whole text's probability of being toxic; NULL and empty texts count as texts without votes.

    All other columns are kept; one named ``score_col`` is replaced.
    """
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(data, offsets) for _, _, data, offsets in text_slices(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    return texts.withColumn(score_col, score(F.col(text_col)))
