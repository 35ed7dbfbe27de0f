"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages, but only the text as a whole has a label, and a
bad passage may stand among good ones. Every passage is encoded; a gated
attention network, learned from the texts' labels alone, says how much each
passage counts, and the weighted mean of the encoded passages gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import text_slices, word_hashes
from emporium.sources.tables import materialize

SAMPLE_PER_CLASS = 2000
SAMPLE_PASSAGES = 16
PASSAGE_BYTES = 512
PASSAGES_AT_ONCE = 1024
ENCODED, GATES = 24, 12

# What a passage looks like is told by which kinds of characters follow each other.
KINDS = ("a-z", "A-Z", "0-9", " ", "\t\n\r", ".,;:?'\"-()", "!", "|<>{}[]=/\\_", "#$%&*+@^~`", "beyond ASCII")
_KIND = np.full(256, len(KINDS) - 1, np.uint8)
_KIND[:128] = KINDS.index("\t\n\r")
for _k, _characters in enumerate(KINDS[:-1]):
    _codes = range(ord(_characters[0]), ord(_characters[2]) + 1) if _characters[1:2] == "-" else _characters.encode()
    _KIND[list(_codes)] = _k
FEATURES = len(KINDS) ** 2 + 3


def _describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features (passages x FEATURES): shares of character pairs, of repeated words, and the length."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    out = np.zeros((n, FEATURES), np.float32)
    if not len(data):
        return out
    owner = np.repeat(np.arange(n), sizes)
    kind = _KIND[data].astype(np.int64)
    pair = owner[1:] * len(KINDS) ** 2 + kind[:-1] * len(KINDS) + kind[1:]
    counts = np.bincount(pair[owner[1:] == owner[:-1]], minlength=n * len(KINDS) ** 2).reshape(n, -1)
    out[:, :-3] = np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None])
    hashes, at = word_hashes(data, offsets)
    word_owner = np.repeat(np.arange(n), np.diff(at))
    words = np.maximum(np.diff(at), 1)
    again = (hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    different = np.unique(np.stack([word_owner.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64)
    out[:, -3] = np.bincount(word_owner[1:][again], minlength=n) / words
    out[:, -2] = np.bincount(different, minlength=n) / words
    out[:, -1] = np.log1p(sizes) / np.log1p(PASSAGE_BYTES)
    return out


def passages(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text, features) arrays for all passages of a slice, a bounded number at a time.

    A text is cut into passages of equal size, of PASSAGE_BYTES at most; an empty text is one empty passage.
    """
    lengths = np.diff(offsets)
    parts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text = np.repeat(np.arange(len(lengths)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.append(offsets[:-1][text] + nth * lengths[text] // parts[text], offsets[-1])
    for first in range(0, len(text), PASSAGES_AT_ONCE):
        bounds = begin[first : first + PASSAGES_AT_ONCE + 1]
        yield text[first : first + PASSAGES_AT_ONCE], _describe(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, of the gated attention and of the final classifier."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encoded passages and the logarithm of the attention that each one gets."""
        w = self.weights
        h = np.maximum((features - self.mean) / self.spread @ w["encode"] + w["shift"], 0)
        return h, np.tanh(h @ w["look"]) * _sigmoid(h @ w["gate"]) @ w["attend"]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality of each text of a slice."""
        n = len(offsets) - 1
        total, weighted = np.zeros(n), np.zeros((n, ENCODED))
        for text, features in passages(data, offsets):
            h, log_attention = self.encode(features)
            attention = np.exp(log_attention)  # gates lie within 1, so this is bounded
            np.add.at(total, text, attention)
            np.add.at(weighted, text, attention[:, None] * h)
        return _sigmoid(weighted / total[:, None] @ self.weights["judge"] + self.weights["bias"])


def _gradient(model: QualityModel, x: np.ndarray, starts: np.ndarray, target: np.ndarray, weight: np.ndarray):
    """Gradient of the weighted log loss; bags are runs of rows of ``x`` that begin at ``starts``."""
    w = model.weights
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    h = np.maximum(x @ w["encode"] + w["shift"], 0)
    look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
    a = np.exp(look * gate @ w["attend"])
    a /= np.add.reduceat(a, starts)[bag]
    z = np.add.reduceat(a[:, None] * h, starts)
    error = weight * (_sigmoid(z @ w["judge"] + w["bias"]) - target)
    dz = error[:, None] * w["judge"]
    da = (h * dz[bag]).sum(1)
    de = a * (da - np.add.reduceat(a * da, starts)[bag])
    dlook = de[:, None] * w["attend"] * gate * (1 - look**2)
    dgate = de[:, None] * w["attend"] * look * gate * (1 - gate)
    dh = (a[:, None] * dz[bag] + dlook @ w["look"].T + dgate @ w["gate"].T) * (h > 0)
    return {"encode": x.T @ dh, "shift": dh.sum(0), "look": h.T @ dlook, "gate": h.T @ dgate,
            "attend": (look * gate).T @ de, "judge": z.T @ error, "bias": error.sum()}


def fit_quality(
    bags: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, epochs: int = 40, batch: int = 128,
    rate: float = 3e-3, penalty: float = 1e-4,
) -> QualityModel:
    """Learn from bags (passages x FEATURES) and the labels (0 or 1) of the whole bags."""
    rng = np.random.default_rng(5)
    rows = np.concatenate(bags)
    model = QualityModel(rows.mean(0), rows.std(0) + 0.02, {
        "encode": rng.normal(0, FEATURES**-0.5, (FEATURES, ENCODED)), "shift": np.zeros(ENCODED),
        "look": rng.normal(0, ENCODED**-0.5, (ENCODED, GATES)), "gate": rng.normal(0, ENCODED**-0.5, (ENCODED, GATES)),
        "attend": rng.normal(0, 0.1, GATES), "judge": np.zeros(ENCODED), "bias": np.zeros(())})
    bags = [(b - model.mean) / model.spread for b in bags]
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = np.array([len(bags[k]) for k in chosen])
            found = _gradient(model, np.concatenate([bags[k] for k in chosen]), np.cumsum(sizes) - sizes,
                              labels[chosen], weight[chosen] / len(chosen))
            step += 1
            for k, g in found.items():
                g = g + penalty * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality(
    texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
    sample_per_class: int = SAMPLE_PER_CLASS, sample_passages: int = SAMPLE_PASSAGES,
) -> QualityModel | float:
    """Learn from at most ``sample_per_class`` good and as many bad texts, and at most ``sample_passages`` of each.

    Labels other than 0 and 1 are ignored, as are texts with both. If one of the
    two labels never occurs, nothing can be learned; the result is then the
    score that all texts get (0.5 without any labels).
    """
    known = labels.filter(F.col(quality_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(quality_col).alias("good"), F.max(quality_col).alias("most")).filter("good = most").drop("most")
    total = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    drawn = [known.filter(F.col("good") == k).orderBy(F.xxhash64("id"), "id").limit(sample_per_class) for k in (0, 1)]
    # At most 2 x sample_per_class short rows, so broadcasting them is safe.
    chosen = F.broadcast(materialize(drawn[0].unionByName(drawn[1]), "chosen"))
    sample = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(chosen, "id")

    def describe(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                bags: list[list[np.ndarray]] = [[] for _ in range(end - first)]
                for text, features in passages(data, offsets):
                    for k in np.unique(text):
                        bags[k].append(features[text == k])
                for k, bag in enumerate(map(np.concatenate, bags)):
                    spread = np.linspace(0, len(bag) - 1, min(len(bag), sample_passages)).astype(int)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first + k : first + k + 1], batch.column(2)[first + k : first + k + 1],
                         pa.array([bag[spread].tobytes()], pa.binary())], ["id", "good", "bag"])

    kinds = dict(sample.dtypes)
    rows = sample.select("id", "text", "good").mapInArrow(
        describe, f"id {kinds['id']}, good {kinds['good']}, bag binary").toPandas().sort_values(["id", "bag"])
    good = rows["good"].to_numpy(np.float64)
    if not 0 < good.sum() < len(good):
        return float(good.mean()) if len(good) else 0.5
    # Each class counts as often as it occurs among all labels.
    share = {k: total[k] / (good == k).sum() for k in (0, 1)}
    weight = np.where(good == 1, share[1], share[0])
    return fit_quality(
        [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]], good, weight / weight.mean())


def score_quality(
    texts: DataFrame, model: QualityModel | float, text_col: str = "text", score_col: str = "score",
) -> DataFrame:
    """Add each whole text's probability of good quality; NULL counts as an empty text.

    All other columns are kept; one named ``score_col`` is replaced.
    """
    if isinstance(model, float):
        return texts.withColumn(score_col, F.lit(model))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(data, offsets) for _, _, data, offsets in text_slices(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return texts.withColumn(score_col, score(F.col(text_col)))
