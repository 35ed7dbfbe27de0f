"""Byte-level BPE encoding and decoding of text columns, from a table of token ranks.

Byte-level BPE writes every byte as one printable character, so that merges work
on characters; the ids then map back to bytes. A character of the text can be
split over several tokens, so ids decode to bytes, and only a whole sequence to
text. Words repeat a lot, so a task encodes each different one once for many texts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from emporium.llm.arrow_text import byte_range_hashes, text_slices
from emporium.llm.worker_memory import release_memory

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEMORY_WORDS = 1 << 18
ENCODED_AT_ONCE = 4096
# First bytes of non-ASCII white space, among others, and ASCII white space.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3, *range(9, 14), *range(28, 33)]] = True


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class ByteBpe:
    """Encodes and decodes slices of UTF-8 text by the ranks of a vocabulary."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        order = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = sorted(order, key=order.get)
        name = byte_characters()
        written = {token: "".join(name[b] for b in token) for token in tokens}
        # A token can come from any two neighbours that spell it; the lowest rank merges first.
        merges = [
            (written[token[:i]], written[token[i:]]) for token in tokens for i in range(1, len(token))
            if order.get(token[:i], order[token]) < order[token] and order.get(token[i:], order[token]) < order[token]]
        self.tokenizer = Tokenizer(models.BPE(
            vocab={written[t]: order[t] for t in tokens}, merges=merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.reserved = max(order.values()) + 1  # the first id that no text encodes to
        self.token_sizes = np.zeros(self.reserved, np.int64)
        self.token_sizes[[order[t] for t in tokens]] = [len(t) for t in tokens]
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.words, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: np.ndarray, spelled: list[str]) -> None:
        found = [
            encoding.ids for k in range(0, len(spelled), ENCODED_AT_ONCE)
            for encoding in self.tokenizer.encode_batch_fast(spelled[k : k + ENCODED_AT_ONCE], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        ids = np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum()))
        order = np.argsort(all_words := np.concatenate([self.words, words]), kind="stable")
        self.words = all_words[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a slice, and where each text's ids start."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        # The split pattern always starts a new piece at a space before something else.
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & ~_MAY_BE_SPACE[data[1:]]
        cut[offsets] = True
        begin = np.flatnonzero(cut)
        begin, end = begin[:-1], begin[1:]
        words, first, at = np.unique(byte_range_hashes(data, begin, end), return_index=True, return_inverse=True)
        if len(self.words) + len(words) > MEMORY_WORDS:
            self._forget()
        new = ~np.isin(words, self.words, assume_unique=True)
        raw = data.tobytes()
        if new.any():
            self._learn(words[new], [raw[begin[i] : end[i]].decode() for i in first[new]])
        place = np.searchsorted(self.words, words)[at]
        sizes = self.sizes[place]
        ids = self.ids[_ranges(self.starts[place], sizes)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(begin, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return self.token_bytes[_ranges(self.token_starts[ids], self.token_sizes[ids])]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


@lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str = PATTERN) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return ByteBpe(ranks, pattern)


def load_ranks(spark: SparkSession, path: str):
    """Send a rank file (a token's bytes in base 64 and its rank on each line) to all tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_text(text: Column, ranks) -> Column:
    """Token ids (ARRAY<INT>) of whole texts; NULL counts as empty, which has no tokens."""
    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        bpe = codec(ranks.value)
        ids, starts, held = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for _, _, data, offsets in text_slices(column):
            found, at = bpe.encode(data, offsets)
            ids.append(found)
            starts.append(at[1:] + held)
            held += len(found)
        encoded = pa.ListArray.from_arrays(pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(ids)))
        del ids, starts
        release_memory()
        return encoded

    return encode(text)


def _lists(column: pa.Array):
    """Yield each list of a column as an array, NULL as empty."""
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    for start, end in zip(ends[:-1], ends[1:]):
        yield values[start:end]


def decode_ids(ids: Column, ranks) -> Column:
    """The UTF-8 bytes (BINARY) that token ids stand for; cast to STRING for text."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        bpe = codec(ranks.value)
        return pa.array([bpe.decode(x).tobytes() for x in _lists(column)], pa.binary())

    return decode(ids)


def token_characters(ids: Column, ranks) -> Column:
    """For each token, the index of the character its first byte belongs to (ARRAY<INT>).

    Tokens that split one character share its index.
    """
    @F.arrow_udf("array<int>")
    def locate(column: pa.Array) -> pa.Array:
        bpe, out = codec(ranks.value), []
        for x in _lists(column):
            begins = (bpe.decode(x) & 0xC0) != 0x80
            character = np.cumsum(begins) - 1
            sizes = bpe.token_sizes[x]
            out.append(character[np.cumsum(sizes) - sizes].astype(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    return locate(ids)


def id_digests(ids: Column, ranks) -> Column:
    """Number of ids, SHA-256 of the ids as unsigned 32-bit little-endian integers, and of the bytes they decode to, in hex."""
    @F.arrow_udf("struct<n long, ids string, decoded string>")
    def digest(column: pa.Array) -> pa.Array:
        bpe, sizes, packed, decoded = codec(ranks.value), [], [], []
        for x in _lists(column):
            sizes.append(len(x))
            packed.append(hashlib.sha256(x.astype("<u4")).hexdigest())
            decoded.append(hashlib.sha256(bpe.decode(x)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(packed, pa.string()), pa.array(decoded, pa.string())],
            ["n", "ids", "decoded"])

    return digest(ids)
