"""A set of 64-bit keys as a bit table of bounded size, small enough to broadcast.

A key in the set is always found; a key outside it is found with a small
probability, so users of the table must stay right when that happens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import mix

MIN_BITS, MAX_BITS = 16, 27  # 8 KB to 16 MB


def _positions(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    hashed = mix(keys.view(np.uint64)) >> np.uint64(64 - bits)
    return (hashed >> np.uint64(6)).astype(np.int64), np.uint64(1) << (hashed & np.uint64(63))


def build_bit_filter(keys: DataFrame, bits_per_key: int = 16) -> np.ndarray:
    """Bit table of a single BIGINT column, with about ``bits_per_key`` bits a key up to the size limit."""
    (key,) = keys.columns
    bits = min(MAX_BITS, max(MIN_BITS, (bits_per_key * keys.count()).bit_length()))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, mask = _positions(batch.column(0).to_numpy(), bits)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(mask.view(np.int64))], ["word", "mask"])

    rows = (
        keys.filter(F.col(key).isNotNull()).mapInArrow(words, "word long, mask long")
        .groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[rows.column("word").to_numpy()] = rows.column("mask").to_numpy().view(np.uint64)
    return table


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word, mask = _positions(keys, len(table).bit_length() - 1 + 6)
    return (table[word] & mask) != 0


def rows_in(df: DataFrame, key: str, table: np.ndarray) -> DataFrame:
    """The rows whose BIGINT ``key`` is in a bit table, and a few others."""
    shared = df.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(contains(shared.value, batch.column(key).to_numpy())))

    return df.mapInArrow(keep, df.schema)
