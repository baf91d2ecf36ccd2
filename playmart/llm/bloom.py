"""Bloom filters of 64-bit keys, built by tasks and looked up by tasks.

A filter has ``BITS_PER_KEY`` bits for each key, up to ``MOST_BITS`` (32 MB), so what is
broadcast never outgrows that.  Beyond it more keys pass that need not; a filter only
saves shuffling and never decides a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import frees_memory
from playmart.llm.words import mix
from playmart.session import freed_shuffles

BITS_PER_KEY = 16
MOST_BITS = 1 << 28
CHUNK_BITS = 1 << 20


def bit_positions(keys: np.ndarray, n_bits: int) -> list[np.ndarray]:
    """Two places in the bit map for each 64-bit key; ``n_bits`` is a power of two."""
    spread = mix(keys.astype(np.int64).view(np.uint64))
    return [(x & np.uint64(n_bits - 1)).astype(np.int64) for x in (spread, spread >> np.uint64(32))]


def first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch.column(0).to_numpy() for batch in batches)


def key_bits(
    rows: DataFrame, n_keys: int, times: int = 1, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]] = first_column
) -> tuple[int, dict[int, bytes]]:
    """The bits that at least ``times`` (1 or 2) of the 64-bit keys set, by chunk of the bit map.

    The keys are the first column of ``rows``, or what ``keys_of`` makes of the rows, so that keys need not leave the worker.

    Tasks send their bits as packed positions; a chunk's bits are combined batch by batch.
    """
    n_bits = CHUNK_BITS
    while n_bits < min(MOST_BITS, BITS_PER_KEY * n_keys):
        n_bits *= 2

    @frees_memory
    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in keys_of(batches):
            bits = np.sort(np.concatenate(bit_positions(keys, n_bits)))
            cuts = np.flatnonzero(np.diff(bits // CHUNK_BITS, prepend=-1))
            parts = [x.astype(np.uint32).tobytes() for x in np.split(bits % CHUNK_BITS, cuts[1:])] if len(cuts) else []
            yield pa.record_batch([pa.array(bits[cuts] // CHUNK_BITS, pa.int64()), pa.array(parts, pa.binary())], ["chunk", "bits"])

    @frees_memory
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = held.setdefault(chunk, np.zeros(CHUNK_BITS, np.uint8))
                at, again = np.unique(np.frombuffer(bits, np.uint32), return_counts=True)
                counts[at] = np.minimum(counts[at] + np.minimum(again, 2), 2)
        for chunk, counts in held.items():
            yield pa.record_batch([pa.array([chunk], pa.int64()), pa.array([np.packbits(counts >= times).tobytes()], pa.binary())], ["chunk", "bits"])

    schema = "chunk long, bits binary"
    with freed_shuffles(rows.sparkSession):
        merged = rows.mapInArrow(positions, schema).repartition(max(1, n_bits // CHUNK_BITS // 8), "chunk").mapInArrow(combine, schema)
        return n_bits, {row.chunk: bytes(row.bits) for row in merged.collect()}


def packed_bits(bits: tuple[int, dict[int, bytes]]) -> bytes:
    """The whole bit map as bytes, to be broadcast."""
    n_bits, chunks = bits
    return b"".join(chunks.get(i, bytes(CHUNK_BITS // 8)) for i in range(n_bits // CHUNK_BITS))


def look_up(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bits are all set."""
    bits = np.frombuffer(packed, np.uint8)
    found = [(bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 for at in bit_positions(keys, 8 * len(bits))]
    return (found[0] & found[1]).astype(bool)


def may_hold(spark: SparkSession, bits: tuple[int, dict[int, bytes]], key: Column) -> Column:
    """Whether a key's bits are all set: true for every key that set them, and for few others."""
    shared = spark.sparkContext.broadcast(packed_bits(bits))

    @F.pandas_udf("boolean")
    def found(keys: pd.Series) -> pd.Series:
        return pd.Series(look_up(shared.value, keys.to_numpy()))

    return found(key)
