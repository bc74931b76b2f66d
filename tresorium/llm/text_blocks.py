"""Whole texts as NumPy arrays: bounded blocks of Arrow batches, word spans and word hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Nothing here loops over bytes or words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.session import ship_package

BLOCK_BYTES = 1 << 21

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: A-Z to a-z, everything else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
EXACT_CODES = np.random.default_rng(20240701).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_CODES = EXACT_CODES[LOWER]


def utf8(column: str) -> Column:
    """The text of ``column`` as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(bytearray()))


def map_texts(docs: DataFrame, id_col: str, text_col: str, function, schema: str) -> DataFrame:
    """Runs ``function`` over Arrow batches with the two columns ``id`` and ``text`` (bytes)."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).mapInArrow(function, schema)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000):
    """Jobs that run inside hand texts over in batches of ``rows``, so that both sides need less memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``(ids, bytes, offsets)`` for consecutive rows of up to ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        texts = batch.column(1)
        n = len(texts)
        if not n:
            continue
        _, at, data = texts.buffers()
        at = np.frombuffer(at, dtype=np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < n:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
            yield batch.column(0).slice(row, end - row), data[at[row]:at[end]], at[row:end + 1] - at[row]
            row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of the text that holds each."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    solid = ~IS_SPACE[data]
    border = np.ones(len(data) + 1, dtype=bool)
    border[1:-1] = ~solid[:-1]
    border[offsets] = True
    starts = np.flatnonzero(solid & border[:-1])
    border[1:-1] = ~solid[1:]
    border[offsets] = True
    ends = np.flatnonzero(solid & border[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for ascending spans; by default A-Z count as a-z.

    A span's hash is a polynomial in its bytes, taken from running sums, so the
    cost does not depend on how many spans there are.
    """
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        low = int(starts[k])
        stop = max(k + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = int(ends[stop - 1])
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = starts[k:stop] - low, ends[k:stop] - low
        out[k:stop] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        k = stop
    return out


def run_hashes(data: np.ndarray, width: int, codes: np.ndarray = FOLDED_CODES) -> np.ndarray:
    """The hashes of :func:`span_hashes` for the ``width`` bytes from every position of a block."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    out = sums[width:] - sums[:-width]
    out *= down[:len(out)]
    out += np.uint64(width)
    return mix(out)
