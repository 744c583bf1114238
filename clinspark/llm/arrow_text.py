"""Texts of an Arrow batch as flat UTF-8 bytes, with words and rolling hashes computed by numpy.

Workers see a text column as one byte array plus offsets, so scans over whole texts cost a few
vector operations a byte. Batches are cut into slices of a few megabytes to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Random odd multiplier and byte values of the polynomial hash; fixed, so that every task agrees.
_RNG = np.random.default_rng(20240229)
BASE = np.uint64(int(_RNG.integers(1 << 62)) * 2 + 1)
BYTE_VALUE = _RNG.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def id_and(df: DataFrame, id_column: str, columns: str) -> StructType:
    """Schema of an operator's result: the id of its input, of whatever type, then ``columns`` as DDL."""
    return StructType([StructField(id_column, df.schema[id_column].dataType), *StructType.fromDDL(columns).fields])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its values; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows with at most ``limit`` bytes of text (one row at least), their bytes and offsets."""
    for batch in batches:
        data, at = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start), data[at[start] : at[stop]], at[start : stop + 1] - at[start]
            start = stop


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_POWERS = [powers(1 << 16), powers(1 << 16, INVERSE)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) <= n:
        _POWERS[:] = [powers(2 * n), powers(2 * n, INVERSE)]
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes, never across two texts.

    ``data`` is lower-cased already; ``is_word`` tells for each of the 256 bytes whether it belongs
    to words. Returns the first byte, the end, the 64-bit hash and the text number of each word.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    inside = np.zeros(n + 1, bool)
    inside[:n] = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < n)]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[:n], out=total[1:])
    value = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return start, end, value, np.searchsorted(offsets, start, "right") - 1


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` bytes, by its first byte."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return mix((total[width:] - total[:n]) * down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out
