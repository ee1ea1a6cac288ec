"""Text as bytes inside tasks: words, substring hashes and bounded slices of a batch.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Everything here works on numpy arrays over the UTF-8 bytes of many texts at once; Spark
decides which texts a task sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.session import scratch_path

SLICE_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)
# A random 64-bit value per byte; the second table gives A-Z the values of a-z.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, _MASK, 256, dtype=np.uint64, endpoint=True)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = FOLDED_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, NULL as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, compressed, and read back; ``options`` go to the writer."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of a job as soon as it ends; for jobs that run once."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Inside, jobs hand their rows to Python in batches of about ``size`` bytes, however long the texts are."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash multiplier and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = 1 << int(n).bit_length()
        grown = [np.full(size + 1, np.uint64(base)) for base in (_MULTIPLIER, _INVERSE)]
        for g in grown:
            g[0] = 1
        _powers, _inverses = (np.cumprod(g, dtype=np.uint64) for g in grown)
    return _powers[: n + 1], _inverses[: n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0][:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal bytes give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts in order; ``first[i]`` is the first word of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that lie in ``data`` between consecutive ``offsets``."""
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | cut))
    end = np.flatnonzero(before & (~after | cut))
    return Words(start, end, np.searchsorted(start, offsets))


def word_hashes(data: np.ndarray, words: Words, values: np.ndarray = FOLDED_VALUES) -> np.ndarray:
    """A 64-bit hash of each word; by default A-Z count as a-z. Works in bounded stretches."""
    out = np.empty(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        low = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, low + SLICE_BYTES, "right")))
        sums = prefix_hashes(data[low:words.end[to - 1]], values)
        out[at:to] = span_hashes(sums, words.start[at:to] - low, words.end[at:to] - low)
        at = to
    return out


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of ``batch`` in runs of about ``size`` bytes of the binary ``column``: rows, bytes, offsets.

    A text longer than that comes alone and whole.
    """
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    total = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        base = total[at] - lengths[at]
        to = max(at + 1, int(np.searchsorted(total, base + size, "right")))
        rows = batch.slice(at, to - at)
        values = rows[column].to_pylist()
        data = np.frombuffer(b"".join(v or b"" for v in values), np.uint8)
        yield rows, data, np.concatenate(([0], total[at:to] - base))
        at = to


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of one holder of each distinct key, and for every key the number of its holder."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number
