"""Passages that occur more than once in a corpus, found by sorting text windows digit by digit.

Every window of the threshold length is a suffix ordered only through that length. Passes go from
the most significant digit on, and a window leaves the sort as soon as its digits are its own:

1. the window's smallest substring (by hash), which equal windows share at the same place; runs of
   windows with the same one travel as one row;
2. what 16 neighbouring windows have in common, and what they cover together;
3. the whole window.

Windows left with equal digits are exactly the repeated ones. Each pass counts keys with partial
aggregation, so a passage in a third of all texts is one key with a few partial counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.sources.tables import read_table

SEGMENT = 4 << 20
BLOCK = 16
_POSITION = np.uint64((1 << 24) - 1)


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _window_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows that share their smallest substring: text, its position, first and last window."""
    gram = max(1, length // 8)
    if len(data) < length:
        return None
    sums = T.prefix_hashes(data)
    at = np.arange(len(data) - gram + 1)
    hashes = T.span_hashes(sums, at, at + gram)
    smallest = _running_minimum((hashes & ~_POSITION) | at.astype(np.uint64), length - gram + 1)
    anchor = (smallest & _POSITION).astype(np.int64)
    inside = np.zeros(len(anchor), bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= length:
            inside[a:b - length + 1] = True
    windows = np.flatnonzero(inside)
    if not len(windows):
        return None
    chosen = anchor[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = windows[new]
    last = windows[np.append(np.flatnonzero(new)[1:], len(windows)) - 1]
    chosen = chosen[new]
    together = T.mix(T.span_hashes(sums, first, last + length) + (chosen - first).astype(np.uint64))
    return np.searchsorted(offsets, first, "right") - 1, chosen, first, last, hashes[chosen], together


def _first_digit(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                keys = rows["row"].to_numpy()
                # A long text is cut into segments that overlap by a window less one byte.
                for base in range(0, max(1, len(data)), SEGMENT):
                    part = data[base:base + SEGMENT + length - 1]
                    ends = offsets if len(data) <= SEGMENT else np.array([0, len(part)])
                    found = _window_runs(part, ends, length)
                    if found is None:
                        continue
                    text, anchor, first, last, gram, together = found
                    shift = base - ends[text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[text]), *(pa.array(x + shift) for x in (anchor, first, last)),
                         pa.array(gram.view(np.int64)), pa.array(together.view(np.int64))],
                        ["row", "anchor", "first", "last", "common", "together"])
                    if len(data) <= SEGMENT:
                        break
    return run


def _next_digit(length: int, block: int):
    """Split runs of windows into blocks aligned to their anchor and hash what each block shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, body, runs in zip(*(batch[c].to_pylist() for c in ("row", "body", "runs"))):
                sums = T.prefix_hashes(np.frombuffer(body, np.uint8))
                anchor, first, last = np.array([(r["anchor"], r["first"], r["last"]) for r in runs], np.int64).T
                low, high = (anchor - last) // block, (anchor - first) // block
                n = high - low + 1
                of = np.repeat(np.arange(len(n)), n)
                number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[of]
                latest = anchor[of] - number * block
                earliest = latest - block + 1
                a, b = np.maximum(earliest, first[of]), np.minimum(latest, last[of])
                full = (a == earliest) & (b == latest)
                tag = T.mix(number.astype(np.uint64) + np.uint64(block))
                common = T.mix(T.span_hashes(sums, latest, earliest + length) + tag)
                together = T.mix(T.span_hashes(sums, a, b + length) + tag)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(of), key)), pa.array(anchor[of]), pa.array(a), pa.array(b),
                     pa.array(common.view(np.int64)), pa.array(together.view(np.int64), mask=~full)],
                    ["row", "anchor", "first", "last", "common", "together"])
    return run


_DIGITS = "row bigint, anchor bigint, first bigint, last bigint, common bigint, together bigint"


def _sort_pass(digits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop runs whose common part is their own. Returns wholly repeated runs, and those to sort on.

    Runs that are still open may hold windows of wholly repeated ones, so one run of each such
    group stays in the sort beside them.
    """
    shared = digits.groupBy("common").agg(F.count("*").alias("n")).where("n > 1")
    left = T.stored(digits.join(shared.select("common"), "common"), "windows")
    groups = (left.where("together IS NOT NULL").groupBy("together")
              .agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one")).where("n > 1"))
    # Copies of a text have the same runs; one is enough from here on.
    marked = T.stored(left.dropDuplicates(["row", "first"]).join(groups, "together", "left").withColumns({
        "whole": F.col("n").isNotNull(), "one": F.col("one") == F.struct("row", "first")}).drop("n", "together"), "windows")
    whole, still_open = marked.where("whole"), marked.where("NOT whole")
    beside = whole.where("one").join(still_open.select("common").distinct(), "common", "left_semi")
    runs = ["row", "anchor", "first", "last"]
    return whole.select(runs), still_open.select(runs).union(beside.select(runs))


def _by_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for body, runs in zip(batch["body"].to_pylist(), batch["runs"].to_pylist()):
                joined: list[list[int]] = []
                for a, b in sorted((r["first"], r["last"] + length) for r in runs):
                    if joined and a <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], b)
                    else:
                        joined.append([a, b])
                edges = [0, *(x for span in joined for x in span), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in joined])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["row", "spans", "remaining"])
    return run


def text_key(text: str = "text") -> Column:
    """A key of a text, by which results of this module are joined to rows."""
    return F.xxhash64(T.utf8(text))


def repeated_passages(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Find every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings lie within one text and are compared in the texts as given, as UTF-8; all copies count,
    overlapping ones and those in the same text too. Returns one row per distinct text with such
    bytes: row (see ``text_key``), spans (their maximal runs) and remaining (the other bytes joined).
    Texts that are NULL, empty or shorter than ``length`` have none; repeated rows are copies of
    each other; other columns are ignored. Windows are compared by 64-bit hashes of their digits.
    """
    bodies = docs.select(text_key(text).alias("row"), T.utf8(text).alias("body"))
    whole, left = _sort_pass(bodies.mapInArrow(_first_digit(length), _DIGITS))
    held = whole.select("row").union(left.select("row")).distinct()
    texts = T.stored(bodies.join(held, "row").dropDuplicates(["row"]), "texts")
    repeated = [whole]
    for block in (min(BLOCK, max(1, length // 2)), 1):
        digits = texts.join(_by_text(left), "row").mapInArrow(_next_digit(length, block), _DIGITS)
        whole, left = _sort_pass(digits)
        repeated.append(whole)
    runs = repeated[0].union(repeated[1]).union(repeated[2]).select("row", "anchor", "first", "last")
    return texts.join(_by_text(runs), "row").mapInArrow(
        _remove(length), "row bigint, spans array<struct<start: bigint, end: bigint>>, remaining binary")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without its repeated passages of 400 bytes or more."""
    docs = read_table(spark, base, "documents")
    found = repeated_passages(docs).select(
        "row", F.size("spans").cast("bigint").alias("spans"), F.sha2("remaining", 256).alias("remaining"),
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("removed"))
    body = T.utf8("text")
    return (docs.select("doc_id", text_key().alias("row"), F.octet_length(body).cast("bigint").alias("n_bytes"),
                        F.sha2(body, 256).alias("whole")).join(found, "row", "left")
            .select("doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("spans", F.lit(0)).alias("n_spans"), F.coalesce("remaining", "whole").alias("kept_sha256")))
