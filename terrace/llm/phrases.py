"""Phrases whose words belong together, counted with dynamic itemset counting.

The documents are dealt into shards, which are scanned in turn, again and again. Words are counted
from the first scan on. A longer phrase joins as soon as its first and its last words, all but one,
have both reached the threshold, and is done when it has seen every shard once. So all lengths are
counted side by side, and most phrases never: a phrase is only as common as its parts.

While they are counted, phrases go by 64-bit keys, as most turn out to be rare. Phrases that share a
key are counted together, so none that is common can be missed. A last scan spells the phrases
whose keys reached the threshold and counts them by their words, so all counts are exact.

Which phrases have reached the threshold travels to the tasks in tables of fixed size. Two phrases
that share a slot may start to count phrases that are too rare in the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.session import scratch_path
from terrace.sources.tables import read_table

MOST_WORDS = 4
# More shards start longer phrases earlier, but their counts are merged more often.
SHARDS = 2
SLOT_BITS = 22
NEVER = 255
# Bytes worked on together; hash tables of the text grow in powers of two.
STRETCH = 950 << 10
# Bytes of text that reach a task at a time, and counts that leave it at a time.
BATCH = 4 << 20
ROWS = 1 << 16
# Keys that a task gathers before it adds them up.
POOL = 1 << 20
SPACE, BREAK = 32, 10
# A-Z to a-z, tabs to spaces, and everything that ends a piece to a line feed.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[9] = SPACE
FOLDED[[10, 11, 12, 13, *b".,;:!?"]] = BREAK
KEY_COUNTS = "key bigint, words int, since int, n bigint"
COUNTS = "lang string, phrase string, words int, n bigint"


def _stretches(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Folded bytes of all texts in stretches that end where a piece does; words are one space apart."""
    waiting, size = [], 0
    for text in [*texts, None]:
        if text is not None:
            waiting += [text, b"\n"]
            size += len(text) + 1
        if not size or (text is not None and size < STRETCH):
            continue
        data = FOLDED[np.frombuffer(b"".join(waiting), np.uint8)]
        repeated = data == SPACE
        repeated[1:] &= data[:-1] == SPACE
        repeated[0] = False
        data, at = data[~repeated], 0
        ends = np.flatnonzero(data == BREAK) + 1
        while at < len(data):
            to = ends[min(np.searchsorted(ends, at + STRETCH), len(ends) - 1)]
            yield data[at:to]
            at = to
        waiting, size = [], 0


def _language_stretches(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Each language of a batch with the stretches of its texts."""
    langs, bodies = batch["lang"].to_pylist(), batch["body"].to_pylist()
    for name in sorted(set(langs)):
        for data in _stretches([b for l, b in zip(langs, bodies) if l == name]):
            yield name, data


class _Phrases:
    """The words of one stretch of a language, and the phrases that they form."""

    def __init__(self, lang: str, data: np.ndarray):
        inside = np.concatenate(([False], (data != SPACE) & (data != BREAK), [False]))
        self.data = data
        self.start, self.end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        self.piece = np.cumsum(data == BREAK, dtype=np.int32)[self.start]
        self.sums = T.prefix_hashes(data)
        self.seed = np.uint64(int.from_bytes(lang.encode()[:64], "little") * 0x9E3779B97F4A7C15 & T._MASK)

    def at(self, words: int) -> np.ndarray:
        """The first words of all phrases of so many words within one piece."""
        return np.flatnonzero(self.piece[words - 1:] == self.piece[:max(0, len(self.piece) - words + 1)])

    def keys(self, first: np.ndarray, words: int) -> np.ndarray:
        """A 64-bit key of each phrase; its leading bits are the phrase's slot."""
        return T.span_hashes(self.sums, self.start[first], self.end[first + words - 1]) ^ self.seed

    def known(self, first: np.ndarray, words: int, since: list[np.ndarray]) -> np.ndarray:
        """The step after which each phrase had reached the threshold."""
        return since[words][(self.keys(first, words) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]

    def spelled(self, first: np.ndarray, words: int) -> pa.StringArray:
        start, size = self.start[first], self.end[first + words - 1] - self.start[first]
        offsets = np.concatenate(([0], np.cumsum(size)))
        body = self.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(body))


def _running(found: _Phrases, step: int, shards: int, since: list[np.ndarray], lengths: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """The phrases that are being counted in this step: number of words, first step, keys."""
    for words in lengths:
        first = found.at(words)
        if words == 1:
            yield 1, 0, found.keys(first, 1)
            continue
        parts = found.known(np.arange(max(0, len(found.start) - words + 2)), words - 1, since)
        begun = np.maximum(parts[first], parts[first + 1])
        for s in range(max(1, step - shards + 1), step + 1):
            yield words, s, found.keys(first[begun == s], words)


def _added_up(pool: dict[tuple[int, int], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How often each key stands in the pool."""
    for (words, since), keys in pool.items():
        keys = np.sort(np.concatenate(keys))
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        same = [pa.array(np.full(len(new), v, np.int32)) for v in (words, since)]
        yield from pa.table([pa.array(keys[new].view(np.int64)), *same, pa.array(np.diff(new, append=len(keys)))],
                            ["key", "words", "since", "n"]).to_batches(ROWS)


def _unpacked(tables: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(t), np.uint8) for t in tables]


def count_phrases(docs: DataFrame, least: int = 30, shards: int = SHARDS, text: str = "text", lang: str = "lang") -> DataFrame:
    """Exact counts of all phrases of one to four words that occur ``least`` times or more in a language.

    Returns lang, phrase, words, n. The row with an empty phrase holds the number of all words.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    dealt = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), T.utf8(text).alias("body"),
                        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").parquet(f"{folder}/texts", compression="zstd")
    texts = spark.read.schema("lang string, body binary, shard int").parquet(f"{folder}/texts")
    since = [np.full(1 << SLOT_BITS, NEVER, np.uint8) for _ in range(MOST_WORDS + 1)]
    counts = spark.createDataFrame([], KEY_COUNTS)
    for step in count():
        open_since = [bool(((s <= step) & (s > step - shards)).any()) for s in since]
        lengths = [1] * (step < shards) + [w for w in range(2, MOST_WORDS + 1) if open_since[w - 1]]
        # The tables are mostly empty, so little travels.
        shared = spark.sparkContext.broadcast([zlib.compress(s.tobytes(), 1) for s in since])
        if not lengths:
            break

        def scan(batches: Iterator[pa.RecordBatch], step=step, lengths=lengths, shared=shared) -> Iterator[pa.RecordBatch]:
            known, pool, size = _unpacked(shared.value), {}, 0
            for batch in batches:
                for name, data in _language_stretches(batch):
                    for words, begun, keys in _running(_Phrases(name, data), step, shards, known, lengths):
                        if len(keys):
                            pool.setdefault((words, begun), []).append(keys)
                            size += len(keys)
                    if size >= POOL:
                        yield from _added_up(pool)
                        pool, size = {}, 0
            yield from _added_up(pool)

        scanned = texts.where(F.col("shard") == step % shards).select("lang", "body").mapInArrow(scan, KEY_COUNTS)
        total = counts.unionAll(scanned).groupBy("key", "words", "since").agg(F.sum("n").alias("n"))
        # Phrases that have seen all shards are settled; the rare ones are dropped.
        running = F.col("since") > step + 1 - shards
        with T.shuffles_freed(spark), T.batches_of(spark, BATCH):
            total.where(running | (F.col("n") >= least)).write.parquet(f"{folder}/counts-{step}")
        counts = spark.read.parquet(f"{folder}/counts-{step}")
        shared.destroy()
        for words, slots in _reached(counts.where(F.col("n") >= least)):
            since[words][slots[since[words][slots] == NEVER]] = step + 1

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _unpacked(shared.value)
        for batch in batches:
            for name, data in _language_stretches(batch):
                found = _Phrases(name, data)
                counted = [pa.table({"phrase": [""], "n": [len(found.start)]})]
                for words in range(1, MOST_WORDS + 1):
                    first = found.at(words)
                    first = first[found.known(first, words, known) != NEVER]
                    phrases = pa.table({"phrase": found.spelled(first, words)})
                    counted.append(phrases.group_by("phrase", use_threads=False).aggregate([([], "count_all")]).rename_columns(["phrase", "n"]))
                for words, t in enumerate(counted):
                    t = t.append_column("lang", pa.array([name] * len(t), pa.string()))
                    t = t.append_column("words", pa.array(np.full(len(t), words, np.int32)))
                    yield from t.select(["lang", "phrase", "words", "n"]).to_batches(ROWS)

    exact = texts.select("lang", "body").mapInArrow(spell, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    with T.shuffles_freed(spark), T.batches_of(spark, BATCH):
        exact.where((F.col("n") >= least) | (F.col("words") == 0)).write.parquet(f"{folder}/phrases")
    shared.destroy()
    return spark.read.parquet(f"{folder}/phrases")


def _reached(frequent: DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """The slots of phrases by their number of words; 64 slots travel as one number."""
    placed = frequent.select("words", F.shiftrightunsigned("key", 64 - SLOT_BITS).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("slot") % 64).cast("int"))
    packed = placed.groupBy("words", F.floor(F.col("slot") / 64).alias("block")).agg(F.bit_or(bit).alias("bits")).toPandas()
    for words, rows in packed.groupby("words"):
        bits = np.unpackbits(rows["bits"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, at = np.nonzero(bits)
        yield int(words), rows["block"].to_numpy(np.int64)[row] * 64 + at


def _exact(expression: str) -> Column:
    """Integer arithmetic on counts beyond 64 bits."""
    for name in ("a", "l", "r", "longer"):
        expression = expression.replace(f"[{name}]", f"cast({name} as decimal(19,0))")
    return F.expr(expression)


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, shards: int = SHARDS, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``most`` phrases of two to four words per language that hold together best.

    A phrase with count a is cut into two parts with counts l and r where 2000000 * a / (l + r) is
    smallest; that, rounded down, is its score. Phrases that a longer one holds in at least 80 % of
    their occurrences are left out. Words are separated by spaces and tabs; punctuation and line
    ends separate pieces, which no phrase crosses. A-Z count as a-z, NULL lang is ``und``, NULL and
    empty texts have no words; repeated rows count again. No frequent phrases give no rows.
    Returns lang, rank, phrase, a, l, r, n (words of the language), score.
    """
    counts = count_phrases(docs, least, shards, text, lang)
    known = counts.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    phrases = known.where("words > 1")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "tail", F.expr("substring(phrase, length(head) + 2)"))
    part = lambda name, size: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(size))
    scored = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).withColumn(
        "score", _exact("cast(2000000 as decimal(7,0)) * [a] div ([l] + [r])"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    held = phrases.where("words > 2").select("lang", "words", F.split("phrase", " ").alias("w"), "a").select(
        "lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1), lambda at: F.array_join(
            F.slice("w", at, F.col("size")), " "))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | _exact("100 * [longer] < 80 * [a]")).drop("longer")
    # The best of each share of a language first, so no task sorts a whole language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = own.withColumn("share", share).withColumn("place", F.row_number().over(
        Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("place") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    totals = counts.where("words = 0").select("lang", "n")
    return best.where(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, base, "documents"))
