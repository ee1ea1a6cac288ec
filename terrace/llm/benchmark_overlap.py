"""Benchmark passages inside documents, found with a broadcast hash set of word windows.

Both sides are reduced to words: runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased. Every window of ten consecutive benchmark words goes into a hash set that each task
holds, and so does every shorter run inside a window. Tasks look up the run at every sixth word of
a document, since each window around must hold one of them; only where a run is known are whole
windows spelled out and compared. Everything is built-in expressions, so the scan stays in the JVM.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir
from terrace.sources.tables import read_table

WINDOW_WORDS = 10
# Windows broadcast at once, in bytes. A larger benchmark is scanned for in several blocks.
BLOCK_BYTES = 128 << 20
# What a window takes besides its text, its shorter runs included.
ROW_BYTES = 600
# Runs looked up together; they share one copy of their words.
RUNS_PER_PIECE = 10
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    """The words of a text in their own case; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SEPARATOR + "+"), "")


def _spelled(words: Column, at: Column, width: Column | int) -> Column:
    """``width`` words from ``at`` on, A-Z lower-cased."""
    run = F.array_join(F.slice(words, at + 1, width), " ")
    return F.translate(run, string.ascii_uppercase, string.ascii_lowercase)


def _run(width: int) -> tuple[int, int]:
    """Words in a run, and the step between runs so that every window of ``width`` holds one whole."""
    run = (width + 1) // 2
    return run, width - run + 1


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW_WORDS, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Distinct windows of all items: window, width (in words), items (sorted ids as text).

    An item with fewer than ``length`` words, but at least one, is one window.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), _words(F.col(text)).alias("words"))
    width = F.least(F.size("words"), F.lit(length))
    windows = items.where(F.size("words") > 0).select("item", width.alias("width"),
                                                      "words", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at"))
    return windows.groupBy(_spelled(F.col("words"), F.col("at"), F.col("width")).alias("window"), "width").agg(
        F.sort_array(F.collect_set("item")).alias("items"))


def _hits(words: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Where windows of ``width`` words stand in the documents: KEY, start, end, item_set."""
    run, step = _run(width)
    held = windows.where(F.col("width") == width)
    # Full lower-casing is faster and finds at least as much; whole windows are compared exactly.
    runs = held.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(width - run)), lambda at: F.lower(
        F.array_join(F.slice(F.split("window", " "), at + 1, run), " ")))).alias("run")).distinct()
    # Long texts go piece by piece. A piece holds its windows whole.
    size = RUNS_PER_PIECE * step
    piece = lambda at: F.struct(at.alias("start"), F.slice("words", at + 1, size + width - 1).alias("words"))
    starts = F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width, F.lit(size)))
    pieces = words.select(*KEY, F.explode(F.transform(starts, piece)).alias("piece"))
    pieces = pieces.select(*KEY, F.col("piece.start").alias("start"), F.col("piece.words").alias("words"))
    spelled = lambda at: F.struct(at.alias("at"), F.lower(F.array_join(F.slice("words", at + 1, run), " ")).alias("run"))
    looked_up = pieces.select(*KEY, "start", "words", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - run, F.lit(step)), spelled)).alias("r"))
    known = looked_up.select(*KEY, "start", "words", F.col("r.at").alias("at"), F.col("r.run").alias("run")).join(
        F.broadcast(runs), "run", "left_semi")
    first, last = F.greatest(F.col("at") + run - width, F.lit(0)), F.least("at", F.size("words") - width)
    around = known.where(first <= last).select(*KEY, "start", "words", F.explode(F.sequence(first, last)).alias("at"))
    spelled_out = around.select(*KEY, (F.col("start") + F.col("at")).alias("start"),
                                _spelled(F.col("words"), F.col("at"), width).alias("window"))
    return spelled_out.join(F.broadcast(held.select("window", "item_set")), "window").select(
        *KEY, "start", (F.col("start") + width).alias("end"), "item_set")


def _row_key(doc_id: str, text: str) -> list[Column]:
    """Columns that tell rows apart by id and text; equal rows have equal results."""
    return [F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"),
            F.xxhash64(F.lit("second"), F.col(text)).alias("text_check")]


KEY = ["id", "text_hash", "text_check"]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The benchmark passages of each document that has any.

    Returns id, text_hash, text_check (naming a document by its id and text), passages (structs
    of first word and the word after the last, in order, never touching) and items (sorted ids
    of the items that share a window with it). NULL and empty texts, an empty benchmark and items
    without words give no rows; repeated rows of ``docs`` give one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, length, item_id, item_text)
    # Neighbouring windows mostly share their items, so a document names each set of items once.
    windows = windows.withColumn("item_set", F.md5(F.to_json("items"))).checkpoint()
    found = windows.agg(F.sum(F.octet_length("window") + ROW_BYTES).alias("size"), F.collect_set("width").alias("widths")).first()
    blocks = -(-(found["size"] or 0) // block_bytes)
    words = docs.select(*_row_key(doc_id, text), _words(F.col(text)).alias("words"))
    hits = []
    for block in range(blocks):
        held = windows if blocks == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        hits += [_hits(words, held, width) for width in sorted(found["widths"])]
    if not hits:
        nothing = "passages array<struct<start:int,end:int>>, items array<string>"
        return docs.select(*_row_key(doc_id, text)).where("false").select(
            *KEY, *[F.lit(None).cast(c.split(" ", 1)[1]).alias(c.split(" ", 1)[0]) for c in nothing.split(", ")])
    hits = reduce(DataFrame.unionAll, hits).distinct().checkpoint()
    order = Window.partitionBy(*KEY).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start"), 0).otherwise(1)
    passages = hits.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(order)).groupBy(
        *KEY, "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    passages = passages.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"))
    # The sets of a block-sized benchmark fit a broadcast like its windows.
    sets = windows.select("item_set", "items").dropDuplicates(["item_set"])
    named = hits.select(*KEY, "item_set").distinct().join(F.broadcast(sets) if blocks == 1 else sets, "item_set")
    items = named.select(*KEY, F.explode_outer("items").alias("item")).groupBy(*KEY).agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"i.{k}")) for k in KEY]
    return passages.alias("p").join(items.alias("i"), same).select("p.*", "i.items")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, doc_id: str = "doc_id",
                      text: str = "text", **names) -> DataFrame:
    """How much of each document also stands in the benchmark.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside benchmark windows),
    passages and items (empty if none). NULL or empty text has no words; other columns are ignored.
    """
    found = benchmark_passages(docs, benchmark, length, doc_id, text, **names)
    rows = docs.select(*_row_key(doc_id, text), F.size(_words(F.col(text))).cast("bigint").alias("n_words"))
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"f.{k}")) for k in KEY]
    joined = rows.alias("d").join(found.alias("f"), same, "left")
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    none = found.schema["passages"].dataType.simpleString()
    return joined.select(F.col("d.id").alias("doc_id"), "n_words", F.coalesce(hit, F.lit(0)).alias("n_hit"),
                         F.coalesce("passages", F.array().cast(none)).alias("passages"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, whole: bool = False, length: int = WINDOW_WORDS,
                          doc_id: str = "doc_id", text: str = "text", **names) -> DataFrame:
    """``docs`` without benchmark passages, or (``whole``) without the documents that hold any.

    A passage goes with the separators before each of its words; all other text, all columns and
    clean rows stay as they are. Names of columns never clash with those used here.
    """
    found = benchmark_passages(docs, benchmark, length, doc_id, text, **names)
    rows = docs.select(*_row_key(doc_id, text), F.struct("*").alias("row"))
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"f.{k}")) for k in KEY]
    if whole:
        return rows.alias("d").join(found.alias("f"), same, "left_anti").select("row.*")
    body = F.col("row").getField(text)
    pieces = F.regexp_extract_all(body, F.lit(f"({SEPARATOR}*{LETTER}+)"), 1)
    inside = lambda at: F.exists("passages", lambda p: (p["start"] <= at) & (at < p["end"]))
    kept = F.array_join(F.filter(pieces, lambda _, at: ~inside(at)), "")
    cut = F.concat(kept, F.regexp_extract(body, SEPARATOR + r"*\z", 0))
    new = F.when(F.col("passages").isNull(), body).otherwise(cut)
    return rows.alias("d").join(found.alias("f"), same, "left").select(
        F.col("row").withField(f"`{text}`", new).alias("row")).select("row.*")


def document_benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = benchmark_overlap(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
