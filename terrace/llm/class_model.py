"""A class-based bigram language model and the log-probability of every text under it.

A word's probability is that of its class after the class before it, times its share of its class.
Exchange clustering finds the classes: words move, a part at a time, to the class in which their
neighbours are most likely. Tasks choose the classes, each from all neighbours of its words.

The counts of all words stay in a table. Words with more than a tiny share of all tokens have
classes and travel with the tasks; tokens of the others meet their counts in a join, so scores rest
on exact counts of the whole corpus. These rare words share one class with unseen ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.llm.languages import id_remainder
from terrace.sources.tables import read_table

SLICE_BYTES = 4 << 20
# Words with at least this share of all tokens travel with the tasks; there are no more than its
# inverse, and in natural text about a twentieth of that.
COMMON_SHARE = 2 ** -21
HELD_SLICES = 4
SUMMING_TASKS = 8
# Pairs of neighbours in one row, or all of one word if it has more: at most two with every word
# that travels with the tasks.
PACKED_PAIRS = 1 << 16
# Pairs of neighbours that a task works on at once. Each may be another word, with sums for all classes.
STRETCH_PAIRS = 1 << 14
CLASSES = 64
ROUNDS = 6
ADDED = 0.1
END = np.uint64(1)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by ``END``, and where each text begins and ends."""
    words = T.find_words(data, offsets)
    return np.insert(T.word_hashes(data, words), words.first[1:], END), words.first + np.arange(len(offsets))


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among sorted ones, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def count_words(bodies: DataFrame) -> DataFrame:
    """(word, n): how often each token, by its hash, stands in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in T.slices(batch, "body", SLICE_BYTES):
                hashes, _ = _tokens(data, offsets)
                one, order = T.distinct(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[one].view(np.int64)), pa.array(np.bincount(order))], ["word", "n"])

    return bodies.select("body").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _neighbours(bodies: DataFrame, words: np.ndarray) -> DataFrame:
    """(word, other, n) as arrays in binary columns, with all neighbours of a word in one row, each once.

    Only the start, the end and other words, which never move, are spread over all rows.

    0 is the start, 1 any other word, then ``words``. ``other`` is the next token, or the inverted
    bits of the one before.
    """
    size = len(words) + 2
    names = ["word", "other", "n"]

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, order = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        n = pa.array(np.bincount(order, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int32))
        a, b = (x.astype(np.int32) for x in np.divmod(pairs, size))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), n], names)
        yield pa.RecordBatch.from_arrays([pa.array(b), pa.array(~a), n], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for _, data, offsets in T.slices(batch, "body", SLICE_BYTES):
                hashes, first = _tokens(data, offsets)
                number = _place(words, hashes) + 2
                before = np.concatenate(([0], number[:-1]))
                before[first[:-1]] = 0
                held.append(np.unique(before * size + number, return_counts=True))
                if len(held) == HELD_SLICES:
                    yield from rows(held)
                    held = []
        if held:
            yield from rows(held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs come in the order of their words, so only those of the last word wait for more.
        held = [np.zeros(0, kind) for kind in (np.int32, np.int32, np.int64)]
        for batch in batches:
            held = [np.concatenate((h, batch[c].to_numpy())) for h, c in zip(held, names)]
            if len(held[0]) >= PACKED_PAIRS:
                done = int(np.searchsorted(held[0], held[0][-1]))
                if done:
                    yield pa.RecordBatch.from_arrays([pa.array([h[:done].tobytes()], pa.binary()) for h in held], names)
                    held = [h[done:] for h in held]
        if len(held[0]):
            yield pa.RecordBatch.from_arrays([pa.array([h.tobytes()], pa.binary()) for h in held], names)

    spread = F.when(F.col("word") < 3, F.col("other"))
    return (bodies.select("body").mapInArrow(count, "word int, other int, n int")
            .withColumn("spread", spread).repartition("word", "spread")
            .groupBy("word", "spread", "other").agg(F.sum("n").alias("n"))
            .sortWithinPartitions("word").select(*names)
            .mapInArrow(pack, "word binary, other binary, n binary"))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Stretches of (word, other, n) that end where a word does."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = [np.frombuffer(batch[c][i].as_buffer(), kind) for c, kind in (("word", np.int32), ("other", np.int32), ("n", np.int64))]
            word, at = row[0], 0
            while at < len(word):
                to = int(np.searchsorted(word, word[min(at + STRETCH_PAIRS, len(word)) - 1], "right"))
                yield [x[at:to] for x in row]
                at = to


def _between(neighbours: DataFrame, classes: np.ndarray, count: int) -> np.ndarray:
    """How often each class stands before each class; tasks add up whole tables of sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count * count)
        for word, other, n in _unpack(batches):
            after = other >= 0
            total += np.bincount(classes[word[after]] * count + classes[other[after]], n[after], count * count)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count * count)
        for batch in batches:
            for sums in batch["sums"].to_pylist():
                total += np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    found = neighbours.mapInArrow(run, "sums binary").repartition(SUMMING_TASKS).mapInArrow(add, "sums binary").collect()
    return sum((np.frombuffer(r["sums"]) for r in found), np.zeros(count * count)).reshape(count, count)


def _best_classes(neighbours: DataFrame, classes: np.ndarray, between: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Every second word, and the class under which its neighbours' classes are most likely."""
    count = len(between)
    between = between + 0.01
    # What a neighbour of each class says for each class of the word: first those after it.
    says = np.concatenate((np.log(between / between.sum(axis=1)[:, None]).T, np.log(between / between.sum(axis=0)[None, :])))[:, 3:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, other, n in _unpack(batches):
            moving = (word >= 3) & (word % 2 == part)
            word, other, n = word[moving], other[moving], n[moving]
            side = np.where(other >= 0, classes[np.maximum(other, 0)], count + classes[np.maximum(~other, 0)])
            one, order = np.unique(word, return_inverse=True)
            sums = np.bincount(order * 2 * count + side, n, len(one) * 2 * count).reshape(len(one), 2 * count)
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(3 + (sums @ says).argmax(axis=1))], ["word", "class"])

    found = neighbours.mapInArrow(run, "word int, class bigint").toPandas()
    return found["word"].to_numpy(int), found["class"].to_numpy(int)


def exchange_classes(neighbours: DataFrame, words: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Assign words to classes and return (class of each word, counts of class after class).

    Classes 0, 1 and 2 hold the start, all other words and the end. In each round every second word
    moves to the class under which its neighbours' classes are most likely.
    """
    count = classes + 3
    of = np.concatenate(([0, 1], 3 + np.arange(words) % classes))
    if words:
        of[2] = 2  # the end sorts before all words
    between = _between(neighbours, of, count)
    for step in range(rounds if words > 1 else 0):
        word, best = _best_classes(neighbours, of, between, step % 2)
        of[word] = best
        between = _between(neighbours, of, count)
    return of, between


@dataclass(frozen=True)
class ClassModel:
    """What tasks need to score texts. ``common`` is sorted; its last two rows of values are the
    class and the log10 share in the class, which is 0 in the class of other words."""

    common: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    share: np.ndarray
    follows: np.ndarray
    tokens: int
    distinct: int
    other_tokens: int
    other_distinct: int


def train(bodies: DataFrame, counts: DataFrame) -> ClassModel:
    """Fit the model to all texts of ``bodies``, whose tokens ``counts`` has counted."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.where(F.col("n") >= total["n"] * COMMON_SHARE).toPandas().sort_values(["n", "word"], ascending=[False, True])
    word, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    words = np.union1d(word, [END]) if len(word) else word
    of, between = exchange_classes(T.stored(_neighbours(bodies, words), "neighbours"), len(words))
    order = np.argsort(word)
    word, n = word[order], n[order]
    at = _place(words, word)
    classes = np.where(at >= 0, of[at + 2], 1)
    sizes = np.bincount(classes, n, len(between))
    own = classes != 1
    share = np.where(own, np.log10(np.maximum(n, 1) / np.maximum(sizes[classes], 1)), 0.0)
    between = between[:, 1:] + ADDED  # nothing is followed by a start
    follows = np.column_stack((np.zeros(len(between)), np.log10(between / between.sum(axis=1, keepdims=True))))
    return ClassModel(word, n, classes, share, follows, total["n"], total["v"],
                      total["n"] - int(n[own].sum()), total["v"] - int(own.sum()))


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs`` with a class-based model learned from ``training``.

    Tokens are words, A-Z as a-z, then one end. Returns one row per row of ``docs``: doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability by word
    counts alone, 0.1 added to each and to one unseen word) and score (by the class model). A NULL
    or empty text is one end. Repeated rows get equal scores, a row without an id keeps its NULL id,
    an empty table gives no rows, an empty ``training`` gives finite scores with nothing known, and
    other columns are ignored. Words are told apart by 64-bit hashes.
    """
    learned = training.select(T.utf8(text).alias("body"))
    counts = T.stored(count_words(learned), "word-counts")
    model = train(learned, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body", SLICE_BYTES):
                hashes, first = _tokens(data, offsets)
                at = _place(model.common, hashes)
                known = at >= 0
                place = np.where(known, at, 0)
                classes = np.where(known, model.classes[place], 1) if len(model.common) else np.ones(len(at), int)
                before = np.concatenate(([0], classes[:-1]))
                before[first[:-1]] = 0
                plain, score = np.zeros(len(at)), model.follows[before, classes]
                plain[known] = np.log10(model.counts[at[known]] + ADDED)
                score[known] += np.where(classes[known] == 1, plain[known], model.share[at[known]])
                per_text = lambda x: np.add.reduceat(x, first[:-1]) if len(x) else np.zeros(0)
                key = rows["row"].to_numpy()
                text = np.repeat(np.arange(len(key)), np.diff(first))[~known]
                one, order = T.distinct(T.mix(hashes[~known] + T.mix(text.astype(np.uint64) + np.uint64(7))))
                none, zeros = pa.nulls(len(one), pa.int64()), pa.array(np.zeros(len(one)))
                # A text's own row carries what is settled here; the others ask for a rare word's count.
                yield pa.RecordBatch.from_arrays([
                    rows["row"], rows["doc_id"], rows["row"], pa.array(np.zeros(len(key), np.int64)), pa.array(np.diff(first)),
                    pa.array(per_text(known.astype(np.int64)).astype(np.int64)), pa.array(per_text((classes == 1).astype(np.int64)).astype(np.int64)),
                    pa.array(per_text(plain)), pa.array(per_text(score))], names)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key[text[one]]), none, pa.array(hashes[~known][one].view(np.int64)), pa.array(np.bincount(order, minlength=len(one))),
                    none, none, none, zeros, zeros], names)

    names = ["row", "doc_id", "word", "times", "n_tokens", "n_known", "n_other", "plain", "score"]
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), T.utf8(text).alias("body"))
             .mapInArrow(run, "row bigint, doc_id bigint, word bigint, times bigint, n_tokens bigint, n_known bigint, "
                              "n_other bigint, plain double, score double"))
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)
    sums = parts.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        F.sum("n_other").alias("n_other"), F.sum(F.col("plain") + rare).alias("plain"), F.sum(F.col("score") + rare).alias("score"))
    whole = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    other = float(np.log10(model.other_tokens + ADDED * (model.other_distinct + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                       (F.col("plain") - F.col("n_tokens") * whole).alias("base_score"),
                       (F.col("score") - F.col("n_other") * other).alias("score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model learned from nine tenths of them."""
    docs = read_table(spark, base, "documents")
    held_out = id_remainder("doc_id", 10) == 0
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
