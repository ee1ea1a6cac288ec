"""The languages of a text as a mixture of character n-gram models.

Each known language has a model of three-byte sequences. Expectation-maximisation over a text's
words gives the share of every language in it; the set of languages is the one whose likelihood,
less a penalty for each language, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.sources.tables import read_table

BUCKETS = 1 << 16
STEPS = 5
SMOOTHING = 0.5
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[T.IS_SPACE] = 32
_LETTER = np.isin(_FOLD, range(97, 123))


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each byte; A-Z count as a-z, all white space as a space."""
    padded = np.concatenate(([32], _FOLD[data], [32])).astype(np.uint32)
    mixed = (padded[:-2] * 961 + padded[1:-1] * 31 + padded[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.int64)


def learn_languages(labelled: DataFrame, lang: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Count n-grams of all texts by label: the labels, and log10 probabilities (bucket, label).

    Only the counts, at most one for each label and bucket, reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                grams = _grams(data)
                labels = np.array(rows["lang"].to_pylist())
                of = np.repeat(labels, np.diff(offsets))
                for label in set(labels.tolist()):
                    totals[label] = totals.get(label, 0) + np.bincount(grams[of == label], minlength=BUCKETS)
        for label, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at)), pa.array(at), pa.array(n[at], pa.int64())],
                                             ["lang", "bucket", "n"])

    found = (labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), T.utf8(text).alias("body"))
             .mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    labels = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(labels)), SMOOTHING)
    for i, label in enumerate(labels):
        own = found[found["lang"] == label]
        counts[own["bucket"], i] += own["n"]
    return labels, np.log10(counts / counts.sum(axis=0)).astype(np.float32)


def _shares(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood of its words."""
    n = np.maximum(np.diff(first), 1)
    text = np.repeat(np.arange(len(n)), np.diff(first))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    filled = np.flatnonzero(np.diff(first))
    for step in range(STEPS + 1):
        joint = likelihood * share[text]
        total = np.maximum(joint @ np.ones((joint.shape[1], 1)), 1e-30)
        if step == STEPS:
            break
        share[filled] = np.add.reduceat(joint / total, first[filled], axis=0) / n[filled, None]
    fit = np.zeros(len(n))
    fit[filled] = np.add.reduceat(np.log(total[:, 0]), first[filled])
    return share, fit


def mixtures(data: np.ndarray, offsets: np.ndarray, model: np.ndarray) -> np.ndarray:
    """The share of each language in each text; zero for languages outside the chosen set."""
    words = T.find_words(data, offsets)
    best = np.zeros((len(offsets) - 1, model.shape[1]))
    if not len(words.start) or not model.shape[1]:
        return best
    grams = _grams(data)
    one, order = T.distinct(T.word_hashes(data, words))
    start, n = words.start[one], (words.end - words.start)[one]
    inside = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
    score = np.add.reduceat(model[grams[inside]], np.cumsum(n) - n, axis=0).astype(np.float64)
    likelihood = 10 ** (score - score.max(axis=1, keepdims=True))[order]
    share, most = _shares(likelihood, words.first, np.ones_like(best))
    order = np.argsort(-share, axis=1, kind="stable")
    top = order[:, 0]
    best[np.arange(len(best)), top] = 1
    alone = np.log(np.maximum(likelihood[np.arange(len(likelihood)), np.repeat(top, np.diff(words.first))], 1e-30))
    highest = np.bincount(words.text(), alone, len(best))
    penalty = np.log(np.maximum(np.diff(words.first), 2)) / 2
    # No set fits better than all languages together, so most texts are settled here.
    open_texts = np.flatnonzero(highest < most - penalty)
    if len(open_texts):
        n = np.diff(words.first)[open_texts]
        first = np.concatenate(([0], np.cumsum(n)))
        own = likelihood[np.arange(first[-1]) + np.repeat(words.first[open_texts] - first[:-1], n)]
        rank = np.argsort(order[open_texts], axis=1)
        reached = highest[open_texts]
        for size in range(2, model.shape[1] + 1):
            share, fit = _shares(own, first, (rank < size).astype(float))
            fit -= penalty[open_texts] * (size - 1)
            better = fit > reached
            reached[better] = fit[better]
            best[open_texts[better]] = share[better]
    return best


def identify_languages(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """Find the languages of every text with models learned from the ``labelled`` texts.

    Returns one row per row of ``docs``: doc_id, lang_pred (the language with the largest share),
    score (that share) and languages (all of the chosen set with their shares). A text that is NULL
    or has no letter, or any text if no labelled one has a letter, is ``und`` with score 0. Equal
    shares go to the first label in sorted order. Repeated rows get equal results, a row without an
    id keeps its NULL id, an empty table gives no rows, and other columns are ignored.
    """
    labels, model = learn_languages(labelled, lang, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                share = mixtures(data, offsets, model)
                letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
                known = letters[offsets[1:]] > letters[offsets[:-1]]
                for i in np.flatnonzero(~known):
                    known[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
                known &= share.sum(axis=1) > 0
                top = share.argmax(axis=1) if labels else np.zeros(len(known), int)
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array([labels[t] if k else UNKNOWN for t, k in zip(top, known)]),
                    pa.array([min(1.0, float(share[i, t])) if k else 0.0 for i, (t, k) in enumerate(zip(top, known))]),
                    pa.array([[{"lang": labels[j], "share": float(share[i, j])} for j in np.flatnonzero(share[i])] if k else []
                              for i, k in enumerate(known)], pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                ], ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), T.utf8(text).alias("body")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, languages array<struct<lang: string, share: double>>")


def id_remainder(doc_id: str, parts: int) -> Column:
    """A fixed split of ids: the CRC-32 of an id's digits, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    return identify_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
