"""Byte-level token ids of every text, and the texts decoded from them.

The corpus's frequent words are compiled once into a transducer that each worker maps into memory;
words that it lacks are merged byte by byte. Either way the ids are those of the vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.llm.bpe import Lexicon, byte_vocabulary
from terrace.session import scratch_path
from terrace.sources.tables import read_table

SLICE_BYTES = 4 << 20
LEXICON_WORDS = 1 << 16
# Counts under this in one slice of text do not make a word frequent.
LEAST_IN_SLICE = 4


def frequent_words(docs: DataFrame, definition: str, words: int = LEXICON_WORDS, text: str = "text") -> list[bytes]:
    """The ``words`` most frequent pieces of all texts, each with the space before it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(definition)
        for batch in batches:
            for _, data, offsets in T.slices(batch, "body", SLICE_BYTES):
                cuts = vocabulary.pieces(data, offsets)
                one, order = T.distinct(T.word_hashes(data, T.Words(cuts[:-1], cuts[1:], offsets), T.BYTE_VALUES))
                n = np.bincount(order, minlength=len(one))
                one, n, raw = one[n >= LEAST_IN_SLICE], n[n >= LEAST_IN_SLICE], data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([raw[a:b] for a, b in zip(cuts[one].tolist(), cuts[one + 1].tolist())], pa.binary()),
                     pa.array(n, pa.int64())], ["word", "n"])

    found = (docs.select(T.utf8(text).alias("body")).mapInArrow(count, "word binary, n bigint")
             .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words))
    return [bytes(r["word"]) for r in found.select("word").collect()]


def _share(spark: SparkSession, array: np.ndarray) -> str:
    """Put an array in the shared folder as a file that Spark hands to every executor; its name."""
    path = scratch_path(spark, "lexicon")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(array.tobytes()))
    stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


@lru_cache(maxsize=1)
def _mapped(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r"))


def encode_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with the vocabulary file ``tokenizer`` and decode the ids again.

    Returns one row per row of ``docs``: doc_id, ids (little-endian unsigned 32-bit integers as
    binary) and decoded. Special tokens that stand in a text become their ids and are decoded as
    their text; none are added. A NULL or empty text has no ids and decodes to an empty text.
    Repeated rows and rows without an id are encoded like others; an empty table gives no rows;
    other columns are ignored.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    vocabulary = byte_vocabulary(definition)
    frequent = [w for w in frequent_words(docs, definition, text=text) if not vocabulary.unusual.search(w)]
    encoded = {w: vocabulary.library.encode(w.decode(), add_special_tokens=False).ids for w in frequent}
    name = _share(docs.sparkSession, Lexicon.compile(encoded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lexicon = byte_vocabulary(definition), _mapped(name)
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body", SLICE_BYTES):
                ids, at = vocabulary.encode(data, offsets, lexicon)
                decoded, ends = vocabulary.decode(ids, at)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"],
                    pa.array([raw[4 * a:4 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary()),
                    pa.array([decoded[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string()),
                ], ["doc_id", "ids", "decoded"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), T.utf8(text).alias("body")).mapInArrow(
        run, "doc_id bigint, ids binary, decoded string")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    encoded = encode_texts(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
