"""Prepare a table of documents for training a language model.

Stages run in order; each reads what the one before it kept. All but the last return the columns
of ``documents``. The last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.exact_duplicates import exact_duplicates
from terrace.llm.near_duplicates import near_duplicates
from terrace.llm.packing import pack_documents
from terrace.llm.quality import quality_verdicts
from terrace.llm.repeated_passages import repeated_passages, text_key
from terrace.session import scratch_path
from terrace.sources.tables import read_table

# About fifty words: shorter repeats are phrases, longer ones passages.
PASSAGE_BYTES = 250



def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the documents has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their id and text, and the column that holds it.

    Rows without an id or with a shared one stay apart by it.
    """
    key = _unused(docs, "key")
    return docs.withColumn(key, F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")), key


def _one_of_each(keyed: DataFrame, key: str, groups: DataFrame, group: str) -> DataFrame:
    """One document of each group: that with the smallest id, or any if none has an id.

    ``groups`` names documents by their key in doc_id, and their group in the column ``group``.
    """
    members = keyed.select(F.col(key).alias("member"), F.col("doc_id").alias("id")).distinct().join(
        groups.select(F.col("doc_id").alias("member"), F.col(group).alias("group")).distinct(), "member")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "member"))
    chosen = members.groupBy("group").agg(first.alias("first")).select(F.col("first.member").alias(key))
    # Should two texts ever share a key, a second hash keeps both.
    check = _unused(keyed, "check")
    return (keyed.join(chosen, key, "left_semi").withColumn(check, F.xxhash64(F.lit(check), "text"))
            .dropDuplicates([key, check]).drop(key, check))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules. Short texts may stay, as packing wastes nothing on them.

    A text that is NULL, empty or blank goes. Each row is judged alone, so repeated rows stay or go
    alike. No documents give none; further columns of any name are kept as they are.
    """
    keyed, key = _keyed(docs)
    kept = quality_verdicts(keyed, doc_id=key, least_words=1).where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").drop(key)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for the case of A-Z.

    The smallest doc_id stays; one of several rows that share it, and a row without an id only if
    none has one. NULL and empty texts are one group. No documents give none; further columns of
    any name are kept as they are.
    """
    keyed, key = _keyed(docs)
    return _one_of_each(keyed, key, exact_duplicates(keyed, doc_id=key), "keep_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates by shingles of five words.

    It is chosen as among exact duplicates. Texts that are NULL, empty or blank resemble nothing
    and stay. No documents give none; further columns of any name are kept as they are.
    """
    keyed, key = _keyed(docs)
    return _one_of_each(keyed, key, near_duplicates(keyed, doc_id=key), "component_id")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere, in other documents or their own.

    Documents with nothing left go, and so do those whose text was NULL, empty or blank. Repeated
    rows are copies of each other. No documents give none. n_chars, if there is one, follows the
    text; further columns of any name are kept as they are.
    """
    key, size, rest = (_unused(docs, name) for name in ("key", "size", "remaining"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    found = repeated_passages(docs, PASSAGE_BYTES).select(
        F.col("row").alias(key), (removed + F.octet_length("remaining")).alias(size), F.col("remaining").cast("string").alias(rest))
    keyed = docs.withColumns({key: text_key(), size: F.octet_length("text").cast("bigint")})
    # A cut may fall inside a character, whose other bytes go too.
    whole = F.coalesce(F.try_validate_utf8(rest), F.replace(F.make_valid_utf8(rest), F.lit("\ufffd"), F.lit("")))
    cleaned = keyed.join(found, [key, size], "left").withColumn("text", F.when(F.col(rest).isNull(), F.col("text")).otherwise(whole))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return cleaned.where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).drop(key, size, rest)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences.

    A NULL or empty text is a document of its end token alone; repeated rows are packed each. No
    documents give no pieces; further columns are ignored.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's table is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
