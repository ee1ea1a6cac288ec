"""Stages of the corpus pipeline on invented documents without ids, with shared ones and with clashing columns."""

import os
import random

import pytest

from corpus_pipeline import drop_exact_duplicates, drop_low_quality, drop_near_duplicates, pack, remove_repeated_passages, run

# Columns of the caller whose names intermediate results might use as well.
SCHEMA = "doc_id bigint, text string, row string, remaining string, document_key string, key string, n_chars bigint"
KEEPING_STAGES = [drop_low_quality, drop_exact_duplicates, drop_near_duplicates, remove_repeated_passages]


def words(r, n):
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(6)
    return [words(r, 60) for _ in range(5)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, f"r{i}", "m", f"k{i}", "x", len(t or "")) for i, t in rows], SCHEMA)


def left(stage, spark, docs):
    return sorted(((x.doc_id, x.text) for x in stage(spark, docs, "").collect()), key=str)


@pytest.mark.parametrize("stage", KEEPING_STAGES)
def test_columns_of_the_caller_stay_as_they_are(spark, texts, stage):
    docs = documents(spark, list(enumerate(texts)))
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(got.collect()) == sorted(docs.collect())
    assert stage(spark, docs.limit(0), "").count() == 0


def test_quality_is_judged_for_each_row(spark, texts):
    good = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, "A short note."), (9, "A short note.")]
    bad = [(7, "# " * 40), (None, None), (1, ""), (2, " \n")]
    assert left(drop_low_quality, spark, documents(spark, good + bad)) == sorted(good, key=str)


@pytest.mark.parametrize("stage", [drop_exact_duplicates, drop_near_duplicates])
def test_one_row_of_each_group_stays(spark, texts, stage):
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (3, texts[1]), (2, texts[1]), (7, texts[2]), (7, texts[3]),
            (7, texts[3]), (9, texts[3])]
    assert left(stage, spark, documents(spark, rows)) == sorted([(None, texts[0]), (2, texts[1]), (7, texts[2]), (7, texts[3])], key=str)


def test_repeated_passages_leave_their_documents(spark, texts):
    shared = "é" + words(random.Random(7), 60) + "é"
    rows = [(1, texts[0] + shared + texts[1]), (1, texts[2] + shared), (None, shared), (4, texts[3]), (5, None), (6, " ")]
    got = remove_repeated_passages(spark, documents(spark, rows), "").collect()
    assert sorted((x.doc_id, x.text, x.row) for x in got) == sorted([(1, texts[0] + texts[1], "r1"), (1, texts[2], "r1"), (4, texts[3], "r4")])
    assert all(x.n_chars == len(x.text) for x in got)


def test_all_stages_in_order(spark, texts, tmp_dir):
    near = texts[1].split()
    near[-1] = "other"
    rows = [(0, texts[0]), (1, texts[1]), (2, texts[0].upper()), (3, " ".join(near)), (4, "# " * 40), (5, None), (None, texts[2])]
    documents(spark, rows).write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    packed = run(spark, tmp_dir)
    assert {x.doc_id for x in packed.collect()} == {0, 1, None}
    kept = documents(spark, [(0, texts[0]), (1, texts[1]), (None, texts[2])])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    order = lambda df: sorted(map(tuple, df.select(columns).collect()), key=str)
    assert order(packed) == order(pack(spark, kept, ""))
