"""Phrases against brute force on invented texts."""

import random
import re
from collections import Counter
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from terrace.llm import phrases
from terrace.llm.phrases import collocations

SCHEMA = "text string, lang string, phrase string, n bigint"


def expected(rows, least, most):
    counts, out = {}, []
    for text, lang in rows:
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            c.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        n = sum(v for p, v in c.items() if len(p) == 1)
        common = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = []
        for p, a in common.items():
            if any(len(q) > len(p) and 100 * f >= 80 * a and inside(p, q) for q, f in common.items()):
                continue
            score, _, l, r = min((2000000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    vocabulary = ["a", "b", "Ab", "é", "É", "x\x00", "-", "co-op", "zz", "😀"]
    said = ["a b é", "zz Ab co-op x\x00", "b\tb", "é - a"]
    some = lambda: "".join(r.choice([*vocabulary, *said]) + r.choice([" ", "  ", " \t", ". ", ",", "\r\n", " "]) for _ in range(r.randint(0, 25)))
    out = [(some(), r.choice(["en", "fr", None, "und"])) for _ in range(150)]
    return out + [("a a a a a", "de")] * 5 + [(None, "en"), ("", "es"), ("rare words", "es")]


@pytest.mark.parametrize("least,most,shards", [(5, 2000, 3), (12, 7, 1), (3, 50, 4)])
def test_phrases_match_brute_force(spark, rows, least, most, shards):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, collocations(docs, least, most, shards).collect())) == expected(rows, least, most)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_phrases_are_counted_without_being_spelled(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "scratch_path", lambda spark, name: str(tmp_path / name))
    found = phrases.count_phrases(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA), 12)
    assert found.where("n < 12 and words > 0").count() == 0
    stored = [spark.read.parquet(str(path)) for path in tmp_path.glob("phrases/counts-*")]
    assert len(stored) > 2
    assert all(kind in ("int", "bigint") for counts in stored for _, kind in counts.dtypes)


def test_tasks_get_a_few_megabytes_of_text_at_a_time(spark, tmp_path, monkeypatch):
    whole = phrases._language_stretches

    def noted(batch):
        (tmp_path / uuid4().hex).write_text(str(batch.nbytes))
        return whole(batch)

    monkeypatch.setattr(phrases, "_language_stretches", noted)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 3000, 1, 1).select(F.expr("repeat(concat('word', id % 50, ' '), 1000)").alias("text"), F.lit("en").alias("lang"))
    found = phrases.count_phrases(docs)
    assert found.where("words = 0").first()["n"] == 3_000_000
    assert found.where("words = 1").count() == 50
    assert max(int(path.read_text()) for path in tmp_path.iterdir()) < 5 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
