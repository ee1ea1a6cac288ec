"""Benchmark passages in documents against brute force on invented texts."""

import random
import re

import pytest

from terrace.llm.benchmark_overlap import benchmark_overlap, remove_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def case():
    """Invented items and documents; some documents quote items with other case and punctuation."""
    r = random.Random(5)
    some = lambda n: " ".join(r.choice(["é", "A", "b", "C9", "dd", "e"]) + r.choice("xyz") for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([30, 12, 10, 9, 3, 1, 25, 25])] + [(8, None), (9, " ... "), (None, some(11))]
    items.append((10, items[0][1]))
    docs = [(i, some(r.randint(0, 40)) + "! " + items[i % 8][1].upper().replace("É", "é").replace(" ", ", ") + "-" + some(5)) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "--"), (43, some(1500) + " " + items[0][1]), (None, items[1][1]), (None, items[1][1])]
    docs += [(3, items[6][1]), (3, items[7][1])]
    return docs, items


def expected(text, items, length=10):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        v = words(body)
        n = min(length, len(v))
        for window in {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else ():
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) == window:
                    hit |= set(range(at, at + n))
                    found |= {str(item)} if item is not None else set()
    return w, hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_overlap_matches_brute_force(spark, table, case, block_bytes):
    docs, items = case
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = benchmark_overlap(table(docs), benchmark, block_bytes=block_bytes).collect()
    key = lambda row: (str(row[0]), *row[1:])
    want = [(i, len(w), len(hit), found) for i, t in docs for w, hit, found in [expected(t, items)]]
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == sorted(want, key=key)


def test_passages_and_contaminated_documents_are_removed(spark, table, case):
    docs, items = case
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = remove_benchmark_text(table(docs), benchmark)
    assert got.columns == table(docs).columns
    want = []
    for i, t in docs:
        w, hit, _ = expected(t, items)
        want.append((str(i), [x for at, x in enumerate(w) if at not in hit]))
    assert sorted((str(r.doc_id), words(r.text)) for r in got.collect()) == sorted(want)
    clean = [str(i) for i, t in docs if not expected(t, items)[1]]
    assert sorted(str(r.doc_id) for r in remove_benchmark_text(table(docs), benchmark, whole=True).collect()) == sorted(clean)


def test_clean_text_is_kept_exactly_and_tables_may_be_empty(spark, table):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    rows = [(1, " A  b,\nc "), (2, "x (one, TWO three) y."), (3, None)]
    assert {r.doc_id: r.text for r in remove_benchmark_text(table(rows), benchmark).collect()} == {
        1: " A  b,\nc ", 2: "x) y.", 3: None}
    assert benchmark_overlap(table([]), benchmark).count() == 0
    nothing = benchmark_overlap(table(rows), benchmark.limit(0)).collect()
    assert [(r.n_hit, r["items"], r.passages) for r in nothing] == [(0, [], [])] * 3
