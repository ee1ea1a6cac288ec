"""Duplicates and repeated passages against brute force on invented texts."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from terrace.llm.exact_duplicates import exact_duplicates, merge_rounds
from terrace.llm.graph import components
from terrace.llm.near_duplicates import _sharing_rare_shingles, near_duplicates
from terrace.llm.repeated_passages import repeated_passages, text_key


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(n)]


def varied(base, seed, edits):
    out, r = list(base), random.Random(seed)
    for _ in range(edits):
        out[r.randrange(len(out))] = f"edit{r.random()}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts():
    base, long = words(1, 60), words(2, 900)
    rows = [varied(base, i, i % 6) for i in range(60)]
    rows += [varied(long, i, i * 3) for i in range(25)]
    rows += [" ".join(words(100 + i, 40) + base[:30]) for i in range(40)]
    rows += [" ".join(words(9, n)) for n in (1, 2, 3, 4, 5, 6)] * 2
    rows += ["A b C d e f", "a B c d e f", "a b c d e", "a b c d", None, "", " \n ", "ß É", "SS é"]
    return list(enumerate(rows))


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(table, texts, width):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()

    sets = [shingles(t) for _, t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(texts), width).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_shingles_are_ranked_once_for_both_sides(spark):
    texts = [" ".join(words(3, 30) + [end]) for end in ("one", "two")] + [" ".join(words(4, 30))]
    bodies = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "node bigint, body binary")
    labels = spark.createDataFrame([(i, i, 30) for i in range(3)], "node bigint, label bigint, n bigint")
    pairs = _sharing_rare_shingles(bodies, labels, 2, 80)
    assert [tuple(r) for r in pairs.collect()] == [(0, 1)]
    assert "Window" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    ring = [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    edges = chain + star + ring + chain[:3] + [(5, 5), (None, 8), (9, None)]
    got = sorted(tuple(r) for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    expected = ([(i, 100) for i in range(100, 141)] + [(7, 7)] + [(i, 7) for i in range(200, 260)]
                + [(i, 300) for i in range(300, 309)])
    assert got == sorted(expected)
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicates_of_odd_rows(table):
    rows = [(None, "one two three"), (None, "one two three"), (5, "one two three"), (5, "one two three"), (7, None)]
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(table(rows), 2).collect())
    assert got == Counter([(None, None, True)] * 2 + [(5, 5, True)] * 2 + [(7, 7, True)])
    assert near_duplicates(table([])).count() == 0


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(table, texts, keep):
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").encode().lower()].append(i)
    choose = min if keep == "smallest" else max
    expected = {i: (choose(g), len(g), i == choose(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(table(texts), keep).collect()}
    assert got == expected


def test_each_round_merges_a_bounded_number_of_runs():
    assert [merge_rounds(n) for n in (1, 8, 9, 600)] == [[1], [8, 1], [64, 8, 1], [4096, 512, 64, 8, 1]]


def test_exact_duplicates_of_odd_rows(table):
    rows = [(None, "a"), (3, "A"), (3, "a"), (None, "b"), (None, "b")]
    got = exact_duplicates(table(rows)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got) == [(0, 0, 2), (0, 0, 2), (0, 3, 3), (3, 3, 3), (3, 3, 3)]
    # Of rows that share id and text, either may stay.
    assert sorted((r.doc_id or 0, r.group_size) for r in got if r.kept) == [(0, 2), (3, 3)]
    assert exact_duplicates(table([])).count() == 0


@pytest.mark.parametrize("length", [12, 60])
def test_repeated_passages_match_brute_force(spark, table, length):
    r = random.Random(3)
    shared = ["".join(r.choices("xyzé ", k=n)) for n in (30, 61, 90, 200)]
    rows = [(i, "".join(r.choice([r.choice(shared), "".join(r.choices("abcdefgh", k=r.randint(1, 90)))]) for _ in range(6)))
            for i in range(60)]
    rows += [(60, "z" * 300), (61, None), (62, ""), (63, rows[0][1])]
    seen = Counter(b[p:p + length] for _, t in rows for b in [(t or "").encode()] for p in range(len(b) - length + 1))
    expected = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = {p + k for p in range(len(b) - length + 1) if seen[b[p:p + length]] > 1 for k in range(length)}
        expected[i] = bytes(c for p, c in enumerate(b) if p not in gone)
    docs = table(rows)
    found = {r["row"]: bytes(r.remaining) for r in repeated_passages(docs, length).collect()}
    keys = {r.doc_id: r.key for r in docs.select("doc_id", text_key().alias("key")).collect()}
    assert {i: found.get(keys[i], (t or "").encode()) for i, t in rows} == expected


def test_repeated_passages_of_nothing(table):
    assert repeated_passages(table([])).count() == 0
