"""Quality counts, languages and language-model scores on invented texts."""

import math
import random
import re
import time
from collections import Counter

import pytest

from terrace.llm.class_model import score_texts
from terrace.llm.languages import identify_languages
from terrace.llm.quality import RULES, Rule, order_rules, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "nh", "que", "lh"]}


def sentence(lang, n, r):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(n))


def test_quality_counts(table):
    r = random.Random(1)
    rows = [sentence("aa", 60, r), sentence("bb", 9, r) * 9, "x# y$ " * 40, "Same line here\n" * 30, "LOUD " + sentence("aa", 40, r).upper(),
            " ".join(w for w in sentence("aa", 12, r).split() for _ in range(5)), "1 2 " * 20, "\x1c\x85 é\n\n é", "", None, "\n", "one"]
    got = {x.doc_id: x for x in quality_verdicts(table(list(enumerate(rows)))).collect()}
    for i, text in enumerate(rows):
        text = text or ""
        words, lines, repeated = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        for k in range(len(words) - 7):
            if windows[tuple(words[k:k + 8])] > 1:
                repeated.update(range(k, k + 8))
        x = got[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert x.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert x.kept == (i == 0)
    assert quality_verdicts(table([])).count() == 0


def test_each_rule_rejects_its_own_kind(table):
    r = random.Random(9)
    plain = [sentence("aa", 6, r) for _ in range(20)]
    faulty = ["\n".join(x + " #" for x in plain), "\n".join(plain[:11] + [plain[0]] * 9), " ".join(f"{w} {w}" for w in " ".join(plain).split()),
              "\n".join(f"{x} 1 2 3 4 5 6 7 {i}" for i, x in enumerate(plain)), "\n".join(plain).upper()]
    docs = table(list(enumerate(faulty + ["\n".join(plain)])))
    for i, rule in enumerate(RULES):
        rejected = {x.doc_id for x in quality_verdicts(docs, (rule,)).collect() if not x.kept and not x.base_failed}
        assert rejected - {1} == {i} - {1}
    # Nine equal lines also hold repeated windows, for which the base rejects a text first.
    assert not {x.doc_id: x.kept for x in quality_verdicts(docs, ()).collect()}[1]


def test_rules_that_reject_more_in_less_time_come_first(table):
    def slow(texts):
        time.sleep(0.05)
        return texts.n_words > 0

    rules = (Rule("never", lambda t: t.n_words < 0), Rule("slow", slow), Rule("quick", lambda t: t.n_words > 0))
    docs = table([(i, "some text") for i in range(20)])
    assert [x.name for x in order_rules(docs, rules)] == ["quick", "slow", "never"]
    assert order_rules(table([]), rules) == rules


def test_capitals_count_against_letters_of_all_scripts(table):
    r = random.Random(4)
    scripts = ["абвгдежз", "αβγδεζηθ", "ابتثجحخد", "कखगघचछजझ", "的一是不了人我在", "𐐨𐐩𐐪𐐫𐐬𐐭𐐮𐐯"]
    texts = [" ".join("".join(r.choices(s, k=5)) for _ in range(40)) + " NATO" for s in scripts]
    loud = [texts[0].upper(), texts[1].upper(), texts[5].upper()]
    got = {x.doc_id: x.kept for x in quality_verdicts(table(list(enumerate(texts + loud)))).collect()}
    assert got == {i: i < len(texts) for i in range(len(texts + loud))}


@pytest.fixture(scope="module")
def labelled():
    r = random.Random(2)
    return [(i, sentence(lang, 50, r), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)]


def test_languages_and_their_mixture(table, labelled):
    r = random.Random(3)
    asked = [(0, sentence("aa", 30, r), "?"), (1, sentence("cc", 5, r), None), (2, sentence("aa", 150, r) + " " + sentence("bb", 50, r), None),
             (3, "12 34", None), (4, None, None), (None, sentence("bb", 9, r), None)]
    schema = "doc_id bigint, text string, lang string, body string"
    got = {x.doc_id: x for x in identify_languages(table(asked, schema), table(labelled + [(99, "ka", None)], schema)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, None)] == ["aa", "cc", "aa", "und", "und", "bb"]
    # Shares are those of words.
    assert {x["lang"]: x["share"] for x in got[2].languages} == pytest.approx({"aa": 0.75, "bb": 0.25}, abs=0.01)
    nothing = identify_languages(table(asked, schema), table([], schema)).collect()
    assert {x.lang_pred for x in nothing} == {"und"}
    assert identify_languages(table([], schema), table(labelled, schema)).count() == 0


def test_scores(table, labelled):
    r = random.Random(5)
    asked = [(i, sentence(lang, 40, r)) for i, lang in enumerate(sorted(SYLLABLES) * 5)] + [(50, None), (51, "never seen"), (None, "KA ka")]
    learned = [(i, t) for i, t, _ in labelled]
    counts = Counter(w for _, t in learned for w in [*t.lower().split(), None])
    total = sum(counts.values())
    got = {x.doc_id: x for x in score_texts(table(asked), table(learned)).collect()}
    for i, t in asked:
        tokens = [*(t or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        x = got[i]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert x.base_score == pytest.approx(base)
    # Held-out texts of one language each: classes learn which words keep company.
    assert sum(got[i].score for i in range(15)) > sum(got[i].base_score for i in range(15))
    assert all(math.isfinite(x.score) for x in score_texts(table(asked), table([])).collect())
    assert score_texts(table([]), table(learned)).count() == 0


def test_words_of_small_languages_have_classes(table):
    r = random.Random(8)
    often = [f"w{i}" for i in range(4200)]
    small = [[f"{lang}{i}" for i in range(40)] for lang in "xy"]
    learned = [" ".join(r.sample(often, len(often))) for _ in range(30)] + [" ".join(r.choices(words, k=40)) for words in small * 20]
    alone = [" ".join(words) for words in small]
    mixed = [" ".join(w for pair in zip(*(words[k:k + 20] for words in small)) for w in pair) for k in (0, 20)]
    got = {x.doc_id: x for x in score_texts(table(list(enumerate(alone + mixed))), table(list(enumerate(learned)))).collect()}
    assert got[0].base_score + got[1].base_score == pytest.approx(got[2].base_score + got[3].base_score)
    # The same words are likelier among those of their own language.
    assert got[0].score + got[1].score > got[2].score + got[3].score + 10
