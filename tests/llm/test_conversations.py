"""Repaired conversations against a search over all edits, on chat turns made up for the test."""

import hashlib
import random
import re

import pytest

from terrace.llm import conversations
from terrace.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, codes string"


def expected(turns):
    """Faults, cost, edits and digest of one conversation by trying all short edits."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    faults, seen = [], set()
    for _, _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [r[:1] for _, _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    # Breadth first over (turns used, roles so far): all edits of the least cost, then the least letters.
    best, queue = None, {(0, "", False): {(0, "", ())}}
    frontier = [(0, "", 0, ())]
    reached = {}
    while frontier:
        frontier.sort(key=lambda f: (f[0], f[1]))
        cost, letters, at, lines = frontier.pop(0)
        roles = "".join(r[:1] for r, _ in lines)
        if best and cost > best[0]:
            break
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best[:2]):
            best = (cost, letters, lines)
        state = (at, "" if not roles else roles[-1])
        if reached.get(state, (cost, letters)) < (cost, letters):
            continue
        reached[state] = (cost, letters)
        follow = "a" if roles[-1:] == "u" else "u"
        name = {"a": "assistant", "u": "user"}[follow]
        steps = [(2, "I", at, (name, ""))]
        if at < len(turns):
            role, text = turns[at][2:]
            extra = faults[at] == "truncated"
            steps.append((3, "D", at + 1, None))
            if faults[at] in ("", "truncated"):
                steps.append((2 + extra, "R", at + 1, (name, text)))
                if role[:1] == follow or (role[:1] == "s" and not roles):
                    steps.append((extra, "K", at + 1, (role, text)))
        for c, letter, to, line in steps:
            frontier.append((cost + c, letters + letter, to, lines + ((line,) if line else ())))
    numbers = {t for known, t, *_ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    text = "\n".join(f"{r}:{t}" for r, t in best[2])
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, best[0], best[1],
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("length", [2048, 3])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, length):
    monkeypatch.setattr(conversations, "PART_TURNS", length)
    r = random.Random(11)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", " ", None]
    texts = ["Yes.", "No!", "Why?", "half a", " \n", "", None, "One. ", "é.", "end.\n"]
    talks = {i: [(r.choice([None, *range(12)]), r.choice(roles), r.choice(texts) and f"{r.choice('abcdef')} {r.choice(texts)}")
                 for _ in range(r.randint(1, 9))] for i in range(60)}
    talks[60] = [(i, ["user", "assistant"][i % 2], f"{i}.") for i in range(12)]
    talks[61] = [(None, "user", "a.")] * 4
    talks[None] = [(2, "system", "s."), (9, "user", "u.")]
    rows = [(i, *t, "x", "y") for i, turns in talks.items() for t in turns]
    r.shuffle(rows)
    report = repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    got = {x.conv_id: (x.gaps, x.blank, x.duplicate, x.truncated, x.illegal, x.cost, x.audit, x.repaired_sha256) for x in report}
    assert len(report) == len(talks)
    want = {i: expected(t) for i, t in talks.items()}
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}


def test_no_turns_give_no_conversations(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
