"""Quality rules over documents as a short-circuit cascade.

A bounded sample gives each rule's cost and the share of documents that it rejects. The rules then
run in the order of rejections per second, each only over the documents that all before it kept.
The order changes the work, never the verdict. Texts are split into words once; what is left of
them takes its words and earlier counts along.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.sources.tables import read_table

WINDOW = 8
# Stretches of text, of about T.SLICE_BYTES each, on which the rules are timed.
SAMPLE_SLICES = 4
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_LETTER = _UPPER | _LOWER | (np.arange(256) >= 128)
# Capitals and letters among the characters of all scripts; those from LAST_CHAR on are ideographs.
LAST_CHAR = 0x20000
_CAPITAL_CHAR = np.array([chr(c).isupper() for c in range(LAST_CHAR + 1)])
_LETTER_CHAR = np.array([chr(c).isalpha() for c in range(LAST_CHAR + 1)])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _wide_chars(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points, at most ``LAST_CHAR``, of the characters of several bytes that begin at ``at``."""
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    chars = lead & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        chars[more] = chars[more] << 6 | data[np.minimum(at[more] + k, len(data) - 1)] & 0x3F
    return np.minimum(chars, LAST_CHAR)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again


class Texts:
    """Several texts, their words, and what was counted in them so far."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: T.Words | None = None, hashes: np.ndarray | None = None):
        self.data, self.offsets = data, offsets
        self.words = T.find_words(data, offsets) if words is None else words
        self.hashes = T.word_hashes(data, self.words, T.BYTE_VALUES) if hashes is None else hashes
        self.n_words = np.diff(self.words.first)
        self.counts: dict[str, np.ndarray] = {}

    def only(self, chosen: np.ndarray) -> Texts:
        """The chosen texts with their words and counts."""
        if chosen.all():
            return self
        lengths = np.diff(self.offsets)
        offsets = np.concatenate(([0], np.cumsum(lengths[chosen])))
        kept = np.repeat(chosen, self.n_words)
        moved = np.repeat(offsets[:-1] - self.offsets[:-1][chosen], self.n_words[chosen])
        first = np.concatenate(([0], np.cumsum(self.n_words[chosen])))
        words = T.Words(self.words.start[kept] + moved, self.words.end[kept] + moved, first)
        left = Texts(self.data[np.repeat(chosen, lengths)], offsets, words, self.hashes[kept])
        left.counts = {name: count[..., chosen] for name, count in self.counts.items()}
        return left

    def count(self, name: str) -> np.ndarray:
        """What the method ``name`` counts, made once for these texts and those chosen from them."""
        if name not in self.counts:
            self.counts[name] = getattr(self, name)()
        return self.counts[name]

    def salted(self, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        return T.mix(hashes + T.mix(text.astype(np.uint64) + np.uint64(1)))

    def word_chars(self) -> np.ndarray:
        return _totals(~T.IS_SPACE[self.data] & ((self.data & 0xC0) != 0x80), self.offsets)

    def n_symbols(self) -> np.ndarray:
        return _totals(_SYMBOL[self.data], self.offsets)

    def lines(self) -> np.ndarray:
        """Lines with a word in each text, and those of them equal to an earlier one."""
        ends = np.flatnonzero(self.data == 10)
        start = np.unique(np.concatenate((self.offsets[:-1], ends + 1)))
        start = start[start < len(self.data)]
        if not len(start):
            return np.zeros((2, len(self.n_words)), np.int64)
        text = np.searchsorted(self.offsets, start, "right") - 1
        after = np.concatenate((start[1:], [len(self.data)]))
        end = after - (self.data[after - 1] == 10)
        words = np.searchsorted(self.words.start, end) - np.searchsorted(self.words.start, start)
        start, end, text = start[words > 0], end[words > 0], text[words > 0]
        keys = self.salted(T.span_hashes(T.prefix_hashes(self.data), start, end), text)
        _, first = np.unique(keys, return_index=True)
        total = np.bincount(text, minlength=len(self.n_words))
        return np.stack((total, total - np.bincount(text[first], minlength=len(self.n_words))))

    def n_repeat_words(self) -> np.ndarray:
        n, text = len(self.hashes), self.words.text()
        covered = np.zeros(n + 1, np.int64)
        if n >= WINDOW:
            runs = self.hashes
            for k in range(1, WINDOW):
                runs = T.mix(runs[:-1] * np.uint64(3) + self.hashes[k:])
            inside = np.flatnonzero(text[:len(runs)] == text[WINDOW - 1:])
            at = inside[_repeats(self.salted(runs[inside], text[inside]))]
            covered[at] += 1
            np.subtract.at(covered, at + WINDOW, 1)
        return _totals(np.cumsum(covered[:n]) > 0, self.words.first)

    def n_same_as_previous(self) -> np.ndarray:
        same = np.zeros(len(self.hashes), bool)
        same[1:] = self.hashes[1:] == self.hashes[:-1]
        first = self.words.first[:-1]
        same[first[first < len(same)]] = False
        return _totals(same, self.words.first)

    def n_words_with_letters(self) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(_LETTER[self.data], dtype=np.int64)))
        return _totals(sums[self.words.end] > sums[self.words.start], self.words.first)

    def shouting(self) -> np.ndarray:
        """Which texts have more capitals than other letters; those of scripts without case are such."""
        upper, other = _totals(_UPPER[self.data], self.offsets), _totals(_LOWER[self.data], self.offsets)
        at = np.flatnonzero(self.data >= 0xC0)
        chars = _wide_chars(self.data, at)
        text = np.searchsorted(self.offsets, at, "right") - 1
        capital = _CAPITAL_CHAR[chars]
        upper = upper + np.bincount(text[capital], minlength=len(upper))
        other = other + np.bincount(text[_LETTER_CHAR[chars] & ~capital], minlength=len(other))
        return upper > other


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells for each of several texts whether it fails the rule."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _line_rule(texts: Texts) -> np.ndarray:
    total, repeated = texts.count("lines")
    return 5 * repeated > 2 * total


RULES = (
    Rule("over one symbol in ten words", lambda t: 10 * t.count("n_symbols") > t.n_words),
    Rule("over two fifths of lines repeated", _line_rule),
    Rule("over three tenths of words equal to the one before", lambda t: 10 * t.n_same_as_previous() > 3 * t.n_words),
    Rule("under half of words with a letter", lambda t: 2 * t.n_words_with_letters() < t.n_words),
    Rule("more capitals than other letters", lambda t: t.shouting()),
)


def _verdicts(texts: Texts, candidates: np.ndarray, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which candidates pass all rules; each rule sees only what is left."""
    left = np.flatnonzero(candidates)
    texts = texts.only(candidates)
    for rule in rules:
        if not len(left):
            break
        passed = ~rule.rejects(texts)
        left, texts = left[passed], texts.only(passed)
    kept = np.zeros(len(candidates), bool)
    kept[left] = True
    return kept


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                sample_slices: int = SAMPLE_SLICES) -> tuple[Rule, ...]:
    """Sort rules by documents rejected per second, measured on ``sample_slices`` stretches of text.

    The tasks that hold the stretches measure them in place. Spark starts with one partition and
    reads more only while stretches are missing, so the sample costs the same at every size.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in T.slices(batch, "body"):
                texts, seconds, rejected = Texts(data, offsets), [], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected.append(int(rule.rejects(texts).sum()))
                    seconds.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([seconds], pa.list_(pa.float64())), pa.array([rejected], pa.list_(pa.int64()))], ["seconds", "rejected"])

    found = (docs.select(T.utf8(text).alias("body")).mapInArrow(measure, "seconds array<double>, rejected array<bigint>")
             .limit(sample_slices).collect())
    gain = [sum(r["rejected"][i] for r in found) / max(sum(r["seconds"][i] for r in found), 1e-9) for i in range(len(rules))]
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain[i]))


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text",
                     least_words: int = 20) -> DataFrame:
    """Count what each text holds and decide whether it is kept.

    Returns one row per row of ``docs``: doc_id, n_words, word_chars (code points in words),
    n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines with a word, equal to an earlier
    line), n_repeat_words (words in 8-word windows found twice or more in the text), base_failed
    (under ``least_words`` words, or over 30 % of words in such windows) and kept (base passed and no rule
    rejects). A NULL text counts as empty and is not kept. Repeated rows get equal verdicts, a row
    without an id keeps its NULL id, an empty table gives no rows, and other columns are ignored.
    """
    ordered = order_rules(docs, rules, text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                texts = Texts(data, offsets)
                repeated = texts.count("n_repeat_words")
                failed = (texts.n_words < least_words) | (100 * repeated > 30 * texts.n_words)
                counts = (texts.n_words, texts.word_chars(), texts.count("n_symbols"), texts.count("lines")[1], repeated)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(failed),
                     pa.array(_verdicts(texts, ~failed, ordered))],
                    ["doc_id", *_COUNTS, "base_failed", "kept"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), T.utf8(text).alias("body")).mapInArrow(
        judge, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return quality_verdicts(read_table(spark, base, "documents"))
