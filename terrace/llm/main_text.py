"""The main text of web pages: markup first, then what a host repeats.

All words of all pages of a host form one stream, whose suffixes are ordered through their first eight
words: by a first digit, and where differing pages share it, in full. Equal ones of different pages are
repeated text. Markup then confirms what is boilerplate. Menus, adverts, forms and the like are left out,
and so is what stands outside an article or main element if the page has one. Pages without one keep only
the runs of words that are their own. Articles keep their paragraphs, and the repeated words in them are
counted; only menus can leave them, that is, items of lists with a few words each.

Pages with the same text are copies of one page; what they share is not boilerplate.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.sources.tables import read_table

REPEATED_WORDS = 8
# The first digit of a suffix spans so many words. Digits are dealt over buckets, and those found repeated mark a
# slot of a table, so memory stays bounded; on a shared slot a suffix is only compared in full for nothing.
DIGIT_WORDS = 4
BUCKET_BITS = 10
SLOTS = 1 << 27
# Counts of repeated words, one per page, that are sent to all tasks at most.
MOST_SENT = 4 << 20
# What is known of a block: markup leaves it out, and it may go if the host repeats it.
OUT, LOOSE = 1, 2
# Words in an item of a menu, at most.
ITEM_WORDS = 3
ARTICLE = {"article", "main"}
# Elements, roles and names that hold no article text. Outside articles a part of a class or id is
# such a name; inside only a whole one, as ids made from headings hold any word.
LEFT_OUT = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "button", "select",
            "textarea", "svg", "head", "title", "dialog", "object", "menu"}
LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
LEFT_OUT_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored", "promo", "banner", "cookie",
                  "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "sidebar", "menu", "nav",
                  "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "replies", "share",
                  "social", "related", "pagination", "widget"}
BLOCKS = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr", "blockquote",
          "pre", "section", "article", "main", "header", "footer", "nav", "aside", "form", "figure", "figcaption", "hr",
          "address", "fieldset", "details", "summary", "body"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Blocks(HTMLParser):
    """Collects a page's blocks as (in an article, left out, text, like an item of a menu)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, bool]] = []
        self.blocks: list[tuple[bool, bool, str, bool]] = []
        self.parts: list[str] = []

    def read(self, html: str) -> list[tuple[bool, bool, str, bool]]:
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            _, article, out = self.stack[-1] if self.stack else ("", False, False)
            item = text.count(" ") < ITEM_WORDS and any(tag == "li" for tag, _, _ in self.stack)
            self.blocks.append((article, out, text, item))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            # A block ends the paragraph that it stands in, and a list item the one before it.
            inner = next((t for t, _, _ in reversed(self.stack) if t in BLOCKS), None)
            if inner == "p" or inner == tag == "li":
                self._close(inner)
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        _, article, out = self.stack[-1] if self.stack else ("", False, False)
        if not out and (tag in LEFT_OUT or tag == "header"):
            out = True
            self._end_block_before(tag)
        elif tag in HEADINGS and article and out and self.stack[-1][0] == "header":
            out = False  # an article's own heading
        if attrs and not out:
            named = dict(attrs)
            name = "" if tag in HEADINGS and article else named.get("id") or ""
            names = re.split(r"\s+" if article else r"[\s_-]+", f"{named.get('class') or ''} {name}".lower())
            out = "hidden" in named or (named.get("role") or "").lower() in LEFT_OUT_ROLES or (
                tag not in ("body", "html") and not LEFT_OUT_NAMES.isdisjoint(names))
            if out:
                self._end_block_before(tag)
        self.stack.append((tag, article or tag in ARTICLE, out))

    def _end_block_before(self, tag: str) -> None:
        if tag not in BLOCKS and self.parts:  # an inline element that is left out
            self._end_block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tag: str) -> None:
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] == tag:
                del self.stack[at:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or (self.stack and self.stack[-1][0] == tag and self.stack[-1][2] and tag not in BLOCKS):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All words of each page, a block a line, with a byte for each block: left out, and may go if repeated.

    A page is open if it has blocks that only their repetition can remove.
    """
    for batch in batches:
        digests, bodies, kinds = [], [], []
        for html in batch["html"].to_pylist():
            found = _Blocks().read(html or "")
            marked = any(article for article, *_ in found)
            kinds.append(bytes(OUT * (out or (marked and not article)) + LOOSE * (item or not (marked and article))
                               for article, out, _, item in found))
            digests.append(_digest("\n".join(text for (_, _, text, _), kind in zip(found, kinds[-1]) if not kind & OUT)))
            bodies.append("\n".join(text for _, _, text, _ in found).encode())
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("row", "page_id", "url", "host")), pa.array(digests, pa.int64()), pa.array(bodies, pa.binary()),
             pa.array(kinds, pa.binary()), pa.array([LOOSE in kind for kind in kinds])],
            ["row", "page_id", "url", "host", "page", "body", "kinds", "open"])


PARSED = "row bigint, page_id bigint, url string, host bigint, page bigint, body binary, kinds binary, open boolean"


def _suffixes(rows: pa.RecordBatch, data: np.ndarray, words: T.Words) -> tuple[np.ndarray, ...]:
    """Every suffix of eight words or more: its page, the word it starts at, its first digit, its first eight words.

    The digit is the smallest of the hashes of four neighbouring words among the eight. Equal suffixes
    have the same, and neighbours often share one.
    """
    runs = hashes = T.word_hashes(data, words)
    n = max(0, len(hashes) - REPEATED_WORDS + 1)
    for k in range(1, REPEATED_WORDS if n else 1):
        runs = T.mix(runs[:-1] * np.uint64(3) + hashes[k:])
        if k == DIGIT_WORDS - 1:
            grams = runs
    digits = np.minimum.reduce([grams[k:k + n] for k in range(REPEATED_WORDS - DIGIT_WORDS + 1)]) if n else hashes[:0]
    text = words.text()
    at = np.flatnonzero(text[:n] == text[REPEATED_WORDS - 1:]) if n else np.zeros(0, int)
    text = text[at]
    host = T.mix(rows["host"].to_numpy().view(np.uint64))[text]
    return text, at - words.first[text], T.mix(digits[at] + host), T.mix(runs[at] + host)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the first digits by their highest bits; those of a bucket travel packed, with 32 bits of their page's digest."""
    for batch in batches:
        for rows, data, offsets in T.slices(batch, "body"):
            text, _, digits, _ = _suffixes(rows, data, T.find_words(data, offsets))
            new = np.ones(len(digits), bool)
            new[1:] = (digits[1:] != digits[:-1]) | (text[1:] != text[:-1])
            digits, text = digits[new], text[new]
            order = np.argsort(digits)
            buckets, first = np.unique(digits[order] >> np.uint64(64 - BUCKET_BITS), return_index=True)
            ends = pa.py_buffer((np.append(first, len(order)) * 4).astype(np.int32))
            pages = rows["page"].to_numpy()[text[order]].view(np.uint64)
            packed = (pa.Array.from_buffers(pa.binary(), len(buckets), [None, ends, pa.py_buffer(values.astype(np.uint32))])
                      for values in (digits[order], pages))
            yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), *packed], ["bucket", "digits", "pages"])


def _shared_digits(bucket: pa.Table) -> pa.Table:
    """Slots of the digits in a bucket that differing pages hold, 64 to a number."""
    digits, pages = (np.frombuffer(b"".join(bucket[c].to_pylist()), np.uint32) for c in ("digits", "pages"))
    order = np.argsort(digits)
    digits, pages = digits[order], pages[order]
    first = np.flatnonzero(np.append(True, digits[1:] != digits[:-1]))
    slots = digits[first[np.minimum.reduceat(pages, first) < np.maximum.reduceat(pages, first)]] % np.uint64(SLOTS)
    return pa.table({"block": (slots >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << slots % np.uint64(64)).view(np.int64)})


def _before(kind: np.ndarray) -> np.ndarray:
    """How many words before each word, and before the end, are of a kind."""
    return np.append(0, np.cumsum(kind))


def _word_kinds(kinds: list[bytes], data: np.ndarray, offsets: np.ndarray, words: T.Words) -> np.ndarray:
    """The kind of the block that each word stands in."""
    lines = np.append(0, np.cumsum(data == 10))
    block = lines[words.start] + (np.cumsum([0, *map(len, kinds)])[:-1] - lines[offsets[:-1]])[words.text()]
    return np.frombuffer(b"".join(kinds), np.uint8)[block]


def _runs(shared: Broadcast):
    """The first eight words of each suffix whose digit differing pages hold, as a hash.

    ``at`` is where it starts, if any of the eight may be in the page's text, and ``inside`` whether all are.
    ``loose`` is its page if all eight stand in loose blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(shared.value), np.uint64)
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                words = T.find_words(data, offsets)
                text, at, digits, runs = _suffixes(rows, data, words)
                slots = digits % np.uint64(SLOTS)
                found = np.flatnonzero(table[slots >> np.uint64(6)] >> slots % np.uint64(64) & np.uint64(1))
                text, at = text[found], at[found]
                kinds = _word_kinds(rows["kinds"].to_pylist(), data, offsets, words)
                word = words.first[text] + at
                kept, loose = (b[word + REPEATED_WORDS] - b[word] for b in (_before(kinds & OUT == 0), _before(kinds & LOOSE > 0)))
                page = rows["page"].to_numpy()[text]
                yield pa.RecordBatch.from_arrays(
                    [rows["row"].take(pa.array(text)), pa.array(page), pa.array(runs[found].view(np.int64)),
                     pa.array(at.astype(np.int32), mask=kept == 0), pa.array(kept == REPEATED_WORDS),
                     pa.array(page, mask=loose < REPEATED_WORDS)],
                    ["row", "page", "run", "at", "inside", "loose"])
    return run


def _covered(starts: list[int], n: int) -> np.ndarray:
    """Which of the first ``n`` words stand in the runs that begin at ``starts``."""
    out = np.zeros(n, bool)
    for k in range(REPEATED_WORDS):
        out[np.array(starts, np.int64) + k] = True
    return out


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words of each page's text are repeated, and which words are boilerplate."""
    for batch in batches:
        counts, places = [], []
        for repeated, boilerplate in zip(batch["repeated"].to_pylist(), batch["boilerplate"].to_pylist()):
            n = max(repeated + boilerplate, default=0) + REPEATED_WORDS
            gone = _covered(boilerplate, n)
            counts.append(int((_covered(repeated, n) & ~gone).sum()))
            places.append(np.flatnonzero(gone).astype(np.int32) if boilerplate else None)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64()), pa.array(places, pa.list_(pa.int32()))],
                                         ["row", "repeated_words", "boilerplate"])


def _text(blocks: list[str], kinds: bytes, boilerplate: list[int]) -> str:
    """Join what is left of a page's blocks without boilerplate."""
    gone, lines, at = set(boilerplate), [], 0
    for block, kind in zip(blocks, kinds):
        if gone:
            words = block.split(" ")
            block = " ".join(word for i, word in enumerate(words, at) if i not in gone)
            at += len(words)
        if block and not kind & OUT:
            lines.append(block)
    return "\n".join(lines)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_text(body.decode().split("\n"), kinds, boilerplate or [])
                 for body, kinds, boilerplate in zip(*(batch[c].to_pylist() for c in ("body", "kinds", "boilerplate")))]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), batch["repeated_words"]],
                                         ["page_id", "url", "text", "repeated_words"])


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Extract the main text of every page: page_id, url, text, repeated_words.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by a line feed. Of a page with an article or main element all text in it
    counts and nothing else; paragraphs stay also when other pages repeat them, and repeated_words
    tells how many words of the text stand in runs of eight that differing pages of the host hold.
    Other pages, and menus in articles, lose such runs. A NULL or empty html gives an empty text, pages
    with a NULL url share one host, pages with equal texts count as one page and keep what they share,
    an empty table gives no rows, and other columns are ignored.
    """
    spark = pages.sparkSession
    named = pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).cast("bigint").alias("page_id"),
                         F.col(url).alias("url"), F.col(html).cast("string").alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    parsed = T.stored(named.select("row", "page_id", "url", F.xxhash64(host).alias("host"), "html").mapInArrow(_parse, PARSED),
                      "pages", compression="zstd")
    with T.shuffles_freed(spark):
        blocks = (parsed.select("row", "page", "host", "body").mapInArrow(_deal, "bucket int, digits binary, pages binary")
                  .groupBy("bucket").applyInArrow(_shared_digits, "block bigint, bits bigint")
                  .groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas())
        table = np.zeros(SLOTS // 64, np.int64)
        table[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64)
        shared = spark.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))
        runs = parsed.select("row", "page", "host", "body", "kinds").mapInArrow(
            _runs(shared), "row bigint, page bigint, run bigint, at int, inside boolean, loose bigint")
        repeated = runs.groupBy("run").agg(
            F.min("page").alias("low"), F.max("page").alias("high"), (F.min("loose") < F.max("loose")).alias("outside")
        ).where("low < high").select("run", "outside")
        # What an article's paragraphs hold is no boilerplate, so only repeats outside them count against a page.
        boilerplate = F.when(F.col("outside") & F.col("loose").isNotNull(), F.col("at"))
        starts = runs.where("at IS NOT NULL").join(repeated, "run").groupBy("row").agg(
            F.collect_set(F.when(F.col("inside"), F.col("at"))).alias("repeated"), F.collect_set(boilerplate).alias("boilerplate"))
        places = T.stored(starts.mapInArrow(_places, "row bigint, repeated_words bigint, boilerplate array<int>")
                          .where("repeated_words > 0 OR boilerplate IS NOT NULL"), "page-runs")
        shared.destroy()
    # Where only a count is added, it goes to the page, unless there are too many for memory; texts then stay where they are.
    counts = places.where("boilerplate IS NULL")
    counts = F.broadcast(counts) if counts.count() <= MOST_SENT else counts
    joined = parsed.where("NOT open").join(counts, "row", "left").unionByName(parsed.where("open").join(places, "row", "left"))
    words = F.coalesce("repeated_words", F.lit(0)).alias("repeated_words")
    return joined.select("page_id", "url", "body", "kinds", "boilerplate", words).mapInArrow(
        _clean, "page_id bigint, url string, text string, repeated_words bigint")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, its length in characters, and how many of its words the host repeats."""
    return main_texts(read_table(spark, base, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "repeated_words")
