"""Exact byte-pair encoding of many texts at once.

Texts are cut where no token can reach across, equal pieces are encoded once per slice, and the
ids are laid out again in text order. Merging runs in compiled code: a piece's merges depend on
nothing around it, so merging by rank gives the ids of the ``tokenizers`` library. Pieces or texts
with unusual characters go to that library itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from terrace.llm import text as T

END = b"\x01"
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_PUNCTUATION = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


# White space beyond ASCII, in UTF-8.
_WIDE_SPACES = (b"\xc2[\x85\xa0]", b"\xe1\x9a\x80", b"\xe2\x80[\x80-\x8a\xa8\xa9\xaf]", b"\xe2\x81\x9f", b"\xe3\x80\x80")
_MARKS = (np.arange(256) < 128) & ~_LETTERS & ~T.IS_SPACE


def _latin_letters(data: np.ndarray) -> np.ndarray:
    """The last bytes of the letters from U+00C0 to U+00FF."""
    last = np.zeros(len(data), bool)
    if len(data):
        last[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return last


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or the next free one from 256 up."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(vocabulary: dict[str, int], suffix: str | None) -> dict[bytes, int]:
    """Each token's bytes with its id; a suffix that marks the end of a word becomes ``END``."""
    of = _byte_of_symbol()
    out = {}
    for token, number in vocabulary.items():
        ends = bool(suffix) and token.endswith(suffix) and len(token) > len(suffix)
        out[bytes(of[c] for c in (token[: -len(suffix)] if ends else token)) + END * ends] = number
    return out


def lay_out(order: np.ndarray, lengths: np.ndarray, pool: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of pieces in the given order, from a pool that holds the ids of piece 0, 1, ...

    Returns the ids and the number of ids before each piece, with the total at the end.
    """
    starts = np.cumsum(lengths) - lengths
    n = lengths[order]
    before = np.concatenate(([0], np.cumsum(n)))
    return pool[np.arange(before[-1]) + np.repeat(starts[order] - before[:-1], n)], before


def in_order(chosen: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join (lengths, ids) of the chosen pieces and of the others into the order of all pieces."""
    order = np.empty(len(chosen), np.int64)
    order[np.concatenate((np.flatnonzero(chosen), np.flatnonzero(~chosen)))] = np.arange(len(chosen))
    lengths = np.concatenate([p[0] for p in parts])
    return lengths[order], lay_out(order, lengths, np.concatenate([p[1] for p in parts]))[0]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([len(x) for x in lists], np.int64), np.array([i for x in lists for i in x], np.uint32)


def library_ids(library: Tokenizer, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, ids) of texts encoded by the library itself."""
    return _flat([library.encode(t.decode("utf-8", "replace"), add_special_tokens=False).ids for t in texts])


def replace_unusual(library: Tokenizer, unusual: re.Pattern, raw: bytes, offsets: np.ndarray, ids: np.ndarray,
                    at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts in which ``unusual`` matches whole, in place of the ids they had."""
    odd = np.searchsorted(offsets, [m.start() for m in unusual.finditer(raw)], "right") - 1
    if not len(odd):
        return ids, at
    usual = np.ones(len(offsets) - 1, bool)
    usual[odd] = False
    rest = library_ids(library, [raw[offsets[i]:offsets[i + 1]] for i in np.flatnonzero(~usual)])
    lengths, ids = in_order(usual, [(np.diff(at)[usual], ids[np.repeat(usual, np.diff(at))]), rest])
    return ids, np.concatenate(([0], np.cumsum(lengths)))


def _apart(pieces: list[bytes], merge, library: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Encode pieces that hold ``END`` with the library and the others with ``merge``."""
    clean = np.array([END not in p for p in pieces], bool)
    return in_order(clean, [merge([p for p, ok in zip(pieces, clean) if ok]),
                            library_ids(library, [p for p, ok in zip(pieces, clean) if not ok])])


class WordVocabulary:
    """A vocabulary whose tokens end with the word: white space is dropped, case is folded."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.unusual = re.compile(b"|".join(re.escape(t["content"].encode()) for t in parsed["added_tokens"]) or b"(?!)")
        ranks = token_bytes(model["vocab"], model["end_of_word_suffix"])
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[n for b, n in ranks.items() if b.endswith(END) and len(b) > 1]] = True
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{END.decode()}]+{END.decode()}",
                                        mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(definition)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts between ``offsets``, and where each text's ids begin and end.

        A letter followed by an ASCII digit, mark or control character always ends a token.
        """
        words = T.find_words(data, offsets)
        letter = _LETTERS[data] | _latin_letters(data)
        inner = np.flatnonzero(letter[:-1] & _MARKS[data[1:]]) + 1
        inner = inner[~np.isin(inner, offsets)]
        start = np.sort(np.concatenate((words.start, inner)))
        end = np.sort(np.concatenate((words.end, inner)))
        pieces = T.Words(start, end, np.searchsorted(start, offsets))
        one, order = T.distinct(T.word_hashes(data, pieces, T.BYTE_VALUES))
        raw = data.tobytes()
        lengths, pool = self._encode_pieces([raw[a:b] for a, b in zip(start[one].tolist(), end[one].tolist())])
        ids, before = lay_out(order, lengths, pool)
        return replace_unusual(self.library, self.unusual, raw, offsets, ids, before[pieces.first])

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        data = np.frombuffer(END.join(pieces) + END, np.uint8)
        start = np.concatenate(([0], np.flatnonzero(data == END[0])[:-1] + 1))
        if len(start) != len(pieces):
            return _apart(pieces, self._encode_pieces, self.library)
        letters = _LETTERS[data]
        latin = np.flatnonzero(_latin_letters(data))
        letters[latin] = letters[latin - 1] = True
        odd_letters = np.add.reduceat(~letters, start, dtype=np.int32) - 1
        odd_marks = np.add.reduceat(~_PUNCTUATION[data], start, dtype=np.int32) - 1
        plain = (odd_letters == 0) | (odd_marks == 0)
        easy = b"".join([p + END for p, ok in zip(pieces, plain) if ok]).decode().lower()
        ids = np.asarray(self.merger.encode_ordinary(easy), np.uint32)
        lengths = np.diff(np.concatenate(([0], np.flatnonzero(self.ends[ids]) + 1)))
        return in_order(plain, [(lengths, ids), library_ids(self.library, [p for p, ok in zip(pieces, plain) if not ok])])


class ByteVocabulary:
    """A byte-level vocabulary: every byte of a text is encoded, white space included."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        ranks = token_bytes(parsed["model"]["vocab"], None)
        self.separator = ranks[END]
        self.merger = tiktoken.Encoding("bytes", pat_str=f"[^{END.decode()}]+|{END.decode()}",
                                        mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        added = {t["content"].encode(): t["id"] for t in parsed["added_tokens"]}
        # These can join or split what stands on both sides of a cut.
        self.unusual = re.compile(b"|".join([*map(re.escape, added), *_WIDE_SPACES]))
        of_id = {n: b for b, n in (ranks | added).items()}
        parts = [of_id.get(n, b"") for n in range(max(of_id) + 1)]
        self.pool = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts], np.int64)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Positions that no token reaches across, from 0 to the end of ``data``.

        A word takes one space before it; the white space before that is one piece, or two if the
        word follows another white-space character. Letters end before an ASCII digit or mark.
        """
        words = T.find_words(data, offsets)
        at = words.start
        inside = np.ones(len(data) + 1, bool)
        inside[offsets] = False
        spaced = inside[at] & (data[at - 1] == 32) if len(at) else np.zeros(0, bool)
        before = at[inside[at]] - 1
        letter = _LETTERS[data] | _latin_letters(data)
        marks = np.flatnonzero(letter[:-1] & _MARKS[data[1:]]) + 1
        cut = np.zeros(len(data) + 1, bool)
        cut[np.concatenate((offsets, before[T.IS_SPACE[data[before]]], at[~spaced], words.end, marks))] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts between ``offsets``, and where each text's ids begin and end."""
        cuts = self.pieces(data, offsets)
        whole = T.Words(cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], offsets))
        one, order = T.distinct(T.word_hashes(data, whole, T.BYTE_VALUES))
        raw = data.tobytes()
        parts = [raw[a:b] for a, b in zip(cuts[one].tolist(), cuts[one + 1].tolist())]
        if lexicon:
            number = lexicon.find(data, cuts[one], cuts[one + 1])
            known = number >= 0
            lengths, pool = in_order(known, [lexicon.ids_of(number[known]),
                                             self._merge([p for p, k in zip(parts, known) if not k])])
        else:
            lengths, pool = self._merge(parts)
        ids, before = lay_out(order, lengths, pool)
        at = before[whole.first]
        ids, at = replace_unusual(self.library, self.unusual, raw, offsets, ids, at)
        return ids, at

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of pieces that hold one kind of characters; others go to the library."""
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        data = np.frombuffer(END.join(pieces) + END, np.uint8)
        start = np.concatenate(([0], np.flatnonzero(data == END[0])[:-1] + 1))
        if len(start) != len(pieces):
            return _apart(pieces, self._merge, self.library)
        letters = _LETTERS[data]
        latin = np.flatnonzero(_latin_letters(data))
        letters[latin] = letters[latin - 1] = True
        space = (data[start] == 32).astype(np.int32) + 1
        plain = np.zeros(len(pieces), bool)
        for kind in (letters, _PUNCTUATION[data], (data >= 48) & (data <= 57)):
            plain |= np.add.reduceat(~kind, start, dtype=np.int32) == space
        ids = np.asarray(self.merger.encode_ordinary(b"".join([p + END for p, ok in zip(pieces, plain) if ok]).decode()), np.uint32)
        ends = np.flatnonzero(ids == self.separator)
        lengths = np.diff(np.concatenate(([-1], ends))) - 1
        return in_order(plain, [(lengths, np.delete(ids, ends)),
                                library_ids(self.library, [p for p, ok in zip(pieces, plain) if not ok])])

    def decode(self, ids: np.ndarray, at: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of the texts whose ids lie between the positions ``at``, and their offsets."""
        data, before = lay_out(ids, self.sizes, self.pool)
        return data.tobytes(), before[at]


class Lexicon:
    """A minimal acyclic transducer from words to their token ids, in one array that can be mapped.

    Words that end alike share states. The numbers on the edges of a word's path add up to its
    place in sorted order, which gives its ids.
    """

    STOP = 256

    def __init__(self, array: np.ndarray):
        edges, words = int(array[0]), int(array[1])
        self.keys, self.to, self.add, self.starts, self.ids = np.split(
            array[2:], np.cumsum([edges, edges, edges, words + 1]))

    @classmethod
    def compile(cls, words: dict[bytes, list[int]]) -> np.ndarray:
        """Build the array; states are joined while sorted words are added."""
        registry: dict[tuple, int] = {}
        table: list[tuple] = []

        def close(edges: dict[int, int]) -> int:
            state = tuple(edges.items())
            if state not in registry:
                registry[state] = len(table)
                table.append(state)
            return registry[state]

        final = close({})
        path: list[dict[int, int]] = [{}]
        ordered = sorted(words)
        last = b""
        for word in [*ordered, b""]:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            for depth in range(len(last), shared, -1):
                path[depth - 1][last[depth - 1]] = close(path.pop())
            if word:
                path.extend({} for _ in word[shared:])
                path[-1][cls.STOP] = final
                last = word
        root = close(path[0])
        counts: list[int] = []
        keys, to, add = [], [], []
        for number, state in enumerate(table):
            below = 0
            for byte, target in sorted(state, key=lambda e: (e[0] + 1) % (cls.STOP + 1)):
                keys.append(number * 512 + byte)
                to.append(target)
                add.append(below)
                below += 1 if byte == cls.STOP else counts[target]
            counts.append(below)
        order = np.argsort(keys)
        lengths = [len(words[w]) for w in ordered]
        body = [np.array(x, np.int64)[order] for x in (keys, to, add)]
        return np.concatenate([[len(keys), len(ordered)], *body, np.cumsum([0] + lengths),
                               np.array([i for w in ordered for i in words[w]], np.int64), [root]]).astype(np.int64)

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each span of ``data`` in the lexicon, or -1."""
        found = np.full(len(start), -1, np.int64)
        if not len(self.keys):
            return found
        who, at, total = np.arange(len(start)), start.copy(), np.zeros(len(start), np.int64)
        state = np.full(len(start), self.ids[-1])
        padded = np.append(data, 0)
        while len(who):
            key = state * 512 + np.where(at < end[who], padded[at], self.STOP)
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[edge] == key
            who, at, edge = who[ok], at[ok], edge[ok]
            total = total[ok] + self.add[edge]
            done = at == end[who]
            found[who[done]] = total[done]
            who, at, total, state = who[~done], at[~done] + 1, total[~done], self.to[edge[~done]]
        return found

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lengths, ids) of words by their place."""
        lengths = np.diff(self.starts)
        return lengths[numbers], lay_out(numbers, lengths, self.ids[:-1].astype(np.uint32))[0]


@lru_cache(maxsize=1)
def byte_vocabulary(definition: str) -> ByteVocabulary:
    """The vocabulary of a definition, built once in each worker process."""
    return ByteVocabulary(definition)


@lru_cache(maxsize=1)
def word_vocabulary(definition: str) -> WordVocabulary:
    """The vocabulary of a definition, built once in each worker process."""
    return WordVocabulary(definition)
