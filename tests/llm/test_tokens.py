"""Token ids against the tokenizers library, and packing as an exact cover."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from terrace.llm.bpe import Lexicon
from terrace.llm.packing import pack_documents, plan_packs
from terrace.llm.token_ids import encode_texts

ODD = ["a", "The", "é", "É", " ", "  ", "\n", "\r\n", "\t", "'s", "'re", "'", "12", ".", "!?", "…", " ", "　", "×",
       "<|endoftext|>", "<|startoftext|>", "\x01", "\x1c", "ß", "Σ", "é", "漢", "😀"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    return [(i, "".join(r.choices(ODD, k=r.randint(0, 20)))) for i in range(800)] + [(800, None), (801, "the cat " * 9000)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_ids_and_round_trip(table, texts):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for r in encode_texts(table(texts), path("byte_bpe_50k.json")).collect():
        text = texts[r.doc_id][1] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_no_texts(table):
    assert encode_texts(table([]), path("byte_bpe_50k.json")).count() == 0
    assert pack_documents(table([]), path("word_bpe_49k.json")).count() == 0


def test_lexicon_finds_its_words_only():
    known = {w: [i, i + 1][: i % 2 + 1] for i, w in enumerate([b"a", b"ab", b"bab", b"cab", b"cabs", b"tabs"])}
    lexicon = Lexicon(Lexicon.compile(known))
    asked = [*known, b"", b"b", b"cabsa", b"x"]
    data = np.frombuffer(b"".join(asked), np.uint8)
    ends = np.cumsum([len(w) for w in asked])
    found = lexicon.find(data, ends - [len(w) for w in asked], ends)
    assert found.tolist() == [sorted(known).index(w) if w in known else -1 for w in asked]
    lengths, ids = lexicon.ids_of(found[: len(known)])
    assert ids.tolist() == [i for w in known for i in known[w]] and lengths.tolist() == [len(v) for v in known.values()]


def test_packing_places_each_id_once(table, texts):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    own = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in texts}
    places, covered = defaultdict(list), defaultdict(list)
    for r in pack_documents(table(texts), path("word_bpe_49k.json"), capacity=64, with_ids=True).collect():
        part = own[r.doc_id][r.start:r.start + r.length]
        assert (len(own[r.doc_id]), zlib.crc32(part), part.tolist()) == (r.doc_tokens, r.ids_crc32, r.ids)
        places[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id].append((r.start, r.length))
    for spans, total in [(v, 64) for v in places.values()] + [(v, len(own[k])) for k, v in covered.items()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at <= total
    assert all(sum(n for _, n in v) == len(own[k]) for k, v in covered.items())
    assert sum(map(len, own.values())) > 0.97 * 64 * len(places)


def test_plan_uses_every_piece():
    r = random.Random(7)
    histogram = {n: r.randint(1, 500) for n in r.sample(range(1, 257), 90)}
    packs = plan_packs(histogram, 256)
    used = defaultdict(int)
    for count, content in packs:
        assert sum(n * k for n, k in content.items()) <= 256
        for n, k in content.items():
            used[n] += count * k
    assert dict(used) == histogram
