"""Archives as a round trip, and main texts of invented pages."""

import base64
import hashlib
import random

from terrace.llm.archives import read_archives, write_archives
from terrace.llm.main_text import main_texts
from terrace.session import scratch_path

SCHEMA = "page_id bigint, url string, html string, value string"


def archive(spark, pages, **options):
    path = scratch_path(spark, "archives")
    write_archives(pages, path, "2024-08-01T00:00:00Z", **options)
    return {r.page_id: r for r in read_archives(spark, path).collect()}


def test_archives_store_equal_payloads_once(spark, table):
    html = {1: "<p>é</p>\r\n\r\nWARC/1.1\r\n", 2: "same\n", 3: "same\n", 4: None, 5: "", 6: "\n\n", 7: "same\n"}
    pages = table([(i, f"http://a/{i}\n", h) for i, h in html.items()] + [(None, None, "same\n")], SCHEMA)
    got = archive(spark, pages)
    for i, text in html.items():
        payload = (text or "").encode()
        original = {2: 7, 3: 7, 4: 5}.get(i)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].payload_bytes, got[i].refers_to, got[i].record_type) == (len(payload), original, "revisit" if original else "response")
        assert got[i].payload is None if original else bytes(got[i].payload) == payload
    assert got[None].record_type == "response"
    assert {r.record_type for r in archive(spark, pages, least_bytes=6).values()} == {"response"}


def test_main_text(table):
    page = ("<html><head><title>t</title><script>var a='<p>x</p>'</script></head><body><nav><ul><li>Home<li>About</ul></nav>{}"
            "<footer>&copy; site</footer></body></html>")
    menu = "<div>one two three four five six seven eight nine</div>"
    rows = {
        1: (page.format("<article><header><h1>A &amp; B</h1></header><p>First\n  part<br>more <b>bold</b>.<p>Next<div class='ad'>buy</div>"
                        "<section id='comments'><p>nice</p></section></article>"), "A & B\nFirst part more bold.\nNext"),
        2: (page.format(menu + "<p>only here</p>"), "only here"),
        3: (page.format(menu + "<p>and there</p><form>mail</form>"), "and there"),
        4: (None, ""), 5: ("", ""), 6: ("plain &lt;text", "plain <text"),
    }
    pages = table([(i, "http://host.example/x", html) for i, (html, _) in rows.items()], SCHEMA)
    assert {r.page_id: r.text for r in main_texts(pages).collect()} == {i: text for i, (_, text) in rows.items()}
    assert main_texts(table([], SCHEMA)).count() == 0


def texts(table, pages):
    return [r.text for r in sorted(main_texts(table([(i, "http://host.example/x", h) for i, h in enumerate(pages)], SCHEMA)).collect())]


def test_copied_pages_keep_their_text(table):
    menu = "<div>one two three four five six seven eight nine</div>"
    story = "a story of more than eight words that stands in two copies"
    copy = f"{menu}<p>{story}</p>"
    assert texts(table, [copy, f"<nav>elsewhere</nav>{copy}", menu + "<p>another page</p>"]) == [story, story, "another page"]


def test_blocks_that_a_host_repeats_leave_its_articles(table):
    menu = "<ul>" + "".join(f"<li>{w}</li>" for w in "home news sport money travel food music films books".split()) + "</ul>"
    quote = "these are nine words that one article quotes here"
    pages = [f"<main>{menu}<p>first page</p><p>it says {quote} again</p></main>", f"<main>{menu}<p>second page</p><p>{quote} too</p></main>"]
    assert texts(table, pages) == [f"first page\nit says {quote} again", f"second page\n{quote} too"]


def test_ids_made_from_headings_leave_nothing_out(table):
    page = ("<article><h2 id='share-prices'>Share prices</h2><p>rose</p><section id='related-work'><h2 id='menu'>Menu</h2><p>soup</p></section>"
            "<div id='comments'>nice</div><div class='wide related'>more</div></article>")
    assert texts(table, [page]) == ["Share prices\nrose\nMenu\nsoup"]


def test_near_copies_keep_the_paragraphs_they_share(table):
    shared = " ".join(f"word{i}" for i in range(40))
    pages = [f"<article><p>{shared}</p><p>{end}</p></article>" for end in ("one end", "another end")] + ["<p>no article</p>"]
    assert texts(table, pages) == [f"{shared}\none end", f"{shared}\nanother end", "no article"]


def test_runs_that_differing_pages_repeat_match_brute_force(table):
    r = random.Random(6)
    phrases = [" ".join(r.choices("abcdefghij", k=r.randint(2, 14))) for _ in range(8)]
    pages = [[r.choice(phrases) for _ in range(r.randint(1, 5))] for _ in range(30)]
    streams = [" ".join(p).split() for p in pages]
    holders = {}
    for page, words in zip(pages, streams):
        for i in range(len(words) - 7):
            holders.setdefault(tuple(words[i:i + 8]), set()).add(tuple(page))
    expected = []
    for page, words in zip(pages, streams):
        gone = {i + k for i in range(len(words) - 7) if len(holders[tuple(words[i:i + 8])]) > 1 for k in range(8)}
        lines, at = [], 0
        for block in page:
            n = len(block.split())
            lines.append(" ".join(words[i] for i in range(at, at + n) if i not in gone))
            at += n
        expected.append("\n".join(line for line in lines if line))
    assert texts(table, ["".join(f"<p>{b}</p>" for b in page) for page in pages]) == expected


def test_article_text_is_compared_with_all_pages_of_its_host(table):
    # Invented words; each page's run of nine is compared with the others', also inside articles.
    shared, own = "one two three four five six seven eight nine", "ten words of which no other page has any here"
    pages = [("a", f"<nav>menu</nav><article><p>first</p><p>{shared}</p><p>{own}</p></article>"),
             ("a", f"<nav>menu</nav><article><p>second {shared}</p></article>"), ("a", f"<p>print</p><p>{shared}</p>"),
             ("b", f"<article><p>{shared}</p></article>"), ("a", f"<article><p>{own.upper()[:30]}</p></article>"), ("a", None)]
    got = sorted(main_texts(table([(i, f"http://{host}/", html) for i, (host, html) in enumerate(pages)], SCHEMA)).collect())
    assert [r.repeated_words for r in got] == [9, 9, 9, 0, 0, 0]
    assert [r.text for r in got[:3]] == [f"first\n{shared}\n{own}", f"second {shared}", f"print\n{shared}"]


def test_repeated_words_match_brute_force(table):
    r = random.Random(7)
    phrases = [" ".join(r.choices("abcdefghij", k=r.randint(2, 14))) for _ in range(12)]
    pages = [[r.choice(phrases) for _ in range(r.randint(1, 6))] for _ in range(40)]
    streams = [" ".join(p).split() for p in pages]
    holders = {}
    for page, words in zip(pages, streams):
        for i in range(len(words) - 7):
            holders.setdefault(tuple(words[i:i + 8]), set()).add(tuple(page))
    expected = [len({i + k for i in range(len(words) - 7) if len(holders[tuple(words[i:i + 8])]) > 1 for k in range(8)})
                for words in streams]
    rows = [(i, "http://host.example/x", "<article>" + "".join(f"<p>{b}</p>" for b in page) + "</article>") for i, page in enumerate(pages)]
    got = sorted(main_texts(table(rows, SCHEMA)).collect())
    assert [r.repeated_words for r in got] == expected
    assert [r.text for r in got] == ["\n".join(page) for page in pages]
