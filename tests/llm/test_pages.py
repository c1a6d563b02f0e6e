"""Main text of pages and web archives."""

from __future__ import annotations

import time
import uuid

import pytest

from scorekit.io import output_dir
from scorekit.llm.main_text import extract_main_text, main_text, trained_tree
from scorekit.llm.warc import VERSION, chunked, read_archive, segments, unchunked, write_archive


@pytest.mark.parametrize(("html", "text"), [
    ("<nav><a href='/'>Home</a></nav><article><h1>T &amp; U</h1><p>a<br>b\n c</p><p>Yes.</p></article><footer>f</footer>", "T & U\na b c\nYes."),
    ("<header>h</header><main><p>one</p><aside>s</aside><div class='ad'>buy</div><form>f</form><p>two</p></main>", "one\ntwo"),
    ("<article><p><b>open<br><p>next</p></article><div id='comments'><p>I liked this very much indeed</p></div>", "open\nnext"),
    ("<style>p{}</style><script>var t='</p>'</script><p>x &lt;b&gt; &#233;</p><!-- hidden -->", "x <b> é"),
    ("<div class='cookie-notice'>We use cookies</div><div class='content has-sidebar'><p>kept</p></div>", "kept"),
    ("<form action='/p'><nav>n</nav><h2>Title</h2><p>The whole page stands in a form here.</p><label>Name</label></form>",
     "Title\nThe whole page stands in a form here."),
    ("<a href='/'>Home</a><div class='content sidebar-right'><h1>Title</h1><p>All of the text is in here.</p>"
     "<div class='comments'>So true</div></div><div class='footer'>f</div>", "Title\nAll of the text is in here."),
    ("<form><div class='notice'><p>A page with all of its text in two such regions.</p></div></form>",
     "A page with all of its text in two such regions."),
    ("<h1>Short</h1><p>An article.</p><div class='comments'><p>A comment that is longer than the article it is about.</p></div>",
     "Short\nAn article."),
    ("", ""), ("<p>cut off mid-<stro", "cut off mid-"),
])
def test_main_text(html, text):
    assert main_text(html, trained_tree()) == text


def test_extraction_keeps_other_columns_and_time_in_bounds(spark):
    rows = [(1, "u", "<p>a</p>", "old"), (None, None, None, None), (1, "u", "<p>a</p>", "old"), (2, "v", "<div>" * 200_000 + "x", "")]
    start = time.perf_counter()
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert time.perf_counter() - start < 60
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in got) == [(0, "", 0), (1, "a", 1), (1, "a", 1), (2, "x", 1)]


def test_framing_round_trip():
    separator = b"\r\n\r\n" + VERSION + b"\r\n"
    for payload in (b"", b"x", b"a" * 20_000, separator * 3, b"a" * 8180 + separator + VERSION, b"x" * 8184 + VERSION + b"\r\n"):
        framed = chunked(payload)
        assert unchunked(framed) == payload and VERSION not in framed
        assert b"".join(segments(framed, 100)) == framed
    assert unchunked(b"5\r\nabc") is None and unchunked(b"") is None and unchunked(b"zz\r\n") is None


def test_archive_round_trip(spark):
    long_page = "<p>" + "é" * 90_000 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "</p>"
    same = "<p>" + "same " * 40 + "</p>"
    pages = {1: "", 2: None, 3: "short", 4: "short", 5: long_page, 6: same, 7: same, 8: same, 9: long_page + "."}
    rows = [(k, None if k == 3 else f"http://x/{k} \r\n", h) for k, h in pages.items()] + [(None, "u", same)]
    path = f"{output_dir(spark, 'test-archives')}/{uuid.uuid4().hex}"
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=1000)
    got = {r["page_id"]: r for r in read_archive(spark, path).collect()}
    assert len(got) == len(rows)
    for k, html in pages.items():
        record = got[str(k)]
        if k in (7, 8):
            assert (record["record_type"], record["refers_to"], record["payload"]) == ("revisit", "6", None)
        else:
            assert (record["record_type"], record["refers_to"], bytes(record["payload"])) == ("response", None, (html or "").encode())
    assert got[None]["refers_to"] == "6"


def test_segments_are_told_by_the_whole_header(spark):
    quoting = "<p>A header line:\r\nWARC-Segment-Number: 2\r\nand more</p>"
    long_page = "<p>" + "long " * 10_000 + "</p>"
    rows = [(1, "http://x/" + "a" * 3000, long_page), (2, "http://x/2", quoting), (3, "http://x/?q=WARC-Segment-Number:", "<p>short</p>")]
    path = f"{output_dir(spark, 'test-archives')}/{uuid.uuid4().hex}"
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: (r["url"], bytes(r["payload"] or b"")) for r in read_archive(spark, path).collect()}
    assert got == {str(k): (url, html.encode()) for k, url, html in rows}
