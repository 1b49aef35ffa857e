"""Archives round trip, and the main text of pages."""

import hashlib
import io
import random
import struct
from functools import cache

import pytest
import zstandard

from tidemark.llm import extraction, warc

#: Pages made up for the tests.
PAGES = [(i, f"http://a.example/{i}", f"<p>page {i}</p>" * (5 + i)) for i in range(60)]
PAGES += [(100 + i, "http://a.example/same", "<p>twin é</p>" * 200) for i in range(5)] + [(104, "http://a.example/same", "<p>twin é</p>" * 200)]
PAGES += [(200, None, None), (201, "http://a.example/x y\r\nz", ""), (202, "u", "short"), (203, "u", "short"), (None, "u", "<p>twin é</p>" * 200), (205, "big", "x" * 3_000_000)]


def test_archives_round_trip(spark):
    df = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id bigint, url string, html string, digest string").repartition(3)
    rows = warc.archived(df).collect()
    expected = []
    for i, _, html in PAGES:
        data = (html or "").encode()
        refers = 104 if i in range(100, 104) else None
        expected.append((str(i), len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers, None if refers else data))
    found = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert warc.archived(df.limit(0)).count() == 0


def archive(records):
    out = io.BytesIO()
    warc.write_archive(out, iter(records))
    return out.getvalue()


def test_broken_archives_are_refused():
    made = [warc.record(i, "u", (f"text {i} " * 60).encode(), hashlib.sha1((f"text {i} " * 60).encode()).hexdigest()) for i in range(700)]
    data = archive(made)
    assert list(warc.read_frames(io.BytesIO(data))) == made
    with pytest.raises(warc.InvalidArchive):
        list(warc.read_frames(io.BytesIO(data[:-5])))
    with pytest.raises(warc.InvalidArchive):
        list(warc.read_frames(io.BytesIO(data[8:])))
    size = struct.unpack("<I", data[4:8])[0]
    packed = zstandard.ZstdCompressor().compress(data[8 : 8 + size])
    assert size and list(warc.read_frames(io.BytesIO(data[:4] + struct.pack("<I", len(packed)) + packed + data[8 + size :]))) == made
    warc.parse_record(made[0])
    for old, new in ((b"WARC/1.1", b"WARC/9.9"), (b"text 0", b"text 1"), (b"Content-Length: ", b"Content-Length: 1"), (b"WARC-Date", b"WARC-Data"), (b"urn:page", b"urn:else")):
        with pytest.raises(warc.InvalidArchive):
            warc.parse_record(made[0].replace(old, new, 1))


def test_shared_lines_are_a_longest_common_subsequence():
    r = random.Random(6)
    for _ in range(400):
        a, b = ([r.choice("abcdef"[: r.randrange(1, 7)]) for _ in range(r.randrange(0, 12))] for _ in range(2))

        @cache
        def best(i, j, a=tuple(a), b=tuple(b)):
            if not i or not j:
                return 0
            return best(i - 1, j - 1) + 1 if a[i - 1] == b[j - 1] else max(best(i - 1, j), best(i, j - 1))

        found = extraction.shared_lines(a, b)
        assert len(found) == best(len(a), len(b))
        rest = iter(b)
        assert all(a[i] in rest for i in sorted(found))


def page(body, title="T"):
    return f"<!DOCTYPE html><html><head><title>{title}</title><script>var t='</p>';</script><style>p{{}}</style></head><body>{body}</body></html>"


def test_markup_without_article_text_is_left_out():
    html = page(
        "<nav><ul><li><a href=/>Home</a></ul></nav><header>Site</header><div class='cookie-notice'>We use cookies</div><div class=ad>Buy</div>"
        "<article><header><h1>A &amp;  B</h1></header><p>One<br>two <b>three</b>&nbsp;x<p>Four &lt;i&gt; &#233;<ul><li>five<li>six</ul><form><input><button>Go</button></form>"
        "<section id=comments><article><p>first!</p></article></section><p>seven</article><aside>More</aside><footer>&copy; us</footer>"
    )
    assert [line.text for line in extraction.page_lines(html)] == ["A & B", "One two three x", "Four <i> é", "five", "six", "seven"]


@pytest.mark.parametrize(
    "body, lines",
    [
        ("<div class='content-sidebar-wrap'><main><p>one</main></div>", ["one"]),
        ("<div class='no-sidebar'><p>one</div><div class='elementor-widget-container'>two</div><div class='site-footer'>x</div>", ["one", "two"]),
        ("<main class='main with-nav'><p>one</main>", ["one"]),
        ("<article class='post widget'><p>one</article><div class='widget'>x</div>", ["one"]),
        ("<div class='sidebar'>intro<nav>x</nav><article>one</article></div>", ["intro", "one"]),
        ("<form id=page><div class=widget><main>one<div class=share>x</div></main></div></form>", ["one"]),
        ("<p class=ad>x<p>one<p class=ad>x<div>two</div>", ["one", "two"]),
        ("<ul><li class=promo>x<li>one<li class=promo>x<ul><li>y</li>z</ul></li><li>two</ul>three", ["one", "two", "three"]),
    ],
)
def test_articles_stay_in_marked_surroundings(body, lines):
    assert [line.text for line in extraction.page_lines(page(body))] == lines


def test_lines_shared_with_the_nearest_page_go(spark):
    frame = "<div>Welcome to our site</div><div>{}</div><div>Call us any time</div>"
    rows = [(i, f"http://h.example/news/{i:03d}?x=1", page(frame.format(f"Story number {i}")), "n") for i in range(50)]
    rows += [(100, "http://h.example/z/1", page("<article>Copy</article>"), "n"), (101, "http://h.example/z/2", page("<article>Copy</article>"), "n")]
    rows += [(200, "http://alone.example/", page("<div>Only page</div>"), "n"), (201, None, None, None), (202, "", "", "n"), (203, "not a url", "a<b", "n")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = {r.page_id: r for r in extraction.extract_text(df).collect()}
    assert len(found) == len(rows)
    assert all(found[i].text == f"Story number {i}" for i in range(50))
    assert [found[i].text for i in (100, 101, 200, 201, 202)] == ["Copy", "Copy", "Only page", "", ""]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert extraction.extract_text(df.limit(0)).count() == 0


def test_near_copies_keep_their_article(spark):
    story = "".join(f"<p>Sentence {i} of the story</p>" for i in range(20))
    frame = "<div>Welcome to our site</div>{}<div>Call us any time</div>"
    rows = [(i, f"http://h.example/a?print={i}", page(frame.format(f"<h1>Version {i}</h1>{story}"))) for i in range(30)]
    rows += [(100, "http://h.example/b", page(frame.format("<p>Something else altogether</p>" * 3)))]
    rows += [(200 + i, "http://only.example/a", page(f"<h1>Version {i}</h1>{story}")) for i in range(2)]
    found = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    lines = [f"Sentence {i} of the story" for i in range(20)]
    assert all(found[i].split("\n\n") == [f"Version {i}", *lines] for i in range(30))
    assert found[100].split("\n\n") == ["Something else altogether"] * 3
    assert all(found[200 + i].split("\n\n") == [f"Version {i}", *lines] for i in range(2))


def test_texts_do_not_depend_on_partitions(spark):
    frame = "<div>Welcome to our site</div><p>{}</p><div>Call us any time</div>"
    r = random.Random(8)
    rows = [(i, f"http://h{i // 7}.example/{i:03d}", page(frame.format(f"Story number {r.choice([i, i // 3])} " * r.choice([1, 1, 30])))) for i in range(90)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = []
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (1, 4, 60):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(extraction.extract_text(df).collect()))
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(found[0]) == 90 and found[0] == found[1] == found[2]


def test_comments_forms_and_notices_inside_the_article_element_go():
    # Made up: names of which one part only marks the block.
    left_out = ['class="user-comments"', 'class="newsletter-form"', 'class="cookie-bar"', 'id="comment-12"', 'class="comments_section"']
    for name in left_out:
        page = f"<main><p>The article.</p><div {name}><p>Not the article.</p></div></main>"
        assert [line.text for line in extraction.page_lines(page)] == ["The article."], name
    for name in ['class="barcode"', 'class="form-of-art"', 'id="section-12"']:
        page = f"<main><p>The article.</p><div {name}><p>More of it.</p></div></main>"
        assert len(extraction.page_lines(page)) == 2, name
