"""Main text of web pages, by differencing pages with near URLs.

Pages of one site share their menus, notices and footers, while articles differ. Pages are
sorted by host and URL path, each is aligned with its nearest neighbour by the longest common
subsequence of their lines, and shared lines are deleted. Markup guides this: elements that
never hold an article are left out first, and lines inside an ``article`` or ``main`` element
are kept though a neighbour has them too, as near pages can be copies.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from itertools import accumulate, chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import file_system, shared_folder, slices

#: Elements whose content is no text of the page.
NO_TEXT = frozenset("head script style noscript template button select textarea option svg math iframe object canvas audio video".split())
#: Elements without article text, unless they hold an ``article`` or ``main`` element.
LEFT_OUT = frozenset("nav footer aside form dialog menu".split())
#: Elements that hold the article.
ARTICLE = frozenset("article main".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr td th".split())
#: Blocks that can lack an end tag, and the open ones that they close.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}
#: Names of classes, ids and roles that mark what is not the article. Each part of a name must be
#: a listed word, as names like ``no-sidebar`` or ``content-sidebar-wrap`` stand on the article too.
_WORD = r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|cookies?|consent|notices?|banner|sidebar|side|menu|nav\w*|breadcrumbs?|footer|masthead|comments?|replies|disqus|share|sharing|social|related|newsletter|subscribe|signup|popup|modal|widget|search|contentinfo|complementary|navigation)"
NOT_ARTICLE = re.compile(rf"(?:^|\s)(?:(?:site|user|reader)[_-]+)?{_WORD}(?:[_-]+(?:{_WORD}|area|bar|box|buttons|form|links|list|posts|section|thread|[0-9]+))*(?:$|\s)", re.IGNORECASE)
#: Neighbours that share this much of their text are copies of one article; pages that differ in
#: their articles share less, as menus and notices are left out before.
COPY_SHARE = 0.75
_SPACE = re.compile(r"\s+")


class Line(NamedTuple):
    text: str
    article: bool


class _Part:
    """An element that is left out, unless it turns out to hold the article."""

    def __init__(self, around: _Part | None, final: bool):
        self.around, self.final, self.kept = around, final, False

    def left_out(self) -> bool:
        return not self.kept or (self.around is not None and self.around.left_out())


class _Open(NamedTuple):
    """An open element; ``part`` and whether it is in an ``article`` or ``main`` are inherited."""

    tag: str
    part: _Part | None
    in_article: bool
    in_main: bool


class _Lines(HTMLParser):
    """Collects the lines of a page: the text of each block, with white space made single."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[Line, _Part | None]] = []
        self.words: list[str] = []
        self.open = [_Open("", None, False, False)]

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.words)).strip()
        if text:
            here = self.open[-1]
            self.lines.append((Line(text, here.in_article or here.in_main), here.part))
        self.words = []

    def close_before(self, tag: str) -> None:
        """End the open elements without end tag that a new one closes."""
        if self.open[-1].tag == "p" and tag not in NO_TEXT:
            self.open.pop()
        i = len(self.open) - 1
        while tag in CLOSES and i and self.open[i].tag in (*CLOSES[tag], "p", "div"):
            if self.open[i].tag in CLOSES[tag]:
                del self.open[i:]
                break
            i -= 1

    def handle_starttag(self, tag, attrs):
        if tag in INLINE and tag != "label":
            if tag in ("br", "td", "th", "img"):
                self.words.append(" ")
            return
        self.end_line()
        if tag in VOID:
            return
        self.close_before(tag)
        _, part, in_article, in_main = self.open[-1]
        holds = tag in ARTICLE and not in_article
        if holds:
            around = part
            while around and not around.final:
                around.kept, around = True, around.around
        marked = tag not in ("html", "body") and any(k in ("class", "id", "role") and v and NOT_ARTICLE.search(v) for k, v in attrs)
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        if tag in NO_TEXT or (not holds and (tag in LEFT_OUT or marked or hidden or (tag == "header" and not (in_article or in_main)))):
            # Articles inside an article are comments or teasers, which bring nothing back.
            part = _Part(part, tag in NO_TEXT or in_article)
        self.open.append(_Open(tag, part, in_article or tag == "article", in_main or tag == "main"))

    def handle_endtag(self, tag):
        if tag in INLINE:
            return
        self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag == "li" and self.open[i].tag in ("ul", "ol"):
                break

    def handle_data(self, data):
        part = self.open[-1].part
        if not (part and part.final):
            self.words.append(data)


def page_lines(html: str) -> list[Line]:
    """The lines of a page in order, without those of elements that hold no article."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return [line for line, part in parser.lines if not (part and part.left_out())]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of lines with ``b``.

    Rows of the usual table are held as the bits of one integer each.
    """
    ends = 0
    while ends < min(len(a), len(b)) and a[ends] == b[ends]:
        ends += 1
    found, a, b = set(range(ends)), a[ends:], b[ends:]
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    b = [line for line in b if line in places]
    full = (1 << len(a)) - 1
    state, states = full, []
    for line in b:
        match = state & places[line]
        state = ((state + match) | (state - match)) & full
        states.append(state)
    i, j = len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if states[j] >> i & 1:
            i -= 1
        elif j and not states[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(ends + i)
            i, j = i - 1, j - 1
    return found


def main_text(page: list[Line], near: list[Line] | None) -> str:
    """The lines of a page but for those it shares with a near one, joined by blank lines.

    A page that has no line of its own is a copy of its neighbour and stays whole.
    """
    if near:
        shared = shared_lines([line.text for line in page], [line.text for line in near])
        if len(shared) < len(page):
            page = [line for i, line in enumerate(page) if line.article or i not in shared]
    return "\n\n".join(line.text for line in page)


def are_copies(a: list[Line], b: list[Line]) -> bool:
    """Whether two pages share at least ``COPY_SHARE`` of the text of the longer one."""
    texts = [Counter(line.text for line in page) for page in (a, b)]
    shared, *whole = (sum(len(t) * n for t, n in c.items()) for c in (texts[0] & texts[1], *texts))
    return shared >= COPY_SHARE * max(whole)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A NULL or empty
    html gives an empty text. A page is compared with the one before or after it in the order of host and
    path, whichever shares more of its URL. Near copies that follow each other (print versions,
    other titles) are passed over, as what they share is the article. A page without another
    one of its host, or without a URL, keeps all its lines. Repeated rows are handled each on its own.

    Pages are sorted as compressed lines, without their markup, and written to shared storage in
    slices first, so that a page at the edge of a slice finds its neighbours in others.
    """
    spark = pages.sparkSession
    bare = F.regexp_replace(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))), r"^[a-z]+://|[?#].*$", "")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), bare.alias("at"))
    rows = _with_packed_lines(rows.withColumn("host", F.substring_index("at", "/", 1)).withColumn("tie", F.xxhash64("url", "html")))
    ordered = rows.repartitionByRange("host", "at", "page_id", "tie").sortWithinPartitions("host", "at", "page_id", "tie")
    kind = pages.schema["page_id"].dataType.simpleString()
    written = _write_slices(ordered.select("page_id", "url", "lines", "at", "host"), shared_folder(spark, "page-lines"))
    outer = _outer_neighbours(written)
    # A row stands for a whole slice, so the number of tasks follows the slices, not the bytes.
    plan = spark.createDataFrame(outer, "path string, before string, before_row bigint, after string, after_row bigint").coalesce(1).repartition(max(1, len(outer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _texts(**row)

    return plan.mapInArrow(run, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def _with_packed_lines(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``lines``: the page's lines, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=9)
        for batch in slices(batches):
            packed = [packer.compress(json.dumps(page_lines(t or ""), ensure_ascii=False).encode()) for t in batch.column("html").to_pylist()]
            yield batch.drop_columns("html").append_column("lines", pa.array(packed, pa.binary()))

    kept = T.StructType([f for f in pages.schema if f.name != "html"])
    return pages.mapInArrow(run, kept.add("lines", "binary"))


def _unpacked(lines: bytes) -> list[Line]:
    return [Line(*line) for line in json.loads(zstandard.decompress(lines))]


class _Page(NamedTuple):
    at: str
    host: str
    lines: list[Line]


class _Slice(NamedTuple):
    """A file of sorted pages. Pages from ``last`` on, and those before ``second``, are copies in a row."""

    path: str
    pages: int
    second: int
    last: int


def _follows_copy(page: _Page, before: _Page | None) -> bool:
    return before is not None and page.host == before.host and are_copies(page.lines, before.lines)


def _write_slices(ordered: DataFrame, folder: str) -> list[_Slice]:
    """Write the lines of each partition's pages to a file, and list the files in order.

    The first and the last page are record batches of their own, which makes them cheap to read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/lines-{uuid.uuid4().hex}.arrow"
        writer = before = held = None
        count = second = last = 0
        with ExitStack() as stack:
            for batch in slices(batches):
                url, lines, at, host = (batch.column(i).to_pylist() for i in range(1, 5))
                pages = [_Page(a, h, _unpacked(packed)) for a, h, packed in zip(at, host, lines, strict=True)]
                copies = []
                for page in pages:
                    copies.append(_follows_copy(page, before))
                    if before and not copies[-1]:
                        second, last = second or count, count
                    before, count = page, count + 1
                texts, article = ([[line[i] for line in p.lines] for p in pages] for i in range(2))
                columns = [pa.array(copies), batch.column(0), pa.array(url, pa.string()), pa.array(at, pa.string()), pa.array(host, pa.string()), pa.array(texts, pa.list_(pa.string())), pa.array(article, pa.list_(pa.bool_()))]
                made = pa.RecordBatch.from_arrays(columns, names=["copy", "page_id", "url", "at", "host", "texts", "article"])
                if writer is None:
                    system, name = file_system(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    sink = stack.enter_context(system.open_output_stream(name, compression=None))
                    writer = stack.enter_context(pa.ipc.new_file(sink, made.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))))
                    writer.write_batch(made.slice(0, 1))
                    made = made.slice(1)
                if made.num_rows:
                    if held:
                        writer.write_batch(held)
                    held = made
            if held:
                for part in (held.slice(0, held.num_rows - 1), held.slice(held.num_rows - 1)):
                    if part.num_rows:
                        writer.write_batch(part)
        if count:
            row = {"number": TaskContext.get().partitionId(), "path": path, "pages": count, "second": second or count, "last": last}
            yield pa.RecordBatch.from_pylist([row])

    found = ordered.mapInArrow(run, "number bigint, path string, pages bigint, second bigint, last bigint").collect()
    return [_Slice(*row[1:]) for row in sorted(found)]


class _Reader:
    """Pages of a slice by number; the record batches used last stay in memory."""

    def __init__(self, path: str):
        system, name = file_system(path)
        self.source = system.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.batch = lru_cache(2)(self._batch)

    def _batch(self, number: int) -> tuple[pa.RecordBatch, list[_Page]]:
        batch = self.file.get_batch(number)
        columns = (batch.column(i).to_pylist() for i in range(3, 7))
        return batch, [_Page(at, host, list(map(Line, texts, article))) for at, host, texts, article in zip(*columns, strict=True)]

    def edges(self) -> tuple[_Page, _Page]:
        return self.batch(0)[1][0], self.batch(self.file.num_record_batches - 1)[1][-1]

    @cached_property
    def starts(self) -> list[int]:
        """The number of each record batch's first page, and of all pages."""
        return [0, *accumulate(len(c) for c in self.copies)]

    @cached_property
    def copies(self) -> list[pa.Array]:
        """Whether each page is a copy of the one before it, by record batch."""
        only = pa.ipc.open_file(self.source, options=pa.ipc.IpcReadOptions(included_fields=[0]))
        return [only.get_batch(i).column(0) for i in range(only.num_record_batches)]

    def page(self, row: int) -> _Page:
        number = bisect(self.starts, row) - 1
        return self.batch(number)[1][row - self.starts[number]]


def _outer_neighbours(files: list[_Slice]) -> list[tuple]:
    """Each slice's path, and file and row of the pages to compare its first and last ones with.

    Where copies go on in the next slice, the neighbour is the page before or after them all.
    """
    if not files:
        return []
    edges = [_Reader(f.path).edges() for f in files]
    linked = [_follows_copy(b[0], a[1]) for a, b in pairwise(edges)]
    before, after = [(None, None)], [(None, None)]
    for f, link in zip(files, linked, strict=False):
        before.append((f.path, f.pages - 1) if not link else (f.path, f.last - 1) if f.last else before[-1])
    for f, link in zip(files[:0:-1], linked[::-1], strict=True):
        after.append((f.path, 0) if not link else (f.path, f.second) if f.second < f.pages else after[-1])
    return [(f.path, *b, *a) for f, b, a in zip(files, before, after[::-1], strict=True)]


def _texts(path: str, before: str | None, before_row: int | None, after: str | None, after_row: int | None) -> Iterator[pa.RecordBatch]:
    """The main texts of a slice's pages."""
    pages = _Reader(path)
    left = _Reader(before).page(before_row) if before else None
    beyond = _Reader(after).page(after_row) if after else None
    firsts = [i for i, copy in enumerate(chain.from_iterable(c.to_pylist() for c in pages.copies)) if i and not copy]
    firsts = iter([*firsts, pages.starts[-1]])
    end, row, page = next(firsts), 0, None
    right = pages.page(end) if end < pages.starts[-1] else beyond
    for number in range(len(pages.copies)):
        batch, here = pages.batch(number)
        texts = []
        for following in here:
            if row == end:
                left, end = page, next(firsts)
                right = pages.page(end) if end < pages.starts[-1] else beyond
            page = following
            texts.append(main_text(page.lines, _nearest(page, left, right)))
            row += 1
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def _nearest(page: _Page, before: _Page | None, after: _Page | None) -> list[Line] | None:
    """The lines of the neighbour on the same host whose URL agrees with the page's longest."""
    near = [p for p in (before, after) if p and page.host and p.host == page.host and not are_copies(page.lines, p.lines)]
    return max(near, key=lambda p: len(commonprefix([p.at, page.at]))).lines if near else None
