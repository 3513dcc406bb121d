"""Main text of web pages by comparing each page with its nearest neighbour on the same site.

Pages of one site that lie close by URL share their template: menus, notices
and footers stand on both, while the article differs. Pages are sorted by host
and path, each is paired with the neighbour whose path agrees with its own the
longest, and the longest common subsequence of their lines is deleted. Copies of
a page on its site count as one page, so each meets a page that differs.

Two things steer the comparison. Template parts whose wording changes from page
to page (a menu of related topics, an advert) are compared by their place in the
markup, not by their words. And lines that the page marks as its article are
compared, but stay: an author may well repeat a sentence on two pages. Only where
a name within the article may mean a template part, being shared decides. What
markup alone gives away as template is deleted on pages without a neighbour too.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+")
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
TEMPLATE_ELEMENTS = set("nav footer aside form button dialog menu".split())
# Words that sites use in class, id and role for everything around an article.
TEMPLATE_NAMES = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies respond search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split()
)
# What else such names are made of: words for boxes, their places and their parts.
BOX_NAMES = set(
    """area author bar block body bottom box button buttons container count content form group heading inner item items left
    link links list meta page post posts right row section site slot text title top unit wrap wrapper""".split()
)
PAGE_PARTS = {"html", "body", "main", "article"}
# Elements whose content is no text of the page. Without an end tag, scripts and styles last to the page's end.
HIDDEN = set("script style title textarea iframe noscript template svg select".split())
UNENDING = {"script", "style"}

# DOUBTFUL blocks stand in an article, but under a name that may mean a template part.
ARTICLE, OPEN, TEMPLATE, DOUBTFUL = range(4)
NEIGHBOURS = 4


def markup(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """(text, whether an end tag, name, attributes) of each tag, with the text before it.

    Comments and hidden elements come as a tag without a name, and so does the end
    of the page. Each character is looked at a fixed number of times, also where
    tags, quotes or elements are never closed.
    """
    text_from = at = 0
    last_end, quotes_close, no_end = source.rfind(">"), True, set()
    while (start := source.find("<", at)) >= 0:
        tag, comment = _TAG.match(source, start), source.startswith("<!--", start)
        if not tag and not comment and source[start + 1 : start + 2] not in ("!", "?", "/"):
            at = start + 1  # a plain character
            continue
        before = source[text_from:start]
        if comment:
            end = source.find("-->", start)
            text_from = at = end + 3 if end >= 0 else len(source)
            yield before, False, "", ""
            continue
        if start > last_end:  # the page is cut off within a tag
            text_from = len(source)
            yield before, False, "", ""
            break
        if not tag:
            text_from = at = source.find(">", start) + 1
            yield before, False, "", ""
            continue
        end = _ATTRIBUTES.match(source, tag.end()).end() if quotes_close else len(source)
        if end == len(source):
            quotes_close, end = False, source.find(">", start)
        name, attributes = tag[2].lower(), source[tag.end() : end]
        text_from = at = end + 1
        if name in HIDDEN:
            if not tag[1] and not attributes.endswith("/") and name not in no_end:
                closed = re.compile(rf"</{name}\s*>", re.I).search(source, at)
                if closed:
                    text_from = at = closed.end()
                elif name in UNENDING:
                    text_from = at = len(source)
                else:
                    no_end.add(name)
            name = ""
        yield before, bool(tag[1]), name, attributes
    yield source[text_from:], False, "", ""


def _names_template(attributes: str) -> int:
    """2 if a class, id or role names a template part, 1 if it may, else 0."""
    most = 0
    for found in _NAMES.finditer(attributes):
        for value in (found[2] or found[3] or found[4] or "").lower().split():
            parts = set(re.split(r"[-_]+", value))
            if parts & TEMPLATE_NAMES and not parts & {"has", "with", "no", "main"} and not value.startswith("content"):
                most = max(most, 2 if parts <= TEMPLATE_NAMES | BOX_NAMES else 1)
    return most


def _is_template(name: str, attributes: str, in_article: bool) -> int:
    """Like `_names_template`, by the element too. An article within another can be a comment on it."""
    if name in TEMPLATE_ELEMENTS or name == "header" and not in_article:
        return 2
    return 0 if name in PAGE_PARTS and not in_article else _names_template(attributes)


def page_lines(source: str | None) -> list[tuple[int, str, str]]:
    """The page's blocks of text in order: (kind, key, text).

    The key by which a block in a template part is compared is its place in the
    markup; other blocks have none and are compared by their text.
    """
    lines: list[tuple[int, str, str]] = []
    open_tags: list[tuple[str, int, bool]] = []  # name, whether within a template part, within an article
    words: list[str] = []

    def close_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            _, template, article = open_tags[-1] if open_tags else ("", 0, False)
            kind = TEMPLATE if template == 2 else OPEN if not article else DOUBTFUL if template else ARTICLE
            lines.append((kind, "/".join(t[0] for t in open_tags) if template == 2 else "", text))

    for text, is_end, name, attributes in markup(source or ""):
        words.append(html.unescape(text))
        if not name:
            words.append(" ")
            continue
        # Inline elements stay within their block, unless one is an advert or the like.
        if name in INLINE and not (_names_template(attributes) == 2 or is_end and any(t[0] == name for t in open_tags)):
            if name in ("br", "img"):
                words.append(" ")
            continue
        close_block()
        if is_end:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    del open_tags[k:]
                    break
        elif name not in EMPTY and not attributes.endswith("/"):
            if name == "p" or name == "li":  # these end where the next one begins
                while open_tags and open_tags[-1][0] == "p" or name == "li" and open_tags and open_tags[-1][0] == "li":
                    open_tags.pop()
            _, template, article = open_tags[-1] if open_tags else ("", 0, False)
            inside = article or name in ("article", "main")
            open_tags.append((name, max(template, _is_template(name, attributes, article)), inside))
    close_block()
    return lines


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Places in `a` of a longest common subsequence with `b`.

    Equal places in `b` are visited for each line of `a`, so the work follows
    the number of equal pairs, not the product of the lengths.
    """
    places = defaultdict(list)
    for j, key in enumerate(b):
        places[key].append(j)
    ends: list[int] = []  # the least end in b of a common subsequence of each length
    links: list[tuple] = []  # (place in a, link before)
    for i, key in enumerate(a):
        for j in reversed(places.get(key, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = [], links[-1] if links else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def main_text(lines: list[tuple[int, str, str]], neighbours: list[list[tuple[int, str, str]]]) -> str:
    """Blocks that remain after deleting the lines shared with the nearest neighbour.

    `neighbours` differ from the page. If almost all of the page is shared, the
    nearest may hold the same article with a word changed; then only lines that
    further neighbours have too are deleted, however much of the page they are.
    A page that marks an article gives only that.
    """
    shared: set[int] = set()
    own = [k for k, line in enumerate(lines) if line[0] != TEMPLATE]
    size = sum(len(lines[k][2]) for k in own)
    for at, other in enumerate(neighbours):
        found = set(common_lines([key or text for _, key, text in lines], [key or text for _, key, text in other]))
        shared = shared & found if at else found
        if sum(len(lines[k][2]) for k in own if k in shared) <= 0.8 * size:
            break
    judged = (DOUBTFUL,) if any(kind == ARTICLE for kind, _, _ in lines) else (DOUBTFUL, OPEN)
    kept = [text for k, (kind, _, text) in enumerate(lines) if kind == ARTICLE or kind in judged and k not in shared]
    return "\n\n".join(kept)


@dataclass
class SitePage:
    """A page between its neighbours; copies of it close by share its place and text."""

    host: str
    path: str
    content: bytes
    lines: list[tuple[int, str, str]]
    rows: list[tuple]  # (page_id, url) of copies that wait for the text
    text: str | None = None

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]


def _agreement(a: str, b: str) -> int:
    for k, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return k
    return min(len(a), len(b))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of `pages` (page_id, url, html).

    Blocks of the article are joined by an empty line, white space within a
    block is one space, character references are decoded. Pages with null or
    empty html, or without an article, have an empty text. A null URL counts as
    a host of its own. Neighbours are looked for among the pages next in URL
    order that the same task holds; a large site spreads over many tasks. If
    there are any in the page's own folder, only those count.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(source.as_py()) for source in batch.column("html")]
            columns = [pa.array([[line[k] for line in lines] for lines in found], type=t) for k, t in enumerate(types)]
            columns.append(pa.array([hashlib.sha256(repr(lines).encode("utf-8", "surrogatepass")).digest() for lines in found]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window: deque[SitePage] = deque()
        done = 0  # pages at the front of the window that have their text
        found: list[tuple] = []

        def settle(at: int) -> None:
            page = window[at]
            others = [(abs(k - at), w) for k, w in enumerate(window) if k != at and w.host == page.host]
            others.sort(key=lambda o: (-_agreement(page.path, o[1].path), o[0]))
            near = [w for _, w in others if w.folder == page.folder] or [w for _, w in others]
            page.text = main_text(page.lines, [w.lines for w in near])
            found.extend((*row, page.text, len(page.text)) for row in page.rows)
            page.rows.clear()

        def taken() -> pa.RecordBatch:
            columns = [pa.array(c, type=t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.string(), pa.int64()))]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, host, path, *parts, content = (column[k].as_py() for column in batch.columns)
                copy = next((w for w in window if w.content == content and w.host == host), None)
                if copy and copy.text is not None:
                    found.append((page_id, url, copy.text, len(copy.text)))
                elif copy:
                    copy.rows.append((page_id, url))
                else:
                    window.append(SitePage(host, path, content, list(zip(*parts)), [(page_id, url)]))
                    if len(window) > done + NEIGHBOURS:
                        settle(done)
                        done += 1
                    if done > NEIGHBOURS:
                        window.popleft()
                        done -= 1
            if found:
                yield taken()
        for k in range(done, len(window)):
            settle(k)
        if found:
            yield taken()

    names = ["page_id", "url", "host", "path", "kinds", "keys", "texts", "content"]
    types = [pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string())]
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1).alias("host"),
        F.regexp_extract(url, r"^(?:(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.col("html").cast("string"),
    ).mapInArrow(
        parse, "page_id long, url string, host string, path string, kinds array<int>, keys array<string>, texts array<string>, content binary"
    )
    order = ["host", "path", "content", "page_id"]
    return parsed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, "page_id long, url string, text string, n_chars long"
    )


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main texts of the pages table."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
