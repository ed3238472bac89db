"""The main text of web pages: without what their markup, or a look at a neighbouring page, shows to be a frame.

Each page becomes lines, one per block of text. Menus, footers, adverts, forms and
the like are left out where elements or class names say so, and what an ``article``
or ``main`` element holds is kept. For all other lines a page is compared with the one
of its host whose URL path is nearest: lines that both share, aligned by a longest
common subsequence, belong to the site and not to the page.

Shared lines inside an article stay, since articles quote and copy each other.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import isqrt
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcast.functions.ranking import with_global_position

from .scratch import read_table, stored

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text of the page's own.
_NO_TEXT = frozenset("""aside button canvas datalist dialog footer form head iframe map menu nav noframes noscript object
                        option script select style svg template textarea title video audio""".split())
_ARTICLE = frozenset(("article", "main"))
#: Elements that stand within a line; all others begin and end one.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter
                       output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Beginnings of class names, ids and roles that mark what isn't the page's main text.
_FRAME = re.compile(r"""(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|
                        gdpr|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notice|pagination|pager|popup|promo\w*|related|
                        replies|respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)
                        (?:[-_].*)?""", re.VERBOSE | re.IGNORECASE)
_WHOLE = frozenset(("html", "body", "article", "main"))
#: Elements that end an open one of others by beginning, and how far up that goes; any block ends a paragraph.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "body": ({"head"}, set())}


class PageLines(HTMLParser):
    """Splits a page into its lines: ``lines`` holds (text, whether it stands in an article)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.open: list[tuple[str, bool, bool]] = []  # name, left out, in an article
        self.text: list[str] = []
        last = html.rfind("<")
        cut_off = last >= 0 and ">" not in html[last:] and html[last + 1:last + 2].isalpha()
        self.feed(html[:last] if cut_off else html)
        self.close()
        self._line()

    def _line(self) -> None:
        if self.text:
            line = " ".join("".join(self.text).split())
            if line:
                self.lines.append((line, bool(self.open and self.open[-1][2])))
            self.text = []

    def _end(self, at: int) -> None:
        if any(name not in _INLINE for name, *_ in self.open[at:]):
            self._line()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in _INLINE:
            self._line()
            self._end_implied(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        out, inside = self.open[-1][1:] if self.open else (False, False)
        if not out:
            marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).split() if tag not in _WHOLE else ()
            # An article within an article is a reader's comment, and a header outside of one is the page's.
            out = (tag in _NO_TEXT or tag == "article" and any(name == tag for name, *_ in self.open)
                   or tag == "header" and not inside or any(map(_FRAME.fullmatch, marks))
                   or any(k == "hidden" for k, _ in attrs))
        self.open.append((tag, out, inside or tag in _ARTICLE))

    def _end_implied(self, tag: str) -> None:
        ends, within = _ENDS.get(tag, ({"p"}, set()))
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in ends:
                self._end(at)
                break
            if name in within or tag not in _ENDS and name not in _INLINE:
                break

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == tag:
                self._end(at)
                break
            if tag in _INLINE and name not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def common_lines(one: list, other: list) -> list[int]:
    """Numbers of the lines of ``one`` in a longest common subsequence with ``other``.

    Rows of the comparison are sets of bits in whole numbers; only every so many are
    kept, and the others worked out again on the way back, so that memory stays small.
    """
    where: dict = {}
    for j, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << j
    full, step = (1 << len(other)) - 1, isqrt(len(one)) + 1

    def rows(row, start):
        out = [row]
        for line in one[start:start + step]:
            same = row & where.get(line, 0)
            row = ((row + same) | (row - same)) & full
            out.append(row)
        return out

    kept = [full]
    for start in range(0, len(one), step):
        kept.append(rows(kept[-1], start)[-1])
    found, j = [], len(other)
    for start in range((len(one) - 1) // step * step, -1, -step):
        block = rows(kept[start // step], start)
        for i in range(min(len(one), start + step) - 1, start - 1, -1):
            # A zero bit says that the subsequence grows with that line of ``other``.
            before, after = (block[i - start + k] & ((1 << j) - 1) for k in (0, 1))
            if j - before.bit_count() != j - after.bit_count():
                found.append(i)
                j = (~after & ((1 << j) - 1)).bit_length() - 1
    return found[::-1]


def _split(batches):
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            pages = [PageLines(html or "").lines for html in part.column("html").to_pylist()]
            lines = pa.array([[text for text, _ in page] for page in pages], pa.list_(pa.string()))
            open_ = pa.array([[i for i, (_, inside) in enumerate(page) if not inside] for page in pages], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), lines, open_],
                                             names=["id", "url", "lines", "open"])


def _differences(copies: float):
    """For each page's open lines, those shared with the nearest page that isn't a copy of it."""
    def shared(row: dict, side: str) -> list[int] | None:
        own, other, sizes = row["own"], row[f"{side}_own"], row["sizes"]
        if other is None:
            return None
        found = common_lines(own, other)
        same = sum(sizes[i] for i in found)
        return None if same >= copies * max(sum(sizes), sum(row[f"{side}_sizes"])) else found

    def run(batches):
        for batch in batches:
            gone = []
            for row in batch.to_pylist():
                near = sorted(("before", "after"), reverse=True,
                              key=lambda side: len(commonprefix([row["path"], row[f"{side}_path"] or ""])))
                found = shared(row, near[0])
                gone.append(shared(row, near[1]) or [] if found is None else found)
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("own"), pa.array(gone, pa.list_(pa.int32()))],
                                             names=["host", "own", "gone"])
    return run


def main_text(pages: DataFrame, copies: float = 0.8, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: its id, URL and ``text``, the lines of its main text.

    Character references are decoded, and white space within a line is one blank. Null and
    empty pages and pages of nothing but frame give an empty text. A page without a URL
    is compared with no other. Pages of one host with equal open lines are compared
    as one, and a neighbour that shares ``copies`` of all letters or more is a copy that says
    nothing about the site; then the neighbour on the other side counts. Null and
    repeated ids are kept as they are; other columns are ignored.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    seen = stored(rows.mapInArrow(_split, f"id {kind}, url string, lines array<string>, open array<int>"), "lines")
    address = r"^[^:/?#]+://([^/?#]*)([^#]*)"
    framed = seen.where("size(open) > 0").select(
        "*", F.lower(F.regexp_extract("url", address, 1)).alias("host"), F.regexp_extract("url", address, 2).alias("path"),
        F.expr("transform(open, i -> xxhash64(lines[i]))").alias("own"))
    sides = (framed.where("host <> ''").groupBy("host", "own", F.expr("transform(open, i -> length(lines[i]))").alias("sizes"))
             .agg(F.min("path").alias("path")))
    placed = stored(with_global_position(sides, ["host", "path", "own"], "at"), "placed")
    near = placed
    for side, step in (("before", 1), ("after", -1)):
        other = placed.select((F.col("at") + step).alias("at"), "host", *[F.col(c).alias(f"{side}_{c}") for c in ("own", "sizes", "path")])
        near = near.join(other, ["at", "host"], "left")
    gone = near.mapInArrow(_differences(copies), "host string, own array<long>, gone array<int>")
    cut = framed.join(gone, ["host", "own"], "left").select("id", "url", F.expr(
        "filter(lines, (line, i) -> NOT coalesce(array_contains(transform(gone, g -> open[g]), i), false))").alias("lines"))
    return seen.where("size(open) = 0").select("id", "url", "lines").unionByName(cut).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join("lines", "\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
