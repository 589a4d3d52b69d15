"""Visible text of web pages, laid out as a browser would.

A page is read into a stack of open elements with HTML's implied tags: a new
list item, table cell, row or paragraph closes the one before, and text after
the head closes the head. Each list item, cell and table collects its own
lines, which move into its parent when it closes, so depth costs no recursion.

* Blocks start a new line; paragraphs, headings, lists and tables stand apart
  by an empty line.
* List items start with ``-`` or their number and are indented.
* Table cells are padded to the width of their column and keep clear of cells
  that span several columns or rows. A very wide cell runs on without widening
  its column, so padding stays small.
* White space is collapsed except in ``pre`` and ``textarea``.
* Formulas and the labels of drawings are text, without their annotations,
  descriptions and definitions.
* Scripts, styles, the head, templates, comments, and elements hidden by
  attribute or inline style give no text.

A null page gives null, an empty or fully hidden one an empty text. Broken or
unclosed markup is read as far as it goes. Repeated rows are rendered each, and
a column of ``pages`` with the name of the result is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cinegrain.llm.tables import table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript datalist iframe object audio video canvas".split())
#: Parts of drawings and formulas that are not shown, and those that stand apart from the text beside them.
DRAWN = {"svg", "math"}
UNDRAWN = set("annotation annotation-xml mphantom defs metadata desc symbol clippath mask marker pattern".split())
APART = {"text", "mtd"}
HEAD = set("title base link meta script style template noscript".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | set("""address article aside body caption center dd details dialog div dt fieldset figcaption
    footer form header hr html legend li main menu nav option section summary tbody tfoot thead tr""".split())
#: A start tag closes these open elements, up to the nearest of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
} | {tag: ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")}
HOLDS_LINES = {"li", "td", "th", "table"}

#: A cell wider than this doesn't widen its column.
WIDEST_COLUMN = 100

_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_NUMBER = re.compile(r"\s*([-+]?\d{1,9})")
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Lines:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.open: list[str] = []
        self.gap = False

    def add(self, text: str, keep_space: bool) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self.open.append(first)
            for line in rest:
                self.end_line(keep_empty=True)
                self.open.append(line)
            return
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.open or self.open[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.open.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        line = "".join(self.open).rstrip(" ")
        self.open = []
        if line or keep_empty:
            self.add_lines([line])

    def add_lines(self, lines: list[str]) -> None:
        if self.gap and self.done and lines:
            self.done.append("")
        self.gap = self.gap and not lines
        self.done += lines

    def finished(self) -> list[str]:
        self.end_line()
        return self.done


def _number(text: str | None) -> int | None:
    found = _NUMBER.match(text or "")
    return int(found[1]) if found else None


class Element:
    """An open element. What is ``gone`` takes all it holds with it; what is
    ``veiled`` may hold elements that are visible again."""

    __slots__ = ("tag", "gone", "veiled", "pre", "lines", "rows", "items", "number", "span")

    def __init__(self, tag: str, parent: Element | None, gone: bool, own: dict[str, str | None]):
        self.tag = tag
        self.gone = gone or (parent is not None and parent.gone)
        visibility = _VISIBILITY.search(own.get("style") or "")
        self.veiled = visibility[1].lower() != "visible" if visibility else parent is not None and parent.veiled
        self.pre = tag in ("pre", "textarea") or (parent is not None and parent.pre)
        self.lines = Lines() if parent is None or tag in HOLDS_LINES else parent.lines
        self.rows: list[list[Cell]] = []
        self.items = (_number(own.get("start")) or 1) - 1 if tag == "ol" else 0
        self.number = _number(own.get("value")) if tag == "li" else None
        self.span = [max(1, _number(own.get(name)) or 1) for name in ("colspan", "rowspan")] if tag in ("td", "th") else None

    @property
    def hidden(self) -> bool:
        return self.gone or self.veiled


#: Its lines, and the columns and rows that it spans.
Cell = tuple[list[str], int, int]


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(1 + (east_asian_width(c) in "WF") for c in text)


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Column, columns spanned and lines of each row's cells."""
    taken: dict[int, int] = {}  # columns held by cells from above, for how many more rows
    found = []
    for row in rows:
        placed, column = [], 0
        held, taken = taken, {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, columns, deep in row:
            while column in held:
                column += 1
            columns = min(columns, 1000)
            placed.append((column, columns, lines))
            if deep > 1:
                taken |= dict.fromkeys(range(column, column + columns), deep - 1)
            column += columns
        found.append(placed)
    return found


def _aligned(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells as lines with padded columns."""
    placed = _placed(rows)
    widths = {column: 0 for row in placed for column, _, _ in row}
    for row in placed:
        for column, columns, lines in row:
            if columns == 1:
                widths[column] = max([widths[column], *(w for w in map(_width, lines) if w <= WIDEST_COLUMN)])
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = at
        at += widths[column] + 2
    found = []
    for row in placed:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            parts, end = [], 0
            for column, _, lines in row:
                if k < len(lines) and lines[k]:
                    gap = max(starts[column] - end, 2 if end else 0)
                    parts += [" " * gap, lines[k]]
                    end += gap + _width(lines[k])
            found.append("".join(parts).rstrip())
    return found


class PageText(HTMLParser):
    """Collects the visible text of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", None, False, {})]
        self.places: dict[str, list[int]] = {}  # of the open elements of each tag

    def _nearest(self, tags: set[str], within: set[str]) -> int | None:
        """The innermost open element of ``tags`` unless one of ``within`` is
        open inside it."""
        last = lambda names: max((self.places[t][-1] for t in names if self.places.get(t)), default=0)
        at = last(tags)
        return at if at and at >= last(within) else None

    def _close_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.places[element.tag].pop()
            self._close(element)

    def _close(self, element: Element) -> None:
        parent = self.stack[-1]
        if element.gone or element.veiled and element.tag not in HOLDS_LINES:
            return
        if element.tag in ("td", "th"):
            at = self._nearest({"table"}, set())
            if at is not None:
                rows = self.stack[at].rows
                if not rows:
                    rows.append([])
                rows[-1].append((element.lines.finished(), *element.span))
                return
        if element.veiled and not (element.lines.finished() or element.rows):
            return
        if element.tag == "li":
            marker = "- "
            if parent.tag == "ol":
                parent.items = parent.items + 1 if element.number is None else element.number
                marker = f"{parent.items}. "
            lines = element.lines.finished() or [""]
            indent = " " * len(marker)
            parent.lines.end_line()
            parent.lines.add_lines([(marker + lines[0]).rstrip(), *(indent + x if x else x for x in lines[1:])])
            return
        if element.tag == "table":
            parent.lines.end_line()
            parent.lines.gap = True
            parent.lines.add_lines(element.lines.finished() + _aligned(element.rows))
        elif element.lines is not parent.lines:
            parent.lines.add_lines(element.lines.finished())
        self._space(element.tag, parent.lines)

    def _space(self, tag: str, lines: Lines) -> None:
        if tag in BLOCKS:
            lines.end_line()
            # A list inside an item stays next to the item's text.
            lines.gap |= tag in SPACED and not (tag in ("ul", "ol") and self._nearest({"li"}, {"table"}) is not None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1].tag == "head" and tag not in HEAD:
            self._close_to(len(self.stack) - 1)
        if tag in BLOCKS and (at := self._nearest({"p"}, {"td", "th", "li", "table"})) is not None:
            self._close_to(at)
        if tag in CLOSES and (at := self._nearest(*CLOSES[tag])) is not None:
            self._close_to(at)
        parent = self.stack[-1]
        if tag in VOID:
            if tag in ("br", "hr") and not parent.hidden:
                parent.lines.end_line(keep_empty=tag == "br" and parent.pre)
            return
        own = dict(attrs)
        gone = tag in UNSEEN or "hidden" in own or bool(_NOT_DISPLAYED.search(own.get("style") or ""))
        if tag in UNDRAWN | APART and self._nearest(DRAWN, set()) is not None:
            gone |= tag in UNDRAWN
            if not (gone or parent.hidden):
                parent.lines.add(" ", False)
        element = Element(tag, parent, gone, own)
        if not element.hidden:
            self._space(tag, parent.lines)
        if tag == "tr" and not element.gone and (at := self._nearest({"table"}, set())) is not None:
            self.stack[at].rows.append([])
        self.places.setdefault(tag, []).append(len(self.stack))
        self.stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        within = set() if tag in ("table", "body", "html") else {"table"} if tag in ("tr", "tbody", "thead", "tfoot") \
            else {"td", "th", "table"} - {tag}
        if (at := self._nearest({tag}, within)) is not None:
            self._close_to(at)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self._close_to(len(self.stack) - 1)
        if not self.stack[-1].hidden:
            self.stack[-1].lines.add(data, self.stack[-1].pre)

    def text(self) -> str:
        self.close()
        self._close_to(1)
        return "\n".join(self.stack[0].lines.finished()).strip("\n")


def visible_text(html: str) -> str:
    page = PageText()
    page.feed(html)
    return page.text()


def with_visible_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """The columns of ``pages`` but ``html``, and the visible text of each."""
    kept = pages.drop(*({text} - {html}))
    others = [f for f in kept.schema.fields if f.name != html]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.column(batch.schema.get_field_index(html)).to_pylist()
            found = [None if s is None else visible_text(s) for s in sources]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(found, pa.string())],
                                             names=[*(f.name for f in others), text])

    return kept.mapInArrow(render, StructType([*others, StructField(text, StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return with_visible_text(table(spark, root, "pages").select("page_id", "url", "html"))
