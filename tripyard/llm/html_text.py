"""Visible text of web pages, laid out as a reader sees it.

A tree builder supplies the end tags that HTML lets authors leave out and marks
what is not shown. The renderer then writes blocks on lines of their own, sets
paragraphs apart, marks list items and aligns the cells of tables.
"""

import re

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate, chain

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.tables import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title meta link iframe object canvas audio video "
                   "datalist map defs metadata desc annotation annotation-xml".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure article section".split())
BLOCK = SPACED | frozenset("html body div header footer nav main aside address form fieldset legend li dt dd hr "
                           "figcaption details summary center caption thead tbody tfoot tr td th "
                           "optgroup option textarea".split())
IN_PARAGRAPH = frozenset("td th tr li optgroup option textarea".split())  # blocks that do not end a paragraph
# An opening tag ends these open elements, up to the nearest element of the second set.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "tbody": (frozenset(["thead", "tbody", "tfoot", "tr"]), frozenset(["table"])),
    "thead": (frozenset(["thead", "tbody", "tfoot", "tr"]), frozenset(["table"])),
    "tfoot": (frozenset(["thead", "tbody", "tfoot", "tr"]), frozenset(["table"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select", "datalist"])),
    "body": (frozenset(["head"]), frozenset(["html"])),
}
PARAGRAPH_BOUNDS = frozenset(["table", "td", "th", "li", "button", "caption"])
SCOPES = frozenset(["table", "td", "th"])
SECTIONS = frozenset(["table", "thead", "tbody", "tfoot"])
CELLS = frozenset(["td", "th"])
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
DEEPEST = 150
WIDEST_COLUMN = 60


class Element:
    """A tag, whether it is shown, and its texts and elements in order."""

    __slots__ = ("tag", "shown", "start", "span", "children")

    def __init__(self, tag: str, shown: bool = True, start: int = 1, span: tuple[int, int] = (1, 1)):
        self.tag, self.shown, self.start, self.span, self.children = tag, shown, start, span, []


class TreeBuilder(HTMLParser):
    """Builds the element tree; shown elements nested deeper than ``DEEPEST`` become siblings, so nothing is lost."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def _end(self, tags: frozenset, bounds: frozenset) -> None:
        """Close the outermost open element of ``tags`` above the nearest of ``bounds``."""
        found = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                found = at
            elif self.open[at].tag in bounds:
                break
        if found:
            del self.open[found:]

    def _back_to_row(self, tag: str) -> None:
        """Close what cannot hold this row or cell inside a table, and open the row that a cell lacks."""
        for at in range(len(self.open) - 1, 0, -1):
            holder = self.open[at].tag
            if holder in SECTIONS or holder == "tr" and tag in CELLS:
                del self.open[at + 1:]
                if holder != "tr" and tag in CELLS:
                    self.handle_starttag("tr", [])
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "form" and (self.open[-1].tag in SECTIONS or self.open[-1].tag == "tr"):
            return  # a form between rows or cells does not hold them
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag == "tr" or tag in CELLS:
            self._back_to_row(tag)
        if tag in BLOCK and any(e.tag == "head" for e in self.open[:3]):
            self._end(frozenset(["head"]), frozenset())
        if tag in BLOCK and tag not in IN_PARAGRAPH:
            self._end(frozenset(["p"]), PARAGRAPH_BOUNDS)
        given = dict(attrs)
        start = given.get("start") or ""
        span = [min(int(n), 1000) if re.fullmatch("0*[1-9][0-9]{0,8}", n) else 1
                for n in (given.get("colspan") or "", given.get("rowspan") or "")] if tag in CELLS else (1, 1)
        shown = self.open[-1].shown and not (tag in UNSEEN or "hidden" in given or HIDDEN_STYLE.search(given.get("style") or ""))
        element = Element(tag, shown, int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1, tuple(span))
        self.open[-1].children.append(element)
        if tag not in VOID and (len(self.open) < DEEPEST or not shown):  # hidden parts are never rendered
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in SCOPES and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Block:
    """Lines under construction; a blank line is only kept between two lines with text."""

    def __init__(self):
        self.lines, self.words, self.gap = [], [], False

    def end_line(self, keep_spaces: bool = False) -> None:
        text = "".join(self.words)
        self.words = []
        self.add([line.rstrip() for line in text.split("\n")] if keep_spaces else [" ".join(text.split())])

    def add(self, lines: list[str]) -> None:
        for line in lines:
            if line:
                if self.gap and self.lines:
                    self.lines.append("")
                self.lines.append(line)
                self.gap = False
            elif len(lines) > 1:
                self.gap = True


def _rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and child.shown:
            if child.tag == "tr":
                yield child
            elif child.tag in SECTIONS and child.tag != "table":
                yield from _rows(child)


def _outside_cells(part: Element) -> Iterator[Element | str]:
    """Captions, and texts and elements that stand between the rows or cells of a table."""
    for child in part.children:
        if isinstance(child, str):
            yield child
        elif child.tag == "tr" or child.tag in SECTIONS and child.tag != "table":
            if child.shown:
                yield " "
                yield from _outside_cells(child)
                yield " "
        else:
            yield " " if part.tag == "tr" and child.tag in CELLS else child


def _table(table: Element, keep_spaces: bool) -> list[str]:
    """Rows with their cells side by side, each column as wide as its widest cell, within reason."""
    out = Block()
    outside = Element("div")
    outside.children = list(_outside_cells(table))
    out.add(render(outside, keep_spaces))  # browsers show it before the rows
    rows, widths, taken = [], defaultdict(int), {}
    for row in _rows(table):
        at, cells, below = 0, [], {column: left - 1 for column, left in taken.items() if left > 1}
        for cell in row.children:
            if isinstance(cell, Element) and cell.shown and cell.tag in CELLS:
                while at in taken:  # by a cell of an earlier row
                    at += 1
                columns, height = cell.span
                cells.append((at, columns, render(cell, keep_spaces)))
                below |= dict.fromkeys(range(at, at + columns), height - 1) if height > 1 else {}
                at += columns
        rows.append(cells)
        taken = below
    for wide in (False, True):  # cells over several columns widen the last of them if they must
        for at, columns, lines in chain.from_iterable(rows):
            if (columns > 1) == wide:
                room = sum(widths[k] + 2 for k in range(at, at + columns - 1))
                widths[at + columns - 1] = max(widths[at + columns - 1], min(WIDEST_COLUMN, max(map(len, lines), default=0)) - room)
    begins = list(accumulate((widths[k] + 2 for k in range(max(widths, default=0) + 1)), initial=0))
    for row in rows:
        for level in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for at, _, lines in row:
                if level < len(lines) and lines[level]:
                    line = (line + "  " * bool(line)).ljust(begins[at]) + lines[level]
            out.add([line])
    return out.lines


def _inline(element: Element, out: Block, keep_spaces: bool, number: list[int] | None) -> None:
    for child in element.children:
        if isinstance(child, str):
            out.words.append(child)
        elif not child.shown:
            continue
        elif child.tag == "br":
            out.end_line(keep_spaces)
        elif child.tag not in BLOCK:
            _inline(child, out, keep_spaces, number)
        else:
            out.end_line(keep_spaces)
            spaced = child.tag in SPACED and not (number is not None and child.tag in ("ul", "ol"))
            out.gap |= spaced
            lines = render(child, keep_spaces or child.tag in ("pre", "textarea"))
            if child.tag == "li" and lines:
                mark = f"{number[0]}. " if number else "- "
                if number:
                    number[0] += 1
                lines = [(mark if at == 0 else " " * len(mark)) + line if line else "" for at, line in enumerate(lines)]
            for line in lines:
                out.gap |= not line
                out.add([line])
            out.gap |= spaced


def render(element: Element, keep_spaces: bool = False) -> list[str]:
    """The lines of a block."""
    if element.tag == "table":
        return _table(element, keep_spaces)
    out = Block()
    number = [element.start] if element.tag == "ol" else [] if element.tag in ("ul", "li") else None
    _inline(element, out, keep_spaces, number)
    out.end_line(keep_spaces)
    return out.lines


def visible_text(html: str) -> str:
    """All text that a page shows."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(render(builder.root))


def pages_to_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(page_id, text) of every page; a null, empty or wholly hidden page has an empty text."""
    source = pages.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(html_col), F.lit("")).alias("text"))
    return map_texts(source, lambda: lambda html: (visible_text(html),), "text string").withColumnRenamed("doc_id", id_col)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of all pages of a folder."""
    return pages_to_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
