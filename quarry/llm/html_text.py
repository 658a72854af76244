"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder supplies the tags that pages leave out, such as the ends of paragraphs, list items and
table cells. Rendering drops what a browser doesn't show and keeps the rest: blocks on lines of their
own, blank lines around paragraphs, markers and indents of lists, and table cells in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object canvas audio video select datalist".split())
# Parts of drawings and formulas that describe or define something and are not shown where they stand.
UNDRAWN = {**dict.fromkeys("desc defs metadata symbol clippath mask marker pattern".split(), "svg"), **dict.fromkeys(("annotation", "annotation-xml"), "math")}
RAW = frozenset("script style textarea title iframe noscript".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
KEPT_SPACES = ("pre", "textarea")
BLOCK = SPACED | frozenset(
    "html body address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup hr legend li main menu nav "
    "section summary tbody td textarea tfoot th thead tr".split()
)
# What a start tag ends if it is open, and the elements beyond which it doesn't look.
_CELLS, _ROWS, _LISTS = ("td", "th"), ("tr", "td", "th"), frozenset(("ul", "ol", "menu"))
_TABLE = frozenset(("table",))
_ROW_PARENTS = ("table", "thead", "tbody", "tfoot")
ENDS = {
    "li": (("li",), _LISTS), "dt": (("dt", "dd"), frozenset(("dl",))), "dd": (("dt", "dd"), frozenset(("dl",))),
    "td": (_CELLS, _TABLE), "th": (_CELLS, _TABLE), "tr": (_ROWS, _TABLE),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", *_ROWS), _TABLE)), "body": (("head",), frozenset()),
}
IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
# The most columns and rows that browsers let a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

# A quote opens a value only right after an equals sign; elsewhere it is an ordinary character of the tag.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)?+)?+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>", re.S)
_ATTRIBUTES, _MAY_HIDE, _MAY_SPAN = re.compile(_ATTRIBUTE), re.compile("hidden|style", re.I), re.compile("(?:col|row)span", re.I)
_NUMBER = re.compile(r"\s*\+?([0-9]{1,9})")
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    shown: bool = True
    children: list[Element | str] = field(default_factory=list)
    columns: int = 1
    rows: int = 1


def _values(attributes: str) -> dict[str, str]:
    """A tag's attributes by name; of repeated ones the first."""
    values: dict[str, str] = {}
    for m in _ATTRIBUTES.finditer(attributes):
        value = m[2] or ""
        values.setdefault(m[1].lower(), value[1:-1] if len(value) > 1 and value[0] in "\"'" and value[-1] == value[0] else value)
    return values


def _span(value: str, most: int) -> int:
    """How many columns or rows a cell takes; 0 is all rows that are left."""
    number = _NUMBER.match(value)
    return min(int(number[1]), most) if number else 1


def _hides(tag: str, attributes: str) -> bool:
    """Whether an element is hidden: by the attribute ``hidden``, by its style, or as a dialog that isn't open."""
    if tag != "dialog" and not _MAY_HIDE.search(attributes):
        return False
    values = _values(attributes)
    if tag == "dialog" and "open" not in values:
        return True
    style: dict[str, str] = {}
    for declaration in _STYLE_COMMENT.sub("", unescape(values.get("style", ""))).lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") in ("hidden", "collapse")


def build_tree(html: str) -> Element:
    """The element tree of a page. Unmatched end tags are ignored; open elements end with the page."""
    root = Element("html")
    path, open_tags, at = [root], Counter(), 0
    # Behind the last ">" no tag can end, and the search for one would start over at every "<".
    last = max(html.rfind(">") + 1, html.rfind("<!--") + 4)

    def enter(element: Element) -> None:
        path.append(element)
        open_tags[element.tag] += 1

    def leave() -> str:
        tag = path.pop().tag
        open_tags[tag] -= 1
        return tag

    def close(tags: tuple[str, ...], limits: frozenset[str]) -> None:
        """End all open elements of these tags, with what they hold, up to the innermost limit."""
        if not any(open_tags[tag] for tag in tags):
            return
        outermost = None
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag in limits:
                break
            if path[depth].tag in tags:
                outermost = depth
        while outermost and len(path) > outermost:
            leave()

    def add_text(text: str) -> None:
        if path[-1].tag == "head" and _SPACES.sub("", text):
            leave()
        path[-1].children.append(unescape(text))

    while m := _MARKUP.search(html, at, last):
        if m.start() > at:
            add_text(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            while open_tags[tag] and leave() != tag:
                pass
            continue
        if tag in ENDS:
            close(*ENDS[tag])
        elif tag in BLOCK:
            close(("p",), frozenset(("table", "td", "th", "li", "div", "blockquote", "button")))
        if path[-1].tag == "head" and tag not in IN_HEAD:
            leave()
        if tag in _CELLS and path[-1].tag in _ROW_PARENTS:
            path[-1].children.append(row := Element("tr"))
            enter(row)
        undrawn = tag in UNDRAWN and open_tags[UNDRAWN[tag]]
        element = Element(tag, tag not in UNSEEN and not undrawn and not _hides(tag, m[3]))
        if tag in _CELLS and _MAY_SPAN.search(m[3]):
            values = _values(m[3])
            element.columns = max(1, _span(values.get("colspan", ""), MOST_COLUMNS))
            element.rows = _span(values.get("rowspan", ""), MOST_ROWS) or MOST_ROWS
        path[-1].children.append(element)
        if m[3].endswith("/") and (tag in ("svg", "math") or open_tags["svg"] or open_tags["math"]):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            start, at = at, end.start() if end else len(html)
            if element.shown:
                element.children.append(unescape(html[start:at]))
        if tag not in VOID:
            enter(element)
    add_text(html[at:])
    return root


def _table_rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and child.shown:
            if child.tag == "tr":
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _table_rows(child)


# Rendering an element needs the lines of those inside it. Each step is a generator that hands out the steps it
# needs and gets their results back, so that pages may nest to any depth.
Lines = Generator["Lines", list[str] | None, list[str]]


def _finish(step: Lines) -> list[str]:
    """Run a step with all steps that it hands out."""
    waiting, result = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def _lay_table(table: Element) -> Lines:
    """Cells in columns; everything in the table that is no cell comes first.

    A cell stands at the first column that no cell of an earlier row reaches down to. A column is as wide as its
    widest cell; one that spans several columns widens the last of them if it needs to.
    """
    lines = yield _render(Element("div", True, _outside_cells(table)))
    placed: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}
    for row in _table_rows(table):
        placed.append([])
        at, below = 0, {column: rows - 1 for column, rows in taken.items() if rows > 1}
        for cell in row.children:
            if not (isinstance(cell, Element) and cell.tag in _CELLS and cell.shown):
                continue
            while at in taken:
                at += 1
            placed[-1].append((at, cell.columns, (yield _render(cell))))
            if cell.rows > 1:
                below |= dict.fromkeys(range(at, at + cell.columns), cell.rows - 1)
            at += cell.columns
        taken = below
    widths: Counter[int] = Counter()
    for at, columns, cell in sorted((cell for row in placed for cell in row), key=lambda cell: cell[1]):
        before = sum(widths[k] + 2 for k in range(at, at + columns - 1))
        widths[at + columns - 1] = max([widths[at + columns - 1], *(len(line) - before for line in cell)])
    starts = [0]
    for column in range(max(widths, default=0)):
        starts.append(starts[-1] + widths[column] + 2)
    for row in placed:
        for k in range(max((len(cell) for *_, cell in row), default=0)):
            line = ""
            for at, _, cell in row:
                if k < len(cell) and cell[k]:
                    line = line.ljust(starts[at]) + cell[k]
            lines.append(line)
    return lines


def _outside_cells(part: Element) -> list[Element | str]:
    found: list[Element | str] = []
    for child in part.children:
        if isinstance(child, Element) and child.tag in ("thead", "tbody", "tfoot", "tr"):
            found += _outside_cells(child) if child.shown else []
        elif isinstance(child, str) or child.tag not in _CELLS:
            found.append(child)
    return found


def _render(element: Element, kept_spaces: bool = False) -> Lines:
    lines: list[str] = []
    run: list[str] = []
    number = 0

    def end_line() -> None:
        text = "".join(run)
        run.clear()
        if kept_spaces:
            lines.extend(line.rstrip() for line in text.strip("\n").split("\n") if text.strip())
        elif text := _SPACES.sub(" ", text).strip(" "):
            lines.append(text)

    waiting = [iter(element.children)]
    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
        elif isinstance(part, str):
            run.append(part)
        elif not part.shown:
            continue
        elif part.tag == "br":
            run.append("\n") if kept_spaces else end_line()
        elif part.tag not in BLOCK:
            waiting.append(iter(part.children))
        else:
            end_line()
            inner = yield _lay_table(part) if part.tag == "table" else _render(part, kept_spaces or part.tag in KEPT_SPACES)
            if part.tag == "li":
                number += 1
                mark = f"{number}. " if element.tag == "ol" else "- "
                inner = [(mark if k == 0 else " " * len(mark)) + line if line else line for k, line in enumerate(inner)]
            elif part.tag in ("dd", "blockquote"):
                inner = ["  " + line if line else line for line in inner]
            lines.extend(["", *inner, ""] if part.tag in SPACED else inner)
    end_line()
    spaced = [line for k, line in enumerate(lines) if line or (k and lines[k - 1])]
    first = next((k for k, line in enumerate(spaced) if line), len(spaced))
    while len(spaced) > first and not spaced[-1]:
        spaced.pop()
    return spaced[first:]


def render(element: Element) -> list[str]:
    """Lines of an element; an empty line stands for the space around paragraphs."""
    return _finish(_render(element))


def visible_text(html: str | None) -> str:
    """A page's visible text; empty for null or a page that shows none."""
    return "\n".join(render(build_tree(html))) if html else ""


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every row of ``pages`` with its visible text in place of the HTML, in the column ``text``.

    Null, empty and broken pages give the text they show, which may be empty. An own column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*kept, F.col(html_col).alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [visible_text(html.as_py()) for html in batch.column(len(kept))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    return rows.mapInArrow(run, pages.select(*kept, F.lit("").alias("text")).schema)
