"""The visible text of web pages, laid out as a browser would: blocks, lists and aligned tables.

The page is first built into a tree, with the end tags that authors may leave
out. Then every element is rendered by its kind. Nothing visible is dropped:
menus, footers, formulas and labels in drawings are text as well. Elements may
be nested to any depth; the tree is walked without recursion.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("""head script style template noscript title datalist noframes object audio video canvas iframe input
annotation annotation-xml defs desc metadata symbol""".split())
BLOCK = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol optgroup option p pre section summary table ul""".split())
#: Blocks with an empty line before and after.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: A start tag ends these open elements, up to the nearest of the elements named second.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"caption", "tbody", "tfoot", "tr", "td", "th"}, {"table"}), "tbody": ({"caption", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"caption", "thead", "tbody", "tr", "td", "th"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, {"html"}),
}
_CLOSES_P = (BLOCK | {"hr"}) - {"html", "body", "option", "optgroup"}
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
LISTS = {"ul", "ol", "menu", "dir"}
#: Lists and tables within so many others are laid out as plain blocks, or indents would outgrow the text.
INDENTED = 30


class Element:
    """A tag with its children, which are elements or strings.

    ``hidden`` takes the whole element from the page; an element that is only not
    ``visible`` can hold visible ones. ``level`` counts the lists and tables around it.
    """

    __slots__ = ("tag", "attrs", "children", "hidden", "visible", "level")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None = None):
        self.tag, self.attrs, self.children = tag, attrs, []
        style = attrs.get("style") or ""
        self.hidden = tag in HIDDEN or "hidden" in attrs or bool(style and _DISPLAY_NONE.search(style))
        own = _VISIBILITY.search(style) if style else None
        self.visible = own[1].lower() == "visible" if own else parent is None or parent.visible
        self.level = parent.level + (parent.tag == "table" or parent.tag in LISTS) if parent else 0


class TreeBuilder(HTMLParser):
    """Builds the tree; where each kind of tag is open is kept, so no tag has to look through all the others."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def _nearest(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close(self, at: int) -> None:
        """Close the open element number ``at`` and all within it."""
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest of one kind, or all of several kinds, that are inside the nearest of ``within``."""
        border = self._nearest(within)
        if len(tags) == 1:
            found = self._nearest(tags)
        else:
            found = min((places[i] for t in tags if (i := bisect_right(places := self.places[t], border)) < len(places)), default=0)
        if found > border:
            self._close(found)

    def handle_starttag(self, tag, attrs, closed=False):
        if tag in _CLOSES_P:
            self._end({"p"}, {"table", "td", "th", "button", "object"})
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        element = Element(tag, dict(attrs), self.open[-1])
        self.open[-1].children.append(element)
        if tag not in VOID and not closed:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        """Browsers heed the slash in drawings and formulas only."""
        self.handle_starttag(tag, attrs, closed=bool(self.places["svg"] or self.places["math"]))

    def handle_endtag(self, tag):
        at = self._nearest({tag})
        if at and (tag == "table" or at > self._nearest({"table"})):
            self._close(at)
        if tag == "br":
            self.open[-1].children.append(Element("br", {}, self.open[-1]))

    def handle_data(self, data):
        if self.open[-1].visible:
            self.open[-1].children.append(data)


class _Lines:
    """Text under construction: inline text flows, blocks break lines, blank lines never double."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or always:
            self.add(text)

    def add(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(text)

    def space(self) -> None:
        self.end_line()
        self.gap = True


#: A step of rendering: it yields the steps that it needs first and is given their results.
Step = Generator["Step", list[str] | None, list[str] | None]


def _run(step: Step) -> list[str] | None:
    """The result of a step. Open steps are kept in a list, so pages can be nested deeper than Python calls."""
    steps, value = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(value))
            value = None
        except StopIteration as end:
            steps.pop()
            value = end.value
    return value


def _span(cell: Element | str, name: str, most: int) -> int:
    value = "" if isinstance(cell, str) else (cell.attrs.get(name) or "").strip()
    return min(max(int(value), 1), most) if value.isascii() and value.isdigit() and len(value) < 10 else 1


def _table(element: Element) -> Step:
    """Rows of a table with the cells of a column one below the other, two spaces apart.

    Cells over several columns or rows keep the others in their own columns.
    """
    captions, rows, stack = [], [], [*reversed(element.children)]
    taken: dict[int, int] = {}  # columns that cells of earlier rows still fill, and for how many rows
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            if x.strip():
                captions += yield _render(x)
        elif x.hidden:
            continue
        elif x.tag in ("thead", "tbody", "tfoot"):
            stack += reversed(x.children)
        elif x.tag == "tr":
            row, at, later = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
            for cell in x.children:
                if not (cell.strip() if isinstance(cell, str) else not cell.hidden):
                    continue
                while at in taken:
                    at += 1
                wide, high = _span(cell, "colspan", 1_000), _span(cell, "rowspan", 65_534)
                row.append((at, at + wide, (yield _render(cell))))
                if high > 1:
                    later.update(dict.fromkeys(range(at, at + wide), high - 1))
                at += wide
            rows.append(row)
            taken = later
        elif x.tag not in ("col", "colgroup"):
            captions += yield _render(x)
    begins = sorted({start for row in rows for start, *_ in row})  # columns in which no cell begins need no room
    widths = [0] * len(begins)
    placed = [[(bisect_left(begins, start), bisect_left(begins, end), cell) for start, end, cell in row] for row in rows]
    inner = [(a, b, max(map(len, cell), default=0)) for row in placed for a, b, cell in row[:-1]]
    for a, b, width in sorted(inner, key=lambda c: c[1] - c[0]):
        widths[b - 1] += max(0, width - sum(widths[a:b]) - 2 * (b - a - 1))
    offsets = [0]
    for width in widths:
        offsets.append(offsets[-1] + width + 2)
    out = []
    for row in placed:
        for k in range(max((len(cell) for *_, cell in row), default=0)):
            parts, length = [], 0
            for a, _, cell in row:
                if k < len(cell):
                    parts += " " * (offsets[a] - length), cell[k]
                    length = offsets[a] + len(cell[k])
            out.append("".join(parts).rstrip())
    return captions + out


def _render(node: Element | str) -> Step:
    out = _Lines()
    if isinstance(node, str):
        out.write(node)
    elif not node.hidden:
        yield _walk(node, out)
    out.end_line()
    return out.lines


def _walk(node: Element, out: _Lines) -> Step:
    tag = node.tag
    if tag == "br":
        out.end_line(always=True)
    elif tag == "hr":
        out.space()
    elif tag == "img":
        out.write(node.attrs.get("alt") or "" if node.visible else "")
    elif tag in ("pre", "textarea"):
        out.space()
        for line in _plain(node).strip("\n").split("\n"):
            out.add(line.rstrip())
        out.space()
    elif tag == "table" and node.level < INDENTED:
        out.space()
        for line in (yield _table(node)):
            out.add(line)
        out.space()
    elif tag in LISTS and node.level < INDENTED:
        yield _list(node, out)
    else:
        edge = out.space if tag in SPACED else out.end_line if tag in BLOCK or tag == "tr" else None
        if edge:
            edge()
        for child in node.children:
            if isinstance(child, str):
                out.write(child)
            elif not child.hidden:
                yield _walk(child, out)
        if edge:
            edge()
        elif tag in ("td", "th", "button", "select", "text"):
            out.write(" ")


def _list(node: Element, out: _Lines) -> Step:
    nested = bool(out.line) or bool(out.lines and out.lines[-1].lstrip()[:2] == "- ")
    out.end_line() if nested else out.space()
    start = node.attrs.get("start") or ""
    number = int(start) if start.isascii() and start.isdigit() and len(start) < 10 else 1
    for child in node.children:
        if isinstance(child, str):
            out.write(child)
            out.end_line()
        elif child.hidden:
            continue
        elif child.tag != "li":
            yield _walk(child, out)
            out.end_line()
        else:
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            item = Element("div", {}, child)
            item.children = child.children
            for i, line in enumerate(x for x in (yield _render(item)) if x):
                out.add((" " * len(mark) if i else mark) + line)
    out.end_line() if nested else out.space()


def _plain(node: Element) -> str:
    """Text with its own white space, as in ``pre``."""
    parts, stack = [], [*reversed(node.children)]
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif not child.hidden:
            stack += reversed(child.children)
    return "".join(parts)


def html_text(html: str | None) -> str | None:
    """The visible text of a page; null for null, empty for a page that shows none."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_run(_render(builder.root))).strip("\n")


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``html`` replaced by ``out``, the visible text; other columns stay."""
    kept = [c for c in pages.columns if c not in (html, out)]
    schema = pages.select(*kept, pages[html].alias(out)).schema

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{out: [html_text(x) for x in batch[out]]})

    return pages.select(*kept, pages[html].alias(out)).mapInPandas(render, schema)
