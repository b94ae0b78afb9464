"""Visible text of HTML pages, laid out in blocks, lists and aligned tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only a quote right after an equals sign opens a value that may hold ">"; a stray one is part of the tag.
# The last choice is a tag that never ends: no later one can end either, so the search stops there.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+)>|<[!?/][^>]*+>|(<)(?=[a-zA-Z!?/])""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown; the first three hold text that is not markup.
RAW = frozenset(("script", "style", "title"))
UNSEEN = RAW | frozenset(("head", "template", "noscript", "datalist", "noframes", "object", "iframe", "canvas", "audio", "video"))
# Elements that may stand in a page's head; any other, and any text, ends it.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Elements that start a new line; those in SPACED also stand off by an empty line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure fieldset hr".split())
BLOCKS = SPACED | frozenset("html body div section article main aside header footer nav address form li dt dd figcaption details summary center legend dialog".split())
# A start tag ends these open elements, unless one of the second set lies between.
ENDS = {
    "li": (("li",), ("ul", "ol", "table")),
    "dt": (("dt", "dd"), ("dl", "table")),
    "dd": (("dt", "dd"), ("dl", "table")),
    "option": (("option",), ("select",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr", "caption"), ("table",)),
    "thead": (("thead", "tbody", "tfoot", "caption"), ("table",)),
    "tbody": (("thead", "tbody", "tfoot", "caption"), ("table",)),
    "tfoot": (("thead", "tbody", "tfoot", "caption"), ("table",)),
    "body": (("head",), ()),
}
BLOCK_ENDS = (("p",), ("table", "td", "th", "button"))
# Deeper elements become siblings, so that no page exhausts the stack; their text stays.
MAX_DEPTH = 150
# Cells are padded to their column up to this width; longer ones keep their whole text.
MAX_PADDING = 40
# A cell spans several columns or rows only within this many columns; beyond them it takes one.
MAX_SPANNED_COLUMNS = 100


class Element:
    __slots__ = ("tag", "attributes", "children", "hidden")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.hidden = tag in UNSEEN or self._concealed()

    def named(self) -> dict[str, str]:
        pairs = ((m[1].lower(), m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(self.attributes))
        return {name: value for name, value in reversed(list(pairs))}

    def _concealed(self) -> bool:
        if self.tag == "dialog":
            return "open" not in self.named()
        if "hid" not in (low := self.attributes.lower()) and "none" not in low and "collapse" not in low:
            return False
        named = self.named()
        return "hidden" in named or bool(_CONCEALED.search(named.get("style", "")))


def parse(html: str) -> Element:
    """Build the element tree of a page, adding the ends and table rows that HTML lets authors leave out."""
    root = Element("html")
    open_ = [root]

    def end(tags: tuple[str, ...], limits: tuple[str, ...]) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in tags:
                del open_[i:]
                return
            if open_[i].tag in limits:
                return

    def write(text: str) -> None:
        if open_[-1].tag == "head" and text.strip(" \t\n\r\f"):
            open_.pop()
        open_[-1].children.append(text)

    at = 0
    while (match := _TAG.search(html, at)) and not match[4]:
        if match.start() > at:
            write(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            end((tag,), () if tag in ("table", "body", "html") else ("td", "th", "table") if tag not in ("td", "th", "tr", "thead", "tbody", "tfoot") else ("table",))
            continue
        if open_[-1].tag == "head" and tag not in HEAD_TAGS and tag != "html":
            open_.pop()
        if tag in BLOCKS and tag not in ("html", "body"):
            end(*BLOCK_ENDS)
        if tag in ENDS:
            end(*ENDS[tag])
        if tag in ("html", "body"):
            if tag == "body" and Element(tag, match[3]).hidden:
                root.hidden = True
            continue
        if tag in ("td", "th") and open_[-1].tag in ("table", "thead", "tbody", "tfoot"):
            row = Element("tr")
            open_[-1].children.append(row)
            open_.append(row)
        element = Element(tag, match[3])
        open_[-1].children.append(element)
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in VOID and len(open_) < MAX_DEPTH:
            open_.append(element)
    write(html[at:])
    return root


class Flow:
    """Lines of one block; text runs on until a line break or a block inside it."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.run: list[str] = []
        self.gap = False

    def end_run(self) -> None:
        for line in "".join(self.run).split("\n"):
            if line := re.sub(" +", " ", line).strip(" "):
                self.add([line], False)
        self.run = []

    def add(self, lines: list[str], spaced: bool) -> None:
        if lines:
            if self.lines and (self.gap or spaced):
                self.lines.append("")
            self.lines += lines
            self.gap = spaced


def _under(marker: str, lines: list[str]) -> list[str]:
    pad = " " * len(marker)
    return [(marker if i == 0 else pad) + line if line or i == 0 else "" for i, line in enumerate(lines)]


def _listed(element: Element) -> list[str]:
    """List items with their bullets or numbers; other content of the list keeps its place."""
    flow, start = Flow(), element.named().get("start", "1")
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    for child in element.children:
        if isinstance(child, Element) and child.tag == "li" and not child.hidden:
            flow.end_run()
            if lines := laid_out(child):
                flow.add(_under(f"{number}. " if element.tag == "ol" else "- ", lines), False)
            number += 1
        else:
            _walk([child], flow)
    flow.end_run()
    return flow.lines


def _span(cell: Element, name: str) -> int:
    value = cell.named().get(name, "1") if "span" in cell.attributes.lower() else "1"
    return max(1, int(value)) if re.fullmatch(r"\d{1,5}", value) else 1


def _rows(element: Element, loose: Flow) -> Iterator[list[Element]]:
    """The cells of each visible row; what stands outside any cell goes to ``loose``."""
    for child in element.children:
        if isinstance(child, str) or child.tag not in ("tr", "thead", "tbody", "tfoot"):
            _walk([child], loose)
        elif child.hidden:
            continue
        elif child.tag == "tr":
            cells: list[Element] = []
            for part in child.children:
                if isinstance(part, str) or part.tag not in ("td", "th"):
                    _walk([part], loose)
                elif not part.hidden:
                    cells.append(part)
            yield cells
        else:
            yield from _rows(child, loose)


def _table(element: Element) -> list[str]:
    """Rows with aligned cells; a caption, and text outside any cell, comes first.

    A cell over several columns or rows stands in the first of them and leaves
    the others empty, so that its neighbours stay in line.
    """
    loose = Flow()
    rows: list[list[str]] = []
    taken: dict[int, int] = {}  # rows that a cell from above still takes, by column
    for cells in _rows(element, loose):
        row: list[str] = []
        below = {column: left - 1 for column, left in taken.items() if left > 1}
        for cell in cells:
            while taken.get(len(row)):
                row.append("")
            across, down = _span(cell, "colspan"), _span(cell, "rowspan")
            if len(row) + across > MAX_SPANNED_COLUMNS:
                across = down = 1
            if down > 1:
                below |= dict.fromkeys(range(len(row), len(row) + across), down - 1)
            row += [" ".join(filter(None, laid_out(cell))), *[""] * (across - 1)]
        taken = below
        if any(row):
            rows.append(row)
    loose.end_run()
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(len(cell), MAX_PADDING))
    return loose.lines + [" | ".join(cell.ljust(widths[i]) for i, cell in enumerate(row)).rstrip() for row in rows]


def _raw_text(element: Element) -> str:
    parts = (c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.hidden else _raw_text(c) for c in element.children)
    return "".join(unescape(p) if "&" in p else p for p in parts)


def _walk(children: list[Element | str], flow: Flow) -> None:
    for child in children:
        if isinstance(child, str):
            text = _SPACE.sub(" ", child)
            flow.run.append(unescape(text).replace("\n", " ") if "&" in text else text)
        elif child.hidden:
            continue
        elif child.tag == "br":
            flow.run.append("\n")
        elif child.tag == "hr":
            flow.end_run()
            flow.gap = True
        elif child.tag in BLOCKS:
            flow.end_run()
            flow.add(laid_out(child), child.tag in SPACED)
        else:
            _walk(child.children, flow)


def laid_out(element: Element) -> list[str]:
    """The lines that an element shows."""
    if element.tag in ("ul", "ol"):
        return _listed(element)
    if element.tag == "table":
        return _table(element)
    if element.tag == "pre":
        return [line.rstrip() for line in _raw_text(element).strip("\r\n").splitlines()]
    flow = Flow()
    _walk(element.children, flow)
    flow.end_run()
    return _under("> ", flow.lines) if element.tag == "blockquote" else flow.lines


def page_text(html: str | None) -> str:
    """All visible text of a page; empty for a null page."""
    root = parse(html or "")
    return "" if root.hidden else "\n".join(laid_out(root))


def render_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per input row: the id and the page's visible ``text``, laid out; empty where there is none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(html) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, F.col(html_col)).mapInArrow(run, f"`{id_col}` {kind}, text string")
