"""One shared pass over captured HTML pages.

Spark has no HTML parser, so pages cross to Python once, in Arrow batches
through ``mapInPandas``. ``scan`` cuts a page into tags and text without ever
reading a part of it twice, so that the worst page costs no more than its
length. The pass returns every field the page jobs need, so no job parses a
page twice:

* ``page_title``, ``page_description``, ``h1_title`` -- first title, meta
  description and first heading;
* ``text`` and ``main_text`` -- visible text, one line per block, for the
  whole page and for the main content (``article``, else ``main``, else
  ``body``, without navigation and footers);
* ``markdown`` -- the body as Markdown (headings, paragraphs, lists, links,
  emphasis);
* ``blocks`` -- the text of every ``section`` and ``div`` element (nested
  blocks each give their own entry), and ``plan_blocks`` -- only of those with
  the words of a pricing plan (``PLAN_WORDS``);
* ``hrefs`` -- raw ``href`` values of ``<a>`` elements in document order.

Scripts, styles and comments never contribute. Malformed markup is parsed
leniently and never fails the job.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from domainlens.session import small_python_batches

PARSED_FIELDS = T.StructType(
    [
        T.StructField("page_title", T.StringType()),
        T.StructField("page_description", T.StringType()),
        T.StructField("h1_title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("main_text", T.StringType()),
        T.StructField("markdown", T.StringType()),
        T.StructField("blocks", T.ArrayType(T.StringType())),
        T.StructField("plan_blocks", T.ArrayType(T.StringType())),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
    ]
)

# Elements whose boundaries end a line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never visible text.
HIDDEN_TAGS = frozenset(["script", "style", "noscript", "template"])
# Elements left out of the main content.
CHROME_TAGS = frozenset(["nav", "footer"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADING_LEVEL = {f"h{i}": i for i in range(1, 7)}

# Elements that may stand in a document's head; any other ends it.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

# A block describes a plan if it has one word of each group, besides a currency.
PLAN_WORDS = (frozenset(["price", "pricing"]), frozenset(["year", "month"]))
# Blocks that may lie in each other; a deeper one ends the innermost, as browsers bound the depth of a page.
MAX_OPEN_BLOCKS = 512

_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
# The rest of a tag: up to the first '>' that is not in a quoted value.
_TAG_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+>""")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style")}


def scan(html: str) -> Iterator[tuple[str, str, str]]:
    """Cut a page into ``("text", text, "")``, ``("start", tag, attributes)`` and ``("end", tag, "")``.

    Tag names are lower-cased, entities in texts decoded. Comments, doctypes and
    the content of scripts and styles are left out; a tag that never ends is
    dropped with all that follows, since that is its content.
    """
    at = begin = 0
    while (at := html.find("<", at)) >= 0:
        closing = html.startswith("/", at + 1)
        name = _NAME.match(html, at + 1 + closing)
        if name:
            rest = _TAG_REST.match(html, name.end())
            end = rest.end() if rest else len(html)
        elif html.startswith("<!--", at):
            end = html.find("-->", at + 2) + 3
            end = end if end > 2 else len(html)
        elif closing or html.startswith(("!", "?"), at + 1):
            end = html.find(">", at) + 1 or len(html)
        else:
            at += 1
            continue
        if begin < at:
            yield "text", unescape(html[begin:at]), ""
        if name and rest:
            tag = name[0].lower()
            yield ("end", tag, "") if closing else ("start", tag, html[name.end() : end - 1])
            if not closing and tag in _RAW_END:
                close = _RAW_END[tag].search(html, end)
                end = close.start() if close else len(html)
        at = begin = end
    if begin < len(html):
        yield "text", unescape(html[begin:]), ""


def attributes(raw: str) -> dict[str, str | None]:
    """The attributes of a tag as written, entities included; of repeated ones the first."""
    found: dict[str, str | None] = {}
    for m in _ATTRIBUTE.finditer(raw):
        found.setdefault(m[1].lower(), next((g for g in m.groups()[1:] if g is not None), None))
    return found


def _squash(s: str) -> str:
    """Collapse whitespace runs to one space and trim (``str.split`` uses the same whitespace as ``\\s``)."""
    return " ".join(s.split())


class _Lines:
    """Accumulates text into lines, one per block."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.buf: list[str] = []

    def add(self, s: str) -> None:
        self.buf.append(s)

    def brk(self) -> None:
        if not self.buf:
            return
        line = _squash("".join(self.buf))
        if line:
            self.lines.append(line)
        self.buf = []

    def value(self) -> str:
        self.brk()
        return "\n".join(self.lines)


class PageParser:
    """Collects the fields of ``PARSED_FIELDS`` from one document; costly ones only when ``fields`` names them."""

    def __init__(self, fields: frozenset[str]) -> None:
        self.fields = fields
        self.with_markdown = "markdown" in fields
        self.with_blocks = bool(fields & {"blocks", "plan_blocks"})
        self.stack: list[str] = []
        self.open: Counter[str] = Counter()
        self.hidden = 0
        self.chrome = 0
        self.in_head = False
        self.title: list[str] | None = None
        self.title_done = False
        self.h1: list[str] | None = None
        self.h1_done = False
        self.description: str | None = None
        self.all_text = _Lines()
        self.regions: dict[str, _Lines] = {"article": _Lines(), "main": _Lines(), "body": _Lines()}
        self.broken = (self.all_text, *self.regions.values())
        self.region_seen: dict[str, bool] = {"article": False, "main": False, "body": False}
        self.region_depth: dict[str, int] = {"article": 0, "main": 0, "body": 0}
        self.parts: list[str] = []  # visible text, once for all blocks that hold it
        self.blocks: list[list[int]] = []  # first and last part of each section or div, in page order
        self.open_blocks: list[int] = []
        self.hrefs: list[str] = []
        self.md = _Lines()
        self.md_list: list[int | None] = []  # next number of each open ordered list, None for a bulleted one
        self.link: tuple[str | None, int, int] | None = None

    # -- helpers -------------------------------------------------------------
    def _visible(self) -> bool:
        return self.hidden == 0

    def _break(self) -> None:
        for lines in self.broken:
            if lines.buf:
                lines.brk()

    def _md_break(self) -> None:
        self.md.brk()

    def _end_head(self) -> None:
        """Authors may leave out ``</head>``: the first element or text of the body ends it."""
        self.in_head = False
        if self.open["head"]:
            self.stack.remove("head")
            self.open["head"] -= 1

    def _mark(self, marker: str, opens: bool) -> None:
        """Write an emphasis marker; one that closes without text takes back the one that opened."""
        if self.hidden or self.in_head or not self.with_markdown:
            return
        if opens or not self.md.buf:
            self.md.add(marker)
            return
        last = len(self.md.buf) - 1
        while last > 0 and not self.md.buf[last].strip():
            last -= 1
        if self.md.buf[last] == marker:
            self.md.buf[last:] = [" "] if last < len(self.md.buf) - 1 else []
        else:
            self.md.add(marker)

    def _end_link(self) -> None:
        """Finish the open link; a link cannot hold another, so the next one ends it too."""
        if self.link is None:
            return
        (href, start, line), self.link = self.link, None
        label = _squash("".join(self.md.buf[start:]))
        # A link around whole blocks leaves their text as it is.
        if href is not None and label and line == len(self.md.lines):
            self.md.buf[start:] = [f"[{label}]({href})"]

    def _end_block(self) -> None:
        if self.open_blocks:
            self.blocks[self.open_blocks.pop()][1] = len(self.parts)

    def _push(self, tag: str) -> None:
        if tag not in VOID_TAGS:
            self.stack.append(tag)
            self.open[tag] += 1

    # -- parts of the page ----------------------------------------------------------
    def start(self, tag: str, raw: str) -> None:
        if self.in_head and not self.hidden and tag not in HEAD_TAGS:
            self._end_head()
        if tag in HIDDEN_TAGS:
            self.hidden += 1
            self._push(tag)
            return
        if tag == "head":
            self.in_head = True
        if tag in self.region_depth:
            self.region_depth[tag] += 1
            self.region_seen[tag] = True
        if tag in CHROME_TAGS:
            self.chrome += 1
        if tag == "title" and not self.title_done and self.title is None:
            self.title = []
        if tag == "h1" and not self.h1_done and self.h1 is None:
            self.h1 = []
        if tag == "meta" and self.description is None:
            a = attributes(raw)
            if unescape(a.get("name") or "").lower() == "description":
                self.description = unescape(a.get("content") or "")
        if tag == "a":
            href = attributes(raw).get("href")
            if href is not None:
                self.hrefs.append(href)
            self._end_link()
            self.link = (href, len(self.md.buf), len(self.md.lines))
        if tag in ("section", "div"):
            if len(self.open_blocks) == MAX_OPEN_BLOCKS:
                self._end_block()
            self.open_blocks.append(len(self.blocks))
            self.blocks.append([len(self.parts), -1])
        if tag in BLOCK_TAGS:
            self._break()
            self._md_break()
            if tag in HEADING_LEVEL:
                self.md.add("#" * HEADING_LEVEL[tag] + " ")
            elif tag in ("ol", "ul"):
                self.md_list.append(1 if tag == "ol" else None)
            elif tag == "li":
                number = self.md_list[-1] if self.md_list else None
                self.md.add("- " if number is None else f"{number}. ")
                if number is not None:
                    self.md_list[-1] = number + 1
        if tag in ("em", "i"):
            self._mark("*", True)
        if tag in ("strong", "b"):
            self._mark("**", True)
        self._push(tag)
        if raw.endswith("/") and tag not in VOID_TAGS:
            self.end(tag)

    def end(self, tag: str) -> None:
        if not self.open[tag]:
            return
        while self.stack:
            open_tag = self.stack.pop()
            self.open[open_tag] -= 1
            self._close(open_tag)
            if open_tag == tag:
                break

    def _close(self, tag: str) -> None:
        if tag in HIDDEN_TAGS:
            self.hidden = max(0, self.hidden - 1)
            return
        if tag == "head":
            self.in_head = False
        if tag == "title" and self.title is not None and not self.title_done:
            self.title_done = True
        if tag == "h1" and self.h1 is not None and not self.h1_done:
            self.h1_done = True
        if tag in ("em", "i"):
            self._mark("*", False)
        if tag in ("strong", "b"):
            self._mark("**", False)
        if tag in ("ol", "ul") and self.md_list:
            self.md_list.pop()
        if tag == "a":
            self._end_link()
        if tag in BLOCK_TAGS:
            self._break()
            self._md_break()
        if tag in ("section", "div"):
            self._end_block()
        if tag in CHROME_TAGS:
            self.chrome = max(0, self.chrome - 1)
        if tag in self.region_depth:
            self.region_depth[tag] = max(0, self.region_depth[tag] - 1)

    def text(self, data: str) -> None:
        if self.title is not None and not self.title_done:
            self.title.append(data)
        if self.h1 is not None and not self.h1_done:
            self.h1.append(data)
        if not self._visible():
            return
        if self.in_head:
            if self.open["title"] or not data.strip():
                return
            self._end_head()
        self.all_text.add(data)
        for name, lines in self.regions.items():
            if self.region_depth[name] > 0 and self.chrome == 0:
                lines.add(data)
        if self.with_markdown and (self.region_depth["body"] > 0 or not self.region_seen["body"]):
            self.md.add(data)
        if self.open_blocks and self.with_blocks:
            self.parts.append(data)

    def _block_texts(self, word_groups: tuple[frozenset[str], ...] = ()) -> list[str]:
        """Texts of the blocks, in page order, that have a word of every group; no other text is put together."""
        having = [[i for i, part in enumerate(self.parts) if not group.isdisjoint(part.lower().split())] for group in word_groups]
        texts = []
        for first, last in self.blocks:
            if all((at := bisect_left(places, first)) < len(places) and places[at] < last for places in having):
                texts.append(_squash(" ".join(self.parts[first:last])))
        return [text for text in texts if text]

    # -- result -----------------------------------------------------------------------
    def result(self) -> dict:
        while self.stack:
            self._close(self.stack.pop())
        main = None
        for name in ("article", "main", "body"):
            if self.region_seen[name]:
                main = self.regions[name].value()
                break
        text = self.all_text.value()
        if main is None:
            main = text
        md_lines = [ln for ln in self.md.value().split("\n") if not re.fullmatch(r"-?|#+|\d+\.", ln.strip())]

        def _none(s: str | None) -> str | None:
            if s is None:
                return None
            s = _squash(s)
            return s or None

        return {
            "page_title": _none("".join(self.title)) if self.title is not None else None,
            "page_description": (self.description.strip() or None) if self.description is not None else None,
            "h1_title": _none("".join(self.h1)) if self.h1 is not None else None,
            "text": text,
            "main_text": main,
            "markdown": "\n\n".join(md_lines),
            "blocks": self._block_texts() if "blocks" in self.fields else None,
            "plan_blocks": self._block_texts(PLAN_WORDS) if "plan_blocks" in self.fields else None,
            "hrefs": self.hrefs,
        }


def parse_page(html: str | None, fields: frozenset[str] = frozenset(PARSED_FIELDS.fieldNames())) -> dict:
    """Parse one document; a NULL or unparsable body gives empty fields."""
    parser = PageParser(fields)
    for kind, value, raw in scan(html or ""):
        if kind == "start":
            parser.start(value, raw)
        elif kind == "end":
            parser.end(value)
        else:
            parser.text(value)
    return parser.result()


def parse_pages(
    df: DataFrame, body: str = "body", keep: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Add the parsed fields to ``df`` with one Arrow-batched pass; ``keep`` columns pass through.

    ``fields`` names the parsed fields to return (all by default). Spark
    cannot prune the output of a Python pass, so a job that needs only the
    title should say so here rather than ship every page's text back.
    """
    keep = keep or [c for c in df.columns if c != body]
    wanted = [f for f in PARSED_FIELDS.fields if fields is None or f.name in fields]
    names = [f.name for f in wanted]
    asked = frozenset(names)
    schema = T.StructType([df.schema[c] for c in keep] + wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parsed = [parse_page(h, asked) for h in pdf[body]]
            out = pdf[keep].reset_index(drop=True)
            yield pd.concat([out, pd.DataFrame(parsed, columns=names)], axis=1)

    small_python_batches(df.sparkSession)
    return df.select(*keep, body).mapInPandas(run, schema)
