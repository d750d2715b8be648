"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder closes tags that HTML lets authors leave open, and drops what a browser
doesn't show: scripts, styles, head matter and hidden elements. Rendering keeps the layout:
blocks on lines of their own, blank lines around paragraphs and headings, marked and numbered
lists with their indent, table columns aligned, preformatted text as it is.

Null and empty pages give an empty text. Broken markup never fails: stray end tags are
ignored, open elements end with the page, and below ``DEEPEST`` levels elements are siblings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object svg canvas datalist".split())
#: What can stand in head; any other start tag, and text, ends a head left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCKS = frozenset(
    "address article aside blockquote body div dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: A start tag closes these open elements, up to the nearest element of the second set.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "table": ({"p", "table"}, {"td", "th", "caption", "li"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
SECTIONS = frozenset("thead tbody tfoot".split())
#: A start tag of a part of a table ends all that is open inside the nearest element of its set.
STANDS_IN = {
    **dict.fromkeys(["td", "th"], {"tr", "table"} | SECTIONS),
    "tr": {"table"} | SECTIONS,
    **dict.fromkeys(["caption", "colgroup", *SECTIONS], {"table"}),
}
DEEPEST = 200
_HIDDEN = re.compile(r"(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
#: Sections like <![CDATA[ and <![if that the parser knows.
_SECTION = re.compile(r"<!\[((?:temp|cdata|ignore|include|rcdata)|(if|else|endif))(?![-_.a-z0-9])", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Tree(HTMLParser):
    """Nodes are (tag, children); text is a str among the children. Unseen elements are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root: tuple[str, list] = ("", [])
        self.open = [(self.root, True)]
        self.endless: set[str] = set()

    def read(self, html: str) -> None:
        """Parses a whole page. No markup can end behind the last '>', so what follows it is text."""
        end = html.rfind(">") + 1
        self.feed(html[:end])
        self.close()
        if end < len(html) and not self.cdata_elem:
            self.handle_data(unescape(html[end:]))

    # Where a comment or section has no end, no later one has: it isn't looked for again.
    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._parse("comment", super().parse_comment, i, report)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        kind = _SECTION.match(self.rawdata, i)
        if not kind:
            return self.rawdata.find(">", i) + 1 or -1
        return self._parse("]" if kind[2] else "]]", super().parse_marked_section, i, report)

    def _parse(self, kind: str, parse: Callable[[int, bool], int], i: int, report: bool) -> int:
        end = -1 if kind in self.endless else parse(i, report)
        if end < 0:
            self.endless.add(kind)
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self.open[-1][0][0] == "head":
            self.open.pop()
        closing, until = CLOSED_BY.get(tag, ({"p"}, {"td", "th", "table", "li"}) if tag in BLOCKS else (set(), set()))
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0][0]
            if name in until:
                break
            if name in closing:
                del self.open[i:]
        holders = STANDS_IN.get(tag, ())
        for i in range(len(self.open) - 1, 0, -1) if holders else ():
            if self.open[i][0][0] in holders:
                del self.open[i + 1 :]
                if tag in ("td", "th") and self.open[i][0][0] != "tr":
                    self._add("tr", True)
                break
        given = dict(attrs)
        seen = tag not in UNSEEN and "hidden" not in given and not _HIDDEN.search(given.get("style") or "")
        self._add(tag, seen)

    def _add(self, tag: str, seen: bool) -> None:
        parent, visible = self.open[-1]
        node = (tag, [])
        if visible and seen:
            parent[1].append(node)
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append((node, visible and seen))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0][0] == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        parent, visible = self.open[-1]
        if visible:
            parent[1].append(data)


class Lines:
    """Text built line by line; blank lines asked for twice come once."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def add(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        text = text.lstrip(" ") if not self.line or self.line[-1].endswith(" ") else text
        if text:
            self.line.append(text)

    def end(self, blank: bool = False) -> None:
        line, self.line = "".join(self.line).rstrip(), []
        if line:
            self.put([line])
        self.blank |= blank

    def put(self, lines: list[str]) -> None:
        if self.blank and self.done:
            self.done.append("")
        self.blank = False
        self.done += lines


def _parts(children: list, tags: Collection[str]) -> Iterator[tuple[str, list]]:
    """The children with one of the tags, and what stands between them as nodes without a tag."""
    loose: list = []
    for child in children:
        if isinstance(child, str) or child[0] not in tags:
            loose.append(child)
            continue
        if loose:
            yield "", loose
            loose = []
        yield child
    if loose:
        yield "", loose


def _table(node: tuple[str, list]) -> list[str]:
    """One line for each row, with the cells of a column starting at the same place.

    Captions and text outside the cells have lines of their own.
    """
    lines: list[str | list[str]] = []
    todo = [node]
    while todo:
        part = todo.pop()
        if part[0] == "tr":
            cells = []
            for child in _parts(part[1], ("td", "th")):
                if child[0]:
                    cells.append(" ".join(render(child).split()))
                else:
                    lines += _full_lines(child)
            lines.append(cells)
        elif part[0] == "table" or part[0] in SECTIONS:
            todo += reversed([*_parts(part[1], ("tr", "caption", *SECTIONS))])
        else:
            lines += _full_lines(part)
    rows = [x for x in lines if isinstance(x, list)]
    widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
    laid = [x if isinstance(x, str) else "  ".join(c.ljust(w) for c, w in zip(x, widths, strict=False)).rstrip() for x in lines]
    return [x for x in laid if x]


def _write(node: tuple[str, list], out: Lines) -> None:
    tag, children = node
    block, spaced = tag in BLOCKS, tag in SPACED
    if tag == "br":
        out.end()
    if block:
        out.end(spaced)
    if tag == "table":
        out.put(_table(node))
    elif tag == "pre":
        out.put("".join(c if isinstance(c, str) else render(c) for c in children).strip("\n").split("\n"))
    elif tag in ("ul", "ol"):
        number = 0
        for child in _parts(children, ("li",)):
            number += child[0] == "li"
            mark = ("- " if tag == "ul" else f"{number}. ") if child[0] == "li" else "  "
            if lines := _full_lines(child):
                out.put([mark + lines[0], *(" " * len(mark) + x for x in lines[1:])])
    else:
        for child in children:
            if isinstance(child, str):
                out.add(child)
            else:
                _write(child, out)
    if block:
        out.end(spaced)


def render(node: tuple[str, list]) -> str:
    """The text of a node's content."""
    out = Lines()
    _write((node[0] if node[0] in ("table", "ul", "ol", "pre") else "", node[1]), out)
    out.end()
    return "\n".join(out.done)


def _full_lines(node: tuple[str, list]) -> list[str]:
    return [x for x in render(node).split("\n") if x]


def visible_text(html: str | None) -> str:
    """The visible text of one page."""
    tree = Tree()
    tree.read(html or "")
    return render(tree.root)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html)."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((visible_text(x.as_py()) for x in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extracted, "page_id bigint, url string, text string")
