"""Visible text of web pages, laid out as a reader sees it.

A small tree builder closes tags that the author left open.  The tree is then
written as text: hidden parts are left out, blocks stand on lines of their own
with blank lines around paragraphs, list items have their marks and table
columns are aligned, each cell with its own paragraphs and lists.
"""

import re
from bisect import bisect_left
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Their content is no markup; it ends at their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
UNSEEN = {"head", "script", "style", "template", "title", "noscript", "iframe", "datalist", "audio", "video", "canvas", "svg"}
#: All else ends an open head, as its end tag may be left out.
HEAD_PARTS = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
LOOSE_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
TIGHT_BLOCKS = {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption",
                "footer", "form", "header", "html", "li", "main", "nav", "option", "section", "summary", "tr"}
CELLS = {"td", "th"}
#: An opening tag ends these open elements, looked for up to the named bounds.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "caption"} | CELLS, {"table"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "caption"}, {"table"})),
    "body": ({"head"}, {"html"}),
}
ENDS_PARAGRAPH = (LOOSE_BLOCKS | TIGHT_BLOCKS) - {"body", "html", "option", "tr", "caption"}
PARAGRAPH_BOUNDS = {"td", "th", "table", "button", "li", "div", "body"}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+>|[^>]*+>?)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""", re.A)
#: In the attributes of every hidden element; cheaper than to read them all.
HIDING_HINT = re.compile("hidden|none", re.I)
HIDING_STYLE = re.compile(r"(?:^|[;/])\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
SPACE = re.compile(r"[ \t\n\f\r]+")
#: The contents of elements that lie deeper follow them, as in browsers.
DEEPEST = 512
#: A wider cell doesn't widen its column; the cells to its right then stand below it, in their own columns.
WIDEST_COLUMN = 60
#: Tables nested deeper than this are written without columns, so that their margins can't add up without end.
NESTED_TABLES = 4
SPAN = re.compile(r"\s*\+?(\d{1,9})")


class Element:
    __slots__ = ("tag", "hidden", "children", "columns", "rows")

    def __init__(self, tag: str, hidden: bool = False, columns: int = 1, rows: int = 1):
        self.tag, self.hidden, self.children, self.columns, self.rows = tag, hidden, [], columns, rows


def attribute_values(attributes: str) -> dict[str, str]:
    """Names and values of the attributes as written in a tag.  Of a repeated one the first counts."""
    values = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape("".join(value)))
    return values


def spans(attributes: str) -> tuple[int, int]:
    """The columns and rows that a cell takes, with the bounds of browsers; 0 rows are all that follow."""
    values = attribute_values(attributes) if "span" in attributes.lower() else {}
    columns, rows = (int(found[1]) if (found := SPAN.match(values.get(name, ""))) else 1 for name in ("colspan", "rowspan"))
    return min(columns or 1, 1000), min(rows or 65534, 65534)


def hides(tag: str, attributes: str) -> bool:
    """Do the attributes, as written in the tag, hide the element?"""
    if not HIDING_HINT.search(attributes):
        return False
    values = attribute_values(attributes)
    return ("hidden" in values or HIDING_STYLE.search(values.get("style", "")) is not None
            or tag == "input" and values.get("type", "").lower() == "hidden")


def parse(html: str) -> Element:
    """The tree of a page; text is a string among an element's children.

    A hidden element below the deepest level hides all up to its end tag, or that of
    an element around it.
    """
    root = Element("html")
    open_elements, at = [root], 0
    #: Tags that are open below the deepest level, how often each, and the number of those around the hidden one.
    below: list[str] = []
    times: Counter[str] = Counter()
    hidden_below = None

    def close(tags: set[str], bounds: set[str], outermost: bool = False) -> None:
        last = None
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].tag in tags:
                last = i
                if not outermost:
                    break
            elif open_elements[i].tag in bounds:
                break
        if last is not None:
            del open_elements[last:]

    def add_text(text: str) -> None:
        if hidden_below is not None:
            return
        if open_elements[-1].tag == "head" and text.strip():
            open_elements.pop()
        open_elements[-1].children.append(text)

    while found := MARKUP.search(html, at):
        if found.start() > at:
            add_text(unescape(html[at:found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if below:
                if not times[tag] and all(e.tag != tag for e in open_elements):
                    continue
                inside = times[tag] > 0
                while below:
                    times[last := below.pop()] -= 1
                    if inside and last == tag:
                        break
                if hidden_below is not None and len(below) <= hidden_below:
                    hidden_below = None
                if inside:
                    continue
            close({tag}, CELLS | {"table"} if tag not in CELLS | {"table", "tr", "tbody", "thead", "tfoot", "body", "html"} else {"table"} - {tag})
            continue
        if not below:
            if open_elements[-1].tag == "head" and tag not in HEAD_PARTS:
                open_elements.pop()
            if tag in ENDS_PARAGRAPH:
                close({"p"}, PARAGRAPH_BOUNDS)
            if tag in IMPLIED_ENDS:
                close(*IMPLIED_ENDS[tag], outermost=True)
        element = Element(tag, tag in UNSEEN or hides(tag, found[3]), *(spans(found[3]) if tag in CELLS else ()))
        if hidden_below is None:
            open_elements[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>?", re.I).search(html, at)
            element.children.append(unescape(html[at:end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in VOID and len(open_elements) < DEEPEST:
            open_elements.append(element)
        elif tag not in VOID:
            if element.hidden and hidden_below is None:
                hidden_below = len(below)
            below.append(tag)
            times[tag] += 1
    add_text(unescape(html[at:]))
    return root


class Layout:
    """Text under construction: joins runs of white space and counts line breaks."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent = 0, False, ""

    def block(self, breaks: int) -> None:
        if self.parts:
            self.breaks = max(self.breaks, breaks)
        self.space = False

    def _begin(self) -> None:
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks + self.indent)
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False

    def text(self, text: str) -> None:
        words = SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space = not self.breaks
        if words := words.strip(" ") and words:
            self._begin()
            self.parts.append(words.strip(" "))
            self.space = words[-1] == " "

    def verbatim(self, text: str) -> None:
        if text := text.strip("\r\n"):
            self._begin()
            self.parts.append(text)

    def mark(self, mark: str) -> None:
        self._begin()
        self.parts.append(mark)

    def __str__(self) -> str:
        return "".join(self.parts)


def _visible(parts: list[Element | str]) -> list[Element | str]:
    return [p for p in parts if (p.strip() if isinstance(p, str) else not p.hidden)]


def _table_rows(table: Element) -> list[list[Element | str]]:
    """The cells of each visible row; a caption or stray part is a row of its own.
    Text outside of cells is a cell in a row, and elsewhere a row."""
    rows, todo = [], [table]
    while todo:
        element = todo.pop()
        if isinstance(element, str):
            rows.append([element])
        elif element.tag == "tr":
            rows.append(_visible(element.children))
        elif element is table or element.tag in ("tbody", "thead", "tfoot"):
            todo += reversed(_visible(element.children))
        else:
            rows.append([element])
    return rows


def _placed(rows: list[list[Element | str]], depth: int) -> list[list[tuple[int, int, list[str]]]]:
    """First column, column after the last, and lines of each cell.  Cells leave out the columns that one from above takes."""
    placed, taken = [], {}
    for row in rows:
        cells, column = [], 0
        taken = {start: (end, left - 1) for start, (end, left) in taken.items() if left > 1}
        from_above = dict(taken)
        for cell in row:
            columns, down = (cell.columns, cell.rows) if isinstance(cell, Element) else (1, 1)
            while column in from_above:
                column = from_above[column][0]
            cells.append((column, column + columns, render(cell, depth + 1).split("\n")))
            if down > 1:
                taken[column] = (column + columns, down)
            column += columns
        placed.append(cells)
    return placed


def _margins(rows: list[list[tuple[int, int, list[str]]]]) -> dict[int, int]:
    """Where each column in which a cell begins starts in the line."""
    columns = sorted({first for row in rows for first, _, _ in row})
    widths = [0] * len(columns)
    for spanning in (False, True):
        for row in rows:
            for first, end, lines in row[:-1]:  # nothing stands to the right of the last
                left, right = bisect_left(columns, first), bisect_left(columns, end)
                if (right - left > 1) == spanning:
                    missing = min(max(map(len, lines)), WIDEST_COLUMN) - sum(widths[left:right]) - 2 * (right - left - 1)
                    widths[right - 1] += max(0, missing)
    margins, at = {}, 0
    for column, width in zip(columns, widths):
        margins[column] = at
        at += width + 2 if width else 0
    return margins


def _write_table(table: Element, out: Layout, depth: int) -> None:
    rows = _placed(_table_rows(table), depth)
    margins = _margins(rows)
    out.block(2)
    for row in rows:
        written = []
        for i in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for first, _, lines in row:
                if i < len(lines) and lines[i]:
                    if line and len(line) + 2 > margins[first]:
                        written.append(line)
                        line = ""
                    line = line.ljust(margins[first]) + lines[i]
            written.append(line.rstrip())
        if any(written):
            out.verbatim(("\n" + out.indent).join(written))
            out.block(1)
    out.block(2)


def render(root: Element | str, depth: int = 0) -> str:
    """The visible text below ``root``, which lies in the cells of ``depth`` tables."""
    out, lists = Layout(), []
    todo: list = [(root, True)]
    preformatted = 0
    while todo:
        node, begins = todo.pop()
        if isinstance(node, str):
            out.verbatim(node) if preformatted else out.text(node)
            continue
        tag = node.tag
        breaks = 2 if tag in LOOSE_BLOCKS else 1 if tag in TIGHT_BLOCKS else 0
        if tag in ("ul", "ol") and lists[begins is False:]:
            breaks = 1  # a list in a list
        if not begins:
            preformatted -= tag == "pre"
            if tag in ("ul", "ol"):
                lists.pop()
                out.indent = "  " * max(0, len(lists) - 1)
            out.block(breaks)
            continue
        if node.hidden:
            continue
        if tag == "br":
            out.block(out.breaks + 1 if out.breaks < 2 else 2)
            continue
        if tag == "table" and depth < NESTED_TABLES:
            _write_table(node, out, depth)
            continue
        if tag in CELLS:
            out.space = not out.breaks
        if breaks:
            out.block(breaks)
        if tag in ("ul", "ol"):
            lists.append(0 if tag == "ol" else None)
            out.indent = "  " * (len(lists) - 1)
        elif tag == "li":
            if lists and lists[-1] is not None:
                lists[-1] += 1
            out.mark(f"{lists[-1]}. " if lists and lists[-1] is not None else "- ")
        preformatted += tag == "pre"
        if breaks or tag == "pre":
            todo.append((node, False))
        todo += [(child, True) for child in reversed(node.children)]
    return str(out)


def visible_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible text of ``pages`` (page_id, url, html).

    A null or empty page has empty text.  Broken markup is read as far as it goes.
    """
    def run(batches):
        for batch in batches:
            texts = [render(parse(html)) if html else "" for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return visible_text(spark.read.parquet(f"{folder}/pages.parquet"))
