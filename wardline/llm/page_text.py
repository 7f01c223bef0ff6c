"""Visible text of web pages, laid out as a browser would show it.

A tree is built from the tags, with the end tags that HTML lets authors leave out. Rendering walks
the tree: hidden elements are skipped, blocks start on new lines, paragraphs are set apart by a
blank line, list items get their marks, and the cells of a table are aligned in columns.

The work grows with the length of a page, also where tags are left open or nested without end.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.batches import in_slices

MARKUP = re.compile(r"<(?:!--|[!?]|(/?)[a-zA-Z])")
NAME_END = re.compile(r"[\s/>]")
#: What ends a tag, or begins a quoted value, which may hold a ">".
TAG_END = re.compile(r""">|=\s*["']""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements without content, elements whose content is not markup, and those never shown.
VOID = {*"area base br col embed hr img input link meta param source track wbr".split()}
RAW = {*"script style textarea title xmp iframe noembed noframes".split()}
UNSEEN = {*"""head script style title template noscript iframe noembed noframes datalist object
svg math canvas audio video""".split()}
#: Elements on lines of their own, and those with a blank line around them.
BLOCKS = {*"""address article aside body dd details dialog div dt fieldset figcaption figure footer
form header hgroup html legend li main nav option section summary tr caption center""".split()}
APART = {*"p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre hr menu".split()}
#: A start tag ends these open elements, unless one of the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    **{part: ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"})
       for part in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
}
#: Elements that an open paragraph cannot hold.
ENDS_PARAGRAPH = (APART | BLOCKS) - {"option", "tr", "caption", "body", "html"}
PARAGRAPH_BOUNDS = {*"button td th table caption object".split()}
#: What a head can hold. Anything else ends it, as its end tag may be left out.
IN_HEAD = {*"base basefont bgsound link meta noframes noscript script style template title".split()}
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
#: A table cell can span so many columns and rows, as in the HTML standard. Cells beyond the last
#: column share it.
MOST_COLUMNS = 1000
MOST_ROWS = 65534
#: Longer cells do not widen their column for the other rows.
WIDEST_COLUMN = 200
#: Lists and tables inside so many others are shown without indents and columns of their own.
MOST_NESTED = 50
LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Element:
    """A tag with what it holds.

    An element that is `hidden` hides all inside it. One that is not `seen` shows no text itself,
    but elements inside it can be visible again.
    """

    __slots__ = ("tag", "hidden", "seen", "columns", "rows", "start", "children")

    def __init__(self, tag: str, attributes: str = "", seen: bool = True):
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        style = found.get("style", "")
        visibility = VISIBILITY.findall(style)
        self.tag = tag
        self.hidden = tag in UNSEEN or "hidden" in found or bool(NO_DISPLAY.search(style))
        self.seen = visibility[-1].lower() == "visible" if visibility else seen
        self.columns = _number(found.get("colspan"), 1, MOST_COLUMNS)
        self.rows = MOST_ROWS if found.get("rowspan") == "0" else _number(
            found.get("rowspan"), 1, MOST_ROWS)
        self.start = _number(found.get("start"), 1, 10**9)
        self.children: list[Element | str] = []


class Markup:
    """Finds the tags and comments of a page from front to back.

    Where a tag turns out to have no end, what was learnt on the way is kept, so that a page full of
    such tags is not read to its end for each of them.
    """

    def __init__(self, page: str):
        self.page = page
        self.last_end = page.rfind(">")
        self.name_end = self.tag_end = -1
        #: Opening quotes after which no tag ends.
        self.lost: set[int] = set()

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """Start, end, whether it is an end tag, name and attributes; comments have no name."""
        for found in MARKUP.finditer(self.page, at):
            start = found.start()
            if found[0] == "<!--":
                end = self.page.find("-->", start + 2)
                return start, end + 3 if end >= 0 else len(self.page), False, "", ""
            if start > self.last_end:
                continue
            if found[1] is None:
                return start, self.page.find(">", start) + 1, False, "", ""
            if self.name_end < found.end():
                self.name_end = NAME_END.search(self.page, found.end()).start()
            end = self._end()
            if end >= 0:
                name = self.page[found.end() - 1:self.name_end].lower()
                return start, end + 1, bool(found[1]), name, self.page[self.name_end:end]
        return None

    def _end(self) -> int:
        """Where the tag with the name just read ends, or -1."""
        if self.tag_end < self.name_end:
            self.tag_end = TAG_END.search(self.page, self.name_end).start()
        at, passed = self.tag_end, []
        while found := TAG_END.search(self.page, at):
            if found[0] == ">":
                return found.start()
            quote = found.end() - 1
            if quote in self.lost:
                break
            passed.append(quote)
            at = self.page.find(self.page[quote], quote + 1) + 1
            if not at:
                break
        self.lost.update(passed)
        return -1


def build_tree(page: str) -> Element:
    """The elements of a page, under one root; what cannot be read as a tag is text."""
    root = Element("html")
    open_: list[Element] = [root]
    #: Where in `open_` the elements of each tag are, so that no search walks a deep page.
    places: dict[str, list[int]] = defaultdict(list)

    def end_from(place: int) -> None:
        for element in reversed(open_[place:]):
            places[element.tag].pop()
        del open_[place:]

    def close(tags: set[str], bounds: set[str]) -> None:
        """End all open elements from the outermost of `tags` on that no bound shields."""
        if any(places[tag] for tag in tags):
            bound = max((places[tag][-1] for tag in bounds if places[tag]), default=0)
            inside = [places[tag][bisect_right(places[tag], bound):] for tag in tags]
            if any(inside):
                end_from(min(found[0] for found in inside if found))

    def add_text(text: str) -> None:
        if open_[-1].tag == "head" and text.strip():
            end_from(len(open_) - 1)
        open_[-1].children.append(text)

    at = 0
    markup = Markup(page)
    while found := markup.after(at):
        start, end, is_end, tag, attributes = found
        if start > at:
            add_text(_unescape(page[at:start]))
        at = end
        if not tag:
            continue
        if is_end:
            if places[tag]:
                end_from(places[tag][-1])
            continue
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            end_from(len(open_) - 1)
        if tag in ENDS_PARAGRAPH:
            close({"p"}, PARAGRAPH_BOUNDS)
        if tag in ENDS:
            close(*ENDS[tag])
        element = Element(tag, attributes, open_[-1].seen)
        open_[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            stop = end.start() if end else len(page)
            element.children.append(_unescape(page[at:stop]))
            at = end.end() if end else len(page)
        elif tag not in VOID:
            places[tag].append(len(open_))
            open_.append(element)
    add_text(_unescape(page[at:]))
    return root


#: Work on an element that hands inner elements to `render` and gets their results back.
Steps = Generator["Steps", object, object]


class Layout:
    """Lines of text with the breaks between them."""

    def __init__(self):
        self.lines: list[str] = []
        #: The pieces of the line that is being written, none of them empty.
        self.line: list[str] = []
        self.blank = False

    def write(self, text: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self.line += [first] if first else []
            for line in rest:
                self.end_line(keep_empty=True)
                self.line = [line] if line else []
            return
        words = text.split()
        if text and text[0].isspace() and self.line and not self.line[-1].endswith(" "):
            self.line.append(" ")
        if words:
            self.line.append(" ".join(words) + (" " if text[-1].isspace() else ""))

    def end_line(self, keep_empty: bool = False) -> None:
        line, self.line = "".join(self.line).rstrip(), []
        if line or keep_empty:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.blank = False

    def set_apart(self) -> None:
        self.end_line()
        self.blank = True

    def add(self, lines: list[str]) -> None:
        for line in lines:
            self.line = [line]
            self.end_line(keep_empty=True)


def render(element: Element) -> list[str]:
    """The lines that an element shows.

    The steps below hand each inner element to this loop instead of calling each other, so a page
    may be nested to any depth.
    """
    steps, result = [_lines(element)], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as done:
            steps.pop()
            result = done.value
    return result


def visible_text(page: str | None) -> str:
    """The text that a page shows; a NULL page shows none."""
    return "\n".join(render(build_tree(page or ""))).strip("\n")


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """`pages` with their visible text; a column of that name is replaced.

    Every row gets the text of its own page, so repeated rows stay repeated. A NULL or empty page
    gives an empty text.
    """
    kept = [c for c in pages.columns if c != text]
    schema = pages.select(*kept, F.lit("").alias(text)).schema

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            made = pa.array([visible_text(p) for p in batch.column(0).to_pylist()], pa.string())
            yield pa.record_batch([*batch.columns[1:], made], names=[*kept, text])

    return pages.select(F.col(f"`{source}`").alias("__source"), *kept).mapInArrow(
        extracted, schema)


def visible_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).select(
        "page_id", "url", "text")


def _lines(element: Element, depth: int = 0) -> Steps:
    page = Layout()
    yield _children(element, page, element.tag == "pre", depth)
    page.end_line()
    return page.lines


def _children(element: Element, page: Layout, keep_space: bool, depth: int) -> Steps:
    """Write what an element holds; `depth` counts the lists and tables around it."""
    number = element.start
    nested = depth >= MOST_NESTED
    for child in element.children:
        if isinstance(child, str):
            if element.seen:
                page.write(child, keep_space)
        elif child.hidden:
            continue
        elif child.tag == "br":
            if element.seen:
                page.end_line(keep_empty=True)
        elif child.tag == "li":
            page.end_line()
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            if nested:
                page.write(mark if child.seen else "")
                yield _children(child, page, keep_space, depth)
                page.end_line()
                continue
            lines = yield _lines(child, depth + 1)
            if child.seen:
                first, *rest = lines or [""]
                page.add([mark + first, *(" " * len(mark) + line for line in rest)])
            else:
                page.add(lines)
        elif child.tag == "table" and not nested:
            page.set_apart()
            page.add((yield _table(child, depth + 1)))
            page.set_apart()
        elif child.tag in APART:
            page.set_apart()
            yield _children(child, page, keep_space or child.tag == "pre", depth)
            page.set_apart()
        elif child.tag in BLOCKS or nested and child.tag in ("td", "th"):
            page.end_line()
            yield _children(child, page, keep_space, depth)
            page.end_line()
        else:
            yield _children(child, page, keep_space, depth)


def _table(table: Element, depth: int) -> Steps:
    """Rows with their cells in columns; a cell of several lines becomes one, joined by spaces.

    A cell that spans rows keeps its columns in the rows below. Columns without text take no room.
    """
    rows: list[dict[int, list[str]]] = []
    lines_before: list[str] = []
    #: The row from which on a column is free again, and the next column of the current row.
    free_from: dict[int, int] = {}
    column = 0

    def collect(element: Element) -> Steps:
        nonlocal column
        for child in element.children:
            if isinstance(child, str):
                lines_before.extend(
                    [" ".join(child.split())] if element.seen and child.strip() else [])
            elif child.hidden:
                continue
            elif child.tag == "tr":
                rows.append({})
                column = 0
                yield collect(child)
            elif child.tag in ("td", "th"):
                if not rows:
                    rows.append({})
                text = " ".join(" ".join((yield _lines(child, depth))).split())
                while free_from.get(column, 0) >= len(rows) and column < MOST_COLUMNS - 1:
                    column += 1
                if text:
                    rows[-1].setdefault(column, []).append(text)
                after = min(column + child.columns, MOST_COLUMNS)
                for spanned in range(column, after):
                    free_from[spanned] = len(rows) - 1 + child.rows
                column = min(after, MOST_COLUMNS - 1)
            elif child.tag in ("thead", "tbody", "tfoot"):
                free_from.clear()
                yield collect(child)
                free_from.clear()
            else:
                lines_before.extend((yield _lines(child, depth)))

    yield collect(table)
    cells = [{place: " ".join(texts) for place, texts in row.items()} for row in rows if row]
    widths: dict[int, int] = {}
    for row in cells:
        for place, text in row.items():
            widths[place] = max(widths.get(place, 0), min(len(text), WIDEST_COLUMN))
    shown = sorted(widths.items())
    return lines_before + [
        "  ".join(row.get(place, "").ljust(width) for place, width in shown).rstrip()
        for row in cells]


def _number(text: str | None, default: int, most: int) -> int:
    if not text or not text.isascii() or not text.isdigit():
        return default
    return min(int(text.lstrip("0")[:12] or 0), most) or default


def _unescape(text: str) -> str:
    """`text` with its character references resolved, also those of thousands of digits."""
    return html.unescape(LONG_REFERENCE.sub(
        lambda found: "&#" + (found[1].lstrip("0")[:8] or "0"), text))
