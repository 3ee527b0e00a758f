"""Text of web pages as a reader sees it.

A small tree builder closes the tags that HTML lets authors leave out and knows which
parts are not shown.  The renderer keeps blocks apart, numbers and indents lists, and
aligns the cells of tables.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Generator, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript svg math iframe object canvas select datalist".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCK = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table ul""".split())
TABLE_PARTS = set("caption colgroup thead tbody tfoot tr".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote".split())  # with a blank line around them
# A tag closes an open one of these, unless one of the others lies between them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
} | {tag: ({"p"}, {"table", "td", "th", "li", "div", "button"}) for tag in BLOCK - {"li", "dt", "dd", "body", "html"}}
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Node:
    def __init__(self, tag: str, hidden: bool = False, start: int = 1, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.start, self.span, self.children = tag, hidden, start, span, []


def _number(value: str | None, least: int, most: int) -> int:
    """The whole number an attribute starts with, within its limits; 1 without one."""
    found = re.match(r"\s*\+?([0-9]{1,9})", value or "")
    return min(max(int(found[1]), least), most) if found else 1


class Tree(HTMLParser):
    """Builds the tree of a page; whatever is still open at its end is closed there."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.open = [Node("html")]
        self.tags = Counter()  # how many of each are open
        self.feed(page)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        closed, walls = IMPLIED.get(tag, ((), ()))
        for at in range(len(self.open) - 1, 0, -1) if any(self.tags[x] for x in closed) else ():
            if self.open[at].tag in closed:
                self.end(at)
                break
            if self.open[at].tag in walls:
                break
        values = dict(attrs)
        start = values.get("start") or ""
        node = Node(tag, self.open[-1].hidden or tag in HIDDEN or "hidden" in values
                    or bool(UNSEEN.search(values.get("style") or "")), int(start) if start.isdecimal() else 1,
                    (_number(values.get("colspan"), 1, 1000), _number(values.get("rowspan"), 0, 65534)))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[at].tag == tag:
                self.end(at)
                return

    def end(self, at: int) -> None:
        """Close the tag at this depth and all within it."""
        self.tags.subtract(node.tag for node in self.open[at:])
        del self.open[at:]

    def end_head(self) -> None:
        """Close an open head before what may not stand in it."""
        if self.open[-1].tag == "head":
            self.end(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open[-1].hidden:
            self.open[-1].children.append(data)


Lines = Generator[Generator, list[str], list[str]]  # a renderer yields those whose lines it waits for


def _rendered(first: Lines) -> list[str]:
    """The lines of a renderer; those that wait are on a list, so pages may be nested to any depth."""
    waiting, lines = [first], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(lines))
            lines = None
        except StopIteration as end:
            waiting.pop()
            lines = end.value
    return lines


def _aligned(rows: list[list[tuple[str, int, int]]], sections: set[int]) -> list[str]:
    """The lines of rows of cells (text, columns and rows spanned), each cell below its column's others.

    A cell takes the first column that no cell from a row above reaches into.  No cell reaches
    into the next section, which starts at one of these rows, and one that spans 0 rows
    reaches up to it.  Columns in which no cell starts take no room.
    """
    placed, above = [], []  # columns taken by cells from above: first, end, and the row they end at
    for row, cells in enumerate(rows):
        above = [] if row in sections else sorted(cell for cell in above if cell[2] > row)
        column, line, passed = 0, {}, 0
        for text, across, down in cells:
            while passed < len(above) and above[passed][0] <= column:
                column = max(column, above[passed][1])
                passed += 1
            line[column] = text, across
            column += across
        placed.append(line)
        above += [(column, column + across, row + down if down else len(rows))
                  for (column, (_, across)), (_, _, down) in zip(line.items(), cells) if down != 1]
    starts = sorted({column for line in placed for column in line})
    place = {column: at for at, column in enumerate(starts)}
    widths = [0] * len(starts)
    wide = []
    for line in placed:
        for column, (text, across) in line.items():
            first, last = place[column], bisect_left(starts, column + across)
            if last - first == 1:
                widths[first] = max(widths[first], len(text))
            else:
                wide.append((first, last, len(text)))
    for first, last, length in sorted(wide, key=lambda cell: cell[1] - cell[0]):
        widths[last - 1] += max(0, length - sum(widths[first:last]) - 2 * (last - first - 1))
    edges = [0, *accumulate(width + 2 for width in widths)]
    lines = []
    for line in placed:
        shown, end = [], 0
        for column, (text, _) in line.items():
            shown += [" " * (edges[place[column]] - end), text]
            end = edges[place[column]] + len(text)
        lines.append("".join(shown).rstrip())
    return [line for line in lines if line]


def _table(node: Node) -> Lines:
    """The rows of a table with its cells in columns, after all that stands outside of cells."""
    rows, sections, rest = [], set(), Node("div")
    left = [(child, rest) for child in reversed(node.children)]
    while left:
        at, around = left.pop()
        if isinstance(at, str) or at.tag in ("table", "br"):
            around.children.append(at)
        elif at.hidden:
            continue
        elif at.tag in ("td", "th"):
            if not rows:
                rows.append([])
            rows[-1].append((" ".join(" ".join((yield _lines(at))).split()), *at.span))
        else:  # cells may lie deeper; what is left of it keeps its form
            if at.tag == "tr":
                rows.append([])
            elif at.tag in ("thead", "tbody", "tfoot"):
                sections.add(len(rows))
            shell = Node("div" if at.tag in TABLE_PARTS else at.tag, start=at.start)
            around.children.append(shell)
            left += [(child, shell) for child in reversed(at.children)]
    return [*(yield _lines(rest)), *_aligned(rows, sections)]


def _lines(node: Node, verbatim: bool = False) -> Lines:
    """The lines a node is shown as; an empty line stands for a gap between blocks."""
    lines, line = [], []

    def end_line(verbatim: bool) -> None:
        text = "".join(line)
        line.clear()
        lines.extend(text.split("\n") if verbatim else [x] if (x := " ".join(text.split())) else [])

    inside = [(node, iter(node.children), verbatim or node.tag == "pre", 0)]
    while inside:
        at, children, verbatim, start = inside[-1]
        child = next(children, None)
        if child is None:
            inside.pop()
            if at is node or at.tag in BLOCK:
                end_line(verbatim)
            if at is not node and at.tag in SPACED:
                if len(lines) > start:
                    lines.append("")
                else:
                    lines.pop()
        elif isinstance(child, str):
            line.append(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            end_line(verbatim)
        elif child.tag == "table":
            end_line(verbatim)
            if inner := (yield _table(child)):
                lines += ["", *inner, ""]
        elif child.tag == "li":
            end_line(verbatim)
            if inner := (yield _lines(child, verbatim)):
                mark = f"{at.start}. " if at.tag == "ol" else "- "
                at.start += 1
                lines += [mark + inner[0], *("  " + x if x else x for x in inner[1:])]
        else:
            if child.tag in BLOCK:
                end_line(verbatim)
            if child.tag in SPACED:
                lines.append("")
            inside.append((child, iter(child.children), verbatim or child.tag == "pre", len(lines)))
    return lines


def page_text(page: str) -> str:
    """All visible text of a page, with one empty line between blocks at most."""
    return re.sub(r"\n{3,}", "\n\n", "\n".join(_rendered(_lines(Tree(page).open[0])))).strip("\n")


def with_page_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the visible text of each whole page; a null page has an empty one."""

    @F.arrow_udf("string")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([page_text(page) if page else "" for page in batch.to_pylist()], pa.string())

    return pages.withColumn(text, render(F.col(html)))
