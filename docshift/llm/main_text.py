"""Main text of web pages by the distribution of text over their lines.

Markup is stripped, each block of a page becomes a line, and the lengths of text
outside links are summed over windows of a few lines. Where the sums surge, main text
begins; where they dive to nothing, it ends. All lines between the first surge and
the last dive stay, however short.

Menus, footers and the like that have tags of their own are left out. Names of classes
that tell of notices, adverts or comments only lower the weight of the lines in them.
The heaviest window shows which of these elements wrap the main text: their names are
ignored, and the lines in all others are left out. To wrap it, an element needs a
surge over several lines, so a page with nothing but an advert has no main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docshift.llm.text import portions

WINDOW = 3  # lines
SURGE = 80  # characters outside links in a window, or half the heaviest window if that is less
DOUBT = 10  # by which each telling name divides the weight of the text in its element

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)", re.S)
RAW = re.compile(r"script|style|textarea|title|noscript|iframe|template|svg|math|xmp", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "tfoot thead tr ul".split())
CONTAINERS = frozenset("article div main ol section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPACED = frozenset("br td th option".split())  # white space within a block
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
APART = frozenset("aside button dialog footer header menu nav select".split())  # never main text
KEPT = frozenset("html head body main article".split())  # whatever their class says
# Words in a class, id or role that mark an element as no part of the text.
MARKS = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|overlay|pagination|popup|promo[a-z]*|related|replies|"
    r"respond|share|sharing|sidebar|sign-?up|skip|social|sponsor[a-z]*|subscribe|toolbar|widgets?)(?![a-z])", re.I)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)


class Line(NamedTuple):
    text: str
    length: int  # of the text outside links; in an article, of all text
    marks: tuple[int, ...]  # the elements with telling names that it lies in, outermost first


class Element(NamedTuple):
    name: str
    marks: tuple[int, ...]
    apart: bool
    in_article: bool
    start: int  # lines before it


def _telling(name: str, attributes: str) -> bool:
    return name not in KEPT and (name == "form" or bool(HIDDEN.search(attributes))
                                 or any(MARKS.search(x) for x in NAMES.findall(attributes)))


def page_lines(html: str) -> tuple[list[Line], set[int]]:
    """The blocks of a page, and the lines before which a container begins or ends.

    Only containers of several lines count, and none inside an article. A heading
    is not parted from what follows it.
    """
    lines: list[Line] = []
    breaks: set[int] = set()
    after_heading: set[int] = set()
    parts: list[str] = []
    linked = 0
    in_link = False
    root = Element("", (), False, False, 0)
    opened: list[Element] = []
    names: Counter[str] = Counter()  # of the opened elements
    marked = 0

    def close_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        within = opened[-1] if opened else root
        if text and not within.apart:
            lines.append(Line(text, len(text) if within.in_article else max(len(text) - linked, 0), within.marks))
        parts.clear()
        linked = 0

    def close_element() -> None:
        element = opened.pop()
        names[element.name] -= 1
        outer = opened[-1] if opened else root
        if element.name in CONTAINERS and not outer.in_article and len(lines) - element.start > 1:
            breaks.update((element.start, len(lines)))
        if element.name in HEADINGS:
            after_heading.add(len(lines))

    at = 0
    while at < len(html):
        tag = MARKUP.search(html, at)
        until = tag.start() if tag else len(html)
        if until > at:
            parts.append(html[at:until])
            linked += (until - at) if in_link else 0
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if not closing and RAW.fullmatch(name) and not rest.endswith("/"):
            end = re.compile(f"</{name}[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in SPACED:
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        if closing:
            if name in BLOCKS or names[name]:
                close_line()
            if names[name]:
                while opened[-1].name != name:
                    close_element()
                close_element()
            continue
        telling = name not in VOID and _telling(name, rest)
        if name in BLOCKS or name in APART or telling:
            close_line()
            # A paragraph ends where another block begins, a list item where the next one does.
            while name in BLOCKS and opened and (opened[-1].name == "p" or opened[-1].name == name == "li"):
                close_element()
            if name not in VOID:
                within = opened[-1] if opened else root
                marked += telling
                opened.append(Element(name, within.marks + (marked,) if telling else within.marks,
                                      within.apart or name in APART, within.in_article or name == "article",
                                      len(lines)))
                names[name] += 1
    close_line()
    return lines, breaks - after_heading


def main_text(html: str | None) -> str:
    """The text from the first surge to the last dive, one line per block."""
    lines, breaks = page_lines(html or "")
    if not lines:
        return ""

    def weight(i: int) -> float:
        marks = lines[i].marks
        same = [x.length for x in lines[i:i + WINDOW] if x.marks == marks]
        if marks and (len(same) < 2 or sum(same) < SURGE):
            return 0
        return sum(same) / DOUBT ** len(marks)

    heaviest = max(range(len(lines)), key=weight)
    wrappers = lines[heaviest].marks if weight(heaviest) else ()
    spread: list[Line | None] = []  # None is an empty line
    for i, line in enumerate(lines):
        if i in breaks:
            spread.extend([None] * WINDOW)
        if line.marks == wrappers[:len(line.marks)]:
            spread.append(line)
    lengths = [line.length if line else 0 for line in spread]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    enough = min(SURGE, max(sums, default=0) / 2)
    surges = [i for i, total in enumerate(sums) if total and total >= enough]
    if not surges:
        return ""
    first, last = surges[0], surges[-1]
    while first and sums[first - 1]:  # the rise before the surge belongs to it
        first -= 1
    while last + 1 < len(sums) and sums[last + 1]:
        last += 1
    while not lengths[first]:  # a menu just before the text
        first += 1
    return "\n".join(line.text for line in spread[first:last + 1] if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but ``html``, with its main text and ``n_chars``.

    ``text`` is empty for a NULL or empty page. Both columns replace others of the
    same names.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "html"}
            yield pa.RecordBatch.from_pydict(columns | {
                "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    plain = pages.drop("text", "n_chars")
    schema = StructType([f for f in plain.schema if f.name != "html"]).add("text", "string").add("n_chars", "long")
    return plain.mapInArrow(extracted, schema)
