"""Extract the main text of web pages by composite text density.

A page becomes a tree of elements. The density of an element is its number of
characters per tag, lowered where much of it is link text; an element's density
sum adds up its children. Paragraphs of an article give their parent a high
sum, while menus are dense in tags and links. The element with the highest sum
is the core of the text. It belongs to an article if one encloses it; otherwise
all elements count that are no less dense than the thinnest element on the way
from the body to the core, and the text is what their common ancestor holds
besides lists of links.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
UNWANTED = set("head script style noscript template nav header footer aside form button select textarea iframe svg "
               "object dialog menu".split())
# Words in a class, id or role that mark what is not part of the article.
MARKS = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|"
    r"menu|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|widget)($|[\s_-])", re.I)
# Those that also count as a part of a class inside an article, whatever its subject.
SURE_MARKS = re.compile(
    r"(^|[_-])(ads?|advert\w*|banner|breadcrumbs?|cookies?|disqus|navbar|navigation|newsletter|notices?|popup|promo\w*|sidebar|"
    r"sponsor\w*|subscribe|widget)($|[_-])", re.I)
COMMENT_END = re.compile(r"--!?>")
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# An opening tag ends an open element of the second set, unless one of the third is in between.
ENDS = {
    **dict.fromkeys("address article blockquote dd div dl dt fieldset figure h1 h2 h3 h4 h5 h6 hr li main ol p pre "
                    "section table ul".split(), ({"p"}, {"button", "td", "th", "table", "li", "div", "article"})),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}


class Element:
    __slots__ = ("tag", "wanted", "doubtful", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, wanted: bool, parent: Element | None):
        self.tag, self.wanted, self.parent = tag, wanted, parent
        self.doubtful = False  # not wanted if it is mostly links
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


class Page(HTMLParser):
    """Tree of a page's elements in the order of their start."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = Element("html", True, None)
        self.elements = [self.open]
        self.open_tags: Counter[str] = Counter()
        self.told = False  # whether the open article has text besides headings
        self.feed(html)
        self.close()

    def parse_comment(self, i, report=True):
        """Skip a comment; one that never ends takes the rest of the page."""
        if self.rawdata.startswith((">", "->"), i + 4):
            return self.rawdata.index(">", i) + 1
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        for ended, guards in filter(None, (ITEMS.get(tag), ENDS.get(tag))):
            self.end(ended, guards)
        if tag == "body":
            self.close_to(self.elements[0])
        hidden = any(name in ("hidden", "aria-hidden") and value != "false" for name, value in attrs)
        in_article = self.open_tags["article"] or self.open_tags["main"]
        heading = tag in HEADINGS or tag == "header" and self.open_tags["article"]
        names = [(name, value or "") for name, value in attrs if name in ("class", "id", "role")]
        marked = not heading and tag not in ("html", "body", "article", "main") and any(MARKS.search(v) for _, v in names)
        # In an article such a word may be its subject, unless it is a whole class or role, or means nothing else.
        known = not in_article or any(MARKS.fullmatch(v) or SURE_MARKS.search(v)
                                      for name, value in names if name != "id" for v in value.split())
        reply = tag == "article" and self.open_tags["article"] and self.told  # articles in an article's text are comments
        if tag == "article" and not self.open_tags["article"]:
            self.told = False
        wanted = (tag not in UNWANTED or tag == "header" and heading) and not (hidden or reply or marked and known)
        element = Element(tag, wanted and self.open.wanted, self.open)
        element.doubtful = marked
        self.open.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open = element
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.end({tag}, {"html"} if tag in INLINE else {"body"} - {tag})

    def handle_data(self, data):
        if self.open.wanted:
            self.open.parts.append(data)
            if not self.told and data.strip() and not any(self.open_tags[tag] for tag in (*HEADINGS, "header")):
                self.told = True

    def close_to(self, element: Element) -> None:
        """Close all elements that were opened after ``element``."""
        while self.open is not element:
            self.open_tags[self.open.tag] -= 1
            self.open = self.open.parent

    def end(self, tags: set[str], guards: set[str]) -> None:
        """Close the nearest open element of ``tags`` that no guard shields."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        element = self.open
        while element.parent and element.tag not in tags:
            if element.tag in guards:
                return
            element = element.parent
        if element.parent:
            self.close_to(element.parent)


def mostly_links(element: Element) -> bool:
    return 2 * element.link_chars > element.chars


def measure(elements: list[Element]) -> None:
    """Count characters and tags of every subtree, then densities and their sums."""
    for element in reversed(elements):  # children start after their parents
        own = sum(len(part) - part.count(" ") for part in element.parts if isinstance(part, str))
        element.chars += own
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if element.doubtful and mostly_links(element):
            element.wanted = False
        if element.parent and element.wanted:
            up = element.parent
            up.chars += element.chars
            up.tags += element.tags + 1
            up.link_chars += element.link_chars
            up.link_tags += element.link_tags
    for element in elements[1:]:
        element.wanted = element.wanted and element.parent.wanted
    body = elements[0]
    link_share = body.link_chars / max(1, body.chars)
    for element in reversed(elements):
        chars, links = element.chars, element.link_chars
        if chars and element.wanted:
            tags = max(1, element.tags)
            base = math.log(chars / max(1, chars - links) * links + link_share * chars + math.e)
            ratio = chars / max(1, links) * tags / max(1, element.link_tags)
            element.density = chars / tags * math.log(max(ratio, 1.0)) / base
        if element.parent:
            element.parent.sum += element.density


def main_element(elements: list[Element]) -> Element:
    measure(elements)
    best = max((e for e in elements if e.wanted and e.tag not in INLINE), key=lambda e: e.sum)
    threshold, element, article = best.density, best, None
    while element:
        if element.tag == "article" or element.tag == "main" and not article:
            article = element  # the outermost, which comments do not start
        threshold = min(threshold, element.density)
        element = element.parent
    return article or common_ancestor(elements, best, threshold)


def common_ancestor(elements: list[Element], best: Element, threshold: float) -> Element:
    """The element that holds ``best`` and all others that reach the threshold, as
    their ancestors do. Lists of links beside the text are marked as not wanted;
    those among its paragraphs belong to it."""
    reached, content = {elements[0]}, {best}
    for element in elements[1:]:
        if element.parent in reached and element.wanted and element.chars and element.density >= threshold:
            reached.add(element)
            if element.tag not in INLINE and not mostly_links(element):
                content.add(element)
    held = dict.fromkeys(elements, 0)  # content elements without others below them
    text = {best}
    for element in reversed(elements):
        if not held[element] and element in content:
            held[element] = 1
            text.add(element.parent if element.tag == "p" and element.parent else element)
        if element.parent:
            held[element.parent] += held[element]
    text = {e for e in text if e.tag not in ("html", "body")}
    for element in elements:
        if element.parent in text:
            text.add(element)
        elif element not in text and not held[element] and element.tag not in INLINE and mostly_links(element):
            element.wanted = False
    while held[best] < held[elements[0]]:
        best = best.parent
    return best


def blocks(element: Element) -> Iterator[str]:
    """Text of each block below the element, white space made single spaces."""
    run: list[str] = []
    stack: list = [iter([element])]
    ends: list[bool] = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                yield " ".join("".join(run).split())
                run.clear()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif part.wanted:
            if part.tag not in INLINE:
                yield " ".join("".join(run).split())
                run.clear()
            stack.append(iter(part.parts))
            ends.append(part.tag not in INLINE)
    yield " ".join("".join(run).split())


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    return "\n".join(filter(None, blocks(main_element(Page(html or "").elements))))


def extracted(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Takes page_id, url and html of ``pages``; other columns are ignored. Returns
    page_id, url and text, one row for each row of ``pages``. A missing page,
    or one without text outside menus and the like, has an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"),
                 pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())],
                ["page_id", "url", "text"])

    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page, and its length in characters."""
    return (extracted(spark.read.parquet(f"{folder}/pages.parquet"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
