"""Main text of web pages as the best-scoring stretch of the page.

A page is read as a sequence of text blocks and tags. Words score positive,
more so in elements that mostly hold articles; tags score negative. One linear
scan finds the contiguous stretch with the largest sum. The stretch then grows
to the element that encloses it, and blocks that are boilerplate by their own
element (menus, adverts, forms, comments) are left out. An element that holds
the article is no boilerplate, whatever its name or class says.

The weights come from labelled pages: pages that mark their article with an
``article`` or ``main`` element show which elements hold its words.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?/][^>]*>?|([^<]+|<)", re.S)
#: Elements passed over with all they hold. Of those without an end, the first kind reaches to the end of the page, as in browsers.
RAW = set("script style textarea title".split())
SKIPPED = RAW | set("noscript template svg iframe object select button".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
NO_TEXT = set("nav aside footer form menu dialog head".split())
#: Those of them that never hold the article, however long they are.
NEVER_ARTICLE = set("nav aside footer menu".split())
#: Words in the class, id or role of an element that holds no article text.
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
ARTICLE = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


@dataclass(eq=False)
class Element:
    """An element of the page; ``marked`` if its own name, class, id or role says that it holds no article text.

    Elements are numbered as they open, so those inside one have the numbers up to its ``last``.
    """

    name: str
    marked: bool
    parent: "Element | None" = None
    number: int = 0
    last: int = 0
    #: The nearest article, and the nearest marked element, that holds this one or is it.
    article: "Element | None" = None
    mark: "Element | None" = None
    #: Whether it lies in a ``header`` outside of articles, which heads the page and not the text.
    heads_page: bool = False

    def __post_init__(self):
        above = self.parent
        self.article = self if self.name in ARTICLE else above and above.article
        self.heads_page = self.article is None if self.name == "header" else bool(above and above.heads_page)


@dataclass
class Block:
    """Text between two block tags: its element, words in links, and the tags since the last block."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    tags: list[str] = field(default_factory=list)
    text: str = ""


def enclosing(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def is_marked(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or attributes say that it holds no article text.

    Headings often get their id from their words, and paragraphs a class from what
    they say. So headings count by class only, and not at all inside an article;
    a paragraph there counts only if a whole class is such a word.
    """
    if name in NO_TEXT:
        return True
    text_only = name == "p" or name in HEADINGS
    marks = [value.strip("\"'") for key, value in ATTRIBUTE.findall(attributes) if not (text_only and key.lower() == "id")]
    if text_only and in_article:
        return name == "p" and any(NOISE.fullmatch(m) for value in marks for m in value.split())
    return any(NOISE.search(value) for value in marks)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Unclosed and stray tags are tolerated, as browsers do.

    Time grows with the length of the page, however deep its elements are nested.
    """
    at = Element("body", False)
    elements, found, tags, links, position, block = [at], [], [], 0, 0, None
    opened, unclosed = Counter(), set()
    while position < len(page):
        token = TOKEN.match(page, position)
        position, name, text = token.end(), token[2], token[4]
        if text is not None:
            if block is None:
                if text.isspace():
                    continue
                block, tags = Block(at, tags=tags), []
                found.append(block)
            block.parts.append(text)
            block.linked += len(text.split()) if links else 0
            continue
        if not name:
            continue
        name, closes = name.lower(), bool(token[1])
        if name in SKIPPED:
            if not closes and name not in unclosed and not (name == "svg" and token[3].endswith("/")):
                end = re.compile(f"</{name}\\s*>", re.I).search(page, position)
                if end:
                    position = end.end()
                elif name in RAW:
                    break
                else:
                    unclosed.add(name)
            continue
        if name in INLINE:
            links = max(0, links + (-1 if closes else 1)) if name == "a" else links
            if name == "br" and block:
                block.parts.append(" ")
            (block.tags if block else tags).append(name)
            continue
        tags.append(name)
        block, links = None, 0
        if closes:
            while opened[name]:
                opened[at.name] -= 1
                at, closed = at.parent, at.name
                if closed == name:
                    break
        elif name not in EMPTY and name not in ("html", "body"):
            if name in ("p", "li", "td", "tr", "dt", "dd", "option") or name in HEADINGS:
                while at.name == "p" or at.name == name:
                    opened[at.name] -= 1
                    at = at.parent
            at = Element(name, is_marked(name, token[3], at.article is not None), at, len(elements))
            opened[name] += 1
            elements.append(at)
    for b in found:
        b.text = " ".join(entities.unescape("".join(b.parts)).split())
    found = [b for b in found if b.text]
    for e in reversed(elements):
        e.last = max(e.last, e.number)
        if e.parent:
            e.parent.last = max(e.parent.last, e.last)
    unmark_article(elements, found)
    return found


def find_marks(elements: list[Element]) -> None:
    """Tell every element the nearest marked one around it."""
    for e in elements:
        e.mark = e if e.marked else e.parent and e.parent.mark


def unmark_article(elements: list[Element], found: list[Block]) -> None:
    """Take the marks from elements around the article, such as a wrapper of class ``content-sidebar-wrap`` or a form around the page.

    If all ``article`` and ``main`` elements are marked or in marked ones, the
    one with the most words outside of links is the article. Also, a marked
    element with more such words of its own than all unmarked text is none of
    the page's extras. Words in a further marked element count for that one
    alone, so a long list of comments stays what it is.
    """
    find_marks(elements)
    words = [(b.element, len(b.text.split()) - b.linked) for b in found]
    articles = Counter()
    for element, n in words:
        if element.article:
            articles[element.article] += n
    for e in reversed(elements):  # those inside come first
        if e in articles and (outer := e.parent and e.parent.article):
            articles[outer] += articles[e]
    plain = any(n and not e.mark for e, n in articles.items())
    if articles and not plain:
        for e in enclosing(max(articles, key=articles.get)):
            e.marked = False
        find_marks(elements)
    own = Counter()
    for element, n in words:
        own[element.mark] += n
    # beside a plain article only another article can be the text, not a long advert
    able = [e for e in own if e and e.name not in NEVER_ARTICLE and (not plain or e.name in ARTICLE and not (e.parent and e.parent.mark))]
    longest = max(able, key=own.get, default=None)
    if longest and own[longest] > own[None]:
        for e in enclosing(longest):
            e.marked = False
        find_marks(elements)


@dataclass
class Weights:
    """Score of a word by its element, and cost of a tag by its name; ``default`` serves unseen names."""

    word: dict[str, float] = field(default_factory=dict)
    tag: dict[str, float] = field(default_factory=dict)
    default: tuple[float, float] = (0.7, 1.0)

    def of(self, block: Block) -> float:
        words = len(block.text.split()) - block.linked
        return words * self.word.get(block.element.name, self.default[0]) - sum(self.tag.get(t, self.default[1]) for t in block.tags)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous stretch with the largest sum, in one pass; the first of equal ones."""
    best, bounds, total, begin = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (begin, i + 1)
    return bounds


def main_text(page: str | None, weights: Weights) -> str:
    """The article of a page: its blocks joined by empty lines; empty for a page without text."""
    found = [b for b in blocks(page or "") if not b.element.mark and not b.element.heads_page]
    begin, end = best_stretch([weights.of(b) for b in found])
    chosen = found[begin:end]
    if chosen:
        numbers = [b.element.number for b in chosen]
        low, high = min(numbers), max(numbers)
        common = [e for e in enclosing(chosen[0].element) if e.number <= low and high <= e.last]
        whole = next((e for e in common if e.name in ARTICLE), None) or next((e for e in common if e.name in ("section", "div", "td")), None)
        if whole:
            chosen = [b for b in found if whole.number <= b.element.number <= whole.last]
    return "\n\n".join(b.text for b in chosen)


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and tags inside and outside of the marked article, by element name."""
    for batch in batches:
        seen = Counter()
        for page in batch["html"].to_pylist():
            for b in blocks(page):
                inside = b.element.article is not None and not b.element.mark
                seen["word", b.element.name, inside] += len(b.text.split())
                for tag in b.tags:
                    seen["tag", tag, inside] += 1
        columns = list(zip(*((*k, n) for k, n in seen.items()))) or [()] * 4
        kinds = (pa.string(), pa.string(), pa.bool_(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["kind", "name", "inside", "n"])


def learn_weights(pages: DataFrame, sample_pages: int = 2_000) -> Weights:
    """Weights from at most about ``sample_pages`` pages that mark their article.

    A word weighs as much as the share of its element's words that lie in
    articles; a tag costs more the more often it lies outside. Without marked pages the
    defaults hold.
    """
    marked = pages.filter(F.col("html").rlike(r"(?i)<(article|main)\b"))
    share = min(1.0, sample_pages / max(1, pages.count()))
    sample = marked.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000)).select("html")
    rows = sample.mapInArrow(_observed, "kind string, name string, inside boolean, n long").groupBy("kind", "name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("i"), F.sum("n").alias("n")
    )
    weights = Weights()
    for r in rows.orderBy(F.desc("n")).limit(1_000).collect():
        share = (r.i + 1) / (r.n + 2)
        if r.kind == "word":
            weights.word[r.name] = share
        else:
            weights.tag[r.name] = 0.2 + 2 * (1 - share)
    return weights


def extract(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """One row per page (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded and white space in a block becomes one
    space. Null and empty pages, and pages of markup alone, give an empty text.
    """
    weights = weights or learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(page, weights) for page in batch["html"].to_pylist()]
            sizes = pa.array([len(t) for t in text], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(text, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
