"""The main text of web pages, told from menus, notices and comments by a minimum cut.

A page becomes a row of text blocks in a tree of elements. For each block a linear classifier weighs what speaks for
article text (length, sentences, an enclosing article) and against it (links, enclosing menus, forms or comments). Its
verdict is the capacity of an edge to one of two terminals. Neighbouring blocks are tied together, more firmly the
closer they are in the tree, and so is each block to its elements. The cheapest cut between the terminals then keeps
short paragraphs with their article and drops a long sentence in a footer.

Character references are decoded and white space within a block becomes one space; kept blocks are joined in order by
one space. Broken and unclosed tags are read as browsers do where it matters: a paragraph ends at the next one, an
element at the end of those around it. Null and empty pages and pages without article text have an empty text. Each row
is judged by itself, so repeated rows and ids stay. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.sources.tables import read_table

# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "canvas", "audio", "video", "select", "datalist", "textarea", "button"}
# Elements within a line of text; all others end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "picture", "q", "ruby", "rp", "rt", "s", "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end where the next one of their group begins.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
# What elements are for, by their tag or role, and by words in their class and id.
AROUND_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "navigation", "banner", "contentinfo", "complementary", "search", "alert", "alertdialog"}
ARTICLE_TAGS = {"article", "main"}
AROUND_WORDS = set("""
    ad ads adv advert adverts advertisement advertising adsense alert alerts author banner bio breadcrumb breadcrumbs byline captcha
    comment comments consent cookie cookies copyright dialog disclaimer discussion disqus donate feedback foot footer form gdpr header legal links login
    masthead menu menubar meta modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popular popup promo
    promotion promoted rating recommended register related replies reply respond reviews search share sharing sidebar signin signup skip social sponsor
    sponsored subscribe subscription tags teaser toc toolbar tooltip topbar trending warning widget widgets
""".split())
ARTICLE_WORDS = set("article articlebody blog body content entry main maincontent post postbody prose story text".split())
# Weights of the classifier and ties between blocks, in thousandths of a nat.
WORD, MOST_WORDS, SENTENCE, LINKS, HEADING, START = 120, 30, 1200, -6000, 1500, -1500
IN_ARTICLE, BESIDE_ARTICLE, AROUND = 5000, -4000, -14000
NEIGHBOURS, ELEMENT = 1500, 1000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_END = re.compile(r"[.!?…。！？:;][\"'”’»)\]]*\s*$")


class Element:
    __slots__ = ("tag", "parent", "depth", "around", "article", "holds_title")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        names = {name.lower(): value.strip("\"'") for name, value in _NAMES.findall(attributes)} if attributes else {}
        role = names.get("role", "").lower()
        words = {word.lower() for word in _WORDS.findall(f"{names.get('class', '')} {names.get('id', '')}")}
        self.around = 0
        if tag in AROUND_TAGS or role in AROUND_TAGS or "hidden" in names or names.get("aria-hidden") == "true":
            self.around = 2
        elif tag == "header" or (words & AROUND_WORDS and tag not in ("html", "body", "main")):
            self.around = 1
        self.article = tag in ARTICLE_TAGS or role in ARTICLE_TAGS or (not self.around and bool(words & ARTICLE_WORDS) and tag not in ("html", "body"))
        self.holds_title = False  # a main heading or main element below


class Block:
    __slots__ = ("element", "text", "linked", "heading")

    def __init__(self, element: Element, text: str, linked: int, heading: bool):
        self.element, self.text, self.linked, self.heading = element, text, linked, heading


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page, each with the innermost element that isn't part of a line."""
    lower, blocks, at, element = None, [], 0, Element("", None)
    parts: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(Block(element, text, linked, re.fullmatch("h[1-6]", element.tag) is not None))
            parts.clear()
        linked = 0

    while at < len(page):
        found = _TOKEN.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text.strip())
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in UNSEEN:
            if not closing and not attributes.endswith("/"):
                lower = lower or page.lower()
                close = lower.find(f"</{tag}", at)
                if tag == "head" and close < 0:  # an unclosed head ends where the body begins
                    close = lower.find("<body", at)
                at = len(page) if close < 0 else close
            if tag not in ("svg", "math", "button", "select", "textarea"):
                end_block()
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
        elif closing:
            up = element
            while up.parent and up.tag != tag:
                up = up.parent
            if up.parent:
                end_block()
                element, links = up.parent, 0
        else:
            end_block()
            if group := CLOSED_BY_NEXT.get(tag):
                up = element
                while up.parent and CLOSED_BY_NEXT.get(up.tag) not in (None, group):
                    up = up.parent
                if CLOSED_BY_NEXT.get(up.tag) == group:
                    element = up.parent
            elif element.tag == "p":
                element = element.parent
            if tag not in VOID:
                element = Element(tag, element, attributes)
                if tag in ("h1", "main"):
                    up = element.parent
                    while up and not up.holds_title:
                        up.holds_title, up = True, up.parent
    end_block()
    return blocks


def _standing(element: Element, known: dict) -> tuple[bool, bool]:
    """Whether an element lies in something around the article, and whether in an article."""
    chain = []
    while element is not None and element not in known:
        chain.append(element)
        element = element.parent
    around, article = known[element] if element is not None else (False, False)
    for element in reversed(chain):
        # A wrapper of the whole article may be named after a part of it, and an article may have a header of its own.
        spared = element.around == 1 and (element.holds_title and (element.tag != "header" or article) or element.tag == "header" and article)
        around = around or (element.around > 0 and not spared)
        article = article or element.article
        known[element] = around, article
    return around, article


def costs(blocks: list[Block]) -> list[int]:
    """What speaks for each block as article text; negative if more speaks against it."""
    known: dict = {}
    standing = [_standing(block.element, known) for block in blocks]
    has_article = any(article and not around for around, article in standing)
    out = []
    for block, (around, article) in zip(blocks, standing, strict=True):
        score = START + WORD * min(MOST_WORDS, block.text.count(" ") + 1) + LINKS * min(block.linked, len(block.text)) // len(block.text)
        score += SENTENCE * (_END.search(block.text[-5:]) is not None) + HEADING * block.heading
        out.append(score + (AROUND if around else IN_ARTICLE if article else BESIDE_ARTICLE if has_article else 0))
    return out


def minimum_cut(gains: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes to keep so that the gains lost and the ``edges`` (a, b, capacity) cut cost least; ties are dropped.

    Nodes with a gain hang on the source and those with a loss on the sink. Flow is pushed along shortest paths, all of
    one length at a time, until none is left; what the source still reaches is kept.
    """
    size = len(gains)
    to, room, leaving = [], [], [[] for _ in range(size)]
    for a, b, capacity in edges:
        leaving[a].append(len(to))
        leaving[b].append(len(to) + 1)
        to += (b, a)
        room += (capacity, capacity)
    supply, demand = [max(g, 0) for g in gains], [max(-g, 0) for g in gains]
    while True:
        level = [0 if s else -1 for s in supply]
        queue, reached = deque(i for i in range(size) if supply[i]), False
        while queue:
            node = queue.popleft()
            reached = reached or demand[node] > 0
            for edge in leaving[node]:
                if room[edge] and level[to[edge]] < 0:
                    level[to[edge]] = level[node] + 1
                    queue.append(to[edge])
        if not reached:
            return [at >= 0 for at in level]
        untried = [0] * size
        for start in range(size):
            path, node = [], start
            while supply[start]:
                if demand[node]:
                    amount = min([supply[start], demand[node], *(room[edge] for edge in path)])
                    supply[start] -= amount
                    demand[node] -= amount
                    for edge in path:
                        room[edge] -= amount
                        room[edge ^ 1] += amount
                    path, node = [], start
                elif untried[node] < len(leaving[node]):
                    edge = leaving[node][untried[node]]
                    if room[edge] and level[to[edge]] == level[node] + 1:
                        path.append(edge)
                        node = to[edge]
                    else:
                        untried[node] += 1
                elif path:
                    node = to[path.pop() ^ 1]
                    untried[node] += 1
                else:
                    break


def _ties(blocks: list[Block]) -> tuple[int, list[tuple[int, int, int]]]:
    """The number of nodes, blocks first and then their elements, and the edges between them."""
    number: dict = {}
    edges = []
    for i, block in enumerate(blocks):
        node, element = i, block.element.parent or block.element
        while element is not None:
            new = element not in number
            above = number.setdefault(element, len(blocks) + len(number))
            edges.append((node, above, ELEMENT >> min(3, 0 if node == i else 1)))
            if not new:
                break
            node, element = above, element.parent
        if i:
            a, b, steps = blocks[i - 1].element, block.element, 0
            while a is not b:
                steps += 1
                if a.depth >= b.depth:
                    a = a.parent
                else:
                    b = b.parent
            edges.append((i - 1, i, NEIGHBOURS * 2 // (2 + steps)))
    return len(blocks) + len(number), edges


def main_text(page: str | None) -> str:
    """The article text of one page."""
    blocks = read_blocks(page or "")
    size, edges = _ties(blocks)
    gains = costs(blocks)
    kept = minimum_cut(gains + [0] * (size - len(blocks)), edges)
    return " ".join(block.text for block, keep in zip(blocks, kept, strict=False) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) for each row of ``pages``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(page.as_py()) for page in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, root, "pages"))
