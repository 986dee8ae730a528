"""Main text of web pages by composite text density.

Every node of a page's tree gets its characters per tag, adjusted for the share
of characters and tags that are links.  The densities of a node's children are
summed, and the node with the largest sum holds the core of the article.  The
least density on the path from there to the body is the threshold for other
parts of the text; the smallest subtree that holds all of them, and the title and
lead before them, is the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus
from salesframe.session import ship_package

# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is not text of the page.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "object", "math", "canvas", "xmp"}
# Elements that never belong to an article's text.
ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head", "label", "fieldset"}
# Elements that start a line of their own.
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
         "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
         "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that hold an article's title or lead.
LEAD = {"h1", "h2", "p"}
# Open elements that a new element of the same family ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPE = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "td", "blockquote",
         "form", "header"} | ASIDE - {"label"}
# Words in class, id or role that mark menus, adverts, notices and comments, but also layouts that have them.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|"
                    r"disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|"
                    r"respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
DISCUSSION = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond)(?=$|[\s_-])", re.I)
# How many times the text of the rest a marked element must have to hold the
# article: with a main heading, without, and for comments, which may be long.
TITLED, UNTITLED, DISCUSSED = 1, 10, 1000
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Node:
    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "sum", "aside", "outweighs")

    def __init__(self, tag: str, parent: Node | None) -> None:
        self.tag, self.parent, self.parts = tag, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0
        self.aside, self.outweighs = False, 0  # outweighs: see TITLED; 0 for elements without a mark

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def parse(page: str) -> Node:
    """The page's tree without scripts, styles and the parts that are not the article."""
    root = node = Node("html", None)
    at, marked = 0, False
    while match := TOKEN.match(page, at):
        at = match.end()
        closing, tag, attributes, text = match.groups()
        if tag is None:
            if text:
                node.parts.append(html.unescape(text))
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif closing:
            up = node
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                node = up.parent
        elif tag in VOID:
            if tag == "hr":
                node.parts.append(Node("hr", node))
            elif tag == "br":
                node.parts.append(" ")
        else:
            if node.tag == "head":  # only elements without content or text may stand in it
                node = node.parent
            ends = {"p"} if tag in BLOCK else ENDED_BY.get(tag, set())
            for family in (ends, ENDED_BY.get(tag, set())):
                up = node
                while up is not root and up.tag not in family and up.tag not in SCOPE:
                    up = up.parent
                if up is not root and up.tag in family:
                    node = up.parent
            inside = tag == "header" and any(up.tag in ("article", "main") for up in _upward(node))
            marks = " ".join("".join(m) for m in ATTRIBUTE.findall(attributes)) if attributes else ""
            child = Node(tag, node)
            child.aside = tag in ASIDE or tag == "header" and not inside
            if tag == "form" or marks and tag not in ("html", "body", "article", "main") and MARKED.search(marks):
                child.outweighs = DISCUSSED if DISCUSSION.search(marks) else UNTITLED
            if (child.aside or child.outweighs) and attributes.endswith("/"):
                continue
            marked = marked or child.aside or child.outweighs > 0
            node.parts.append(child)
            node = child
    if marked:
        drop_asides(root)
    return root


def drop_asides(root: Node) -> None:
    """Remove what is not the article; marked elements stay where they hold most of the text."""
    nodes = _in_order(root)
    for node in nodes:
        node.parts = [p for p in node.parts if not (isinstance(p, Node) and p.aside)]
    nodes = _in_order(root)
    measure(nodes)
    titled: set[int] = set()
    for node in nodes:
        if node.tag in ("h1", "main", "article"):
            for up in _upward(node):
                # Single comments are often articles, too.
                if id(up) in titled or node.tag == "article" and up.outweighs == DISCUSSED:
                    break
                titled.add(id(up))

    def weight(node: Node) -> int:
        return node.chars - node.link_chars

    def outermost(top: Node) -> list[Node]:
        found, open_nodes = [], top.children()
        while open_nodes:
            node = open_nodes.pop()
            if node.outweighs:
                found.append(node)
            else:
                open_nodes.extend(node.children())
        return found

    dropped = outermost(root)
    rest = weight(root) - sum(map(weight, dropped))
    while large := [n for n in dropped if weight(n) > rest * (TITLED if id(n) in titled else n.outweighs)]:
        largest = max(large, key=lambda n: (id(n) in titled or n.outweighs < DISCUSSED, weight(n)))
        inner = outermost(largest)
        rest += weight(largest) - sum(map(weight, inner))
        dropped.remove(largest)
        dropped += inner
    for node in dropped:
        node.parent.parts.remove(node)


def _upward(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents first; no recursion, as pages may nest deeply."""
    found, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        found.append(node)
        open_nodes.extend(reversed(node.children()))
    return found


def measure(nodes: list[Node]) -> None:
    """Fill in the counts, composite densities and density sums."""
    for node in reversed(nodes):
        node.tags = node.link_chars = node.link_tags = 0
        node.chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        for child in node.children():
            link = child.tag == "a"
            node.chars += child.chars
            node.tags += child.tags + 1
            node.link_chars += child.chars if link else child.link_chars
            node.link_tags += child.link_tags + link
    whole = nodes[0]
    link_share = whole.link_chars / max(1, whole.chars)
    for node in nodes:
        if node.chars:
            tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
            base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + link_share * node.chars + math.e)
            # The base of the outer logarithm grows with the links; it starts at e for text without any.
            node.density = node.chars / tags * math.log(max(1.0, node.chars / links * tags / link_tags) + 1) / math.log(base + math.e - 1)
    for node in nodes:
        node.sum = sum(child.density for child in node.children())


def article(root: Node) -> Node:
    """The smallest subtree that holds all parts of the main text."""
    nodes = _in_order(root)
    measure(nodes)
    core = max(nodes, key=lambda n: n.sum)
    threshold = min(n.density for n in _upward(core) if n.tag != "html" or n is core)
    path = list(_upward(core))
    for named in path:
        if named.tag in ("article", "main"):
            return named
    # Per node the lowest element of the path above it, and nodes that are links or within one.
    place, linked, widest = {id(n): i for i, n in enumerate(path)}, set(), 0
    for node in nodes:
        if id(node) in place:
            continue
        place[id(node)] = place[id(node.parent)]
        if node.tag == "a" or id(node.parent) in linked:
            linked.add(id(node))
        elif node.density >= threshold and (node.sum or node.tag in BLOCK):
            widest = max(widest, place[id(node)])
    # Title and lead are too short to be dense, but stand right before the text, with few links beside them.
    for i, (inner, outer) in enumerate(zip(path, path[1:]), 1):
        before = outer.children()[:outer.children().index(inner)]
        added, links = outer.chars - inner.chars, outer.link_chars - inner.link_chars
        if 2 * links < added and any(n.tag in LEAD and n.chars > 2 * n.link_chars for n in before):
            widest = max(widest, i)
    return path[widest]


def block_lines(node: Node) -> Iterator[str]:
    """The text of a subtree, one line per block, white space collapsed."""
    line: list[str] = []
    open_parts: list = [node]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, Node):
            edge = [None] if part.tag in BLOCK else []
            open_parts.extend([*edge, *reversed(part.parts), *edge])
        elif part is None:
            if text := " ".join("".join(line).split()):
                yield text
            line = []
        else:
            line.append(part)
    if text := " ".join("".join(line).split()):
        yield text


def main_text(page: str | None) -> str:
    """The article of an HTML page; empty for null, empty and textless pages."""
    return "\n".join(block_lines(article(parse(page)))) if page else ""


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add (or replace) ``text_column`` with the main text of every page; never null."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text_column, extract(F.col(html_column)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = with_main_text(read_corpus(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("bigint"))
