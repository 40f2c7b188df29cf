"""Extract the article of a web page by composite text density.

Every element gets its characters per tag, lowered where much of its text is in links. An
article's parts are dense and lie together, so the element whose children's densities sum to
the most holds it, or the article or main element around that. On pages without these an article
can be spread over several sections. All are kept that reach the threshold, the least density on
the way from the body to the densest element, or that hold a paragraph's worth of text."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from careflow.sources.tables import load

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead "
                   "tr ul".split())
NOT_TEXT = frozenset("script style noscript template head title textarea select option button iframe object svg "
                     "canvas audio video".split())
NOT_ARTICLE = frozenset("nav footer aside form menu dialog".split())
ARTICLE_ROLES = frozenset(["navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"])
#: Words in an element's class or id that say it is not part of the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|"
    r"subscri\w+|signup|login|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|footer|masthead|share|sharing|social|"
    r"comments?|replies|respond|disqus|related|recommended|pagination|pager|tags|toolbar)(?:$|[\s_-])", re.I)
#: An element that starts while one of the others is open ends it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("ul ol dl table article section div body aside nav footer header main".split())
_SECTIONS = frozenset("section div td center body".split())
_BOXES = _SECTIONS | NOT_ARTICLE | frozenset("article main header table tbody tr".split())
_LISTS = frozenset("ul ol dl".split())


class Node:
    """An element with its text counts; ``parts`` holds texts and elements in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "aside", "own", "plain", "chars", "tags", "link_chars", "link_tags",
                 "density")

    def __init__(self, tag: str, parent: "Node | None", dropped: bool = False, aside: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.aside = tag, parent, dropped, aside
        self.parts: list[Node | str] = []
        self.own = self.plain = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def children(self) -> list["Node"]:
        return [p for p in self.parts if isinstance(p, Node)]


class PageTree(HTMLParser):
    """Build the tree of a page, closing what authors leave open as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        # The open elements, and by tag their places among them: no search has to climb the tree.
        self._open: list[Node] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the base class counts here, are not needed."""
        return j

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        """Place of the innermost open element of ``tags``, or -1."""
        return max((self._places[t][-1] for t in tags if self._places[t]), default=-1)

    def _close(self, tags: set[str] | frozenset[str], stop: frozenset[str] = frozenset()) -> None:
        """Close the innermost element of ``tags`` and all in it, unless one of ``stop`` lies between."""
        place = self._innermost(tags)
        if place < 0 or place < self._innermost(stop):
            return
        self.at = self._open[place].parent
        for node in self._open[place:]:
            self._places[node.tag].pop()
        del self._open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE | {"td", "th", "li"})
        if tag in _CLOSES:
            self._close(_CLOSES[tag], _SCOPE)
        named = dict(attrs)
        node = Node(tag, self.at, self._is_hidden(tag, named), self._is_aside(tag, named))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self._places[tag].append(len(self._open))
            self._open.append(node)

    def _is_hidden(self, tag: str, attrs: dict[str, str | None]) -> bool:
        return (tag in NOT_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true"
                or bool(re.search(r"display\s*:\s*none", attrs.get("style") or "", re.I)))

    def _is_aside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether tag, role or names say that the element is not part of the article."""
        if tag in NOT_ARTICLE:
            return True
        if tag == "header" and self._innermost({"article", "main"}) < 0:
            return True
        if (attrs.get("role") or "").lower() in ARTICLE_ROLES:
            return True
        return any(ASIDE_NAMES.search(attrs.get(a) or "") for a in ("class", "id"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag})

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)
        self.at.own += len("".join(data.split()))


def page_tree(html: str) -> Node:
    parser = PageTree()
    parser.feed(html)
    parser.close()
    _drop_asides(parser.root)
    return parser.root


def _in_order(root: Node) -> list[Node]:
    """All elements outside dropped ones, parents before children."""
    found = [root]
    for node in found:
        found.extend(c for c in node.children() if not c.dropped)
    return found


def _around(node: Node) -> list[Node]:
    """``node`` and the elements that it lies in, from the inside out."""
    around = [node]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    return around


def _drop_asides(root: Node) -> None:
    """Drop what tag, role or names call an aside, unless the article lies in it.

    Whole pages can lie in one form, and names such as ``with-sidebar`` belong to wrappers. So an
    element stays if it holds the longest article or main element, or most of the page's text
    outside links. Long comments beside an article are still dropped."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.plain = 0 if node.tag == "a" else node.plain + node.own
        if node.parent is not None:
            node.parent.plain += node.plain
    articles = [n for n in nodes if n.tag in ("article", "main") and n.plain and not n.aside]
    longest = max(articles, key=lambda n: (n.tag == "article", n.plain), default=None)
    holders = set(_around(longest)) if longest else set()
    within = set(_in_order(longest)) if longest else set()
    for node in nodes:
        if node.aside and node.tag not in ("article", "main") and node not in holders:
            beside = longest is not None and node.tag != "form" and node not in within
            node.dropped = beside or 2 * node.plain <= root.plain


def measure(root: Node) -> list[Node]:
    """Set the composite text density of every element that counts."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars += node.own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        c, t, lc, lt = node.chars, max(node.tags, 1), node.link_chars, max(node.link_tags, 1)
        if c:
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            node.density = c / t * math.log(max(c / max(lc, 1) * t / lt, 1.0) + 1e-9, base) if base > 1 else c / t
            node.density = max(node.density, 0.0)
    return nodes


def main_element(root: Node) -> tuple[Node, float]:
    """The element with the largest sum of child densities, and the density threshold."""
    nodes = measure(root)
    densest = node = max(nodes, key=lambda n: n.density)
    threshold = densest.density
    while node is not None:
        threshold, node = min(threshold, node.density), node.parent
    best = max(nodes, key=lambda n: sum(c.density for c in n.children() if not c.dropped) if n.density >= threshold else -1.0)
    return best, threshold


def _container(node: Node) -> Node:
    """The article or main element around ``node``, or else the nearest section of the page, so
    that headings beside a dense part and articles of one paragraph stay whole."""
    around = _around(node)
    return next((n for tags in (("article", "main"), _SECTIONS) for n in around if n.tag in tags), around[-1])


def _leave_out_sparse(root: Node, best: Node, threshold: float) -> None:
    """Drop what is not part of an article that lies in several sections of ``root``.

    A section belongs to it if most of its text is not in links and it has at least the text of an
    average element around ``best``, or is dense and has elements of its own: a bare line, such as
    a notice, is always dense. What lies between such sections belongs to it too."""
    part = _container(best)
    paragraph = part.chars / max(part.tags, 1)

    def belongs(node: Node) -> bool:
        plain = node.chars - node.link_chars
        full = plain >= paragraph or (node.tags > 0 and node.density >= threshold)
        return node.tag in _BOXES and plain > node.link_chars and full

    stack = [root]
    while stack:
        children = [c for c in stack.pop().children() if not c.dropped]
        kept = [i for i, c in enumerate(children) if belongs(c)]
        if not kept:
            continue
        for i, c in enumerate(children):
            links = c.tag in _BOXES | _LISTS and 2 * c.link_chars > c.chars
            c.dropped = links or (c.tag in _SECTIONS and not kept[0] <= i <= kept[-1])
        stack.extend(children[i] for i in kept)


def blocks(node: Node) -> list[str]:
    """The text of ``node`` by block, white space collapsed, without empty blocks."""
    found, line = [], []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.dropped:
            if part.tag in BLOCKS:
                end()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return found


def main_text(html: str | None) -> str:
    """The article's blocks, joined by blank lines; empty for a page without text."""
    if not html:
        return ""
    root = page_tree(html)
    best, threshold = main_element(root)
    article = _container(best)
    if article.tag not in ("article", "main"):
        _leave_out_sparse(root, best, threshold)
        article = root
    return "\n\n".join(blocks(article))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = batch["html"].map(main_text)
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": text.map(len)})


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (page_id, url,
    html). A null or empty html, or one without text, gives an empty text."""
    return pages.select("page_id", "url", "html").mapInPandas(_extract, "page_id long, url string, text string, n_chars long")


def run_extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_articles(load(spark, root, "pages"))
