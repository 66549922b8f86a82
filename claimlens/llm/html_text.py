"""Main text of web pages by wrapper induction over the pages of a host.

Pages of one host are built from one template. The element trees of a host's pages are aligned by simple tree
matching with that of a reference page, one of the host's most frequent shape. Texts that most pages share at an aligned
node are constant and belong to the template; all others fill slots for content. Nodes without a partner are
known by their path below the nearest aligned one. Spark counts the pages per node and text, so the result does not depend
on how pages are dealt to tasks, and a host with a third of all pages is no single task's load. Pages with equal
content count once.

A page's text is that of its slots, without menus, page headers, footers, sidebars, notices, adverts, forms,
scripts and reader comments. Where slots lie in an article element, only those count, and shared texts between
them, such as section headings, stay.

Null, empty and textless pages give an empty text. Markup may be cut off, left open or nested at any depth. Pages whose
address has no host share a wrapper; a host with fewer than four different pages has no template. Repeated
rows all appear. Pages are read whole.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import spread_lookup, stored
from claimlens.session import ship_code_by_value

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn del em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the same group begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
OUTSIDE_TEXT = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
CONTENT = frozenset(("article", "main"))
#: Names in class, id or role that mark parts which are not the article.
SIDE_NAMES = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|"
              r"contentinfo|complementary|comments?|replies|discussion|respond|notices?|cookies?|consent|popup|modal|overlay|"
              r"newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|widget|toolbar)")
SIDE_PART = re.compile(rf"(?:^|[\s_-]){SIDE_NAMES}(?:$|[\s_-])", re.I)
#: In an article only a whole class or role counts: its sections are named after what they are about.
SIDE_PART_IN_ARTICLE = re.compile(rf"(?:^|\s){SIDE_NAMES}(?:$|\s)", re.I)
#: Elements whose id names their subject.
SECTIONS = frozenset("section h1 h2 h3 h4 h5 h6".split())
PAGE_HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead|topbar)(?:$|[\s_-])", re.I)
#: Share of a block's text in links from which it is a list of links rather than prose.
LINKED = 0.6
#: Pages that must share a text before it counts as template: articles of a small host may repeat a headline.
FEWEST_PAGES = 4
#: Levels of nesting that are aligned; deeper texts are compared as texts of the element at this level.
ALIGNED_LEVELS = 150
#: Bytes of wrappers that are sent to every task; more are joined by host.
BROADCAST_BYTES = 64_000_000


class Element:
    """An element: tag, names (class and role), id, and its parts, which are texts and elements in page order.

    ``holds_article`` tells whether an article or main element lies anywhere below it.
    """

    __slots__ = ("tag", "names", "id", "hidden", "parts", "holds_article")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.names, self.id, self.hidden, self.parts, self.holds_article = tag, "", "", False, [], False
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name in ("class", "role"):
                self.names += f" {value}"
            elif name == "id":
                self.id = value
            elif name == "hidden" and value.lower() != "false" or name == "style" and NOT_SHOWN.search(value):
                self.hidden = True


def parse(page: str) -> Element:
    """The element tree of a page; tags left open end where their parent ends."""
    root = Element("html")
    stack, opened, at = [root], Counter(), 0

    def close(k: int) -> None:
        opened.subtract(element.tag for element in stack[k:])
        del stack[k:]

    for m in MARKUP.finditer(page):
        if m.start() > at:
            stack[-1].parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[2]:
            for k in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[k].tag == tag:
                    close(k)
                    break
                if stack[k].tag in CONTENT and tag in INLINE | {"p", "div", "li"}:
                    break  # a stray end tag does not end the article
            continue
        if tag not in INLINE and tag not in VOID:
            ended = CLOSES.get(tag, {"p"})
            for k in range(len(stack) - 1, 0, -1) if any(opened[other] for other in ended) else ():
                if stack[k].tag in ended:
                    close(k)
                    break
                if stack[k].tag not in INLINE and stack[k].tag != "p":
                    break
        element = Element(tag, m[4])
        stack[-1].parts.append(element)
        if tag in CONTENT:
            for above in reversed(stack):
                if above.holds_article:
                    break
                above.holds_article = True
        if tag not in VOID and not m[4].endswith("/"):
            stack.append(element)
            opened[tag] += 1
    if at < len(page):
        stack[-1].parts.append(page[at:])
    return root


def is_side_part(element: Element, in_article: bool) -> bool:
    if element.tag in OUTSIDE_TEXT or element.hidden:
        return True
    if element.tag in CONTENT:
        return False
    if in_article:
        return bool(element.names and SIDE_PART_IN_ARTICLE.search(element.names)) and not element.holds_article
    names = element.names if element.tag in SECTIONS else f"{element.names} {element.id}"
    side = element.tag == "header" or names != " " and (PAGE_HEADER.search(names) or SIDE_PART.search(names))
    return bool(side) and not element.holds_article


# ---- trees for matching: [tag, checksums of the texts, children]

Block = tuple[str, int, list, int]


def checksum(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())


class _Reading:
    """An element being read: its node, article and level, the text since the last block, and the parts still to come."""

    def __init__(self, element: Element, node: list, article: int, level: int):
        self.node, self.article, self.level = node, article, level
        self.text, self.linked = [], 0
        self.parts = [(iter(element.parts), False)]


def read(page: str | None) -> tuple[list, list[Block]]:
    """A page's tree without side parts, and its blocks: text, checksum, node, and number of the article or 0.

    Inline markup is text, and neighbours of one kind are one node.
    """
    blocks: list[Block] = []
    root, articles = ["html", [], []], 0
    reading = [_Reading(parse(page or ""), root, 0, 0)]

    def end_block(now: _Reading) -> None:
        own = " ".join(html.unescape("".join(now.text)).split())
        if own and (now.article or now.linked < LINKED * len(own)):
            blocks.append((own, checksum(own), now.node, now.article))
            now.node[1].append(blocks[-1][1])
        now.text, now.linked = [], 0

    while reading:
        now = reading[-1]
        if not now.parts:
            end_block(now)
            reading.pop()
            continue
        parts, in_link = now.parts[-1]
        part = next(parts, None)
        if part is None:
            now.parts.pop()
        elif isinstance(part, str):
            now.text.append(part)
            now.linked += len(part) * in_link
        elif part.tag in INLINE:
            if not is_side_part(part, now.article > 0):
                now.parts.append((iter(part.parts), in_link or part.tag == "a"))
        else:
            end_block(now)
            if part.tag in VOID or is_side_part(part, now.article > 0):
                continue
            article, node = now.article, now.node
            if not article and (part.tag == "article" or part.tag == "main" and not part.holds_article):
                articles += 1
                article = articles
            if now.level < ALIGNED_LEVELS:
                below = now.node[2]
                if not below or below[-1][0] != part.tag:
                    below.append([part.tag, [], []])
                node = below[-1]
            reading.append(_Reading(part, node, article, now.level + 1))
    return root, blocks


def _match(one: list, two: list) -> int:
    """Simple tree matching: nodes in the largest order-preserving match of two trees, and those with a common text."""
    if one[0] != two[0]:
        return 0
    return 1 + (not set(one[1]).isdisjoint(two[1])) + (_table(one[2], two[2])[-1][-1] if one[2] and two[2] else 0)


def _table(ones: list, twos: list) -> list[list[int]]:
    best = [[0] * (len(twos) + 1) for _ in range(len(ones) + 1)]
    for i, one in enumerate(ones):
        for j, two in enumerate(twos):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _match(one, two))
    return best


def aligned(ones: list, twos: list) -> list[tuple]:
    """Both lists in order as pairs, None standing for a missing partner."""
    if [n[0] for n in ones] == [n[0] for n in twos]:
        return list(zip(ones, twos))
    best, i, j, pairs = _table(ones, twos), len(ones), len(twos), []
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((ones[i], None))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            pairs.append((None, twos[j]))
        else:
            i, j = i - 1, j - 1
            pairs.append((ones[i], twos[j]))
    return pairs[::-1]


def named_nodes(node: list, reference: list | None, name: str = "") -> Iterator[tuple[str, list]]:
    """All nodes of a tree, named after their partners in the reference, or by their path below the nearest partner."""
    yield name, node
    if reference is None:
        for own in node[2]:
            yield from named_nodes(own, None, f"{name}/{own[0]}")
        return
    place = 0
    for own, other in aligned(node[2], reference[2]):
        if own:
            yield from named_nodes(own, other, f"{name}.{place}" if other else f"{name}/{own[0]}")
        place += other is not None


def main_text(page: str | None, reference: list | None = None, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page, given its host's reference page and the places and texts that most pages share."""
    root, blocks = read(page)
    names = {id(node): name for name, node in named_nodes(root, reference)} if template else {}
    slots = [k for k, (_, mark, node, _) in enumerate(blocks)
             if not template or checksum(f"{names[id(node)]} {mark}") not in template]
    articles: dict[int, list[int]] = {}
    for k in slots:
        if blocks[k][3]:
            articles.setdefault(blocks[k][3], []).append(k)
    if articles:
        slots = [k for own in articles.values() for k in range(own[0], own[-1] + 1)]
    elif any(block[3] for block in blocks):  # an article that most pages repeat
        slots = [k for k, block in enumerate(blocks) if block[3]]
    return " ".join(blocks[k][0] for k in slots)


def _shape(node: list) -> str:
    return f"{node[0]}({''.join(map(_shape, node[2]))})"


def _page_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        trees = [read(page)[0] for page in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "shape": [checksum(_shape(tree)) for tree in trees],
                            "tree": [json.dumps(tree, separators=(",", ":")) for tree in trees]})


def _placed_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many pages of a batch hold a text at a node, by host."""
    load = lru_cache(maxsize=1_000)(json.loads)
    for batch in batches:
        counts: Counter = Counter()
        for host, pages, tree, reference in zip(batch["host"], batch["pages"], batch["tree"], batch["reference"]):
            places = {checksum(f"{name} {mark}") for name, node in named_nodes(json.loads(tree), load(reference)) for mark in node[1]}
            counts.update((host, pages, place) for place in places)
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["host", "pages", "place", "n"])


def _host(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z]+:)?//([^/?#]*)", 1)), F.lit(""))


def _with_hosts(rows: DataFrame, table: DataFrame, size: Column, spread_by: str) -> DataFrame:
    """``rows`` with the columns that ``table`` holds for their host, if any."""
    if (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), "host", "left")
    return spread_lookup(rows, table, "host", spread_by)


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host with a template: a reference page's tree, and the places and texts that most pages share."""
    ship_code_by_value()
    known = pages.select(_host(pages[url_col]).alias("host"), pages[html_col].alias("html")).filter("html is not null")
    trees = stored(known.mapInPandas(_page_trees, "host string, shape long, tree string").distinct(), "page-trees")
    shapes = trees.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"), F.min("tree").alias("tree"))
    references = stored(shapes.groupBy("host").agg(F.sum("n").alias("pages"), F.max_by("tree", F.struct("n", "shape")).alias("reference"))
                        .filter(F.col("pages") >= FEWEST_PAGES), "reference-pages")
    compared = _with_hosts(trees, references, F.length("reference"), "tree").filter("reference is not null")
    places = (compared.select("host", "pages", "tree", "reference")
              .mapInPandas(_placed_texts, "host string, pages long, place long, n long")
              .groupBy("host", "pages", "place").agg(F.sum("n").alias("n")))
    # A text is on more than half of the pages, so a host has fewer than twice as many as a page.
    shared = places.filter((F.col("n") >= FEWEST_PAGES) & (2 * F.col("n") > F.col("pages")))
    return shared.groupBy("host").agg(F.collect_list("place").alias("template")).join(references.drop("pages"), "host")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and its main text."""
    ship_code_by_value()
    wrappers = stored(host_wrappers(pages, url_col, html_col), "page-wrappers")
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), _host(pages[url_col]).alias("host"),
                        F.coalesce(pages[html_col], F.lit("")).alias("html"))
    joined = _with_hosts(rows, wrappers, F.length("reference") + 8 * F.size("template"), "html")

    @F.pandas_udf("string")
    def text(html_texts: pd.Series, references: pd.Series, templates: pd.Series) -> pd.Series:
        load = lru_cache(maxsize=1_000)(json.loads)
        return pd.Series([main_text(h, load(r), frozenset(t)) if r is not None else main_text(h) for h, r, t in
                          zip(html_texts, references, templates)], dtype=object)

    return joined.select("id", "url", text("html", "reference", "template").alias("text"))
