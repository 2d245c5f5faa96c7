"""Main text of web pages by minimum cut.

A page is cut into blocks of text. A small classifier gives each block two
costs, one for calling it content and one for calling it boilerplate. They are
the capacities of its edges to the two terminals of a flow network. Blocks next
to each other, and blocks under the same parent, are joined by edges that cost
something to cut. The minimum cut, found by maximum flow, is the labelling of
least total cost: clear blocks decide for doubtful neighbours.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements whose text is not part of the page.
HIDDEN = frozenset("script style template noscript head title svg iframe object textarea select button".split())
#: Elements that a page's head may hold; any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run inside a line of text and so don't end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp
    rt s samp small span strike strong sub sup time tt u var wbr br""".split())
#: Elements and class, id or role names that mark what surrounds an article.
AROUND = frozenset("nav footer aside form menu dialog".split())
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|related|share|social|login|search"
    r"|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: A header surrounds an article, unless it is the article's own.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
ARTICLE = frozenset(("article", "main"))

#: Cut costs between neighbours in the page, between blocks of one parent, and at most on a block's own label.
NEAR, SIBLING, SURE = 0.6, 0.8, 12.0


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    parent: int  # number of the element that holds the block
    around: bool  # inside an element that surrounds an article
    article: bool  # inside an article, with nothing between that surrounds one


class _Blocks(HTMLParser):
    """Collects a page's blocks; copes with end tags that are missing or astray."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: tag, number, and whether text there is hidden, around or in an article.
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
        self.opened: Counter[str] = Counter()  # open elements by tag
        self.count, self.links, self.linked = 0, 0, 0
        self.words: list[str] = []
        self.at = self.open[0]

    def end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.at[1], self.at[3], self.at[4]))
            self.words, self.linked = [], 0

    def close_from(self, i: int) -> None:
        self.opened.subtract(x[0] for x in self.open[i:])
        del self.open[i:]

    def end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.end_block()
            self.close_from(-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li") and self.open[-1][0] == tag:  # the last one wasn't closed
                self.close_from(-1)
        elif tag == "br":
            self.words.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in EMPTY or tag in INLINE:
            return
        _, _, hidden, around, article = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        header = tag == "header" or bool(HEADER_NAMES.search(names))
        surrounds = tag in AROUND or (header and not article) or bool(AROUND_NAMES.search(names))
        around = around or surrounds
        article = tag in ARTICLE or (article and not surrounds)
        self.count += 1
        self.open.append((tag, self.count, hidden or tag in HIDDEN, around, article))
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in EMPTY:
            return
        self.end_block()
        if self.opened[tag]:
            self.close_from(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open[-1][2]:
            if not self.words:
                self.at = self.open[-1]
            self.words.append(data)
            if self.links:
                self.linked += len(data)


def blocks_of(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def label_costs(block: Block) -> tuple[float, float]:
    """Cost of calling a block boilerplate, and of calling it content."""
    words = block.text.count(" ") + 1
    score = min(words, 40) / 10 - 0.5 - 3 * min(1.0, block.linked / len(block.text))
    score += (5 if block.article else 0) - (8 if block.around else 0)
    return max(0.0, min(score, SURE)), max(0.0, min(-score, SURE))


def content_side(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side of the minimum cut.

    ``costs`` are each node's capacities from the content terminal and to the
    boilerplate terminal; ``edges`` can be cut either way at the same cost.
    Flow goes along shortest paths until none is left.
    """
    left: list[dict[int, float]] = [{} for _ in costs]
    for a, b, cost in edges:
        left[a][b] = left[a].get(b, 0.0) + cost
        left[b][a] = left[b].get(a, 0.0) + cost
    # What can pass straight through a node has passed.
    supply = [max(0.0, s - t) for s, t in costs]
    demand = [max(0.0, t - s) for s, t in costs]
    while True:
        came = {i: -1 for i, s in enumerate(supply) if s > 1e-12}
        queue, end = deque(came), -1
        while queue:
            a = queue.popleft()
            if demand[a] > 1e-12:
                end = a
                break
            for b, room in left[a].items():
                if room > 1e-12 and b not in came:
                    came[b] = a
                    queue.append(b)
        if end < 0:
            return [i in came for i in range(len(costs))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(demand[end], supply[path[-1]], *(left[a][b] for b, a in zip(path, path[1:])))
        demand[end] -= flow
        supply[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            left[a][b] -= flow
            left[b][a] += flow


def main_text(html: str) -> str:
    """The page's content blocks, one a line; empty if it has none."""
    blocks = blocks_of(html)
    edges = [(i, i + 1, NEAR) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    content = content_side([label_costs(b) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text; a null page gives an empty text."""
    others = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "") for x in batch["_html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, "text"])

    rows = pages.select(*others, pages[html].alias("_html"))
    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in others) + "text string"
    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
