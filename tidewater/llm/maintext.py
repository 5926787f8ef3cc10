"""The main text of web pages, cut from their boilerplate by a minimum cut.

A page is a row of text blocks. What a block looks like (the elements around
it, their names, its share of links, its length) says what calling it content
or boilerplate costs, and blocks that follow each other or have one parent pay
for being told apart. The labelling that costs least in all is a minimum cut
between a source (content) and a sink (boilerplate), found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.encoding import arrow_schema
from tidewater.tables import read_table

TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of their kind, or a new block, ends.
SELF_ENDING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
               "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                           "p pre section table ul".split())
BOILERPLATE = frozenset("aside button dialog footer form head header menu nav select".split())
BOILERPLATE_NAMES = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
                              "contentinfo cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar "
                              "navigation newsletter notice pagination popup promo promotion related replies reply share sharing "
                              "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
CONTENT = frozenset(["article", "main"])
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
# Costs are whole numbers. The elements around a block count most, but its text and siblings together can outweigh them.
REGION_COST, LINK_COST, LENGTH_COST, NEXT_COST, SIBLING_COST = 24, 12, 6, 5, 5


class Block(NamedTuple):
    text: str
    parent: int  # number of the element that holds the block's own
    region: int  # 1 within content, -1 within boilerplate, 0 if the elements don't tell
    linked: float  # share of its characters within links


class Element(NamedTuple):
    tag: str
    parent: int
    mark: str  # "sure" or "likely" boilerplate, "header", which an article may have too, or none
    content: bool


def _element(tag: str, attributes: str, parent: int) -> Element:
    names = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())} if "=" in attributes else set()
    marks = names & BOILERPLATE_NAMES
    if tag in BOILERPLATE and tag not in ("form", "header"):
        mark = "sure"
    elif marks - {"header"} or tag == "form":
        mark = "likely"
    else:
        mark = "header" if marks or tag == "header" else ""
    return Element(tag, parent, mark, tag in CONTENT or bool(names & CONTENT_NAMES))


def _regions(elements: list[Element], sizes: list[int]) -> list[int]:
    """What the elements say about the text in them: 1 for content, -1 for boilerplate, 0 for neither.

    ``sizes`` are the characters outside links that each element holds itself.
    Names such as "has-sidebar" and forms may also wrap a whole page. Such an
    element says nothing if it holds the page's main element or only article, or most of the text and no article lies outside it.
    """
    sure, mains, articles = ([0] * len(elements) for _ in range(3))
    for i, e in enumerate(elements):
        sure[i] = e.mark == "sure" or i > 0 and sure[e.parent]
        if not sure[i]:
            mains[i], articles[i] = e.tag == "main", e.tag == "article" and not e.mark
    held = list(sizes)
    for i in range(len(elements) - 1, 0, -1):
        for counts in (held, mains, articles):
            counts[elements[i].parent] += counts[i]

    def wraps_page(i: int) -> bool:
        if elements[i].tag in ("html", "body") or mains[i]:
            return True
        if mains[0] or articles[i] < articles[0]:
            return False
        return articles[i] == 1 or 2 * held[i] > held[0]

    regions = [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        around = regions[e.parent]
        if around < 0 or e.mark == "sure" or e.mark and not (e.mark == "header" and around > 0) and not wraps_page(i):
            regions[i] = -1
        else:
            regions[i] = 1 if e.content else around
    return regions


def blocks(page: str) -> list[Block]:
    """The page's pieces of text between block elements, in page order."""
    found, parts, linked, at = [], [], 0, 0
    elements, sizes = [Element("", 0, "", False)], [0]
    stack = [("", 0)]  # tag, number

    def text_until(stop: int) -> None:
        nonlocal linked
        if stop > at:
            parts.append(html.unescape(page[at:stop]) if "&" in page[at:stop] else page[at:stop])
            if any(tag == "a" for tag, _ in stack[-4:]):
                linked += stop - at

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            around = [x for x in stack if x[0] not in INLINE][-2:]
            found.append(Block(text, around[0][1], around[-1][1], min(1.0, linked / len(text))))
            sizes[around[-1][1]] += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    for m in TOKENS.finditer(page):
        text_until(m.start())
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            # An inline end tag doesn't close the blocks around it.
            if depth and (tag not in INLINE or all(x[0] in INLINE for x in stack[depth:])):
                del stack[depth:]
        elif tag not in EMPTY:
            ended = SELF_ENDING.get(tag, {"p"} if tag in ENDS_PARAGRAPH else ())
            while ended and (depth := next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)) and stack[depth][0] in ended:
                del stack[depth:]
            stack.append((tag, len(elements)))
            elements.append(_element(tag, m[4], stack[-2][1]))
            sizes.append(0)
    text_until(len(page))
    end_block()
    regions = _regions(elements, sizes)
    return [block._replace(region=regions[block.region]) for block in found]


def gain(block: Block) -> int:
    """What it costs to call the block boilerplate; if negative, what it costs to call it content.

    Text is content unless something speaks against it, however short it is.
    """
    return REGION_COST * block.region - round(LINK_COST * block.linked) + max(1, round(LENGTH_COST * min(len(block.text), 100) / 25))


def _edges(row: list[Block]) -> list[dict[int, int]]:
    """What it costs to tell a block apart from the one before it and from the one before it in the same element."""
    near: list[dict[int, int]] = [{} for _ in row]
    last_of: dict[int, int] = {}
    for i, block in enumerate(row):
        alike = i and row[i - 1].region == block.region
        for j, cost in ((i - 1, NEXT_COST if alike else 1), (last_of.get(block.parent, -1), SIBLING_COST)):
            if j >= 0:
                near[i][j] = near[j][i] = near[i].get(j, 0) + cost
        last_of[block.parent] = i
    return near


def content(row: list[Block]) -> list[bool]:
    """Which blocks lie on the source's side of a minimum cut.

    A block whose own cost outweighs all its edges is decided by itself; its
    neighbours then bear the cost of these edges themselves, which may decide them in turn. Only
    groups that hold each other undecided are left for a flow.
    """
    costs, near = [gain(b) for b in row], _edges(row)
    held = [sum(x.values()) for x in near]
    kept: list[bool | None] = [None] * len(row)
    ready = [i for i in range(len(row)) if abs(costs[i]) >= held[i]]
    while ready:
        i = ready.pop()
        if kept[i] is None:
            kept[i] = costs[i] > 0
            for j, cost in near[i].items():
                if kept[j] is None:
                    costs[j] += cost if kept[i] else -cost
                    held[j] -= cost
                    if abs(costs[j]) >= held[j]:
                        ready.append(j)
    for i in range(len(row)):
        if kept[i] is None:
            group, at = [i], 0
            kept[i] = False
            while at < len(group):
                for j in near[group[at]]:
                    if kept[j] is None:
                        kept[j] = False
                        group.append(j)
                at += 1
            inside = set(group)
            if all(costs[j] >= 0 for j in group):
                cut = inside
            elif all(costs[j] <= 0 for j in group):
                cut = set()
            else:
                cut = _source_side({j: costs[j] for j in group}, {j: {k: c for k, c in near[j].items() if k in inside} for j in group})
            for j in cut:
                kept[j] = True
    return kept


def _source_side(costs: dict[int, int], near: dict[int, dict[int, int]]) -> set[int]:
    """The blocks that a maximum flow from those with positive to those with negative costs leaves with the source."""
    source, sink = -1, -2
    room: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for i, cost in costs.items():
        room[source if cost > 0 else i][i if cost > 0 else sink] = abs(cost)
        for j, edge in near[i].items():
            room[i][j] += edge
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, left in room[i].items():
                if left and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return came.keys() - {source}
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= flow
            room[j][i] += flow


def main_text(page: str) -> str:
    """The page's content blocks, one per line; empty if it has none."""
    row = blocks(page)
    return "\n".join(b.text for b, keep in zip(row, content(row)) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row; a null or empty page has empty text.

    Rows are handled one by one, so repeated rows and null ids stay as they are.
    """
    columns = "page_id bigint, url string, text string"

    def of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "") for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             schema=arrow_schema(columns))

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(of_pages, columns)


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
