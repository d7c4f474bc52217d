"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks. A linear classifier on each block's surroundings and
text gives the cost of calling it content or boilerplate; the costs are capacities from
the source and to the sink. Edges between neighbouring blocks, stronger within one
parent element, make it cost to label them differently. The minimum cut, found by
maximum flow, is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import table, text_udf

#: A quote counts only at the start of an attribute's value; anywhere else it is a character like others.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?>[^>=]|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

#: Elements whose content is never text of the page.
_SKIPPED = frozenset("script style noscript template title textarea select option button svg iframe object canvas head".split())
_RAW = frozenset("script style title textarea".split())
#: Those of them that can stand inside one of their own kind.
_NESTED = frozenset("template svg object canvas".split())
#: Elements of a head; any other one ends it, also without an end tag.
_HEAD = frozenset("head title meta link base script style noscript template".split())
_UNQUOTED_END = re.compile(r"=\s*[^\s\"']*/$")
_VOID = frozenset("br hr img input meta link source wbr area base col embed track param".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr meta link".split())
#: Elements that a new one of the same kind closes.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())

#: What an element around a block adds to the log-odds of content.
ELEMENT_WEIGHTS = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "header": -6.0, "menu": -8.0, "dialog": -8.0}
#: Words in class, id and role that name boilerplate, and those that name content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer form header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
#: Elements that hold text themselves; a word in a longer name of theirs says what the text is about.
_TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre".split())
OUTER_WEIGHT = 0.8  # of each further element around the block
ADJACENT, SAME_PARENT = 0.4, 0.4
_NOTHING = 1e-9  # less than this is rounding


def _element_weight(tag: str, attributes: str) -> float:
    weight = ELEMENT_WEIGHTS.get(tag, 0.0)
    if attributes and tag not in ("html", "body", "article", "main"):
        between = r"\s+" if tag in _TEXT_ELEMENTS else r"[^a-z]+"
        names = {w for found in _NAMES.findall(attributes) for w in re.split(between, "".join(found).lower())}
        if names & BOILERPLATE_NAMES == {"header"}:
            return min(weight, ELEMENT_WEIGHTS["header"])
        if names & BOILERPLATE_NAMES:
            return min(weight, -8.0)
        if names & CONTENT_NAMES:
            return weight or 2.0
    return weight


def _self_closed(attributes: str) -> bool:
    """Whether a tag ends in a slash that isn't part of an unquoted value."""
    attributes = attributes.rstrip()
    return attributes.endswith("/") and not _UNQUOTED_END.search(attributes)


def read_blocks(page: str) -> list[tuple[str, float, int]]:
    """The text blocks of a page in order, each with its log-odds of content and its parent element.

    An element that holds most of the page's text, its title or article included, is the
    page's frame: it speaks for content only, whatever its kind or name.
    """
    found_blocks: list[tuple] = []
    size: dict[int, int] = {}  # of the text in each element
    titled: set[int] = set()  # elements around an article or a main title
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]  # tag, evidence, number
    text: list[str] = []
    linked = made = depth = 0
    skipped = ""  # the element whose content is being left out
    in_link = False

    def close() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            for _, _, number in stack:
                size[number] = size.get(number, 0) + len(whole)
            found_blocks.append((whole, linked, tuple(stack)))
        text.clear()
        linked = 0

    at = 0
    while True:
        found = _TOKEN.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece and not skipped:
            text.append(piece)
            linked += len(piece) * in_link
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not found[1]:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else at if _self_closed(found[3]) else len(page)
            continue
        if tag == "body" or (skipped == "option" and tag != "option") or (skipped == "head" and tag not in _HEAD):
            skipped = ""
        if tag in _SKIPPED:
            if found[1]:
                depth -= tag == skipped
                skipped = skipped if depth else ""
            elif not _self_closed(found[3]):
                if not skipped:
                    skipped, depth = tag, 1
                elif tag == skipped and tag in _NESTED:
                    depth += 1
            continue
        if tag == "a":
            in_link = not found[1]
        if tag == "br":
            text.append(" ")
        if tag in _INLINE or tag == "br":
            continue
        close()
        in_link = False
        if found[1]:
            if any(x[0] == tag for x in stack):
                while stack[-1][0] != tag:
                    stack.pop()
                stack.pop()
        elif tag not in _VOID:
            closes = _CLOSES.get(tag, {"p"} if tag in _ENDS_PARAGRAPH else ())
            while stack[-1][0] in closes:
                stack.pop()
            made += 1
            stack.append((tag, _element_weight(tag, found[3]), made))
            if tag in ("article", "main", "h1"):
                titled.update(x[2] for x in stack)
    close()
    frame = {x for x in titled if 2 * size.get(x, 0) > size.get(0, 0)}
    return [(whole, _log_odds(whole, linked, around, frame), next(x[2] for x in reversed(around) if x[0] not in ("p", "li", *_INLINE))) for whole, linked, around in found_blocks]


def _log_odds(text: str, linked: int, around: tuple, frame: set[int]) -> float:
    """How much speaks for content: the elements around a block, its length, and how little of it is links."""
    weights = [(tag, max(weight, 0.0) if number in frame else weight) for tag, weight, number in around]
    evidence, factor = 0.0, 1.0
    for _, weight in reversed(weights):
        if weight:
            evidence += factor * weight
            factor *= OUTER_WEIGHT
    heading = any(tag in ("h1", "h2", "h3") for tag, _ in weights[-2:])
    if heading and any(tag == "article" for tag, _ in weights) and all(weight > -8 for _, weight in weights):
        evidence = max(evidence, 2.0)
    return evidence + min(text.count(" ") + 1, 40) / 20 - 1 - 4 * min(1.0, linked / len(text))


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of the cheapest cut.

    A node with positive evidence hangs on the source with that capacity, one with
    negative evidence on the sink. In each phase, flow is sent along all shortest paths at
    once, so long pages take few phases.
    """
    spare = list(evidence)  # what the source can still send into a node, or a node to the sink
    room: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    ahead = [list(x) for x in room]
    while True:
        level = {i: 0 for i, x in enumerate(spare) if x > _NOTHING}
        sources, queue, reached = list(level), deque(level), False
        while queue:
            a = queue.popleft()
            reached = reached or spare[a] < -_NOTHING
            for b in ahead[a]:
                if b not in level and room[a][b] > _NOTHING:
                    level[b] = level[a] + 1
                    queue.append(b)
        if not reached:
            return [i in level for i in range(len(evidence))]
        tried = [0] * len(evidence)  # neighbours of each node that lead no further in this phase
        for source in sources:
            path = [source]
            while path and spare[source] > _NOTHING:
                a = path[-1]
                if spare[a] < -_NOTHING:
                    steps = list(zip(path, path[1:]))
                    flow = min(spare[source], -spare[a], *(room[x][y] for x, y in steps))
                    spare[source] -= flow
                    spare[a] += flow
                    for x, y in steps:
                        room[x][y] -= flow
                        room[y][x] += flow
                    path = [source]
                elif tried[a] == len(ahead[a]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    b = ahead[a][tried[a]]
                    if level.get(b) == level[a] + 1 and room[a][b] > _NOTHING:
                        path.append(b)
                    else:
                        tried[a] += 1


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty for a null page."""
    blocks = read_blocks(page or "")
    edges, last = [], {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    keep = minimum_cut([x[1] for x in blocks], edges)
    return "\n\n".join(x[0] for x, kept in zip(blocks, keep) if kept)


def extract_text(page: str | Column) -> Column:
    """The main text of whole HTML pages."""
    return text_udf(lambda pages: pa.array([main_text(x) for x in pages.to_pylist()], pa.string()), "string")(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = table(spark, root, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
