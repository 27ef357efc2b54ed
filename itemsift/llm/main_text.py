"""Main text of web pages, by a minimum cut between article and boilerplate.

A page becomes a row of text blocks. What is known about a block (the elements it
lies in, their class names, how much of it is links) gives the cost of calling it
article or boilerplate; these costs are its capacities to the two ends of a flow
network. Blocks that follow each other, and blocks of the same element, are tied by
edges, so that one odd block goes with its surroundings. The blocks on the article's
side of a minimum cut, in page order, are the text.

A form or a name like "with-sidebar" may also wrap the whole page, article included.
Where nearly all running text lies inside, it is no evidence against that text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsift.llm.storage import table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is not text of the page.
UNSEEN = {"script", "style", "title", "noscript", "template", "svg", "textarea", "iframe", "object", "math",
          "canvas", "audio", "video"}
# Of these, the ones that a slash at the end of the tag closes.
SELF_CLOSING = {"svg", "math"}
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search
section select summary table tbody td tfoot th thead tr ul""".split())
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
# Evidence for the article (positive) or against it, from the elements around a block.
ELEMENTS = {"article": 12, "main": 8, "nav": -40, "aside": -40, "footer": -40, "form": -40, "menu": -40,
            "button": -40, "select": -40, "dialog": -40, "header": -16, "search": -40, "fieldset": -40}
GOOD_NAMES = {"article", "content", "main", "post", "story", "entry", "text", "body"}
BAD_NAMES = set("""ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment
comments consent cookie cookies copyright disqus footer form gdpr header login masthead menu nav navbar navigation
newsletter notice notices notification pager pagination popup promo promoted promotion recommended related replies
reply reviews search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split())
NAMED_GOOD, NAMED_BAD = 6, -40
# Elements that some pages wrap around everything.
WRAPPERS = {"form", "fieldset"}
# Running text left outside a wrapper, at most, as a part of what it holds.
LEFT_OUTSIDE = 0.1
LINKS, WORDY = -10, 3
NEXT_TO, SAME_ELEMENT = 2, 2


@dataclass
class Block:
    text: str
    evidence: int
    parent: int


@dataclass
class Element:
    """An open tag's evidence by itself; ``running`` is the length of the running text
    directly in it, later of all text in it."""

    tag: str
    parent: int
    good_name: bool = False
    bad_name: bool = False
    running: int = 0

    @property
    def against(self) -> bool:
        return self.bad_name or ELEMENTS.get(self.tag, 0) < 0


def _names(attributes: str) -> set[str]:
    return {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}


def _evidence(elements: list[Element]) -> list[int]:
    """The evidence of each element and all around it. Parents come before their children."""
    n = len(elements)
    free = [e.running for e in elements]  # running text with nothing against it inside the element
    promising = [e.tag in ("article", "main", "h1") or e.good_name for e in elements]
    may_wrap = [False] * n
    for k in range(n - 1, 0, -1):
        e = elements[k]
        if e.against:
            may_wrap[k] = e.running > 0 and promising[k] and (ELEMENTS.get(e.tag, 0) >= 0 or e.tag in WRAPPERS)
        else:
            free[e.parent] += free[k]
        elements[e.parent].running += e.running
        promising[e.parent] |= promising[k]

    # Among the possible wrappers beside each other, only the one with the most text counts.
    largest: dict[int, int] = {}
    inside = [0] * n  # the nearest possible wrapper around the element
    for k, e in enumerate(elements[1:], 1):
        inside[k] = e.parent if may_wrap[e.parent] else inside[e.parent]
        if may_wrap[k]:
            largest[inside[k]] = max(e.running, largest.get(inside[k], 0))

    out, outside = [0] * n, [0] * n
    for k, e in enumerate(elements[1:], 1):
        up = e.parent
        outside[k] = outside[up] + free[up] - (0 if e.against else free[k])
        around, own = out[up], ELEMENTS.get(e.tag, 0)
        if e.tag == "header" and around > 0:  # a header inside an article holds the article's own title
            own = 0
        named = NAMED_BAD if e.bad_name else NAMED_GOOD if e.good_name else 0
        if may_wrap[k] and outside[k] <= LEFT_OUTSIDE * e.running and e.running == largest[inside[k]]:
            own, named = max(0, own), NAMED_GOOD if e.good_name else 0
        out[k] = around + own + named
    return out


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order, each with its evidence and the element it lies in."""
    blocks: list[Block] = []
    elements = [Element("", 0)]
    within: list[int] = []  # the element of each block
    stack = [("", 0, 0)]  # tag, number of the element, number of the element whose blocks belong together
    parts: list[str] = []
    state = {"linked": 0, "in_link": False}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, element, parent = stack[-1]
            share = min(1.0, state["linked"] / len(text))
            wordy = text.count(" ") >= 8 and share < 0.3
            elements[element].running += len(text) * wordy
            within.append(element)
            blocks.append(Block(text, round(LINKS * share) + WORDY * wordy, parent))
        parts.clear()
        state["linked"] = 0

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if state["in_link"]:
                state["linked"] += len(text.strip())

    endless: set[str] = set()  # unseen elements with no end tag in the rest of the page
    at = 0
    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in UNSEEN and not closing:
            if tag in endless or tag in SELF_CLOSING and found[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                at = len(page)
            else:
                endless.add(tag)
        elif tag == "a":
            state["in_link"] = not closing
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            end_block()
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in VOID:
                if stack[-1][0] == "p":  # a new block ends an open paragraph
                    stack.pop()
                names = set() if tag in ("html", "body") else _names(found[3])
                elements.append(Element(tag, stack[-1][1], bool(names & GOOD_NAMES), bool(names & BAD_NAMES)))
                number = len(elements) - 1
                stack.append((tag, number, stack[-1][2] if tag in ("p", "li") else number))
    add(page[at:])
    end_block()
    evidence = _evidence(elements)
    for block, element in zip(blocks, within, strict=True):
        block.evidence += evidence[element]
    return blocks


def article_side(evidence: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which blocks lie on the article's side of a minimum cut.

    ``evidence`` above 0 is a block's capacity from the article's end, below 0 its
    capacity to the other end. ``edges`` holds pairs of blocks with the cost of
    parting them. Flow is pushed along shortest paths until none is left. Where cuts
    tie, a block is boilerplate.
    """
    n = len(evidence)
    links: list[dict[int, int]] = [{} for _ in range(n)]
    for a, b, cost in edges:
        links[a][b] = links[a].get(b, 0) + cost
        links[b][a] = links[b].get(a, 0) + cost
    supply, demand = [max(0, e) for e in evidence], [max(0, -e) for e in evidence]

    def reached(starts: list[int], until_demand: bool) -> tuple[dict[int, int], int]:
        came = {s: -1 for s in starts}
        queue = deque(starts)
        while queue:
            here = queue.popleft()
            if until_demand and demand[here]:
                return came, here
            for there, room in links[here].items():
                if room and there not in came:
                    came[there] = here
                    queue.append(there)
        return came, -1

    # One source of flow at a time keeps each search near the places where labels change.
    for start in range(n):
        while supply[start]:
            came, end = reached([start], True)
            if end < 0:
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            path.reverse()
            flow = min([supply[start], demand[end], *(links[a][b] for a, b in zip(path, path[1:]))])
            supply[start] -= flow
            demand[end] -= flow
            for a, b in zip(path, path[1:]):
                links[a][b] -= flow
                links[b][a] += flow
    side, _ = reached([i for i in range(n) if supply[i]], False)
    return [i in side for i in range(n)]


def main_text(page: str | None) -> str:
    """The page's article, one line for each block; empty for null and empty pages."""
    blocks = blocks_of(page or "")
    edges = [(i - 1, i, NEXT_TO) for i in range(1, len(blocks))]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_ELEMENT))
        last[block.parent] = i
    side = article_side([b.evidence for b in blocks], edges)
    return "\n".join(b.text for b, article in zip(blocks, side, strict=True) if article)


def extract_main_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``pages`` with ``text``, the main text of ``html``, and
    ``n_chars``, its length. Every row is answered, repeated ones too."""
    schema = pages.select(*keep).schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["_html"]]
            yield pa.RecordBatch.from_arrays(
                [batch[k] for k in keep] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*keep, "text", "n_chars"])

    return pages.select(*keep, F.col("html").alias("_html")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"), ["page_id", "url"])
