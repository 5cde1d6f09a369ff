"""Main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A small classifier scores each block by its containers
and links; the scores are capacities to a content and a boilerplate terminal. Neighbouring
blocks, and blocks of one DOM container, are tied by smoothness edges, so a block without
evidence of its own follows those around it. The cheapest cut labels all blocks at once.
"""

from __future__ import annotations

import math
import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeward.session import read_table

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)/?>|[^<]+|<""", re.S)
#: The same without regard to quotes, for pages in which one is never closed.
_LOOSE_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>|[^<]+|<", re.S)
_MARKUP = re.compile(r"<[/!?a-zA-Z]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style head title noscript template svg iframe object select textarea button".split())
#: Those of them whose inside is not markup.
RAW = frozenset("script style title textarea iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr br".split())
#: Evidence for content (positive) or boilerplate (negative) of elements and of words in class, id or role.
ELEMENT_EVIDENCE = {"article": 3.0, "main": 2.5, "nav": -4.0, "footer": -4.0, "header": -3.0, "aside": -4.0, "form": -3.0, "dialog": -4.0, "menu": -4.0}
NAME_EVIDENCE = dict.fromkeys("article content entry main post story".split(), 1.5) | dict.fromkeys(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form gdpr header login masthead menu nav navbar navigation newsletter notice pagination popup promo promotion "
    "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split(), -4.0)
#: Names such as has-comments or content-sidebar-wrap tell what else is there, not what the element is.
ABOUT_OTHERS, AROUND_OTHERS = frozenset(("has", "with", "no")), frozenset(("wrap", "wrapper", "container"))
NEIGHBOUR_TIE, CONTAINER_TIE = 0.3, 0.4


def _name_evidence(names: str) -> list[float]:
    found = []
    for name in names.lower().split():
        words = _WORD.findall(name)
        own = [NAME_EVIDENCE[w] for w in words if w in NAME_EVIDENCE]
        if own and words[0] not in ABOUT_OTHERS and not (words[-1] in AROUND_OTHERS and max(own) > 0):
            found += own
    return found


class _Container:
    __slots__ = ("tag", "parent", "evidence", "hidden", "number")

    def __init__(self, tag, parent, names, number):
        self.tag, self.parent, self.number = tag, parent, number
        self.hidden = tag in HIDDEN or bool(parent and parent.hidden)
        own = ELEMENT_EVIDENCE.get(tag, 0.0)
        if tag == "header" and parent and parent.evidence > 0:
            own = 0.0  # an article's own heading
        if names and tag not in ("html", "body"):
            found = _name_evidence(names)
            own = min([own, *found]) if found and min(found) < 0 else max([own, *found])
        # The nearest evidence counts in full, that of outer elements half as much each time.
        self.evidence = own + (parent.evidence * (0.5 if own else 1.0) if parent else 0.0)


def text_blocks(html: str) -> tuple[list[tuple[str, float, _Container]], int]:
    """(text, share of it in links, container) of each block in page order, and how many containers."""
    top = here = _Container("", None, "", 0)
    blocks, parts, linked, in_link, count, position = [], [], 0, 0, 1, 0

    def close():
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, min(1.0, linked / len(text)), here))
        parts, linked = [], 0

    token = _TOKEN
    while match := token.match(html, position):
        if match[0] == "<" and _MARKUP.match(html, position):
            # Without an end, every further tag would be searched to the end of the page again.
            if html.find(">", position) < 0:
                parts.append("" if here.hidden else unescape(html[position:]))
                break
            if token is _TOKEN:
                token = _LOOSE_TOKEN
                continue
        position = match.end()
        tag = match[2]
        if tag is None:
            text = match[0]
            if not here.hidden and (text[0] != "<" or text == "<"):
                text = unescape(text)
                parts.append(text)
                linked += len(text) * bool(in_link)
            continue
        tag = tag.lower()
        if tag == "br" or tag in VOID:
            if tag == "hr":
                close()
            parts.append(" ")
            continue
        if tag in INLINE:
            in_link = int(not match[1]) if tag == "a" else in_link
            continue
        close()
        if match[1]:
            node = here
            while node is not top and node.tag != tag:
                node = node.parent
            here = node.parent if node is not top else here
            continue
        if here.tag == tag and tag in ("p", "li", "td", "tr", "option", "dt", "dd"):
            here = here.parent  # its end tag was left out
        elif here.tag == "p" and tag not in INLINE:
            here = here.parent
        if tag in INLINE:
            continue
        names = " ".join(filter(None, (x for found in _NAMES.findall(match[3]) for x in found))) if match[3] else ""
        here = _Container(tag, here, names, count)
        count += 1
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, position)
            position = end.start() if end else len(html)
    close()
    return blocks, count


def minimum_cut(n: int, edges: list[tuple[int, int, float, float]], source: int, sink: int) -> list[bool]:
    """Which of ``n`` nodes stay with ``source`` in a minimum cut; edges are (a, b, capacity, back)."""
    to, room, out = [], [], [[] for _ in range(n)]
    for a, b, there, back in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += (b, a)
        room += (there, back)
    while True:
        level = [-1] * n
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level]
        turn, path, a = [0] * n, [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a, path = to[path[cut] ^ 1], path[:cut]
            while turn[a] < len(out[a]):
                e = out[a][turn[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                    break
                turn[a] += 1
            else:
                if a == source:
                    break
                a = to[path.pop() ^ 1]
                turn[a] += 1


def main_text(html: str | None) -> str:
    """The page's main text, a line for each block; empty if there is none."""
    blocks, n_containers = text_blocks(html or "")
    if not blocks:
        return ""
    n = len(blocks)
    source, sink, edges, tied = n + n_containers, n + n_containers + 1, [], set()
    for i, (text, links, box) in enumerate(blocks):
        score = box.evidence + 0.5 + 0.3 * math.log2(1 + len(text) / 100) - 3.0 * links
        edges.append((source, i, score, 0.0) if score > 0 else (i, sink, -score, 0.0))
        if i:
            edges.append((i - 1, i, NEIGHBOUR_TIE, NEIGHBOUR_TIE))
        edges.append((i, n + box.number, CONTAINER_TIE, CONTAINER_TIE))
        while box.parent and box.number not in tied:
            tied.add(box.number)
            edges.append((n + box.number, n + box.parent.number, CONTAINER_TIE / 2, CONTAINER_TIE / 2))
            box = box.parent
    content = minimum_cut(sink + 1, edges, source, sink)
    return "\n".join(text for (text, _, _), keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Returns a row per
    input row: page_id, url, text and n_chars (its code points). A null or blank page has an
    empty text.
    """
    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    own = pages.select("page_id", "url", "html")
    kinds = [f"{c} {own.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return own.mapInArrow(extract, ", ".join([*kinds, "text string", "n_chars long"]))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
