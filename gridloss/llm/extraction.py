"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Their trees are aligned by simple tree matching:
aligned nodes whose text is the same belong to the template, those whose text differs are
slots.  The innermost element that holds all varying text is the host's content region; its
text is taken from every page of the host, unchanging lines included.

Pages are aligned with the previous page of their host in the same task; each task passes
on one page per host, and those meet in a second alignment.  A host with most of the pages
is therefore never gathered in one place.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.html_tree import INLINE, Node, parse_html
from gridloss.sources.tables import read_table

# Elements that stand beside the article.
ASIDE_TAGS = frozenset("head header footer nav aside form button select menu dialog audio video canvas svg object".split())
# Words that mark a part beside the article when they make up its whole class, id or role ...
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header menu nav navbar navigation newsletter notice notices pagination popup promo related"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# ... alone or with these: 'related-posts' is such a part, 'related-work' is not.
FILL_NAMES = frozenset(
    "and area articles bar block bottom box buttons container content form global group icons inner item items left links"
    " list main page post posts primary reader right secondary section side signup site slot thread top user wrap wrapper".split()
)
_REGION_TAGS = frozenset("article main section div body td".split())
_NAME_PARTS = re.compile(r"[a-z]+")
# Elements nested deeper are aligned as part of their ancestor at this depth.
ALIGNED_DEPTH = 100


@lru_cache(100_000)
def _marks_aside(name: str) -> bool:
    parts = set(_NAME_PARTS.findall(name))
    return not ASIDE_NAMES.isdisjoint(parts) and parts <= ASIDE_NAMES | FILL_NAMES


def beside_article(node: Node) -> bool:
    return node.tag in ASIDE_TAGS or (
        node.tag not in ("html", "body", "article", "main") and any(map(_marks_aside, node.names))
    )


class Shape:
    """A node for alignment: siblings with the same key are one repeated node."""

    __slots__ = ("texts", "children", "size")

    def __init__(self, nodes: list[Node], depth: int = 0):
        self.texts: list[str] = []
        groups: dict[str, list[Node]] = {}
        queue = deque(chain.from_iterable(n.children for n in nodes))
        while queue:
            child = queue.popleft()
            if isinstance(child, str):
                if child.strip():
                    self.texts.append(child.strip())
            elif not beside_article(child):
                if depth < ALIGNED_DEPTH:
                    groups.setdefault(child.key, []).append(child)
                else:
                    queue.extend(child.children)
        self.children = {key: Shape(group, depth + 1) for key, group in groups.items()}
        #: Characters of text in the node and below.
        self.size = sum(map(len, self.texts)) + sum(c.size for c in self.children.values())


class Match(NamedTuple):
    """The largest ordered alignment of two nodes: aligned nodes in all, and the aligned children."""

    size: int
    left: Shape
    right: Shape
    children: dict[str, Match]


def match_trees(a: Shape, b: Shape) -> Match:
    """Simple tree matching: children align in order, nodes only with nodes of the same key."""
    left, right = list(a.children), list(b.children)
    inner = {key: match_trees(a.children[key], b.children[key]) for key in left if key in b.children}
    if list(inner) == [key for key in right if key in inner]:
        return Match(1 + sum(m.size for m in inner.values()), a, b, inner)
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, key in enumerate(left):
        for j, other in enumerate(right):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + (inner[key].size if key == other else 0))
    pairs, i, j = {}, len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs[left[i]] = inner[left[i]]
    return Match(best[-1][-1] + 1, a, b, pairs)


def varying_text(match: Match, path: str, found: dict[str, int]) -> int:
    """Characters of the left page that the right one lacks at their place, added up by element path.

    Text in elements without a partner varies too; it counts for the element around them.
    """
    same = set(match.right.texts)
    total = sum(len(t) for t in match.left.texts if t not in same)
    for key, child in match.left.children.items():
        aligned = match.children.get(key)
        total += varying_text(aligned, f"{path}/{key}", found) if aligned else child.size
    if path.rpartition("/")[2].partition(".")[0] in _REGION_TAGS:
        found[path] += total
    return total


def content_region(varying: dict[str, int]) -> str | None:
    """The innermost element with all of the varying text; an article or main element with most of it goes first."""
    most = max(varying.values(), default=0)
    if not most:
        return None
    named = [p for p, n in varying.items() if n >= 0.5 * most and re.search(r"/(article|main)\Z", p)]
    return max(named or [p for p, n in varying.items() if n == most], key=lambda p: (p.count("/"), p))


def _find(root: Node, path: list[str]) -> list[Node]:
    nodes = [root]
    for key in path:
        nodes = [c for n in nodes for c in n.children if isinstance(c, Node) and c.key == key]
    return nodes


def _first(root: Node, tag: str) -> list[Node]:
    """The outermost elements ``tag``, outside the parts beside the article."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag == tag:
            found.append(node)
        else:
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not beside_article(c))
    return found


def _blocks(node: Node) -> Iterator[str]:
    """The texts of the blocks in ``node``, in page order, empty ones included."""
    block: list[str] = []
    stack: list[Node | str | None] = [None, *reversed(node.children)]
    while stack:
        child = stack.pop()
        if child is None:
            yield " ".join("".join(block).split())
            block = []
        elif isinstance(child, str):
            block.append(child)
        elif child.tag == "br":
            block.append(" ")
        elif not beside_article(child):
            if child.tag in INLINE:
                stack.extend(reversed(child.children))
            else:
                stack += [None, *reversed(child.children), None]


def main_text(page: str | None, region: str | None = None) -> str:
    """The article's blocks joined by empty lines.

    ``region`` is the path of the host's content element.  A page without it, or of a host
    without a wrapper, is searched for article or main elements, else taken whole.
    """
    root = parse_html(page or "")
    nodes = _find(root, region.split("/")[1:]) if region else []
    nodes = nodes or _first(root, "article") or _first(root, "main") or [root]
    return "\n\n".join(text for node in nodes for text in _blocks(node) if text)


# Page text that a task keeps to align later pages with, one page per host.
HELD_CHARACTERS = 1 << 25
_VOTES = "host string, path string, chars long, html string"


def _votes(host: str, varying: dict[str, int]) -> Iterator[tuple]:
    return ((host, path, chars, None) for path, chars in varying.items())


def _rows(rows, names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _align_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ["host", "path", "chars", "html"], [pa.string(), pa.string(), pa.int64(), pa.string()]
    held, last = 0, {}
    varying: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = page.as_py()
            shape = Shape([parse_html(page)])
            if host in last:
                varying_text(match_trees(shape, last[host][0]), "", varying[host])
                held -= len(last[host][1])
            last[host] = (shape, page)
            held += len(page)
            if held > HELD_CHARACTERS:
                held = 0
                yield _rows([r for h in last for r in [*_votes(h, varying[h]), (h, None, 0, last[h][1])]], names, types)
                last.clear()
                varying.clear()
    for host, (_, page) in last.items():
        yield _rows([*_votes(host, varying[host]), (host, None, 0, page)], names, types)


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One content region per host, from rows sorted by host."""
    host, last, varying = None, None, defaultdict(int)

    def region() -> pa.RecordBatch:
        return _rows([(host, content_region(varying))], ["wrapper_host", "region"], [pa.string(), pa.string()])

    for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
        if row["host"] != host:
            if host is not None:
                yield region()
            host, last, varying = row["host"], None, defaultdict(int)
        if row["path"] is not None:
            varying[row["path"]] += row["chars"]
        elif row["html"] is not None:
            shape = Shape([parse_html(row["html"])])
            if last is not None:
                varying_text(match_trees(shape, last), "", varying)
            last = shape
    if host is not None:
        yield region()


def page_host(url):
    """Host of an address in lower case; '' where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Per host of ``pages`` (``url``, ``html``): the path of its content element, NULL if nothing varies."""
    known = pages.select(page_host(F.col("url")).alias("host"), "html").where("html is not null")
    votes = known.mapInArrow(_align_in_task, _VOTES)
    return votes.repartition("host").sortWithinPartitions("host", "path", "html").mapInArrow(
        _induce, "wrapper_host string, region string"
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages``: ``page_id``, ``url`` and ``text``.

    NULL or empty pages have an empty text; pages without an address form a host of their
    own; repeated rows give repeated rows.  Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), r.as_py()) for h, r in zip(batch.column("html"), batch.column("region"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    source = pages.select("page_id", "url", "html", page_host(F.col("url")).alias("host"))
    schema = source.select("page_id", "url").schema.add("text", "string")
    return (
        source.join(induce_wrappers(pages), F.col("host") == F.col("wrapper_host"), "left")
        .select("page_id", "url", "html", "region")
        .mapInArrow(extract, schema)
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
