"""A small tree of an HTML page: elements, their class and id words, and their text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|title|iframe|noscript)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_DIGIT = re.compile(r"\d")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Elements that an opening tag of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
          "th": {"tr", "table"}, "option": {"select"}}


@dataclass(slots=True)
class Node:
    """An element; ``children`` holds texts and elements in page order."""

    tag: str
    names: tuple[str, ...] = ()
    children: list = field(default_factory=list)

    @property
    def key(self) -> str:
        """The tag, with the names that other pages of a site are likely to share.

        Names with digits often number the page; those of the article and the body describe it.
        """
        if not self.names or self.tag in ("html", "body", "main", "article"):
            return self.tag
        return ".".join([self.tag, *(n.replace("/", "") for n in self.names if not _DIGIT.search(n))])


def _close(stack: list[Node], opened: Counter, tags: set[str], within: set[str]) -> None:
    """Close the innermost open element of ``tags`` unless one of ``within`` stands inside it.

    ``opened`` counts the open elements by tag.
    """
    if not any(opened[t] for t in tags):
        return
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            opened.subtract(n.tag for n in stack[depth:])
            del stack[depth:]
            return
        if stack[depth].tag in within:
            return


def parse_html(page: str) -> Node:
    """The page's tree; missing and surplus end tags are mended as browsers do.

    Comments, scripts, styles and other elements without visible text are left out.
    """
    root = Node("")
    stack, opened, at = [root], Counter(), 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].children.append(html.unescape(page[at : token.start()]))
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            _close(stack, opened, {tag}, set())
            continue
        if tag not in INLINE:
            _close(stack, opened, {"p"}, {"button", "td", "th", "table", "object"})
        if tag in _ENDS:
            _close(stack, opened, _ENDS[tag], _HOLDS[tag])
        names = tuple(sorted({w.lower() for m in _NAMES.finditer(token[4]) for w in (m[1] or m[2] or m[3] or "").split()}))
        node = Node(tag, names)
        stack[-1].children.append(node)
        if tag not in _VOID:
            stack.append(node)
            opened[tag] += 1
    if at < len(page):
        stack[-1].children.append(html.unescape(page[at:]))
    return root
