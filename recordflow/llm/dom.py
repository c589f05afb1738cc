"""Block structure of HTML: a tree of block elements with text runs as leaves."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Attributes up to the end of a tag.  As in browsers, a quote only opens a value right after ``=``;
#: anywhere else, as in ``title=Ann's``, it is an ordinary character.
_REST = r"(?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)|[^>])*+"
#: The content of ``hidden`` elements is never running text of the page.  Custom elements such as
#: ``<svg-icon>`` are none of them, and an ``<svg/>`` that closes itself has no content.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_REST}(?<=/)>"
    rf"|<(?P<hidden>script|style|template|noscript|title|textarea|select|button|svg|iframe|object)(?=[\s/>]){_REST}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>{_REST})>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"(?:^|[\s\"'/])(class|id|role|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: An element that starts ends an open one of these kinds, up to the container given.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass
class Tree:
    """Nodes in page order, each after its parent; a node has a tag or, as a leaf, text."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    label: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: list[float] = field(default_factory=list)
    length: int = 0  # of all text

    def add(self, parent: int, tag: str, names: str = "", label: str = "", text: str = "", linked: float = 0.0) -> int:
        for column, value in zip((self.parent, self.tag, self.names, self.label, self.text, self.linked), (parent, tag, names, label, text, linked)):
            column.append(value)
        self.length += len(text)
        return len(self.tag) - 1


def parse(page: str) -> Tree:
    """Tree of a page.  Markup errors never fail: ends without a start are ignored, open elements end with the page.

    Character references are decoded and white space in a run becomes one blank.
    """
    tree = Tree()
    stack = [tree.add(-1, "html")]
    run: list[str] = []
    links = in_link = 0
    at = 0

    def flush() -> None:
        nonlocal links
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                tree.add(stack[-1], "", label=tree.label[stack[-1]], text=text, linked=min(1.0, links / len(text)))
            run.clear()
            links = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            run.append(page[at:found.start()])
            links += in_link * (found.start() - at)
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            run.append(" ")
        elif tag == "a":
            in_link = not found["end"]
        elif tag == "hr":
            flush()
        elif tag in BLOCKS:
            flush()
            if found["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if tree.tag[stack[i]] == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            if tree.tag[stack[-1]] == "p":
                stack.pop()
            kinds, within = _ENDS.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1):
                if tree.tag[stack[i]] in within:
                    break
                if tree.tag[stack[i]] in kinds:
                    del stack[i:]
                    break
            names, label = [], tree.label[stack[-1]]
            if found["rest"]:
                for name, *values in _NAMES.findall(found["rest"]):
                    if name.lower() == "data-label":
                        label = "".join(values)
                    else:
                        names.append("".join(values).lower())
            stack.append(tree.add(stack[-1], tag, " ".join(names), label))
    if at < len(page):
        run.append(page[at:])
    flush()
    return tree
