"""Reading HTML pages into trees of the block elements that hold text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new line of text.  All others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody tfoot thead tr ul".split())
# Elements whose content is not text of the page.
HIDDEN = frozenset(
    "audio button canvas datalist iframe math noscript object option script select style svg template textarea title "
    "video".split())
# Elements in which only their own end tag counts.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Inline elements with a gap before and after them.
SPACED = frozenset("br td th img input".split())
# A start tag closes an open element of these kinds, unless one of the others lies between them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
}
AROUND_PARAGRAPH = {"td", "th", "caption"}
# A comment, declaration or tag.  A ">" in quotes doesn't end a tag, unless the quotes aren't closed.
TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>
    |<(?P<start>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^"'>]++|"[^"]*"|'[^']*')*+|[^>]*)>
    |</(?P<end>[a-zA-Z][^\s/>]*)[^>]*>""", re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Tree:
    """Elements and texts of a page in page order; an element comes before what it holds.

    ``parent`` is -1 at the top.  ``text`` is empty for elements.
    """

    parent: list[int] = field(default_factory=list)
    traits: list[list[str]] = field(default_factory=list)
    text: list[str] = field(default_factory=list)

    def add(self, parent: int, traits: list[str], text: str = "") -> int:
        self.parent.append(parent)
        self.traits.append(traits)
        self.text.append(text)
        return len(self.parent) - 1


@dataclass(slots=True)
class _Open:
    """An element that hasn't ended.  Its node is made once it turns out to hold text."""

    tag: str
    traits: list[str]
    hidden: bool
    linked: bool
    node: int = -1


def _text_traits(text: str, linked: int, tag: str) -> list[str]:
    share = linked / len(text)
    return ["text", f"text in {tag}", f"text length {min(len(text), 4000).bit_length() // 2}",
            "text linked" if share > 0.5 else "text partly linked" if share else "text not linked",
            "text ends" if text[-1] in ".!?…:;\"”»)" else "text breaks off"]


class _Reader:
    """Builds the tree while tags and texts are handed over in page order."""

    def __init__(self) -> None:
        self.tree = Tree()
        self.open = [_Open("html", ["tag html"], False, False)]
        self.counts = defaultdict(int)
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        """Store the text gathered since the last block began or ended."""
        if not self.pieces:
            return
        text = " ".join("".join(self.pieces).split())
        if text:
            place = len(self.open) - 1
            while place and self.open[place].tag not in BLOCKS:
                place -= 1
            block = self.open[place]
            self.tree.add(self._node(place), _text_traits(text, self.linked, block.tag), text)
        self.pieces, self.linked = [], 0

    def _node(self, place: int) -> int:
        """The node of an open block; it and those around it are made where they are missing."""
        first = place
        while first >= 0 and self.open[first].node < 0:
            first -= 1
        node = self.open[first].node if first >= 0 else -1
        for element in self.open[first + 1:place + 1]:
            if element.tag in BLOCKS or element is self.open[0]:
                node = element.node = self.tree.add(node, element.traits)
        return node

    def close_from(self, place: int) -> None:
        ended = self.open[place:]
        if any(e.tag in BLOCKS for e in ended):
            self.end_block()
        for element in ended:
            self.counts[element.tag] -= 1
        del self.open[place:]

    def close_last(self, tags: Collection[str], within: Collection[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        if any(self.counts[t] for t in tags):
            for place in range(len(self.open) - 1, 0, -1):
                tag = self.open[place].tag
                if tag in tags:
                    self.close_from(place)
                    return
                if tag in within:
                    return

    def start(self, tag: str, written: str) -> None:
        """A start tag; ``written`` is what follows its name."""
        if tag == "html":
            return
        if tag in BLOCKS:
            self.close_last(("p",), AROUND_PARAGRAPH)
        if tag in CLOSES:
            self.close_last(*CLOSES[tag])
        if tag in BLOCKS:
            self.end_block()
        elif tag in SPACED:
            self.pieces.append(" ")
        if tag in VOID:
            return
        above = self.open[-1]
        hidden, traits = above.hidden or tag in HIDDEN, [f"tag {tag}"]
        if written:
            attributes = {name.lower(): unescape(a or b or c) for name, a, b, c in reversed(ATTRIBUTE.findall(written))}
            hidden = hidden or "hidden" in attributes or bool(INVISIBLE.search(attributes.get("style", "")))
            named = " ".join(attributes.get(a, "") for a in ("class", "id", "role"))
            traits += sorted({f"name {w.lower().removesuffix('s')}" for w in NAMES.findall(named)})
        self.open.append(_Open(tag, traits, hidden, above.linked or tag == "a"))
        self.counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag in SPACED:
            self.pieces.append(" ")
        if tag != "body":  # what follows still belongs to the page
            # An inline element doesn't end the block around it.
            self.close_last((tag,), () if tag in BLOCKS else BLOCKS)

    def say(self, text: str) -> None:
        element = self.open[-1]
        if text and not element.hidden:
            self.pieces.append(unescape(text))
            if element.linked:
                self.linked += len(text)


def read_page(html: str | None) -> Tree:
    """The tree of a page's visible text.

    White space inside a block becomes one space, character references are
    decoded, and blocks without text are left out.  Unclosed and misplaced tags are
    put right much as browsers do.
    """
    html, reader, at = html or "", _Reader(), 0
    while tag := TAG.search(html, at):
        reader.say(html[at:tag.start()])
        at = tag.end()
        if name := tag["start"]:
            name = name.lower()
            reader.start(name, tag["rest"])
            if name in RAW:
                close = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                at = close.start() if close else len(html)
        elif name := tag["end"]:
            reader.end(name.lower())
    reader.say(html[at:])
    reader.end_block()
    return reader.tree
