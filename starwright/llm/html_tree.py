"""Parse HTML into a tree of block elements with text nodes as leaves. Malformed markup is repaired and never raises."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

TEXT = "#text"

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary th ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article center details div fieldset hgroup main section table td tr".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MAX_DEPTH = 100
_MAX_OPEN_INLINE = 300
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
# Fast path: most tags match these simple patterns and can bypass the general parser.
_COMMON_TAGS = "|".join(
    sorted(BLOCK_TAGS | {"a", "b", "br", "em", "i", "span", "strong"})
)
_PLAIN_START_TAG = re.compile(rf'<({_COMMON_TAGS})(?: href="[^"<>]*")?>')
_PLAIN_END_TAG = re.compile(rf"</({_COMMON_TAGS})>")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Classes such as has-sidebar or tag-social describe an element's state or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(r"(has|with|no|is|tag|category)[-_]")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text node (tag ``TEXT``) whose ``text`` has ``linked`` characters inside links.

    ``label`` combines the tag with the first class or the id, with digits removed.
    """

    tag: str
    label: str
    is_furniture: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse_html(html: str) -> Node:
    """Parse a page into a tree of visible, non-empty blocks, decoding entities and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


class _TreeBuilder(HTMLParser):
    """Build a ``Node`` tree. Blocks nested beyond ``_MAX_DEPTH`` are flattened into their deepest retained ancestor."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Node("html", "html")
        self._blocks = [self.root]
        self._open: list[tuple[str, bool, bool]] = (
            []
        )  # Stack of open elements: (tag, has_node, hides_text).
        self._open_tags: Counter[str] = Counter()
        self._hiding = 0
        self._run: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._hiding:
            self._end_run()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in BLOCK_TAGS
        if is_block:
            if self._open_tags.get("p"):
                self._end_implied({"p"}, CONTAINER_TAGS | IGNORED_TAGS)
            if tag in IMPLIED_END_TAGS:
                self._end_implied(*IMPLIED_END_TAGS[tag])
        elif tag == "a":
            self._end_implied({"a"}, BLOCK_TAGS)
        name, is_boilerplate, is_hidden = (
            _parse_attributes(dict(attrs)) if attrs else ("", False, False)
        )
        hides_text = tag in IGNORED_TAGS or is_hidden or is_boilerplate and not is_block
        has_node = (
            is_block
            and not hides_text
            and not self._hiding
            and len(self._blocks) < _MAX_DEPTH
        )
        if is_block and not self._hiding:
            self._end_run()
        if has_node:
            self._blocks.append(
                Node(
                    tag,
                    f"{tag}.{name}" if name else tag,
                    is_boilerplate or tag in BOILERPLATE_TAGS,
                )
            )
        self._open.append((tag, has_node, hides_text))
        self._open_tags[tag] += 1
        self._hiding += hides_text

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in IGNORED_TAGS:
            while self._open_tags[tag] and self._end_element() != tag:
                pass
        elif not self._end_implied({tag}, BLOCK_TAGS) and self._open_tags[tag]:
            self._forget_inline(tag)

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._run.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_starttag(self, i: int) -> int:
        if match := _PLAIN_START_TAG.match(self.rawdata, i):
            self.handle_starttag(match[1], [])
            return match.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        if match := _PLAIN_END_TAG.match(self.rawdata, i):
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        return j  # Line numbers are never used, so skip tracking them.

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        if not _UNFINISHED_MARKUP.match(
            self.rawdata
        ):  # A truncated page may end inside a tag or comment.
            super().close()
        while self._open:
            self._end_element()
        self._end_run()

    def _end_implied(self, tags: set[str], boundary_tags: set[str]) -> bool:
        if any(map(self._open_tags.get, tags)):
            for count, (tag, _, _) in zip(
                range(1, _MAX_OPEN_INLINE), reversed(self._open)
            ):
                if tag in tags:
                    return all([self._end_element() for _ in range(count)])
                if tag in boundary_tags:
                    break
        return False

    def _forget_inline(self, tag: str) -> None:
        """Close an inline element without closing the blocks opened inside it."""
        for index in range(
            len(self._open) - 1, max(len(self._open) - _MAX_OPEN_INLINE, -1), -1
        ):
            if self._open[index][0] == tag:
                self._hiding -= self._open.pop(index)[2]
                self._open_tags[tag] -= 1
                return

    def _end_element(self) -> str:
        tag, has_node, hides_text = self._open.pop()
        self._open_tags[tag] -= 1
        self._hiding -= hides_text
        if tag in BLOCK_TAGS and not self._hiding:
            self._end_run()
        if has_node and (node := self._blocks.pop()).children:
            self._blocks[-1].children.append(node)
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._blocks[-1].children.append(
                    Node(TEXT, TEXT, text=text, linked=min(self._linked, len(text)))
                )
            self._run, self._linked = [], 0


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[str, bool, bool]:
    """Return ``(name, is_boilerplate, is_hidden)`` based on an element's attributes."""
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    is_hidden = "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )
    return *_parse_names(names), is_hidden


@lru_cache(maxsize=1 << 12)
def _parse_names(names: str) -> tuple[str, bool]:
    structural_names = [
        name for name in names.split() if not _DESCRIPTIVE_CLASS.match(name)
    ]
    words = [
        [word.lower() for word in _NAME_WORDS.findall(name)]
        for name in structural_names
    ]
    return "-".join(words[0] if words else []), any(
        map(BOILERPLATE_WORDS.intersection, words)
    )
