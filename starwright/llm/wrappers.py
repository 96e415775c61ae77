"""Wrapper induction: learn a site's template from its pages and use it to extract their articles.

A slot whose text is constant across the site's articles is part of the template. The varying slots are content, and
the article is the subtree where their prose is usually concentrated. To locate it, each page's tree is aligned with
the wrapper by simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs", 1991), and
unmatched nodes are inserted into the wrapper (Zhai and Liu, 2005).

Menus, adverts and comments also vary, so link text and elements flagged as boilerplate do not count as prose.
A page with no other pages to compare against is extracted using these heuristics alone.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain, dropwhile, filterfalse
from statistics import fmean

from xxhash import xxh3_64_intdigest

from starwright.llm.html_tree import PROSE_TAGS, TEXT, Node

CONSTANT_SHARE = 0.8
MIN_PAGES_FOR_OPTIONAL_TEMPLATE = 3
# The root path shared by all pages, and the wildcard value used to count a path regardless of its content.
ROOT_PATH = ANY_VALUE = 0

_MAIN_PROSE_SHARE = 0.8
_OPENING_CHARACTERS = 300
_MAX_BYLINE_LENGTH = 80
_MAX_UNCOLLAPSED_SIBLINGS = 8
_LAYOUT_TAGS = frozenset({"div", "table", "tr", "td"})
_LANDMARK_TAGS = frozenset({"article", "main", "h1"})
_LANDMARK_BONUS = 4
_DOMINANT_SHARE = 0.6
_OWN_PROSE_SHARE = 0.15
_LINK_LIST_SHARE = 0.7
_BODY_TEXT_TAGS = frozenset({"p", "pre", "blockquote", TEXT})


@dataclass(eq=False)
class Slot:
    """A position in a site's layout, with the nodes that fill it, keyed by page number.

    Paragraphs, list items and other repeated siblings are collapsed into one slot, so that articles of any length
    have the same structure.
    """

    label: str
    fillers: dict[int, list[Node]]
    children: list[Slot] = field(default_factory=list)

    @classmethod
    def of(cls, page: int, nodes: list[Node]) -> Slot:
        """Build the layout tree for nodes of one page that share a label."""
        children = [child for node in nodes for child in node.children]
        if all(child.tag == TEXT for child in children):
            return cls(
                nodes[0].label,
                {page: nodes},
                [cls(TEXT, {page: children})] if children else [],
            )
        counts = Counter(child.label for child in children)
        groups = {}
        for child in children:
            is_layout = (
                child.label in _LAYOUT_TAGS
                and counts[child.label] <= _MAX_UNCOLLAPSED_SIBLINGS
            )
            groups.setdefault(
                child if is_layout and len(nodes) == 1 else child.label, []
            ).append(child)
        return cls(
            nodes[0].label,
            {page: nodes},
            [cls.of(page, group) for group in groups.values()],
        )

    @property
    def sample(self) -> Node:
        """The first node that filled the slot."""
        return next(iter(self.fillers.values()))[0]

    def absorb(self, other: Slot, alignment: Alignment) -> None:
        """Merge an aligned layout into this one, inserting its unmatched slots before the next matched slot."""
        self.fillers |= other.fillers
        merged, self_start, other_start = [], 0, 0
        for i, j, child_alignment in alignment:
            self.children[i].absorb(other.children[j], child_alignment)
            merged += [
                *self.children[self_start:i],
                *other.children[other_start:j],
                self.children[i],
            ]
            self_start, other_start = i + 1, j + 1
        self.children = [
            *merged,
            *self.children[self_start:],
            *other.children[other_start:],
        ]


Alignment = list[tuple[int, int, "Alignment"]]


def simple_tree_matching(left: Slot, right: Slot) -> tuple[int, Alignment]:
    """Return the size and child alignment of the maximum matching of two trees that preserves depth and order.

    The roots must have the same label. Equal texts count twice, which breaks ties between unnamed blocks.
    """
    if not left.children or not right.children:
        return 1 + (left.sample.text == right.sample.text), []
    # For each prefix of ``right.children``: the best size so far and its pairs, as a linked list in reverse order.
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(right.children) + 1)
    right_labels = {child.label for child in right.children}
    for i, left_child in enumerate(left.children):
        if left_child.label not in right_labels:
            continue
        prev_best, best = best, best.copy()
        for j, right_child in enumerate(right.children):
            candidate = (
                best[j] if best[j][0] > prev_best[j + 1][0] else prev_best[j + 1]
            )
            if left_child.label == right_child.label:
                size, child_alignment = simple_tree_matching(left_child, right_child)
                if prev_best[j][0] + size > candidate[0]:
                    candidate = (
                        prev_best[j][0] + size,
                        ((i, j, child_alignment), prev_best[j][1]),
                    )
            best[j + 1] = candidate
    (size, link), pairs = best[-1], []
    while link:
        pair, link = link
        pairs.append(pair)
    return size + 1, pairs[::-1]


# A slot's path hash, paired with the hash of a value it contains.
Mark = tuple[int, int]


class Page:
    """Features computed from a single page: its article fingerprint and the content of each slot."""

    def __init__(self, root: Node, page_number: int = 0):
        self.root, self._number = root, page_number
        self.prose: dict[Node, int] = {}
        self.landmarks: set[Node] = set()
        self._contents: dict[Node, int] = {}
        self._marks: dict[Node, list[Mark]] = {}
        _unmark_layout_containers(root)
        self._measure(root)
        self.layout = Slot.of(page_number, [root])
        self._mark(self.layout, ROOT_PATH, ROOT_PATH)

    def story(self) -> int:
        """Fingerprint the article by its titles and key lines, so duplicates match regardless of boilerplate."""
        container = self._main_path[-1]
        titles = [node for node in self.prose if node.tag == "h1"]
        lines = self._opening(container) or self._longest_lines(container)
        return _stable_hash(*map(self._contents.get, [*titles, *lines]))

    def evidence(self) -> dict[Mark, bool]:
        """Map each of the page's marks to whether it occurs outside the main prose."""
        main_nodes = self._main_prose()
        outside_main = {(ROOT_PATH, ANY_VALUE): False}
        for node, marks in self._marks.items():
            for path, value in marks:
                outside_main[path, ANY_VALUE] = False
                outside_main[path, value] = (
                    outside_main.get((path, value), False) or node not in main_nodes
                )
        return outside_main

    def fixed_lines(self, constants: Container[Mark]) -> list[Node]:
        """Return the lines that appear in the same slot on nearly all pages of the site."""
        return [
            node
            for node in self._marks
            if node.tag == TEXT and self._is_constant(node, constants)
        ]

    def template(self, slot: Slot, constants: Container[Mark]) -> Iterator[Node]:
        """Yield the site template nodes under a slot of ``layout``. None of them contains a landmark."""
        groups = {
            child: nodes for child in slot.children if (nodes := self._counted(child))
        }
        varying = [
            child
            for child, nodes in groups.items()
            if not all(self._is_constant(n, constants) for n in nodes)
        ]
        # Keep an article's plain paragraphs even if many articles repeat them.
        content_labels = {child.label for child in varying} | PROSE_TAGS | {TEXT}
        for child, nodes in groups.items():
            if child.label not in content_labels:
                yield from nodes
        for child in varying:
            yield from self.template(child, constants)

    def _measure(self, node: Node) -> None:
        if node.tag == TEXT:
            self.prose[node], self._contents[node] = len(
                node.text
            ) - node.linked, _stable_hash(node.text)
            return
        content_nodes = [child for child in node.children if not child.is_furniture]
        for child in content_nodes:
            self._measure(child)
        self.prose[node] = sum(map(self.prose.get, content_nodes))
        child_hashes = [
            self._contents[child] for child in content_nodes if self.prose[child]
        ]
        self._contents[node] = (
            child_hashes[0] if len(child_hashes) == 1 else _stable_hash(child_hashes)
        )
        if node.tag in _LANDMARK_TAGS or not self.landmarks.isdisjoint(content_nodes):
            self.landmarks.add(node)

    def _counted(self, slot: Slot) -> list[Node]:
        return [node for node in slot.fillers[self._number] if node in self.prose]

    def _mark(self, slot: Slot, by_label: int, by_position: int) -> None:
        """Record the marks of the nodes under ``slot``.

        Unnamed siblings get two paths: the positional path distinguishes them, and the label path stays stable
        when a block is inserted.
        """
        siblings: dict[str, list[Slot]] = {}
        for child in slot.children:
            siblings.setdefault(child.label, []).append(child)
        for child in slot.children:
            label, nodes = child.label, self._counted(child)
            if not nodes:
                continue
            paths = _hash_paths(
                by_label,
                by_position,
                label,
                siblings[label].index(child),
                len(siblings[label]),
            )
            if label == TEXT:
                self._marks |= {
                    node: [(path, self._contents[node]) for path in set(paths)]
                    for node in nodes
                }
                continue
            if label not in PROSE_TAGS and self.landmarks.isdisjoint(nodes):
                value = _stable_hash(*map(self._contents.get, nodes))
                self._marks |= dict.fromkeys(
                    nodes, [(path, value) for path in set(paths)]
                )
            self._mark(child, *paths)

    def _is_constant(self, node: Node, constants: Container[Mark]) -> bool:
        if node in self._marks:
            return any(mark in constants for mark in self._marks[node])
        prose_children = (child for child in node.children if self.prose.get(child))
        return node not in self.landmarks and all(
            self._is_constant(child, constants) for child in prose_children
        )

    @cached_property
    def _main_path(self) -> list[Node]:
        """The path from the root to the container that is tagged as the article or holds most of the prose."""
        path, min_share = [self.root], (
            _MAIN_PROSE_SHARE if self.landmarks else _DOMINANT_SHARE
        )
        while True:
            children = [
                child
                for child in path[-1].children
                if self.prose.get(child) and child.tag != "h1"
            ]
            scores = {
                child: self.prose[child] * _LANDMARK_BONUS ** (child in self.landmarks)
                for child in children
            }
            min_score = min_share * sum(scores.values())
            containers = [
                child
                for child in children
                if child.tag not in PROSE_TAGS and child.tag != TEXT
            ]
            if (
                len(
                    candidates := [
                        child for child in containers if self._holds_article(child)
                    ]
                )
                != 1
            ):
                candidates = [
                    child for child in containers if scores[child] >= min_score
                ]
            if not candidates:
                return path
            path += candidates

    def _opening(self, container: Node) -> list[Node]:
        """Return the opening paragraphs from the first landmark on, or none if too short to identify the article."""
        lines, remaining_chars = [], _OPENING_CHARACTERS
        for node in dropwhile(
            lambda n: n.tag not in _LANDMARK_TAGS,
            filter(self.prose.get, container.walk()),
        ):
            if node.tag == TEXT and self.prose[node] > _MAX_BYLINE_LENGTH:
                lines.append(node)
                if (remaining_chars := remaining_chars - self.prose[node]) <= 0:
                    return lines
        return []

    def _longest_lines(self, container: Node) -> list[Node]:
        """Return the fewest lines that cover nearly all of the container's prose."""
        lines = []
        remaining_chars = _MAIN_PROSE_SHARE * self.prose[container]
        for node in sorted(
            filter(self.prose.get, container.walk()), key=self.prose.get, reverse=True
        ):
            if node.tag == TEXT and remaining_chars > 0:
                lines.append(node)
                remaining_chars -= self.prose[node]
        return lines

    def _holds_article(self, node: Node) -> bool:
        if node not in self.landmarks:
            return False
        return node.tag in ("article", "main") or any(
            map(self._holds_article, node.children)
        )

    def _main_prose(self) -> set[Node]:
        """Return the article's containers and body text, or an empty set if prose accompanies the title elsewhere."""
        *outer, inner = path = self._main_path
        skipped = [
            child
            for node in outer
            for child in node.children
            if child in self.landmarks and child not in path
        ]
        titles = [
            n
            for child in skipped
            for n in child.walk()
            if n.tag == "h1" and n in self.prose
        ]
        if not outer or sum(map(self.prose.get, skipped)) > sum(
            map(self.prose.get, titles)
        ):
            return set()
        return {
            *path,
            *[
                n
                for child in inner.children
                if child.tag in _BODY_TEXT_TAGS
                for n in child.walk()
            ],
        }


def find_constant_marks(pages: Sequence[Page]) -> set[Mark]:
    """Return the marks shared by nearly all articles with their path, excluding those found only in the main prose.

    Pages are deduplicated by article fingerprint first, since duplicates would make an article look constant.
    """
    articles: dict[int, list[tuple[Mark, bool]]] = {}
    for page in pages:
        fingerprint = page.story()
        evidence = sorted(page.evidence().items())
        articles[fingerprint] = min(evidence, articles.get(fingerprint, evidence))
    counts = Counter(mark for mark, _ in chain(*articles.values()))
    min_pages = max(2, min(len(articles), MIN_PAGES_FOR_OPTIONAL_TEMPLATE))
    totals = {
        mark: counts[mark[0], ANY_VALUE]
        for mark, outside_main in chain(*articles.values())
        if outside_main
    }
    return {
        mark
        for mark, total in totals.items()
        if total >= min_pages and counts[mark] >= CONSTANT_SHARE * total
    }


class Wrapper:
    """An article extractor induced by aligning the ``pages`` of one site and scoring their nodes.

    ``constants`` are the constant marks of the whole site. If omitted, they are computed from ``pages`` alone.
    """

    def __init__(self, pages: Sequence[Node], constants: Container[Mark] | None = None):
        self._pages = pages
        analysed = [Page(page, page_number) for page_number, page in enumerate(pages)]
        constants = find_constant_marks(analysed) if constants is None else constants
        self._prose = {
            node: length for page in analysed for node, length in page.prose.items()
        }
        self._landmarks = {node for page in analysed for node in page.landmarks}
        self._template = {
            node for page in analysed for node in page.template(page.layout, constants)
        }
        self._fixed_lines = {
            node for page in analysed for node in page.fixed_lines(constants)
        }
        self._witnesses = set(
            {
                page.story(): page_number for page_number, page in enumerate(analysed)
            }.values()
        )
        self.root, *layouts = [page.layout for page in analysed]
        for layout in layouts:
            self.root.absorb(layout, simple_tree_matching(self.root, layout)[1])
        self._fresh: dict[Node, int] = defaultdict(int)
        self._weights: dict[Node, float] = {}
        self._weigh(self.root)

    @cached_property
    def texts(self) -> list[str]:
        """The article text of each page, with one block per line."""
        return [
            "\n".join(line.text for line in self._article(page)) for page in self._pages
        ]

    def _weigh(self, slot: Slot) -> None:
        """Recursively weight each slot's nodes by the slot's mean length of non-template prose."""
        prose_nodes = list(filter(self._prose.get, chain(*slot.fillers.values())))
        if not prose_nodes:
            return
        for child in slot.children:
            self._weigh(child)
        get_length = self._fresh.__getitem__
        for node in prose_nodes:
            if node not in self._template and node not in self._fixed_lines:
                self._fresh[node] = (
                    self._prose[node]
                    if node.tag == TEXT
                    else sum(map(get_length, node.children))
                )
        lengths = {
            page: sum(map(get_length, nodes)) for page, nodes in slot.fillers.items()
        }
        mean_length = fmean(
            [lengths[page] for page in lengths.keys() & self._witnesses]
            or lengths.values()
        )
        for page, nodes in slot.fillers.items():
            self._weights |= {
                node: mean_length * self._fresh[node] / max(lengths[page], 1)
                for node in nodes
            }

    def _article(self, page: Node) -> list[Node]:
        """Return the lines of the innermost article container, prepending the nearest title if it has none."""
        node, titles = page, []
        while node.tag != "article" and (inner := self._story_container(node)):
            preceding = [
                child
                for child in node.children[: node.children.index(inner)]
                if child in self._landmarks
            ]
            titles += [title for child in preceding for title in self._titles(child)]
            node = inner
        blocks = [
            *([] if any(self._titles(node)) else titles[-1:]),
            *self._without_discussion(node),
        ]
        lines = [line for block in blocks for line in self._lines(block)]
        # If no container isolates the article, treat site-wide constant lines as boilerplate.
        return (
            [line for line in lines if line not in self._fixed_lines]
            if node is page
            else lines
        )

    def _story_container(self, node: Node) -> Node | None:
        """Return the child tagged as the article, or the dominant child if choosing it keeps the body text."""
        children = [
            child
            for child in node.children
            if not child.is_furniture and child not in self._template
        ]
        containers = [
            child
            for child in children
            if child.tag not in PROSE_TAGS and child.tag != TEXT
        ]
        if (
            len(
                tagged := [
                    child for child in containers if child.tag in ("article", "main")
                ]
            )
            == 1
        ):
            return tagged[0]
        weights = {
            child: self._weights.get(child, 0)
            for child in children
            if child.tag != "h1"
        }
        scores = {
            child: weight * _LANDMARK_BONUS ** (child in self._landmarks)
            for child, weight in weights.items()
        }
        best = max(containers, key=scores.get, default=None)
        if (
            best is None
            or self._has_running_text(node)
            or scores[best] <= _DOMINANT_SHARE * sum(scores.values())
        ):
            return None
        is_repeated = (
            best.label not in _LAYOUT_TAGS
            and sum(child.label == best.label for child in containers) > 1
        )
        is_fragment = is_repeated and (
            best.tag == "section" or best not in self._landmarks
        )
        return None if is_fragment else best

    def _has_running_text(self, node: Node) -> bool:
        body_weight = sum(
            self._weights.get(child, 0)
            for child in node.children
            if child.tag in _BODY_TEXT_TAGS
        )
        return body_weight > _OWN_PROSE_SHARE * self._weights.get(node, 0)

    def _without_discussion(self, node: Node) -> list[Node]:
        """Return the children, dropping record lists after the body text as reader comments or editorial extras."""
        ends = [
            position
            for position, child in enumerate(node.children, 1)
            if child.tag in _BODY_TEXT_TAGS
        ]
        if len(ends) < 2 or not self._has_running_text(node):
            return node.children
        return [
            *node.children[: ends[-1]],
            *filterfalse(_has_repeated_records, node.children[ends[-1] :]),
        ]

    def _titles(self, node: Node) -> Iterator[Node]:
        return (n for n in node.walk() if n.tag == "h1" and self._weights.get(n))

    def _lines(self, node: Node) -> Iterator[Node]:
        if node.tag == TEXT:
            yield node
        elif (
            not node.is_furniture
            and node not in self._template
            and not _is_link_list(node)
        ):
            for child in node.children:
                yield from self._lines(child)


def _stable_hash(*parts: object) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return xxh3_64_intdigest(
        "\n".join(map(str, parts)).encode(errors="surrogatepass")
    ) - (1 << 63)


@lru_cache(maxsize=1 << 14)
def _hash_paths(
    by_label: int, by_position: int, label: str, position: int, twins: int
) -> tuple[int, int]:
    return _stable_hash(by_label, label), _stable_hash(
        by_position, label, *([position, twins] if twins > 1 else [])
    )


def _unmark_layout_containers(page: Node) -> None:
    """Clear the boilerplate flag on elements that wrap ``<main>``, or the title and most of the prose."""

    def count_prose_chars(node: Node) -> int:
        return sum(len(n.text) - n.linked for n in node.walk())

    for node in page.walk():
        if node.is_furniture:
            tags = {n.tag for n in node.walk()}
            has_body = (
                "h1" in tags
                and node.tag != "header"
                and 2 * count_prose_chars(node) > count_prose_chars(page)
            )
            node.is_furniture = not ("main" in tags or has_body)


def _has_repeated_records(node: Node) -> bool:
    """Check for same-label siblings that each have multiple children, such as an author and a message."""
    for parent in node.walk():
        labels = [
            child.label
            for child in parent.children
            if child.tag in ("div", "article") and child.children[1:]
        ]
        if len(set(labels)) < len(labels):
            return True
    return False


def _is_link_list(node: Node) -> bool:
    if node.tag in PROSE_TAGS and node.tag not in ("ul", "ol"):
        return False
    leaves = [n for n in node.walk() if n.tag == TEXT]
    return sum(leaf.linked for leaf in leaves) >= _LINK_LIST_SHARE * sum(
        len(leaf.text) for leaf in leaves
    )
