"""Parse HTML pages into layout trees with text blocks, and align pairs of trees.

The parser accepts any input. Unclosed elements end where browsers would end them, unmatched end
tags are ignored, and a tag or comment truncated at the end of the page is dropped.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html import unescape

# Block roles, as declared by the markup. FURNITURE marks boilerplate.
PLAIN = "plain"
MAIN = "main"
ARTICLE = "article"
FURNITURE = "furniture"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")

# Tags grouped by behaviour: non-rendered raw text, void elements and block-level elements.
_NON_RENDERED_TAGS = frozenset(
    "script style title textarea noscript iframe template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre figure figcaption".split()
)
_TABLE_AND_LIST_TAGS = frozenset(
    "table thead tbody tfoot tr td th caption ul ol dl".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main center address details summary".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _TABLE_AND_LIST_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_LAYOUT_TAGS = _CONTAINER_TAGS | {"form", "table", "tbody", "tr", "td"}
# Open elements that a start tag implicitly closes. Any non-control block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_CONTROL_TAGS = frozenset("button select svg".split())
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)

# Elements beyond these limits share a node. This makes slots coarser but loses no text.
_MAX_DEPTH = 48
_MAX_CHILDREN = 48


@dataclass
class Page:
    """A parsed page: its layout tree and its text blocks in document order.

    Each layout node is (parent, label, role), and node 0 is the body. Repeated siblings, such as
    paragraphs, collapse into one node, so pages with the same template usually share a layout.
    Each block is (node, text, number of characters inside links).
    """

    layout: list[tuple[int, str, str]] = field(
        default_factory=lambda: [(-1, "body", PLAIN)]
    )
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is end tag, attributes) per tag, then the trailing text."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        tag = (markup[2] or "").lower()
        yield html[pos : markup.start()], tag, bool(markup[1]), markup[3] or ""
        pos = markup.end()
        if tag in _NON_RENDERED_TAGS and not markup[1] and not markup[3].endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
    yield html[pos:], "", False, ""


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names without digits, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    raw_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return sorted(set(re.sub(r"\d+", "", raw_names).split())), is_hidden


def _is_boilerplate_name(name: str) -> bool:
    words = re.split("[-_]+", name)
    describes_page = words[0] in ("tag", "category") or {"has", "no", "with"} & set(
        words
    )
    return not describes_page and not _BOILERPLATE_KEYWORDS.isdisjoint(words)


class _PageBuilder:
    """Builds a `Page` from HTML tokens.

    Each open element is tracked as (tag, node, depth, enclosing non-boilerplate role).
    """

    def __init__(self, wrappers: Collection[str]):
        self.page = Page()
        self._wrappers = wrappers
        self._open = [("body", 0, 0, PLAIN)]
        self._open_tags: dict[str, int] = {}
        self._shared_nodes: dict[tuple[int, str, str], int] = {}
        self._n_children = [0]
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def text(self, raw: str) -> None:
        fragment = (
            unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
        )
        self._pieces.append(fragment)
        self._link_chars += len(fragment.strip()) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append((self._open[-1][1], text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        is_self_closing = (
            attributes.endswith("/") and tag not in _PROSE_TAGS | _CONTAINER_TAGS
        )
        if (
            is_self_closing
            or tag in _VOID_TAGS
            or tag in _NON_RENDERED_TAGS
            or tag in ("html", "head", "body")
        ):
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or any(map(_is_boilerplate_name, names))
        )
        is_boilerplate = (
            is_boilerplate and ".".join([tag, *names]) not in self._wrappers
        )
        if tag not in _BLOCK_TAGS and not is_boilerplate:
            if self._open_tags.get(tag):
                self._push(tag, *self._open[-1][1:])
            return
        self.end_block()
        if tag in _BLOCK_TAGS and tag not in _CONTROL_TAGS:
            self.end("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.end(self._open[-1][0])
        self._open_block(tag, names, is_boilerplate)

    def _open_block(self, tag: str, names: list[str], is_boilerplate: bool) -> None:
        _, parent, depth, region = self._open[-1]
        role = self.page.layout[parent][2]
        if tag == "main" or "main" in names and role == PLAIN and not is_boilerplate:
            role = region = MAIN
        elif is_boilerplate:
            role = FURNITURE
        elif (
            tag == "article" and role != FURNITURE or tag == "h1" and region == ARTICLE
        ):
            role = region = ARTICLE

        reuse_node = tag in _PROSE_TAGS or tag in _TABLE_AND_LIST_TAGS and role != PLAIN
        node = (parent, ".".join([tag, *names]), role)
        if depth >= _MAX_DEPTH:
            node = (self.page.layout[parent][0], "*", role)
            depth = depth - 1
            reuse_node = True
        elif (
            self._n_children[parent] >= _MAX_CHILDREN and node not in self._shared_nodes
        ):
            node, reuse_node = (parent, "*", role), True
        if not reuse_node or node not in self._shared_nodes:
            self._shared_nodes[node] = len(self.page.layout)
            self.page.layout.append(node)
            self._n_children.append(0)
            self._n_children[node[0]] += 1
        self._push(tag, self._shared_nodes[node], depth + 1, region)

    def _push(self, tag: str, node: int, depth: int, region: str) -> None:
        self._open.append((tag, node, depth, region))
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if not self._open_tags.get(tag):
            return
        self.end_block()
        self._in_link, closed_tag = False, None
        while closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1


def _read(html: str, wrappers: Collection[str]) -> Page:
    builder = _PageBuilder(wrappers)
    for text, tag, is_end_tag, attributes in _tokenize_html(
        html.removeprefix("\ufeff")
    ):
        if text:
            builder.text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    builder.end_block()
    return builder.page


def parse_page(html: str) -> Page:
    """Parse a page's layout and visible text, decoding entities and collapsing whitespace.

    A form, or an element with a class such as `sidebar-left`, is not treated as boilerplate if it
    wraps the whole page, meaning that it contains the headline and most of the text.
    """
    page, char_counts = _read(html, ()), Counter()
    for node, text, _ in page.blocks:
        char_counts[node] += len(text)
    sizes = _subtree_sums(page.layout, char_counts)
    h1_counts = _subtree_sums(
        page.layout, {n: get_node_tag(page.layout[n]) == "h1" for n in char_counts}
    )
    wrappers = [
        label
        for (_, label, role), size, h1_count in zip(page.layout, sizes, h1_counts)
        if role == FURNITURE and h1_count and 3 * size > 2 * sizes[0]
        if label.startswith(("div", "form", "section", "article"))
    ]
    return _read(html, wrappers) if wrappers else page


def get_node_tag(node: Sequence) -> str:
    """Return the HTML tag name of a layout node."""
    return node[1].partition(".")[0]


def _subtree_sums(layout: list, weights: Mapping[int, float]) -> list[float]:
    sums = [weights.get(node, 0) for node in range(len(layout))]
    for node in range(len(layout) - 1, 0, -1):
        sums[layout[node][0]] += sums[node]
    return sums


def find_peripheral_nodes(layout: list, content_sizes: Mapping[int, float]) -> set[int]:
    """Return the nodes in subtrees alongside the container that holds most of the content.

    The search descends while a single container holds over 60% of the content, and stops at a
    declared article. At each level, paragraphs, headlines and containers with the same non-generic
    label count as part of the article.
    """
    children = _children(layout)
    sizes = _subtree_sums(layout, content_sizes)
    h1_counts = _subtree_sums(
        layout, {n: get_node_tag(layout[n]) == "h1" for n in content_sizes}
    )
    current, peripheral_nodes = 0, set()
    while children[current] and layout[current][2] != ARTICLE:
        largest_child = max(children[current], key=sizes.__getitem__)
        label = layout[largest_child][1]
        if (
            sizes[largest_child] <= 0.6 * sizes[0]
            or get_node_tag(layout[largest_child]) not in _LAYOUT_TAGS
        ):
            break
        for node in children[current]:
            matches_largest = (
                node == largest_child
                or layout[node][1] == label
                and label not in ("div", "td", "tr")
            )
            if not (
                matches_largest
                or h1_counts[node]
                or get_node_tag(layout[node]) in _PROSE_TAGS
            ):
                peripheral_nodes.add(node)
        current = largest_child
    for node, (parent, *_) in enumerate(layout):
        if parent in peripheral_nodes:
            peripheral_nodes.add(node)
    return peripheral_nodes


def _children(layout: list) -> list[list[int]]:
    children: list[list[int]] = [[] for _ in layout]
    for node, (parent, *_) in enumerate(layout[1:], start=1):
        children[parent].append(node)
    return children


def match_trees(first: list, second: list) -> dict[int, int]:
    """Return the maximum matching of two layouts that preserves labels, parents and sibling order.

    Uses simple tree matching (Yang, 1991): the children of two matched nodes are aligned as a
    longest common subsequence, with each pair weighted by the size of its own best matching.
    """
    first_children = _children(first)
    second_children = _children(second)

    def match(a: int, b: int) -> list[tuple[int, int]]:
        if first[a][1:] != second[b][1:]:
            return []
        row: list[list] = [[]] * (len(second_children[b]) + 1)
        for left in first_children[a]:
            prev_row, row = row, [[]]
            for j, right in enumerate(second_children[b]):
                row.append(
                    max(
                        prev_row[j + 1],
                        row[j],
                        prev_row[j] + match(left, right),
                        key=len,
                    )
                )
        return [(a, b), *row[-1]]

    return (
        {node: node for node in range(len(first))}
        if first == second
        else dict(match(0, 0))
    )
