"""Wrapper induction: separate template text from main content by comparing pages from the same site.

Each page's DOM tree is aligned by simple tree matching (Yang, 1991) to the site's reference layout, the one
that differs least from the layouts of all its pages. Unmatched nodes become new slots, and siblings with the
same structure, such as paragraphs, share a slot. Slots are identified by path, so counts can be computed per
page and then aggregated. Text that appears in the same slot on nearly all pages is template, as is a slot that
nearly all pages fill with links. The main content is the variable text in the slot that holds most of the
site's variable text.

Menus, ads and comments also vary, and a single page has nothing to be compared with. Elements whose markup
identifies them as boilerplate are therefore treated as template up front.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import takewhile
from operator import itemgetter
from typing import NamedTuple

from xxhash import xxh3_128_digest, xxh64_intdigest

from streetdues.llm.dom import Label, Node, Page

TEMPLATE_MIN_PAGE_FRACTION = 0.8

# With fewer distinct pages than this, text may match by chance, e.g. in two versions of one article.
MIN_CONFIDENT_PAGES = 5

# Sentinel digest for a slot that a page fills only with links. Real text digests are never negative.
_LINK_ONLY_DIGEST = -1

# Shares are summed as fixed-point integers so that the result does not depend on page order.
_SHARE_SCALE = 1 << 24

# Tags, and words in classes, ids and roles, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object search select video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset(("article", "articlebody", "main"))
_CONTAINER_TAGS = frozenset(
    ("article", "body", "center", "div", "form", "main", "section", "td")
)


@dataclass(eq=False, slots=True)
class SubtreeShape:
    """The structure of a subtree, with text removed and identical siblings deduplicated."""

    key: str
    children: list[SubtreeShape]


@dataclass(eq=False, slots=True)
class AlignmentNode:
    """A node in the reference tree that a site's pages are aligned to."""

    key: str
    children: list[AlignmentNode] = field(default_factory=list)


class BlockFingerprint(NamedTuple):
    """Metadata for a text block: its position, text hash, text length and number of link characters."""

    number: int
    node: Node
    digest: int
    size: int
    link_chars: int


def simple_tree_matching(
    shape: SubtreeShape, reference: AlignmentNode
) -> tuple[int, dict[int, int]]:
    """Return the size of the maximum matching that preserves ancestry and order, and its child index pairs."""
    if shape.key != reference.key:
        return 0, {}
    columns_by_key = defaultdict(list)
    for column, child in enumerate(reference.children):
        columns_by_key[child.key].append(column)
    # One row of the dynamic programming table. Each cell also holds a linked list of its matched pairs.
    dp: list[tuple[int, tuple | None]] = [(0, None)] * (len(reference.children) + 1)
    for row, child in enumerate(shape.children):
        for column in reversed(columns_by_key.get(child.key, ())):
            size, backpointer = dp[column]
            cell = size + simple_tree_matching(child, reference.children[column])[0], (
                row,
                column,
                backpointer,
            )
            end = bisect_left(dp, cell[0], column + 1, key=itemgetter(0))
            dp[column + 1 : end] = [cell] * (end - column - 1)
    (size, backpointer), pairs = dp[-1], {}
    while backpointer:
        row, pairs[row], backpointer = backpointer
    return size + 1, pairs


def extract_main_texts(html_pages: list[str]) -> list[str]:
    """Extract the main text of each page of a site that fits in memory. Pages with identical text count once."""
    if not html_pages:
        return []
    parsed_pages = list(map(read_page, html_pages))
    pages_by_hash = {
        text_hash: (layout, outline)
        for text_hash, layout, outline, _ in sorted(parsed_pages, key=itemgetter(2))[
            ::-1
        ]
    }
    n_pages = len(pages_by_hash)
    paths = {layout: hash_key_paths(layout) for _, layout, _, _ in parsed_pages}
    path_counts = Counter(
        path for layout, _ in pages_by_hash.values() for path in paths[layout]
    )
    reference_layout = max(
        paths,
        key=lambda layout: (
            sum(2 * path_counts[path] - n_pages for path in paths[layout]),
            layout,
        ),
    )
    slots = {layout: align_layout(layout, reference_layout) for layout in paths}
    distinct_pages = [
        PageOutline(outline, slots[layout])
        for layout, outline in pages_by_hash.values()
    ]
    template = Template.induced(distinct_pages)
    shares = Counter()
    for page in distinct_pages:
        shares.update(template.slot_shares(page))
    return [
        template.main_text(
            PageOutline(outline, slots[layout]), page_text, shares, n_pages
        )
        for _, layout, outline, page_text in parsed_pages
    ]


def read_page(html: str) -> tuple[bytes, str, str, str]:
    """Parse a page into its text hash, layout, serialized ``PageOutline`` and text, one block per line.

    A layout lists the nodes of the page's deduplicated tree, parents first, as (parent index, key) pairs.
    """
    page = _remove_boilerplate(Page(html))
    shape_ids, shape_id_by_node = {}, {}
    for node in reversed(page.nodes):
        signature = _alignment_key(node.label), tuple(
            dict.fromkeys(map(shape_id_by_node.get, node.children))
        )
        shape_id_by_node[node] = shape_ids.setdefault(signature, len(shape_ids))
    positions, position_by_node = {}, {}
    for node in page.nodes:
        position_by_node[node] = positions.setdefault(
            (
                position_by_node.get(node.parent),
                _alignment_key(node.label),
                shape_id_by_node[node],
            ),
            len(positions),
        )
    index_by_node = {node: index for index, node in enumerate(page.nodes)}
    nodes = [
        (
            index_by_node.get(node.parent),
            node.label.tag,
            node.label.names,
            position_by_node[node],
        )
        for node in page.nodes
    ]
    fingerprints = [
        (index_by_node[node], _digest(text), len(text), link_chars)
        for node, text, link_chars in page.blocks
    ]
    page_text = "\n".join(block.text for block in page.blocks)
    return (
        xxh3_128_digest(page_text.encode()),
        _to_compact_json([entry[:2] for entry in positions]),
        _to_compact_json([nodes, fingerprints]),
        page_text,
    )


def hash_key_paths(layout: str) -> list[int]:
    """Hash each layout node's key path together with the number of earlier occurrences of that path."""
    paths = []
    occurrences = Counter()
    node_hashes = []
    for parent, key in json.loads(layout):
        paths.append(path := _digest(key, 0 if parent is None else paths[parent]))
        node_hashes.append(_digest(str(occurrences[path]), path))
        occurrences[path] += 1
    return node_hashes


def align_layout(layout: str, reference_layout: str) -> list[int]:
    """Return each layout node's slot ID: a hash of its parent's slot, its key and its rank among same-key siblings.

    A matched node takes the rank of its match in ``reference_layout``. Other nodes take the lowest unused rank.
    """

    def assign_slots(
        shape: SubtreeShape, reference: AlignmentNode, slot_id: int
    ) -> Iterator[int]:
        yield slot_id
        children_by_key, ranks = defaultdict(list), []
        for child in reference.children:
            ranks.append(len(children_by_key[child.key]))
            children_by_key[child.key].append(child)
        rank_by_row = {
            row: ranks[column]
            for row, column in simple_tree_matching(shape, reference)[1].items()
        }
        used_ranks = {
            (shape.children[row].key, rank) for row, rank in rank_by_row.items()
        }
        next_rank = Counter()
        for row, child in enumerate(shape.children):
            while (child.key, next_rank[child.key]) in used_ranks:
                next_rank[child.key] += 1
            rank = rank_by_row.get(row, next_rank[child.key])
            used_ranks.add((child.key, rank))
            reference_child = (
                children_by_key[child.key][rank]
                if rank < len(children_by_key[child.key])
                else AlignmentNode(child.key)
            )
            yield from assign_slots(
                child, reference_child, _digest(f"{rank} {child.key}", slot_id)
            )

    return list(
        assign_slots(
            _build_tree(layout, SubtreeShape),
            _build_tree(reference_layout, AlignmentNode),
            0,
        )
    )


class PageOutline:
    """A page's structure without its text: its ``nodes``, their slots, and fingerprints of its ``blocks``."""

    def __init__(self, outline_json: str, slots: list[int]) -> None:
        nodes, fingerprints = json.loads(outline_json)
        self.nodes: list[Node] = []
        self.slot_of: dict[Node, int] = {}
        for parent, tag, names, position in nodes:
            node = Node(
                Label(tag, tuple(names)), None if parent is None else self.nodes[parent]
            )
            if node.parent:
                node.parent.children.append(node)
            self.nodes.append(node)
            self.slot_of[node] = slots[position]
        self.blocks = [
            BlockFingerprint(index, self.nodes[node], *rest)
            for index, (node, *rest) in enumerate(fingerprints)
        ]

    def votes(self) -> list[tuple[int, int, int]]:
        """Return the distinct (slot, digest, size) tuples of the blocks, plus a sentinel for each link-only slot."""
        text_votes = {
            (self.slot_of[block.node], block.digest, block.size)
            for block in self.blocks
        }
        prose_slots = {
            self.slot_of[block.node]
            for block in self.blocks
            if not _is_link_heavy(block)
        }
        return [
            *text_votes,
            *{
                (slot, _LINK_ONLY_DIGEST, 0)
                for slot, _, _ in text_votes
                if slot not in prose_slots
            },
        ]


@dataclass(frozen=True)
class Template:
    """The (slot, digest) pairs shared by nearly all distinct pages of a site.

    ``is_sure`` is false if there are too few pages, or if they are near-duplicates that share most of the
    text in their largest slot.
    """

    constant: set[tuple[int, int]]
    is_sure: bool

    @classmethod
    def of(
        cls, digests_by_slot: list[tuple[int, list[int]]] | None, is_sure: bool | None
    ) -> Template:
        return cls(
            {
                (slot, digest)
                for slot, digests in digests_by_slot or ()
                for digest in digests
            },
            bool(is_sure),
        )

    @classmethod
    def induced(cls, pages: list[PageOutline]) -> Template:
        constant = set()
        total_chars = Counter()
        shared_chars = Counter()
        for (slot, digest, size), count in Counter(
            vote for page in pages for vote in page.votes()
        ).items():
            total_chars[slot] += size * count
            if count >= max(2, TEMPLATE_MIN_PAGE_FRACTION * len(pages)):
                shared_chars[slot] += size * count
                constant.add((slot, digest))
        top_slot_chars, top_slot_shared_chars = max(
            ((total_chars[slot], shared_chars[slot]) for slot in total_chars),
            default=(0, 0),
        )
        return cls(
            constant,
            len(pages) >= MIN_CONFIDENT_PAGES
            and 2 * top_slot_shared_chars <= top_slot_chars,
        )

    def slot_shares(self, page: PageOutline) -> dict[int, int]:
        """Return, for each slot, the largest share of the page's variable text held by one of its containers."""
        sorted_scores = sorted(
            _score_containers(page, self._varying_blocks(page)).items(),
            key=itemgetter(1),
        )
        return {
            page.slot_of[node]: round(share * _SHARE_SCALE)
            for node, share in sorted_scores
        }

    def main_text(
        self,
        page: PageOutline,
        page_text: str,
        site_shares: dict[int, int],
        n_pages: int,
    ) -> str:
        """Extract the main content from ``page_text``, given ``slot_shares`` summed over the site's pages."""
        blocks = self._varying_blocks(page)
        page_shares = _score_containers(page, blocks)
        # Weight the site-wide content location more heavily than the longest text on this page.
        weight = 2 / (_SHARE_SCALE * n_pages)
        main_node = max(
            page_shares,
            key=lambda node: page_shares[node]
            + weight * site_shares.get(page.slot_of[node], 0),
            default=None,
        )
        content_nodes = _find_content_region(page, main_node)
        preceding_blocks = takewhile(
            lambda block: block.node not in content_nodes, blocks
        )
        content_blocks = _filter_blocks_by_nodes(blocks, content_nodes)
        title_blocks = (
            []
            if _get_title_blocks(content_blocks) or not content_blocks
            else _get_title_blocks(preceding_blocks)[-1:]
        )
        lines = page_text.split("\n")
        return "\n".join(lines[block.number] for block in title_blocks + content_blocks)

    def _varying_blocks(self, page: PageOutline) -> list[BlockFingerprint]:
        """Return the non-template blocks.

        For a low-confidence template, also keep constant text that shares a slot with variable text or is
        inside an article.
        """
        blocks = page.blocks
        slots = [page.slot_of[block.node] for block in page.blocks]
        variable_blocks = [
            block
            for block, slot in zip(blocks, slots)
            if self.constant.isdisjoint(
                ((slot, block.digest), (slot, _LINK_ONLY_DIGEST))
            )
        ]
        if self.is_sure:
            return variable_blocks
        variable_slots = {page.slot_of[block.node] for block in variable_blocks}
        article_nodes = _with_descendants(
            page, {node for node in page.nodes if _is_article(node.label)}
        )
        return [
            block
            for block, slot in zip(blocks, slots)
            if slot in variable_slots or block.node in article_nodes
        ]


def _find_content_region(page: PageOutline, main_node: Node | None) -> set[Node]:
    """Return the subtree of the enclosing article, or else those of ``main_node`` and its matching siblings."""
    if main_node is None:
        return set()
    for node in _iter_self_and_ancestors(main_node):
        if node.label.tag == "article":
            return _with_descendants(page, {node})
    siblings = main_node.parent.children if main_node.parent else [main_node]
    has_distinctive_label = main_node.label.names or main_node.label.tag == "section"
    matching_siblings = {
        node
        for node in siblings
        if has_distinctive_label and node.label == main_node.label
    }
    return _with_descendants(page, {main_node} | matching_siblings)


def _build_tree[Kind: (SubtreeShape, AlignmentNode)](
    layout: str, node_cls: type[Kind]
) -> Kind:
    nodes: list[Kind] = []
    for parent, key in json.loads(layout):
        nodes.append(node_cls(key, []))
        if parent is not None:
            nodes[parent].children.append(nodes[-1])
    return nodes[0]


def _to_compact_json(value: list) -> str:
    return json.dumps(value, separators=(",", ":"))


def _digest(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


def _remove_boilerplate(page: Page) -> Page:
    """Drop boilerplate text. A wrapper with a boilerplate-like name is kept if it contains the article."""
    articles = [node for node in page.nodes if _is_article(node.label)]
    article_nodes = _with_descendants(page, set(articles))
    titles = [node for node in page.nodes if node.label.tag == "h1"]
    content_anchor = next(
        (node for node in titles if node in article_nodes), None
    ) or next(iter(articles or titles[::-1]), None)
    anchor_path = set(_iter_self_and_ancestors(content_anchor))
    # A header that contains the title is part of the article, unless it is the top-level page header.
    content_nodes = article_nodes | (anchor_path - set(page.nodes[0].children))
    boilerplate_roots = {
        node
        for node in page.nodes
        if node.label.hidden
        or node.label.tag in _BOILERPLATE_TAGS
        or (_is_header(node.label) and node not in content_nodes)
        or (_is_boilerplate_label(node.label) and node not in anchor_path)
    }
    boilerplate_nodes = _with_descendants(page, boilerplate_roots)
    page.blocks = [
        block for block in page.blocks if block.node not in boilerplate_nodes
    ]
    return page


def _filter_blocks_by_nodes(
    blocks: list[BlockFingerprint], nodes: set[Node]
) -> list[BlockFingerprint]:
    return [block for block in blocks if block.node in nodes]


def _get_title_blocks(blocks: Iterable[BlockFingerprint]) -> list[BlockFingerprint]:
    return [block for block in blocks if block.node.label.tag == "h1"]


def _score_containers(
    page: PageOutline, blocks: list[BlockFingerprint]
) -> dict[Node, float]:
    """Score each container by its share of the non-link text.

    Text in a nested container gets half weight, and paragraphs in the title's container get triple weight.
    """
    weighted_chars: defaultdict[Node, float] = defaultdict(float)
    title_bonus = {
        _find_container(block.node): 0.0 for block in _get_title_blocks(blocks)
    }
    for _, node, _, size, link_chars in blocks:
        weighted_chars[node] += size - link_chars
        if (
            container := _find_container(node if node.children else node.parent)
        ) in title_bonus:
            title_bonus[container] += 2 * (size - link_chars)
    total_chars = sum(weighted_chars.values())
    shares = {}
    for node in reversed(page.nodes):
        if node_chars := weighted_chars.get(node):
            if node.label.tag in _CONTAINER_TAGS:
                shares[node] = (
                    node_chars + title_bonus.get(node, 0)
                ) / total_chars + _is_article(node.label)
                node_chars /= 2
            weighted_chars[node.parent] += node_chars
    return shares


def _find_container(node: Node | None) -> Node | None:
    return next(
        (
            ancestor
            for ancestor in _iter_self_and_ancestors(node)
            if ancestor.label.tag in _CONTAINER_TAGS
        ),
        None,
    )


def _with_descendants(page: Page | PageOutline, nodes: set[Node]) -> set[Node]:
    for node in page.nodes:
        if node.parent in nodes:
            nodes.add(node)
    return nodes


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _is_link_heavy(block: BlockFingerprint) -> bool:
    # Exempt titles, which often link to their own page.
    return block.link_chars > block.size / 2 and block.node.label.tag not in (
        "h1",
        "h2",
    )


def _alignment_key(label: Label) -> str:
    # Use only the first name: later ones often encode page state or topic and would stop equivalent nodes matching.
    return f"{label.tag} {label.names[0]}" if label.names else label.tag


def _words(label: Label) -> set[str]:
    return {label.tag, *re.findall("[a-z]+", " ".join(label.names))}


@lru_cache(maxsize=4096)
def _is_boilerplate_label(label: Label) -> bool:
    return label.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(_words(label))


@lru_cache(maxsize=4096)
def _is_header(label: Label) -> bool:
    return label.tag == "header" or not {"header", "site-header"}.isdisjoint(
        label.names
    )


@lru_cache(maxsize=4096)
def _is_article(label: Label) -> bool:
    return not _ARTICLE_WORDS.isdisjoint(
        (label.tag, *label.names)
    ) and "comment" not in _words(label)
