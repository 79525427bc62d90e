"""Per-node features for the content model: tag category, attribute hints and text statistics."""

import re
from collections.abc import Sequence
from itertools import takewhile

import numpy as np

from gridlens.llm import arrays
from gridlens.llm.dom import INLINE, ROOT, TEXT, Node

# Tags with the same role share a feature. Unlisted tags default to the first category.
TAG_KINDS = (
    "div center",
    "section",
    ROOT,
    TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dd dt",
    "table tr td th caption",
    "blockquote pre figure figcaption",
    "article",
    "main",
    "header hgroup",
    "nav menu aside footer address dialog",
    "form fieldset button",
)
KIND_OF_TAG = {tag: kind for kind, tags in enumerate(TAG_KINDS) for tag in tags.split()}
# Common keywords in class, id and role attributes, grouped by hint category.
NAMING_HINTS = {
    "content": "article body content entry main post story text",
    "header": "banner head header masthead top topbar",
    "furniture": (
        "ad ads advert advertisement adverts alert aside bottom breadcrumb breadcrumbs "
        "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer "
        "gdpr legal login menu modal nav navbar navigation newsletter notice pager pagination "
        "popup promo recommended related search share sharing side sidebar signup social sponsor "
        "sponsored subscribe tags teaser toolbar widget"
    ),
    "comments": "comment comments discussion feedback replies reply respond responses thread",
}
# Ambiguous boilerplate keywords that could also be the topic of an article or section.
TOPIC_WORDS = frozenset(
    "alert bottom consent cookies discussion feedback legal recommended related responses search "
    "sharing side social thread".split()
)
# Generic container suffixes that do not change the meaning of the preceding token.
CONTAINERS = (
    "area bar block box container links list posts section slot wrap wrapper".split()
)
HINTS = (*NAMING_HINTS, "hidden", "named", "doubtful")
HINT_BITS = {name: 1 << bit for bit, name in enumerate(HINTS)}
SUSPECT_BITS = HINT_BITS["furniture"] | HINT_BITS["comments"] | HINT_BITS["hidden"]
BIT_OF_WORD = {
    w: HINT_BITS[name] for name, words in NAMING_HINTS.items() for w in words.split()
}
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# A name like "has-sidebar" is a single token because it describes the context, not the element.
NAME_TOKEN_PATTERN = re.compile(r"\b(?:has|with|no)[-_][\w-]+|[A-Z]?[a-z]+|[A-Z]+")
# Matches a keyword in a compound name: a long one as its suffix, or any before a container suffix.
COMPOUND_WORD_PATTERN = re.compile(
    rf".+({'|'.join(word for word in BIT_OF_WORD if len(word) > 5)})"
    rf"|({'|'.join(BIT_OF_WORD)})(?:{'|'.join(CONTAINERS)})"
)
HIDDEN_PATTERN = re.compile(
    r"""(?i)\shidden(?![\w-])|display\s*:\s*none|aria-hidden=["']?true"""
)
# A container's first text block is usually a label or byline if it is shorter than this.
SHORT_CHARS = 25


def extract_hint_bits(attributes: str) -> int:
    """Return the ``HINT_BITS`` mask for an element's attributes.

    Boilerplate hints are downgraded to ``doubtful`` unless at least one keyword is unambiguous and
    not followed by an unknown token in the same name: "site-footer" qualifies, "side-effects" does
    not. They are also downgraded if the element has a name made up only of content keywords.
    """
    bits, is_unambiguous, is_content = 0, False, False
    for name in " ".join(NAMING_ATTRIBUTE_PATTERN.findall(attributes)).split():
        words = [
            _extract_hint_word(word.lower())
            for word in NAME_TOKEN_PATTERN.findall(name)
        ]
        for word in words:
            bits |= BIT_OF_WORD.get(word, 0) | HINT_BITS["named"]
        suffix = set(
            takewhile(lambda w: w in BIT_OF_WORD or w in CONTAINERS, reversed(words))
        )
        is_unambiguous |= any(
            BIT_OF_WORD.get(word, 0) & SUSPECT_BITS for word in suffix - TOPIC_WORDS
        )
        is_content |= set(map(BIT_OF_WORD.get, words)) == {HINT_BITS["content"]}
    if bits & SUSPECT_BITS and (is_content or not is_unambiguous):
        bits = bits & ~SUSPECT_BITS | HINT_BITS["doubtful"]
    return bits | HINT_BITS["hidden"] * bool(HIDDEN_PATTERN.search(attributes))


def _extract_hint_word(word: str) -> str:
    compound = word not in BIT_OF_WORD and COMPOUND_WORD_PATTERN.fullmatch(word)
    return compound[1] or compound[2] if compound else word


class Forest:
    """The DOM trees of multiple pages, flattened into arrays for vectorized processing."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.bounds = arrays.sizes_to_offsets([len(nodes) for nodes in pages])
        self.nodes = [node for nodes in pages for node in nodes]
        parents, depths, self.tags, self.attributes, self.texts, link_chars, *_ = zip(
            *self.nodes
        )
        self.is_inline = np.array([tag == INLINE for tag in self.tags])
        self.size = len(parents)
        self._link_chars = np.array(link_chars)
        self.root = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        # A root is its own parent.
        self.parent = self.root + np.maximum(parents, 0)
        self.chars = np.fromiter(map(len, self.texts), np.int64)
        depths, depth_order = arrays.sort_with_order(np.array(depths))
        self.levels = np.split(depth_order, arrays.run_bounds(depths)[1:-1])[1:]
        self.end = np.arange(1, self.size + 1)
        for level in reversed(self.levels):
            np.maximum.at(self.end, self.parent[level], self.end[level])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = arrays.sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all their descendants."""
        return arrays.coverage_mask(np.flatnonzero(mask), self.end[mask], self.size)

    def page_max(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value on its page."""
        return np.repeat(
            np.maximum.reduceat(values, self.bounds[:-1]), np.diff(self.bounds)
        )

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node."""
        kinds = np.array([KIND_OF_TAG.get(tag, 0) for tag in self.tags])
        bits = {
            attributes: extract_hint_bits(attributes)
            for attributes in set(self.attributes)
        }
        hints = np.array([bits[attributes] for attributes in self.attributes])
        # A boilerplate name on an element wrapping the headline says nothing about its contents.
        has_prose = self.below(self.chars) > self.below(self._link_chars)
        has_title = self.below((kinds == KIND_OF_TAG["h1"]) & has_prose) > 0
        boilerplate_masks = [
            self.inside((hints & HINT_BITS["furniture"] > 0) & ~has_title),
            self.inside((hints & HINT_BITS["comments"] > 0) & ~has_title),
            self.inside(
                (hints & HINT_BITS["hidden"] > 0) | (kinds == KIND_OF_TAG["nav"])
            ),
        ]
        is_candidate = ~np.any(boilerplate_masks, axis=0)
        is_content_tag = np.isin(kinds, [KIND_OF_TAG["article"], KIND_OF_TAG["main"]])
        layout_features = [
            *self._text_shape(kinds),
            *self._place_on_page(kinds, is_candidate),
            *self._among_siblings(kinds),
        ]
        # Containers without an informative tag or name get separate weights for layout features.
        is_container = np.isin(
            kinds, [KIND_OF_TAG[tag] for tag in ("div", "section", "td")]
        )
        weak_hint_bits = HINT_BITS["named"] | HINT_BITS["doubtful"]
        is_generic = is_container & (hints & ~weak_hint_bits == 0) & is_candidate
        hint_features = [hints & bit > 0 for bit in HINT_BITS.values()]
        block_features = np.array(
            [
                *(kinds == kind for kind in range(len(TAG_KINDS))),
                *hint_features,
                *boilerplate_masks,
                is_candidate & self.inside(kinds == KIND_OF_TAG["article"]),
                is_candidate
                & self.inside(is_content_tag | (hints & HINT_BITS["content"] > 0)),
                *layout_features,
                is_generic,
                is_generic & (kinds == KIND_OF_TAG["section"]),
                *(is_generic * feature for feature in layout_features),
            ],
            np.float32,
        )
        # Inline spans use only their attribute hints.
        return np.vstack(
            [
                block_features * ~self.is_inline,
                self.is_inline,
                hint_features & self.is_inline,
            ]
        ).T

    def _text_shape(self, kinds: np.ndarray) -> list[np.ndarray]:
        chars = self.below(self.chars)
        n_blocks = self.below(self.chars > 0)
        prose_chars = chars - self.below(self._link_chars)
        n_sentence_blocks = self.below(
            [text.endswith((".", "!", "?")) for text in self.texts]
        )
        has_link_block = self.below(4 * self._link_chars > 3 * self.chars) > 0
        # Comments and teasers appear as multi-block siblings of the same tag category.
        sibling_key = self.parent * len(TAG_KINDS) + kinds
        n_multiblock_siblings = np.bincount(sibling_key, n_blocks > 1)[sibling_key] * (
            n_blocks > 1
        )
        return [
            chars == 0,
            np.log1p(chars.clip(max=2000)) / 5,
            np.log1p((chars / n_blocks.clip(min=1)).clip(max=200)) / 4,
            n_blocks > 1,
            (chars - prose_chars) / chars.clip(min=1),
            2 * prose_chars < chars,
            prose_chars / prose_chars[self.root].clip(min=1),
            chars == chars[self.parent],
            (chars > 0) & (chars == chars[self.root]),
            has_link_block,
            (chars > 0) & has_link_block[self.root],
            n_sentence_blocks / n_blocks.clip(min=1),
            self.below(["©" in text for text in self.texts]) / n_blocks.clip(min=1),
            n_multiblock_siblings > 1,
        ]

    def _among_siblings(self, kinds: np.ndarray) -> list[np.ndarray]:
        """Compute features for sibling similarity, sibling position and the first text block."""
        node_ids = np.arange(self.size)
        n_blocks = self.below(self.chars > 0)
        is_child = (node_ids != self.root) & (n_blocks > 0)
        prose_chars = self.below(self.chars - self._link_chars) * is_child
        group_by_key: dict[tuple, int] = {}
        sibling_keys = zip(self.parent.tolist(), self.tags, self.attributes)
        group_ids = np.array(
            [group_by_key.setdefault(key, len(group_by_key)) for key in sibling_keys]
        )
        group_sizes = np.bincount(group_ids, is_child)[group_ids]
        is_heading = np.isin(kinds, [KIND_OF_TAG["h1"], KIND_OF_TAG["h2"]])
        is_paragraph = np.isin(kinds, [KIND_OF_TAG["p"], KIND_OF_TAG[TEXT]])
        child_prose_chars = np.bincount(self.parent, prose_chars, self.size).clip(min=1)
        paragraph_ratio = (
            np.bincount(self.parent, prose_chars * is_paragraph, self.size)
            / child_prose_chars
        )
        block_offsets = arrays.sizes_to_offsets(self.chars > 0)
        first_block = np.append(np.flatnonzero(self.chars), 0)[block_offsets[:-1]]
        return [
            group_sizes > 1,
            (group_sizes > 1) & (n_blocks == 1),
            np.bincount(group_ids, prose_chars)[group_ids]
            / child_prose_chars[self.parent],
            paragraph_ratio * (n_blocks > 1),
            paragraph_ratio[self.parent],
            block_offsets[node_ids] == block_offsets[self.parent],
            block_offsets[self.end] == block_offsets[self.end[self.parent]],
            block_offsets[self.end] == block_offsets[self.end[self.root]],
            (n_blocks > 0) & is_heading[self.parent[first_block]],
            (n_blocks > 1) & (self.chars[first_block] < SHORT_CHARS),
            (n_blocks > 0)
            & (2 * self._link_chars[first_block] > self.chars[first_block]),
            self.below(kinds == KIND_OF_TAG["form"]) > 0,
        ]

    def _place_on_page(
        self, kinds: np.ndarray, is_candidate: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each node's position relative to the top-scoring container and the headline."""
        node_ids = np.arange(self.size)
        n_blocks = self.below(self.chars > 0)
        weighted_chars = (self.chars - self._link_chars) * np.where(
            is_candidate, 1, 0.05
        )
        container = np.where(
            n_blocks[self.parent] > 1, self.parent, self.parent[self.parent]
        )
        scores = np.bincount(
            container,
            weighted_chars * np.where(container == self.root, 0.2, 1),
            self.size,
        )
        top_container = self.page_max(node_ids * (scores == self.page_max(scores)))
        is_title = (
            (kinds == KIND_OF_TAG["h1"])
            & (n_blocks > 0)
            & (node_ids < self.end[top_container])
        )
        headline = np.maximum(self.page_max(node_ids * is_title), self.root)
        # Without an h1, fall back to an h2-h6 at the start of the top-scoring container.
        first_child = np.minimum(top_container + 1, self.end[top_container] - 1)
        use_fallback = (headline == self.root) & (
            kinds[first_child] == KIND_OF_TAG["h2"]
        )
        headline = np.where(use_fallback, first_child, headline)
        # The article is usually in the element that contains both the headline and other blocks.
        headline_parent = self.parent[headline]
        headline_container = np.where(
            n_blocks[headline_parent] > 1, headline_parent, self.parent[headline_parent]
        )
        features = [scores / self.page_max(scores).clip(min=1)]
        for ref_node in (top_container, headline, headline_container):
            found, contains = ref_node > self.root, (node_ids <= ref_node) & (
                ref_node < self.end
            )
            before, after = self.end <= ref_node, node_ids >= self.end[ref_node]
            within, is_sibling = (
                ref_node <= node_ids
            ) & ~after, self.parent == self.parent[ref_node]
            features += [
                found & relation
                for relation in (contains, within, before, after, is_sibling)
            ]
        return features
