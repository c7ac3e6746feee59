"""Vectorized feature extraction for the DOM nodes of a batch of parsed pages."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from canvass.llm.dom import HINT_KEYWORDS, TEXT_NODE_TAG, DomTree
from canvass.llm.texts import sizes_to_offsets, offsets_to_segment_ids

# Tags grouped by their structural role in a page.
_TAG_CATEGORIES = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tr td th caption",
    "inset": "blockquote pre figure figcaption",
    "landmark": "article main",
}
_CATEGORY_BY_TAG = {
    tag: category
    for category, tags in enumerate(_TAG_CATEGORIES.values())
    for tag in tags.split()
}
_HINT_BITS = {name: 1 << index for index, name in enumerate(HINT_KEYWORDS)}
_CONTENT_MASK = _HINT_BITS["article"] | _HINT_BITS["content"]
_BOILERPLATE_MASK = sum(_HINT_BITS.values()) - _CONTENT_MASK


class DomForest:
    """The nodes of multiple pages concatenated into flat arrays. Each page's root is its own parent."""

    def __init__(self, pages: Sequence[DomTree]):
        self.pages = pages
        self.bounds = sizes_to_offsets([len(page.tags) for page in pages])
        self.page_of = offsets_to_segment_ids(self.bounds)
        self.nodes = np.arange(self.bounds[-1])
        self.roots = self.bounds[self.page_of]
        self.parents = self.roots + np.fromiter(
            chain.from_iterable(page.parents for page in pages), np.int64
        )
        self.cues = np.fromiter(
            chain.from_iterable(page.cues for page in pages), np.int64
        )
        tags = [tag for page in pages for tag in page.tags]
        self.is_text = np.array([tag == TEXT_NODE_TAG for tag in tags])
        self.kinds = np.array([_CATEGORY_BY_TAG.get(tag, -1) for tag in tags])

        self.depths, ancestors = (self.parents != self.nodes).astype(
            np.int64
        ), self.parents
        while (ancestors != self.roots).any():
            self.depths = self.depths + self.depths[ancestors]
            ancestors = ancestors[ancestors]
        by_depth = np.argsort(self.depths, kind="stable")
        self.levels = np.split(by_depth, np.bincount(self.depths).cumsum())[1:-1]

    def of_runs(self, attribute: str) -> np.ndarray:
        """Return the given ``TextRun`` attribute for each text node, and 0 for element nodes."""
        values = np.zeros(len(self.nodes))
        values[self.is_text] = [
            getattr(run, attribute) for page in self.pages for run in page.runs.values()
        ]
        return values

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum each node's value with those of all its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(
        self, values: np.ndarray, combine: np.ufunc = np.bitwise_or
    ) -> np.ndarray:
        """Combine each node's value with those of all its ancestors."""
        combined = values.astype(np.int64)
        for level in self.levels:
            combined[level] = combine(combined[level], combined[self.parents[level]])
        return combined

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node in its page. Ties go to the first node."""
        return np.lexsort((-scores, self.page_of))[self.roots]

    def is_kind(self, category: str) -> np.ndarray:
        """Return a mask of the nodes in a tag category. Text nodes use their parent's category."""
        return self.of_element(self.kinds) == list(_TAG_CATEGORIES).index(category)

    def of_element(self, values: np.ndarray) -> np.ndarray:
        """Replace each text node's value with that of its parent element."""
        return np.where(self.is_text, values[self.parents], values)


def compute_node_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Compute features from tags, hints, density, depth, siblings and position relative to the headline and densest prose."""
    parents, roots = forest.parents, forest.roots
    own_chars = forest.of_runs("chars")
    own_link_chars = forest.of_runs("link_chars")
    chars = forest.subtree_sums(own_chars)
    link_chars = forest.subtree_sums(own_link_chars)
    run_counts = forest.subtree_sums(forest.is_text)
    link_density = _safe_ratio(link_chars, chars)
    prose_share = _safe_ratio(chars - link_chars, (chars - link_chars)[roots])
    inherited_hints = forest.inherited(forest.cues)

    # Ancestors of the headline wrap the whole article, so ignore any boilerplate hints on them.
    headline = _find_headline(forest, inherited_hints, own_chars - own_link_chars)
    contains_headline = forest.subtree_sums(forest.nodes == headline) > 0
    boilerplate_hints = forest.inherited(
        np.where(contains_headline, 0, forest.cues & _BOILERPLATE_MASK)
    )
    prose_chars = (own_chars - own_link_chars) * (boilerplate_hints == 0)
    containers = np.where(
        forest.is_kind("paragraph") | (run_counts[parents] == 1),
        parents[parents],
        parents,
    )
    main_container = forest.best(np.bincount(containers, prose_chars, len(parents)))

    features = {
        "is_text": forest.is_text,
        "depth": forest.depths,
        **{f"is_{category}": forest.is_kind(category) for category in _TAG_CATEGORIES},
        "named_content": forest.of_element(forest.cues) & _CONTENT_MASK > 0,
        "named_furniture": forest.of_element(forest.cues) & _BOILERPLATE_MASK > 0,
        **{
            f"within_{name}": inherited_hints & bit > 0
            for name, bit in _HINT_BITS.items()
        },
        "within_furniture": boilerplate_hints > 0,
        "within_landmark": forest.inherited(forest.is_kind("landmark")),
        "page_has_landmark": forest.subtree_sums(
            forest.is_kind("landmark") & (boilerplate_hints == 0)
        )[roots]
        > 0,
        "chars": chars,
        "chars_per_node": chars / forest.subtree_sums(np.ones(len(parents))),
        "runs": run_counts,
        "stop_density": _safe_ratio(
            forest.subtree_sums(forest.of_runs("stops")), chars
        ),
        "link_density": link_density,
        "prose_share": prose_share,
        "parent_link_density": forest.of_element(link_density[parents]),
        "parent_prose_share": forest.of_element(prose_share[parents]),
        **{
            name: forest.of_element(values)
            for name, values in _sibling_features(forest, chars, link_density).items()
        },
    }
    for name, reference_node in (("headline", headline), ("core", main_container)):
        contains_reference = forest.subtree_sums(forest.nodes == reference_node) > 0
        features[f"holds_{name}"] = contains_reference
        features[f"inside_{name}"] = forest.inherited(forest.nodes == reference_node)
        features[f"after_{name}"] = forest.nodes > reference_node
        features[f"steps_from_{name}"] = forest.of_element(
            forest.inherited(~contains_reference, np.add)
        )
    features["beside_both"] = _within_common_ancestor(
        forest, features["holds_headline"] & features["holds_core"]
    )
    return features


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _find_headline(
    forest: DomForest, inherited_hints: np.ndarray, prose_chars: np.ndarray
) -> np.ndarray:
    """Find each page's most likely headline text node: a heading, or else the longest run in a likely content area."""
    is_heading = forest.is_text & (
        forest.is_kind("headline") | forest.is_kind("heading")
    )
    in_title = np.zeros(len(forest.nodes))
    for node in np.flatnonzero(is_heading).tolist():
        page = forest.pages[forest.page_of[node]]
        text = page.text_of([node - forest.roots[node]])
        in_title[node] = text in page.title and 2 * len(text) >= len(page.title)
    in_content = inherited_hints & _CONTENT_MASK > 0
    in_boilerplate = (
        inherited_hints
        & np.where(
            in_content, _BOILERPLATE_MASK - _HINT_BITS["header"], _BOILERPLATE_MASK
        )
        > 0
    )
    scores = (
        3 * in_title
        + 3 * forest.is_kind("headline")
        + 2 * in_content
        - 4 * in_boilerplate
        + prose_chars / (prose_chars + 200)
    )
    return forest.best(np.where(forest.is_text, scores, -np.inf))


def _within_common_ancestor(
    forest: DomForest, is_common_ancestor: np.ndarray
) -> np.ndarray:
    lowest_common_ancestor = forest.best(
        np.where(is_common_ancestor, forest.depths, -1)
    )
    return forest.inherited(forest.nodes == lowest_common_ancestor)


def _sibling_features(
    forest: DomForest, chars: np.ndarray, link_density: np.ndarray
) -> dict[str, np.ndarray]:
    group_ids = np.where(forest.depths > 0, forest.parents, len(chars) + forest.page_of)
    order = np.argsort(group_ids, kind="stable")
    same_group = group_ids[order[1:]] == group_ids[order[:-1]]
    prev_nodes = order[:-1][same_group]
    next_nodes = order[1:][same_group]
    group_sizes = np.bincount(group_ids)[group_ids]
    positions = np.empty(len(order))
    positions[order] = forest.nodes - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    category_group_ids = np.unique_inverse(
        group_ids * (len(_TAG_CATEGORIES) + 1) + forest.kinds
    ).inverse_indices
    features = {
        "siblings": group_sizes,
        "place_among_siblings": _safe_ratio(positions, group_sizes - 1),
        "share_of_siblings_alike": np.bincount(category_group_ids)[category_group_ids]
        / group_sizes,
        "share_of_sibling_text": _safe_ratio(chars, chars[forest.parents]),
    }
    for name, values in (("chars", chars), ("link_density", link_density)):
        for direction, nodes, siblings in (
            ("previous", next_nodes, prev_nodes),
            ("next", prev_nodes, next_nodes),
        ):
            features[f"{direction}_{name}"] = np.full(len(order), -1.0)
            features[f"{direction}_{name}"][nodes] = values[siblings]
    return features
