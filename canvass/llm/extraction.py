"""Main text extraction for web pages: boosted trees score each DOM node, and decoding selects a consistent subtree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from canvass.llm.boosting import BoostingParams, TreeEnsemble, fit_trees
from canvass.llm.dom import parse_page
from canvass.llm.dom_features import DomForest, compute_node_features
from canvass.llm.frames import with_struct_fields
from canvass.llm.texts import iter_text_slices, text_function

DEFAULT_BOOSTING_PARAMS = BoostingParams(
    trees=40, depth=5, learning_rate=0.4, min_child_weight=3.0, bins=32
)


def fit_extractor(
    annotated_pages: DataFrame,
    max_nodes: int = 60_000,
    boosting_params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    html_col: str = "html",
) -> TreeEnsemble:
    """Train a main text classifier on a deterministic sample of at most ``max_nodes`` DOM nodes.

    In the annotated pages, ``data-main="1"`` marks main text elements, and
    ``data-main="0"`` marks nested elements to exclude.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, htmls in iter_text_slices(batch["html"]):
                forest = DomForest([parse_page(html) for html in htmls.to_pylist()])
                nodes, features = _featurize_text_nodes(forest)
                columns = {
                    "page": batch["page"][span].take(forest.page_of[nodes]),
                    "node": nodes - forest.roots[nodes],
                    "label": forest.subtree_sums(forest.of_runs("is_main"))[nodes] > 0,
                    "features": pa.ListArray.from_arrays(
                        np.arange(len(features) + 1) * features.shape[1],
                        features.ravel(),
                    ),
                }
                yield pa.record_batch(columns)

    pages = annotated_pages.select(
        col(html_col).alias("html"), xxhash64(html_col).alias("page")
    )
    labeled_nodes = pages.mapInArrow(
        featurize_batches, "page long, node long, label boolean, features array<float>"
    )
    sample = labeled_nodes.orderBy(xxhash64("page", "node")).limit(max_nodes).toArrow()
    if not sample.num_rows:
        raise ValueError("The annotated pages hold no text")
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    return fit_trees(feature_matrix, sample["label"].to_numpy(), boosting_params)


def extract_main_text(
    pages: DataFrame, model: TreeEnsemble, html_col: str = "html"
) -> DataFrame:
    """Add the main ``text`` (one line per block, in document order) and its length ``n_chars`` to each row.

    HTML entities are decoded, and whitespace within a block is collapsed. Pages are parsed in full,
    even if long, deeply nested or malformed. A page that is null, empty or has no main text yields
    an empty string; a node exactly at the decision threshold is excluded. Duplicate rows get
    identical results. No shuffle is required.
    """

    def extract(htmls: pa.Array) -> dict:
        texts = extract_text_batch(htmls.to_pylist(), model)
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages, text_function(extract, "text string, n_chars long")(html_col)
    )


def extract_text_batch(htmls: list[str], model: TreeEnsemble) -> list[str]:
    """Extract the main text from each page in a small batch."""
    forest = DomForest([parse_page(html) for html in htmls])
    nodes, features = _featurize_text_nodes(forest)
    log_odds = np.zeros(len(forest.nodes))
    log_odds[nodes] = model.log_odds(features)
    page_masks = np.split(
        decode_subtrees(forest, log_odds) & forest.is_text, forest.bounds[1:-1]
    )
    return [
        page.text_of(np.flatnonzero(mask).tolist())
        for page, mask in zip(forest.pages, page_masks)
    ]


def decode_subtrees(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which every selected node's ancestors are also selected.

    Bottom-up, a node's score is its own log-odds plus the positive scores of its children. Top-down,
    a node is selected if its parent is selected and its score is positive. As a result,
    high-confidence paragraphs retain an uncertain wrapper, while a high-confidence sidebar is
    dropped along with its uncertain paragraphs.
    """
    scores = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(scores, forest.parents[level], np.maximum(scores[level], 0))
    return forest.inherited(scores <= 0) == 0


def _featurize_text_nodes(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and feature matrix of the nodes whose subtree contains text."""
    features = compute_node_features(forest)
    nodes = np.flatnonzero(features["runs"])
    return nodes, np.array(list(features.values()), np.float32).T[nodes]
