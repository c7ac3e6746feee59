"""A frozen model with its preprocessing and contact policy, stored as rows of a plain table.

A bundle holds only numbers and names, so loading one executes no code and refits nothing. Each bundle
takes one row; large tree models overflow into extra rows that hold only the bundle name and nodes.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.functions.eligibility import RULES_TYPE, EligibilityRules
from canvass.models.predictors import (
    KernelModel,
    LinearModel,
    Predictor,
    TreeModel,
    sigmoid,
)
from canvass.models.terms import Term, apply_terms
from canvass.operators.blocks import to_matrix
from canvass.schema import to_ddl, require_columns
from canvass.sources import strict_json
from canvass.sources.scratch import collect_at_most
from canvass.sources.tables import to_arrow_table

MAX_BUNDLES = 256
# Models are sent to every task, at about 40 bytes per node.
MAX_NODES = 20_000_000
NODES_PER_ROW = 16_384

_REQUIRED_COLUMN_TYPES = {
    "bundle_name": "string",
    "intercept": "double",
    "terms": "array<struct<feature string, fill double, cap double, mean double, spread double, weight double>>",
    "nodes": (
        "array<struct<tree int, node int, feature string, cut double, "
        "left_node int, right_node int, leaf double, cover double>>"
    ),
    "gamma": "double",
    "anchors": "array<struct<weight double, coords array<double>>>",
    "thresholds": "array<struct<group_name string, threshold double>>",
    "income_edges": "array<double>",
}
_OPTIONAL_COLUMN_TYPES = {
    "log_odds": "boolean",
    "tolerance": "double",
    "rules": RULES_TYPE,
    "metadata": "string",
}


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """Everything needed to turn features into a score and a contact decision.

    ``log_odds`` is false for models whose margin is already the score, such as a random forest.
    ``tolerance`` is how far a score may fall below its group's threshold and still be selected.
    ``rules`` are the eligibility rules used for both training and scoring. ``metadata`` is a small
    JSON provenance record.
    """

    name: str
    terms: tuple[Term, ...]
    model: Predictor
    thresholds: Mapping[str, float] = field(default_factory=dict)
    income_edges: Sequence[float] | None = None
    log_odds: bool = True
    tolerance: float = 0.0
    rules: EligibilityRules = EligibilityRules()
    metadata: Mapping[str, Any] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    def inputs(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Build the model input matrix from Arrow records containing the bundle's features."""
        return apply_terms(
            self.terms, to_matrix([batch[name] for name in self.features])
        )

    def inputs_from(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        """Build the model input matrix from arrays keyed by feature name, with NaN for missing values."""
        return np.array([term.apply(columns[term.feature]) for term in self.terms])

    def link(self, margin: np.ndarray) -> np.ndarray:
        """Convert raw margins to scores."""
        return sigmoid(margin) if self.log_odds else margin.clip(0.0, 1.0)

    def score(self, z: np.ndarray) -> np.ndarray:
        """Score a matrix of model inputs."""
        return self.link(self.model.margin(z))


def load_bundles(table: DataFrame, max_nodes: int = MAX_NODES) -> list[ModelBundle]:
    """Load all bundles, sorted by name. Tables with too many bundles or nodes are rejected before being collected."""
    require_columns(table, _REQUIRED_COLUMN_TYPES)
    sizes_df = table.selectExpr("terms IS NOT NULL", "coalesce(array_size(nodes), 0)")
    rows = collect_at_most(
        sizes_df.coalesce(1),
        MAX_BUNDLES + max_nodes // NODES_PER_ROW,
        "rows of bundles",
    )
    if (
        sum(row[0] for row in rows) > MAX_BUNDLES
        or sum(row[1] for row in rows) > max_nodes
    ):
        raise ValueError(
            f"Expected at most {MAX_BUNDLES} bundles with {max_nodes} nodes"
        )
    arrow_table = table.toArrow()

    def get_nodes(name: str) -> pd.DataFrame:
        node_lists = arrow_table["nodes"].filter(
            pc.equal(arrow_table["bundle_name"], name)
        )
        return pa.Table.from_struct_array(
            node_lists.combine_chunks().flatten()
        ).to_pandas()

    records = (
        arrow_table.drop_columns("nodes")
        .filter(arrow_table["terms"].is_valid())
        .sort_by("bundle_name")
        .to_pylist()
    )
    if len({record["bundle_name"] for record in records}) < len(records):
        raise ValueError("Two bundles have the same name")
    return [
        _from_record(record, get_nodes(record["bundle_name"])) for record in records
    ]


def load_bundle(table: DataFrame, name: str) -> ModelBundle:
    """Load the bundle with the given name, requiring exactly one match."""
    matches = load_bundles(table.where(col("bundle_name") == name))
    if len(matches) != 1:
        raise ValueError(f"Expected one bundle named {name}, found {len(matches)}")
    return matches[0]


def bundles_to_dataframe(
    spark: SparkSession, bundles: Sequence[ModelBundle]
) -> DataFrame:
    """Serialize bundles to a DataFrame with the storage schema."""
    schema = StructType.fromDDL(
        to_ddl({**_REQUIRED_COLUMN_TYPES, **_OPTIONAL_COLUMN_TYPES})
    )
    nodes_field = to_arrow_schema(schema).field("nodes")
    records, node_chunks = [], []
    for bundle in bundles:
        # A deep forest has millions of nodes, so they are converted column by column.
        nodes = _serialize_nodes(bundle, nodes_field.type.value_type)
        for start in range(0, max(1, len(nodes)), NODES_PER_ROW):
            records.append(
                {"bundle_name": bundle.name} if start else _to_record(bundle)
            )
            node_chunks.append(nodes[start : start + NODES_PER_ROW])
    arrow_table = to_arrow_table(records, schema)
    node_lists = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, node_chunks)]),
        pa.concat_arrays(node_chunks),
        nodes_field.type,
    )
    return spark.createDataFrame(
        arrow_table.set_column(schema.names.index("nodes"), nodes_field, node_lists),
        schema,
    )


def _from_record(record: Mapping[str, Any], nodes: pd.DataFrame) -> ModelBundle:
    terms = tuple(
        Term(t["feature"], t["fill"], t["mean"], t["spread"], t["cap"])
        for t in record["terms"]
    )
    intercept = record["intercept"]
    anchors = record["anchors"]
    if len(nodes):
        model = _deserialize_trees(intercept, nodes, [term.feature for term in terms])
    elif anchors:
        weights, coords = (
            np.array([anchor[key] for anchor in anchors])
            for key in ("weight", "coords")
        )
        model = KernelModel(intercept, record["gamma"], weights, coords)
    else:
        model = LinearModel(
            intercept, np.array([term["weight"] or 0.0 for term in record["terms"]])
        )
    thresholds = {
        entry["group_name"]: entry["threshold"] for entry in record["thresholds"]
    }
    options = {
        name: record[name]
        for name in _OPTIONAL_COLUMN_TYPES
        if record.get(name) is not None
    }
    options.update(
        rules=EligibilityRules(**options.get("rules", {})),
        metadata=json.loads(options.get("metadata", "{}")),
    )
    return ModelBundle(
        record["bundle_name"],
        terms,
        model,
        thresholds,
        record["income_edges"],
        **options,
    )


def _to_record(bundle: ModelBundle) -> dict[str, Any]:
    model = bundle.model
    is_kernel = isinstance(model, KernelModel)
    weights = (
        model.weights if isinstance(model, LinearModel) else [None] * len(bundle.terms)
    )
    return {
        "bundle_name": bundle.name,
        "intercept": model.intercept,
        "terms": [
            {**vars(term), "weight": weight}
            for term, weight in zip(bundle.terms, weights)
        ],
        "gamma": model.gamma if is_kernel else None,
        "anchors": (
            list(zip(model.weights, model.anchors.tolist())) if is_kernel else []
        ),
        "thresholds": sorted(bundle.thresholds.items()),
        "income_edges": bundle.income_edges,
        "log_odds": bundle.log_odds,
        "tolerance": bundle.tolerance,
        "rules": asdict(bundle.rules),
        "metadata": strict_json.dumps(bundle.metadata),
    }


def _deserialize_trees(
    intercept: float, nodes: pd.DataFrame, features: list[str]
) -> TreeModel:
    nodes = nodes.assign(below_root=nodes["node"] != 0).sort_values(
        ["tree", "below_root", "node"]
    )
    is_leaf = nodes["feature"].isna()
    node_index = pd.MultiIndex.from_frame(nodes[["tree", "node"]])
    child_ids = (
        nodes[side].mask(is_leaf, nodes["node"]).astype(int)
        for side in ("left_node", "right_node")
    )
    children = np.column_stack(
        [
            node_index.get_indexer(pd.MultiIndex.from_arrays([nodes["tree"], ids]))
            for ids in child_ids
        ]
    )
    feature = pd.Index(features).get_indexer(nodes["feature"])
    if (children < 0).any() or (feature[~is_leaf] < 0).any():
        raise ValueError("A saved tree names a node or a term that its bundle lacks")
    cut, value, cover = (
        nodes[name].fillna(0.0).to_numpy() for name in ("cut", "leaf", "cover")
    )
    return TreeModel(
        intercept,
        np.flatnonzero(~nodes["below_root"]),
        feature,
        cut,
        children,
        value,
        cover,
    )


def _serialize_nodes(bundle: ModelBundle, node_type: pa.StructType) -> pa.StructArray:
    model = bundle.model
    if not isinstance(model, TreeModel):
        return pa.array([], node_type)
    root = model.roots[model.tree_of_node]
    is_leaf = model.feature < 0
    columns = {
        "tree": model.tree_of_node,
        "node": np.arange(len(root)) - root,
        "feature": pa.array(bundle.features).take(
            pa.array(model.feature, mask=is_leaf)
        ),
        "cut": pa.array(model.cut, mask=is_leaf),
        "left_node": pa.array(model.children[:, 0] - root, mask=is_leaf),
        "right_node": pa.array(model.children[:, 1] - root, mask=is_leaf),
        "leaf": pa.array(model.value, mask=~is_leaf),
        "cover": model.cover,
    }
    return pa.record_batch(columns).to_struct_array().cast(node_type)
