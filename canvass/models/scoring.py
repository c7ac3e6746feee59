"""Score features and raw records with fitted model bundles. All operations are stateless and shuffle-free."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from canvass.functions.eligibility import EligibilityRules, apply_per_rule_set
from canvass.functions.features import MODEL_FEATURES, named
from canvass.functions.groups import children_group
from canvass.models.bundle import ModelBundle
from canvass.models.predictors import LinearModel
from canvass.models.terms import apply_terms, weighted_sum_sql
from canvass.operators.blocks import pack_doubles, unpack_doubles, split_batches
from canvass.operators.cleaning import screen
from canvass.operators.features import model_features
from canvass.operators.policy import is_selected_sql
from canvass.parallel import broadcast

SCORED = "scored"
UNSEEN_GROUP = "unseen_group"


def get_required_features(bundles: Sequence[ModelBundle]) -> list[str]:
    """Return the model features used by any bundle. Raise ``ValueError`` if a term refers to an unknown feature."""
    used = {name for bundle in bundles for name in bundle.features}
    unknown = sorted(used.difference(MODEL_FEATURES))
    if unknown:
        raise ValueError(f"These saved terms match no feature: {', '.join(unknown)}")
    return [name for name in MODEL_FEATURES if name in used]


def linear_margin_sql(bundle: ModelBundle) -> str:
    """Return a SQL expression for a linear bundle's margin over its feature columns."""
    return weighted_sum_sql(bundle.terms, bundle.model.weights, bundle.model.intercept)


def build_score_column(bundle: ModelBundle) -> Column:
    """Build a column that computes the bundle's score from its feature columns.

    A linear model becomes a native SQL expression. Tree and kernel models run in an Arrow UDF,
    because thousands of branches or products exceed the JVM's method size limit for compilation.
    """
    if isinstance(bundle.model, LinearModel) and bundle.log_odds:
        # This form of the sigmoid references the margin twice, so Spark compiles it as a separate method.
        margin = linear_margin_sql(bundle)
        return expr(f"exp(least({margin}, 0)) / (1 + exp(-abs({margin})))")

    broadcast_bundle = broadcast(bundle)

    def score(doubles: pa.Array) -> pa.Array:
        local_bundle = broadcast_bundle.value
        batches = split_batches([pa.record_batch({"doubles": doubles})])
        inputs = (
            apply_terms(local_bundle.terms, unpack_doubles(batch["doubles"]))
            for batch in batches
        )
        return pa.array(np.concatenate([[], *map(local_bundle.score, inputs)]))

    return arrow_udf(score, "double")(pack_doubles(bundle.features))


def decide_contacts(
    customers: DataFrame, bundles: Sequence[ModelBundle], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per cleaned record and bundle, with ``group_name``, ``score``, ``threshold`` and ``contact``.

    The last two are null when the bundle has no threshold for the record's children group.
    """
    return apply_per_rule_set(
        bundles,
        lambda rules, rule_bundles: _apply_bundles(
            customers, rule_bundles, keep_cols, rules
        ),
    )


def score_records(
    records: DataFrame,
    bundles: Sequence[ModelBundle],
    keep_cols: Sequence[str],
    output_features: Sequence[str] = (),
) -> DataFrame:
    """Score raw batch or streaming records like ``decide_contacts``, adding ``status`` and the derived ``output_features``.

    A record that fails a bundle's eligibility rules is retained, with the rejection reason and null results.
    """

    def score_rule_set(
        rules: EligibilityRules, rule_bundles: list[ModelBundle]
    ) -> DataFrame:
        screened_df = screen(records, rules).selectExpr(
            "*", *named(MODEL_FEATURES, output_features, rules.reference_date)
        )
        return _apply_bundles(
            screened_df, rule_bundles, [*keep_cols, *output_features, "refusal"], rules
        )

    status = coalesce(
        "refusal", when(col("contact").isNull(), UNSEEN_GROUP).otherwise(SCORED)
    )
    is_eligible = isnull("refusal")
    result_cols = (
        when(is_eligible, col(name)).alias(name)
        for name in (*output_features, "score", "threshold", "contact")
    )
    return apply_per_rule_set(bundles, score_rule_set).select(
        *keep_cols, "bundle_name", "group_name", status.alias("status"), *result_cols
    )


def score_by_partition(
    df: DataFrame,
    partition_col: str,
    bundles: Mapping[int, Sequence[ModelBundle]],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score each row with only the bundles mapped to its value in the integer column ``partition_col``.

    The models of all folds share one scan. The result has ``keep_cols``, ``model_name`` and ``score``.
    """
    keep_cols, broadcast_bundles = list(keep_cols), broadcast(bundles)
    features = sorted(
        {
            name
            for partition_bundles in bundles.values()
            for bundle in partition_bundles
            for name in bundle.features
        }
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_values = batch[partition_col].to_numpy()
            for value in np.unique(partition_values).tolist():
                for chunk in split_batches([batch.filter(partition_values == value)]):
                    columns = dict(zip(features, unpack_doubles(chunk["doubles"])))
                    for bundle in broadcast_bundles.value.get(value, ()):
                        output_batch = chunk.select(keep_cols).append_column(
                            "model_name", pa.repeat(bundle.name, len(chunk))
                        )
                        yield output_batch.append_column(
                            "score", pa.array(bundle.score(bundle.inputs_from(columns)))
                        )

    schema = df.selectExpr(
        *keep_cols, "string(NULL) AS model_name", "double(NULL) AS score"
    ).schema
    return df.select(
        *dict.fromkeys([*keep_cols, partition_col]), pack_doubles(features)
    ).mapInArrow(score_batches, schema)


def _apply_bundles(
    customers: DataFrame,
    bundles: Sequence[ModelBundle],
    keep_cols: Sequence[str],
    rules: EligibilityRules,
) -> DataFrame:
    with_group_df = customers.withColumns(
        {"_kept": struct(*keep_cols), "group_name": children_group()}
    )
    columns, result_structs = {}, []
    for index, bundle in enumerate(bundles):
        score_col = f"_score_{index}"
        threshold_col = f"_threshold_{index}"
        columns |= {
            score_col: build_score_column(bundle),
            threshold_col: _group_threshold(bundle),
        }
        result_structs.append(
            struct(
                lit(bundle.name).alias("bundle_name"),
                col(score_col).alias("score"),
                col(threshold_col).alias("threshold"),
                expr(
                    f"int({is_selected_sql(score_col, threshold_col, bundle.tolerance)}) AS contact"
                ),
            )
        )
    features_df = model_features(
        with_group_df,
        ["_kept", "group_name"],
        get_required_features(bundles),
        rules.reference_date,
    )
    return features_df.withColumns(columns).select(
        "_kept.*", "group_name", inline(array(result_structs))
    )


def _group_threshold(bundle: ModelBundle) -> Column:
    threshold = lit(None).cast("double")
    for group, cutoff in bundle.thresholds.items():
        threshold = when(col("group_name") == group, cutoff).otherwise(threshold)
    return threshold
