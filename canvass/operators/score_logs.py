"""Validate held-out score logs and rank hyperparameter search results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    row_number,
    size,
    stddev_pop,
    when,
)

from canvass.functions.numeric import is_binary, is_valid_score
from canvass.functions.rates import TOLERANCE
from canvass.operators.ranking import compute_ranking_metrics
from canvass.schema import OUTER_TEST, POLICY_VALIDATION, require_columns


def get_valid_rows(
    score_log: DataFrame, columns: Sequence[str] = ("score", "response")
) -> DataFrame:
    """Return the deduplicated rows whose ``columns`` are valid: ``score`` in [0, 1] and any others 0 or 1."""
    require_columns(score_log, columns)
    return score_log.filter(reduce(and_, map(_is_valid, columns))).distinct()


def get_invalid_rows(
    score_log: DataFrame, columns: Sequence[str] = ("score", "response")
) -> DataFrame:
    """Return the deduplicated rows that fail validation, with a ``reason`` listing each invalid column."""
    require_columns(score_log, columns)
    reason = concat_ws(
        ", ", *(when(~_is_valid(name), f"bad_{name}") for name in columns)
    )
    return (
        score_log.filter(~reduce(and_, map(_is_valid, columns)))
        .distinct()
        .withColumn("reason", reason)
    )


def validate_fold_scores(score_log: DataFrame) -> DataFrame:
    """Count duplicate rows, invalid values, and missing or repeatedly tested customers per fold and model."""
    keys = ["customer_id", "fold", "model_name"]
    require_columns(score_log, [*keys, "split_role", "score", "response"])
    row_counts = score_log.groupBy(
        *keys,
        (col("split_role") == OUTER_TEST).alias("tested"),
        (~is_valid_score()).alias("bad_score"),
        (~is_binary("response")).alias("bad_label"),
    ).agg(count("*").alias("copies"))
    customers_per_fold = score_log.groupBy("fold").agg(
        count_distinct("customer_id").alias("customers")
    )
    error_cols = [
        "repeated_rows",
        "bad_scores",
        "bad_labels",
        "missing_customers",
        "tested_twice",
    ]
    return (
        row_counts.withColumn(
            "tests",
            count_if("tested").over(Window.partitionBy("customer_id", "model_name")),
        )
        .groupBy("fold", "model_name")
        .agg(
            expr("count(*) AS distinct_rows"),
            expr("sum(copies - 1) AS repeated_rows"),
            expr("count_if(bad_score) AS bad_scores"),
            expr("count_if(bad_label) AS bad_labels"),
            expr("count_if(tested AND tests > 1) AS tested_twice"),
        )
        .join(customers_per_fold, "fold")
        .withColumn("missing_customers", expr("customers - distinct_rows"))
        .selectExpr(
            "fold",
            "model_name",
            "distinct_rows",
            *error_cols,
            f"{' + '.join(error_cols)} = 0 AS passed",
        )
    )


def find_leaking_groups(score_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Find profile groups in a fold's test set that also appear in its validation set or another fold's test set."""
    require_columns(score_log, ["customer_id", "fold", "split_role"])
    return (
        score_log.select("customer_id", "fold", "split_role")
        .distinct()
        .join(customers.select("customer_id", "profile_group"), "customer_id")
        .groupBy("fold", "profile_group")
        .agg(
            count_if(col("split_role") == OUTER_TEST).alias("test_customers"),
            count_if(col("split_role") == POLICY_VALIDATION).alias(
                "validation_customers"
            ),
        )
        .filter("test_customers > 0")
        .withColumn(
            "other_test_folds", count("*").over(Window.partitionBy("profile_group")) - 1
        )
        .filter("validation_customers > 0 OR other_test_folds > 0")
    )


def rank_search_results(score_log: DataFrame) -> DataFrame:
    """Compute each setting's mean ROC-AUC over the inner folds, flag each model's best setting and rank the models.

    The mean is null for a setting that was not scored in every inner fold. The windows process only one
    row per model, setting and fold.
    """
    keys = ["model_name", "setting", "inner_fold"]
    fold_metrics = (
        score_log.select(keys)
        .distinct()
        .join(compute_ranking_metrics(get_valid_rows(score_log), keys), keys, "left")
    )
    is_complete = count("roc_auc") == F.max("folds")
    setting_metrics = (
        fold_metrics.withColumn(
            "folds", size(collect_set("inner_fold").over(Window.partitionBy()))
        )
        .groupBy("model_name", "setting")
        .agg(
            count("roc_auc").alias("scored_folds"),
            when(is_complete, avg("roc_auc")).alias("mean_auc"),
            when(is_complete, stddev_pop("roc_auc")).alias("sd_auc"),
        )
    )

    model_window = Window.partitionBy("model_name")
    auc_window = Window.partitionBy("is_best").orderBy(desc("mean_auc"), "model_name")
    tier_window = Window.partitionBy("is_best").orderBy("tier", "model_name")
    return (
        setting_metrics.withColumn(
            "leads", col("mean_auc") >= F.max("mean_auc").over(model_window) - TOLERANCE
        )
        .withColumn(
            "is_best",
            col("setting").eqNullSafe(
                expr("min(if(leads, setting, NULL))").over(model_window)
            ),
        )
        .withColumn(
            "drops", lag("mean_auc").over(auc_window) - col("mean_auc") > TOLERANCE
        )
        .withColumn("tier", count_if("drops").over(auc_window))
        .withColumn("model_rank", when(col("is_best"), row_number().over(tier_window)))
        .drop("leads", "drops", "tier")
    )


def _is_valid(name: str) -> Column:
    return is_valid_score() if name == "score" else is_binary(name)
