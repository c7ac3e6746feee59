import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from canvass.operators import quantiles
from canvass.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
)
from canvass.operators.ranking import compute_ranking_metrics, with_budget_rank
from canvass.operators.running import with_running_totals
from tests import naive
from tests.naive import to_sorted_pandas

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def values():
    """Build skewed data covering a hot key, ties, heavy tails, tiny groups and an all-null group."""
    rng = np.random.default_rng(0)
    samples = {
        "crowded": 1e10 + rng.permutation(3000),
        "tied": rng.integers(-2, 3, 500),
        "spread": rng.standard_cauchy(400) ** 5,
        "two": [-0.0, 8.0],
        "single": [3.5],
        "empty": [None],
    }
    pdf = pd.DataFrame(
        [(key, value) for key, sample in samples.items() for value in sample],
        columns=["key", "value"],
    )
    return pdf.assign(weight=rng.integers(1, 4, len(pdf)), number=pdf.index)


def make_values_df(spark, values):
    return spark.createDataFrame(values).replace(float("nan"), None)


def test_running_totals_match_pandas_cumsum(spark, values):
    result = to_sorted_pandas(
        with_running_totals(
            make_values_df(spark, values), ["key"], [desc("number")], ["weight"]
        ),
        "number",
    )
    assert (
        result["running_weight"].tolist()
        == values[::-1].groupby("key")["weight"].cumsum()[::-1].tolist()
    )
    assert (
        result["total_weight"].tolist()
        == values.groupby("key")["weight"].transform("sum").tolist()
    )


def test_running_totals_split_hot_key_across_partitions(spark, values):
    totals_df = with_running_totals(
        make_values_df(spark, values), ["key"], ["number"], ["weight"]
    ).where("key = 'crowded'")
    assert totals_df.select(spark_partition_id()).distinct().count() >= 3


@pytest.mark.parametrize("parts_per_scan", [quantiles.PARTS_PER_SCAN, 8])
@pytest.mark.parametrize("weight", [None, "weight"])
def test_exact_quantiles_match_numpy(
    spark, values, weight, parts_per_scan, monkeypatch
):
    monkeypatch.setattr(quantiles, "PARTS_PER_SCAN", parts_per_scan)
    levels = [0, 0.01, 0.25, 0.5, 0.99, 1]
    actual = dict(
        compute_exact_quantiles(
            make_values_df(spark, values), ["key"], levels, weight=weight
        ).collect()
    )
    assert "empty" not in actual
    for key, group in values.dropna().groupby("key"):
        expected = np.quantile(
            group["value"].repeat(group[weight] if weight else 1), levels
        )
        assert actual[key] == pytest.approx(expected, rel=1e-12)


def test_filled_quantiles_match_numpy_after_median_imputation(spark):
    rng = np.random.default_rng(2)
    levels = [0.01, 0.5, 0.99]
    samples = {
        null_count: rng.normal(size=200 - null_count).round(2)
        for null_count in (0, 3, 150, 198, 199)
    }
    rows = [
        (null_count, value)
        for null_count, sample in samples.items()
        for value in [*sample.tolist(), *[None] * null_count]
    ]
    stats = compute_order_statistics(
        spark.createDataFrame(rows, "key int, value double"),
        ["key"],
        [0.5],
        filled_levels=levels,
    )
    for null_count, sample in samples.items():
        fill_value = stats[null_count,].quantile(0.5)
        expected = np.quantile([*sample, *[np.median(sample)] * null_count], levels)
        assert [
            stats[null_count,].filled_quantile(level, fill_value) for level in levels
        ] == pytest.approx(expected)


def test_order_statistics_keep_infinities_and_treat_nan_as_missing(spark):
    rows = [
        (value,) for value in (-math.inf, -1e308, 5e-324, 1e308, math.inf, math.nan)
    ]
    [stats] = compute_order_statistics(
        spark.createDataFrame(rows, "value double"), [], [0, 0.25, 0.5, 0.75, 1]
    ).values()
    assert (stats.known, stats.missing, stats.at) == (
        5,
        1,
        {rank: rows[rank][0] for rank in range(5)},
    )


def test_ranking_metrics_match_reference_with_tied_scores(spark):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({"key": 1, "score": rng.random(900).round(2)})
    rows["response"] = (rng.random(900) < rows["score"]).astype(int)
    single_class_rows = pd.DataFrame(
        {"key": [2, 2, 3], "score": [0.1, 0.9, 0.5], "response": [0, 0, 1]}
    )
    result = to_sorted_pandas(
        compute_ranking_metrics(
            spark.createDataFrame(pd.concat([rows, single_class_rows])), ["key"]
        ),
        "key",
    )
    assert result["roc_auc"][0] == pytest.approx(
        naive.roc_auc(rows["response"], rows["score"])
    )
    assert result["average_precision"][0] == pytest.approx(
        naive.average_precision(rows["response"], rows["score"])
    )
    assert result.loc[1:, ["roc_auc", "average_precision"]].isna().all(axis=None)


@pytest.mark.parametrize(
    ("rows", "fraction", "selected"),
    [(1, 0.2, 1), (15, 0.2, 3), (16, 0.2, 4), (100, 0.07, 7)],
)
def test_budget_rounds_up_and_breaks_ties_by_id(spark, rows, fraction, selected):
    tied_df = spark.range(rows).selectExpr("id", "id * 0 AS key", "0.5D AS score")
    in_budget_df = with_budget_rank(tied_df, ["key"], "id", fraction).where("in_budget")
    assert sorted(row.id for row in in_budget_df.collect()) == list(range(selected))
