import logging
import math
from datetime import date

import pytest

from canvass.functions.eligibility import EligibilityRules
from canvass.operators.cleaning import clean, screen
from canvass.operators.features import model_features, segmentation_features
from tests.builders import customer, snapshot, write_tables


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ({}, None),
        ({"year_birth": 1920, "income": math.nan, "dt_customer": None}, None),
        ({"year_birth": 1996, "income": 599_999.99, "dt_customer": "30-6-2014"}, None),
        ({"year_birth": None, "income": 0.0}, "age_ineligible"),
        ({"income": 600_000.0, "dt_customer": "soon"}, "income_ineligible"),
        ({"dt_customer": "31-04-2013"}, "bad_date"),
        ({"dt_customer": "1-1-0000"}, "bad_date"),
        ({"dt_customer": "01-07-2014"}, "future_date"),
    ]
    snapshot_df = snapshot(
        spark,
        [
            customer(customer_id, **overrides)
            for customer_id, (overrides, _) in enumerate(cases)
        ],
    )
    assert [row.refusal for row in screen(snapshot_df).collect()] == [
        reason for _, reason in cases
    ]


def test_eligibility_rules_are_configurable(spark):
    snapshot_df = snapshot(
        spark,
        [customer(1, year_birth=2001, dt_customer="1-1-2020"), customer(2, income=9e4)],
    )
    rules = EligibilityRules(
        last_birth_year=2005, income_below=8e4, reference_date=date(2020, 1, 1)
    )
    assert [row.customer_id for row in clean(snapshot_df, rules).collect()] == [1]


def test_profile_groups_ignore_labels_and_formatting_but_distinguish_null_positions(
    spark, like_a_cluster
):
    records = [
        customer(5, marital_status="Single"),
        customer(
            3,
            marital_status="Alone",
            dt_customer="7-3-2013",
            response=1,
            z_revenue=None,
        ),
        customer(7, kidhome=None, teenhome=1),
        customer(8, kidhome=1, teenhome=None),
        customer(9, education=None),
        customer(10, education="null"),
        customer(11, education="a,b", marital_status="c"),
        customer(12, education="a", marital_status="b,c"),
    ]
    groups = {
        row.customer_id: row.profile_group
        for row in clean(snapshot(spark, records * 2)).collect()
    }
    assert groups == {5: 3, 3: 3, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12}


def test_skewed_profile_group_is_distributed_across_partitions(spark, like_a_cluster):
    cleaned_df = clean(
        snapshot(spark, [customer(customer_id) for customer_id in range(4000)])
    )
    partition_sizes_df = (
        cleaned_df.selectExpr("profile_group", "spark_partition_id() AS task")
        .groupBy("profile_group", "task")
        .count()
    )
    assert {row.profile_group for row in partition_sizes_df.collect()} == {0}
    assert max(row["count"] for row in partition_sizes_df.collect()) < 1400


def test_error_lists_missing_columns(spark):
    snapshot_df = snapshot(spark, [customer(1)]).drop("recency", "income")
    for transform in (clean, screen, model_features, segmentation_features):
        with pytest.raises(ValueError, match="income, recency"):
            transform(snapshot_df)


def test_model_features_ignore_id_and_response(spark):
    cleaned_df = clean(
        snapshot(
            spark, [customer(1, income=None), customer(2, income=None, response=1)]
        )
    )
    first, second = model_features(cleaned_df, keep=()).collect()
    assert first == second
    assert (
        len(first),
        first.income_missing,
        first.spend_to_income_proxy,
        first.web_share,
    ) == (43, 1, None, 0.25)


def test_segmentation_features_ignore_campaign_outcomes(spark):
    no_spend_overrides = {
        "mnt_wines": None,
        "mnt_meat_products": 0,
        "dt_customer": "29-06-2014",
    }
    cleaned_df = clean(
        snapshot(
            spark,
            [
                customer(1, **no_spend_overrides),
                customer(2, response=1, accepted_cmp4=1, **no_spend_overrides),
            ],
        )
    )
    first, second = segmentation_features(cleaned_df, keep=()).collect()
    assert first == second
    assert (first.age_2014, first.tenure_days, first.wine_spend_share) == (44, 1, 0)
