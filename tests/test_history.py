from datetime import date, datetime, timedelta

import numpy as np
import pytest

from canvass.plans.history import asof_campaign_features, time_based_evaluation
from canvass.sources.releases import JobOutput
from tests import naive
from tests.builders import make_decision, write_tables
from tests.naive import to_sorted_pandas

LAUNCH_DATES = {
    1: date(2013, 5, 1),
    2: date(2013, 10, 1),
    3: date(2014, 1, 1),
    4: date(2014, 4, 1),
}


def purchase(activity_id, customer_id, occurred_at, amount=20):
    return {
        "activity_id": activity_id,
        "customer_id": customer_id,
        "occurred_at": occurred_at,
        "recorded_on": occurred_at.date(),
        "activity": "purchase",
        "channel": "web",
        "product_family": "wines",
        "amount": amount,
        "on_deal": False,
    }


def write_history_tables(data_dir, extra_activity=()):
    """Write synthetic history tables in which frequent buyers have a higher response rate.

    Some customers have no activity, and some responses are null.
    """
    rng = np.random.default_rng(7)
    purchases, decisions = [], []
    for customer_id in range(203):
        num_purchases = customer_id % 6
        for _ in range(num_purchases):
            occurred_at = datetime(2012, 9, 1) + timedelta(days=int(rng.integers(200)))
            purchases.append(
                purchase(
                    len(purchases),
                    customer_id,
                    occurred_at,
                    None if customer_id == 5 else 20,
                )
            )
        for campaign_id in LAUNCH_DATES:
            response = (
                None
                if rng.random() < 0.05
                else int(rng.random() < num_purchases**2 / 30)
            )
            decisions.append(
                make_decision(
                    len(decisions), campaign_id, customer_id, None, None, response
                )
            )
    campaigns = [
        {"campaign_id": n, "launch_date": day, "end_date": day + timedelta(9)}
        for n, day in LAUNCH_DATES.items()
    ]
    activity = [*purchases, *purchases[:9], *extra_activity]
    return write_tables(
        data_dir,
        campaigns=campaigns,
        contact_log=decisions + decisions[:9],
        customer_activity=activity,
    )


def test_rebuilding_one_campaign_overwrites_only_its_rows(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    sort_cols = ("campaign_id", "customer_id")
    before = to_sorted_pandas(
        asof_campaign_features(
            spark, write_history_tables(tmp_path / "old"), output_dir
        ),
        *sort_cols
    )
    corrected_dir = write_history_tables(
        tmp_path / "new", [purchase(-1, 0, datetime(2013, 1, 1), 500)]
    )
    after = to_sorted_pandas(
        asof_campaign_features(spark, corrected_dir, output_dir, only=[2]), *sort_cols
    )
    diff = after["mnt_wines"] - before["mnt_wines"]
    assert after.loc[diff != 0, list(sort_cols)].to_numpy().tolist() == [[2, 0]]
    assert after["prev_accepted"].equals(before["prev_accepted"])


def test_time_based_evaluation_ranks_later_campaigns_without_leakage(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path / "out"))
    sort_cols = ("campaign_id", "customer_id")
    result = to_sorted_pandas(
        time_based_evaluation(
            spark, write_history_tables(tmp_path / "plain"), output.path
        ),
        *sort_cols
    )
    assert result["campaign_id"].value_counts().to_dict() == {3: 203, 4: 203}
    auc_by_campaign = {
        row.campaign_id: row.roc_auc
        for row in output.current().table("campaign_ranking").collect()
    }
    for campaign_id, campaign_rows in result.groupby("campaign_id"):
        labelled = campaign_rows.dropna()
        assert auc_by_campaign[campaign_id] == pytest.approx(
            naive.roc_auc(labelled["response"], labelled["score"])
        )
        assert auc_by_campaign[campaign_id] > 0.78
        ranked = campaign_rows.sort_values(
            ["score", "customer_id"], ascending=[False, True]
        )
        assert ranked["top20_pred"].tolist() == [1] * 41 + [0] * 162

    future_activity_dir = write_history_tables(
        tmp_path / "future", [purchase(-1, 0, datetime(2014, 4, 1), 10**6)]
    )
    result_with_future_activity = to_sorted_pandas(
        time_based_evaluation(spark, future_activity_dir), *sort_cols
    )
    np.testing.assert_allclose(
        result_with_future_activity["score"], result["score"], rtol=1e-9
    )
