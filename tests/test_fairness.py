import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from canvass.functions.rates import wilson_interval
from tests import naive
from tests.builders import customer, snapshot


def compute_wilson_interval(spark, successes, trials):
    return tuple(
        spark.range(1).select(*wilson_interval(lit(successes), lit(trials))).first()
    )


def test_wilson_intervals(spark):
    assert compute_wilson_interval(spark, 180, 1029) == pytest.approx(
        (0.1529357056, 0.1993366162)
    )
    assert compute_wilson_interval(spark, 0, 0) == (None, None)
    assert (
        compute_wilson_interval(spark, 0, 7)[0],
        compute_wilson_interval(spark, 7, 7)[1],
    ) == (0, 1)
    with pytest.raises(PySparkException, match="between 0 and the trials"):
        compute_wilson_interval(spark, 8, 7)


def reference_pooled_metrics(predictions):
    true_positives = (predictions["response"] & predictions["policy_pred"]).sum()
    selection_rates = [
        predictions["policy_pred"][predictions["group_name"] == name].mean()
        for name in "AB"
    ]
    return {
        "roc_auc": naive.roc_auc(predictions["response"], predictions["score"]),
        "average_precision": naive.average_precision(
            predictions["response"], predictions["score"]
        ),
        "f1": 2
        * true_positives
        / (predictions["response"].sum() + predictions["policy_pred"].sum()),
        "recall": true_positives / predictions["response"].sum(),
        "precision": true_positives / predictions["policy_pred"].sum(),
        "children_selection_ratio": min(selection_rates) / max(selection_rates),
    }
