"""Daily and weekly campaign metrics, updated incrementally from the stream of contact decisions.

The stored tables hold only counts and sums. Each micro-batch adds its new decisions to these totals,
so late-arriving rows update the day or week they belong to. Rates are computed at read time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from canvass.functions.groups import UNKNOWN, WITH_CHILDREN, children_group
from canvass.functions.numeric import is_binary, is_valid_score
from canvass.functions.rates import TOLERANCE, sum_columns
from canvass.operators.policy import PARITY_FLOOR
from canvass.sources.releases import JobOutput, Release
from canvass.sources.scratch import materialize
from canvass.streaming.runner import deduplicate_stream, publish_batches


def monitor_campaigns(decisions: DataFrame, output: JobOutput) -> DataFrame:
    """Aggregate decisions, contacts, known outcomes, responders and scores per campaign and day."""
    group_keys = ["campaign_id", "decision_day"]
    count_exprs = {
        "decisions": count("*"),
        "contacts": F.expr("count_if(contacted = 1)"),
        "outcomes": count_if(is_binary("response")),
        "responders": F.expr("count_if(response = 1)"),
        "contacted_responders": F.expr("count_if(contacted = 1 AND response = 1)"),
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(group_keys).agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            count_if(~is_valid_score()).alias("bad_scores"),
            F.sum(when(is_valid_score(), col("score"))).alias("score_sum"),
        )

    decisions_with_day = decisions.selectExpr(
        "decision_id",
        "campaign_id",
        "date(decided_at) AS decision_day",
        "score",
        "contacted",
        "response",
    )
    return _accumulate_totals(
        decisions_with_day, output, group_keys, aggregate_batch
    ).selectExpr(
        *group_keys,
        *count_exprs,
        "try_divide(responders, outcomes) AS response_rate",
        "bad_scores",
        "try_divide(score_sum, decisions - bad_scores) AS mean_score",
    )


def monitor_parity(
    decisions: DataFrame,
    customers: DataFrame,
    output: JobOutput,
    parity_floor: float = PARITY_FLOOR,
) -> DataFrame:
    """Compare contact rates of households with and without children, per campaign and week.

    ``alert`` is true when the selection rate ratio falls below ``parity_floor``.
    """
    group_keys = ["campaign_id", "week_start"]
    households = materialize(
        customers.filter(children_group() != UNKNOWN).select(
            "customer_id", (children_group() == WITH_CHILDREN).alias("has_children")
        )
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate per customer so that a customer with many decisions does not skew the join.
        return (
            batch_df.groupBy(*group_keys, "customer_id")
            .agg(count("*").alias("n"), F.sum("contacted").alias("contacts"))
            .join(households, "customer_id")
            .groupBy(group_keys)
            .agg(
                F.expr("sum(if(has_children, n, 0)) AS children_n"),
                F.expr("sum(if(has_children, contacts, 0)) AS children_contacts"),
                F.expr("sum(if(has_children, 0, n)) AS no_children_n"),
                F.expr("sum(if(has_children, 0, contacts)) AS no_children_contacts"),
            )
        )

    decisions_with_week = decisions.filter(is_binary("contacted")).selectExpr(
        "decision_id",
        "campaign_id",
        "trunc(date(decided_at), 'week') AS week_start",
        "customer_id",
        "contacted",
    )
    # Cross-multiply the rates, so an empty group or no contacts at all divides by zero and yields null.
    scaled_rates_sql = "double(children_contacts) * no_children_n, double(no_children_contacts) * children_n"
    ratio = F.expr(
        f"try_divide(least({scaled_rates_sql}), greatest({scaled_rates_sql}))"
    )
    alert = coalesce(ratio + TOLERANCE < parity_floor, lit(False))
    return _accumulate_totals(
        decisions_with_week, output, group_keys, aggregate_batch
    ).withColumns({"selection_rate_ratio": ratio, "alert": alert})


def _accumulate_totals(
    decisions: DataFrame,
    output: JobOutput,
    group_keys: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def update_totals(release: Release, batch_df: DataFrame) -> None:
        totals = aggregate_batch(batch_df)
        previous_release = output.latest()
        if previous_release:
            sum_exprs = sum_columns(*totals.drop(*group_keys).columns)
            totals = (
                totals.unionByName(previous_release.table("totals"))
                .groupBy(*group_keys)
                .agg(*sum_exprs)
            )
        release.write_table("totals", totals)

    publish_batches(deduplicate_stream(decisions, "decision_id"), output, update_totals)
    return output.current().table("totals")
