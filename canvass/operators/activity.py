"""Point-in-time customer behaviour features from the raw activity feed, as of the start of a cut-off date.

An activity counts from the day after it has both occurred and been recorded, until it falls outside
its lookback window. Each activity is therefore active for an interval of cut-off dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from canvass.functions.rates import sum_columns
from canvass.schema import CHANNELS, PRODUCT_FAMILIES, require_columns

VISIT_WINDOW_DAYS = 30
HISTORY_WINDOW_DAYS = 730

_ACTIVITY_COLUMNS = (
    "activity_id",
    "customer_id",
    "occurred_at",
    "recorded_on",
    "activity",
    "channel",
    "product_family",
    "amount",
    "on_deal",
)

# SQL for one activity's contribution to each behaviour column while it is active.
_CONTRIBUTION_EXPRS = {
    **{
        f"mnt_{family}": f"if(activity = 'purchase' AND product_family = '{family}', amount, 0)"
        for family in PRODUCT_FAMILIES
    },
    "num_deals_purchases": "if(activity = 'purchase' AND on_deal, 1, 0)",
    **{
        f"num_{channel}_purchases": f"if(activity = 'purchase' AND channel = '{channel}', 1, 0)"
        for channel in CHANNELS
    },
    "num_web_visits_month": "if(activity = 'visit', 1, 0)",
    "complain": "if(activity = 'complaint', 1, 0)",
}
BEHAVIOUR_COLUMNS = ("recency", *_CONTRIBUTION_EXPRS)


def compute_behaviour_as_of(
    customers: DataFrame, activity: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per distinct customer with the behaviour columns as of the start of ``cutoff``."""
    cutoff_sql = f"DATE'{cutoff}'"
    totals_df = (
        _build_activity_intervals(activity.filter(f"recorded_on < {cutoff_sql}"))
        .filter(f"starts <= {cutoff_sql}")
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            *(
                F.expr(f"sum(if(ends > {cutoff_sql}, {name}, 0)) AS {name}")
                for name in _CONTRIBUTION_EXPRS
            ),
        )
    )
    joined_df = (
        customers.select("customer_id")
        .distinct()
        .join(totals_df, "customer_id", "left")
    )
    return joined_df.selectExpr("customer_id", *_behaviour_exprs(cutoff_sql))


def compute_behaviour_at_launch(
    decisions: DataFrame,
    campaigns: DataFrame,
    activity: DataFrame,
    campaign_ids: list[int] | None = None,
) -> DataFrame:
    """Return behaviour as of the launch date, and the response, for each campaign and customer in ``decisions``.

    ``campaign_ids`` filters the output; all campaigns still count towards ``prev_accepted``.

    This avoids joining campaigns to activities. Each activity emits a positive delta on its start date
    and a negative delta on its end date, and a per-customer running sum gives the state at each launch.
    Deltas are pre-aggregated by day, so even a hot key such as a shared walk-in card has one row per day.
    """
    require_columns(decisions, ["campaign_id", "customer_id", "response"])
    require_columns(campaigns, ["campaign_id", "launch_date", "end_date"])
    outcomes_df = (
        decisions.groupBy("campaign_id", "customer_id")
        .agg(F.expr("max(if(response IN (0, 1), response, NULL)) AS response"))
        .join(campaigns, "campaign_id")
    )
    launches_df = (
        outcomes_df
        if campaign_ids is None
        else outcomes_df.filter(col("campaign_id").isin(campaign_ids))
    ).selectExpr(
        "customer_id",
        "launch_date AS day",
        "campaign_id",
        "response",
        "if(response = 1 AND end_date < launch_date, 1, 0) AS counts_itself",
    )
    acceptances_df = outcomes_df.filter(
        "response = 1 AND end_date IS NOT NULL"
    ).selectExpr("customer_id", "end_date + 1 AS day", "1 AS prev_accepted")
    deltas_df = (
        _build_activity_intervals(activity)
        .selectExpr(
            "*",
            "inline(array(struct(starts AS day, 1 AS sign), struct(ends AS day, -1 AS sign)))",
        )
        .selectExpr(
            "customer_id",
            "day",
            "last_purchase",
            *(f"sign * {c} AS {c}" for c in _CONTRIBUTION_EXPRS),
        )
        .groupBy("customer_id", "day")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            *sum_columns(*_CONTRIBUTION_EXPRS),
        )
    )
    timeline_df = deltas_df.unionByName(acceptances_df, True).unionByName(
        launches_df, True
    )

    # Launches sort after same-day deltas, because a null campaign_id sorts first.
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", "campaign_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(running_window)
        for name in (*_CONTRIBUTION_EXPRS, "prev_accepted")
    }
    return (
        timeline_df.withColumns(
            {
                **running_totals,
                "last_purchase": F.max("last_purchase").over(running_window),
            }
        )
        .filter("campaign_id IS NOT NULL")
        .selectExpr(
            "campaign_id",
            "customer_id",
            "day AS launch_date",
            *_behaviour_exprs("day"),
            "coalesce(prev_accepted, 0) - counts_itself AS prev_accepted",
            "response",
        )
    )


def _build_activity_intervals(activity: DataFrame) -> DataFrame:
    """Deduplicate activities and compute their contributions and active interval [``starts``, ``ends``)."""
    require_columns(activity, _ACTIVITY_COLUMNS)
    start_sql = "greatest(date(occurred_at), recorded_on) + 1"
    expiry_sql = f"date(occurred_at) + if(activity = 'visit', {VISIT_WINDOW_DAYS}, {HISTORY_WINDOW_DAYS}) + 1"
    return (
        activity.filter("customer_id IS NOT NULL")
        .select(*_ACTIVITY_COLUMNS)
        .distinct()
        .selectExpr(
            "customer_id",
            f"{start_sql} AS starts",
            f"greatest({start_sql}, {expiry_sql}) AS ends",
            "if(activity = 'purchase', date(occurred_at), NULL) AS last_purchase",
            *(f"{expr} AS {name}" for name, expr in _CONTRIBUTION_EXPRS.items()),
        )
    )


def _behaviour_exprs(cutoff_sql: str) -> list[str]:
    total_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in _CONTRIBUTION_EXPRS
        if name != "complain"
    ]
    return [
        f"datediff({cutoff_sql}, last_purchase) AS recency",
        *total_exprs,
        "if(complain > 0, 1, 0) AS complain",
    ]
