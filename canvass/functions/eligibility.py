"""Static eligibility rules that define the study population. Nothing here is fitted to data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, isnan, lit, reverse, split, when

from canvass.schema import SNAPSHOT_DATE

# Rejection reasons, in evaluation order.
AGE_INELIGIBLE = "age_ineligible"
INCOME_INELIGIBLE = "income_ineligible"
BAD_DATE = "bad_date"
FUTURE_DATE = "future_date"

# Maps rare marital status labels to their replacements.
MARITAL_RECODES = {"Alone": "Single", "Absurd": "Unknown", "YOLO": "Unknown"}

# Matches day-month-year against the whole string. Year 0000 is not a valid calendar year.
_DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"

# Schema used to persist the rules that a saved model was trained with.
RULES_TYPE = "struct<first_birth_year int, last_birth_year int, income_above double, income_below double, reference_date date>"


@dataclass(frozen=True)
class EligibilityRules:
    """Population bounds (birth years inclusive, incomes exclusive) and the reference date.

    An enrolment after ``reference_date`` is treated as a future date. Age and tenure are computed
    as of that date, so results do not depend on when the job runs.
    """

    first_birth_year: int = 1920
    last_birth_year: int = 1996
    income_above: float = 0.0
    income_below: float = 600_000.0
    reference_date: date = SNAPSHOT_DATE

    def passes_age(self) -> Column:
        """Check that the birth year is in range. A null birth year fails."""
        birth_year = col("year_birth")
        return birth_year.isNotNull() & birth_year.between(
            self.first_birth_year, self.last_birth_year
        )

    def passes_income(self) -> Column:
        """Check that income is in range. Missing income passes; it is imputed later from training rows only."""
        income = col("income")
        in_range = (income > self.income_above) & (income < self.income_below)
        return income.isNull() | isnan(income) | in_range

    def passes_date(self, enrolment_date: Column) -> Column:
        """Check that ``enrolment_date`` (parsed ``dt_customer``) is not in the future. A missing date passes."""
        return col("dt_customer").isNull() | (
            enrolment_date <= lit(self.reference_date)
        )

    def refusal(self, enrolment_date: Column) -> Column:
        """Return the rejection reason for the first failed rule, or null for an eligible record."""
        return (
            when(~self.passes_age(), AGE_INELIGIBLE)
            .when(~self.passes_income(), INCOME_INELIGIBLE)
            .when(self.passes_date(enrolment_date), None)
            .when(enrolment_date.isNull(), BAD_DATE)
            .otherwise(FUTURE_DATE)
        )


def apply_per_rule_set(
    models: Sequence, func: Callable[[EligibilityRules, list], DataFrame]
) -> DataFrame:
    """Group saved models by their ``rules``, call ``func`` on each group and union the results."""
    rule_sets = dict.fromkeys(model.rules for model in models) or [EligibilityRules()]
    return reduce(
        DataFrame.unionByName,
        (func(rules, [m for m in models if m.rules == rules]) for rules in rule_sets),
    )


def parse_day_month_year(text: Column) -> Column:
    """Parse a date such as ``7-3-2013`` or ``07-03-2013``; return null for other formats or invalid dates."""
    year_month_day = array_join(reverse(split(text, "-")), "-")
    return when(text.rlike(_DAY_MONTH_YEAR_PATTERN), year_month_day.try_cast("date"))


def recode_marital_status(label: Column) -> Column:
    """Replace rare labels by exact match, leaving all other values, including null, unchanged."""
    recoded = label
    for rare_label, replacement in MARITAL_RECODES.items():
        recoded = when(label == rare_label, replacement).otherwise(recoded)
    return recoded
