"""Check that each job with a SQL equivalent returns the same rows as that SQL on dirty input data."""

import pytest

from canvass.catalog import discover_jobs
from canvass.plans.sql import load_statements
from tests.naive import assert_same_rows, run_sql_statement


@pytest.mark.parametrize(
    "name", sorted(discover_jobs().keys() & load_statements().keys())
)
def test_job_matches_reference_sql(spark, dirty_dir, like_a_cluster, name):
    expected = run_sql_statement(dirty_dir, name)
    assert len(expected) > 0
    assert_same_rows(discover_jobs()[name](spark, dirty_dir).toArrow(), expected)
