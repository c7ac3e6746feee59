"""Shared fixtures: the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import builders
from tests.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic query plans for large tables."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample tables with edge-case rows appended."""
    return builders.copy_with_edge_cases(sample_dir, tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory):
    """Return a directory of synthetic customers, including edge cases, with small model bundles and segmenters."""
    return builders.write_tables(
        tmp_path_factory.mktemp("built"),
        campaign_customers=builders.make_population(700)
        + builders.make_edge_case_customers(),
        saved_bundles=builders.bundles(),
        saved_segmenters=builders.segmenters(),
    )
