import json
import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import expr

from canvass.operators.blocks import RowBlocks
from canvass.parallel import run_concurrently
from canvass.sources.keyed_table import UpsertTable
from canvass.sources.releases import JobOutput
from canvass.sources.scratch import (
    collect_at_most,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)


def test_interrupted_release_is_not_published(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.publish(note="first") as release:
        release.write_table("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), output.publish(note="stopped") as release:
        release.write_table("numbers", spark.range(9))
        raise KeyboardInterrupt
    assert (output.current().facts, output.current().table("numbers").count()) == (
        {"note": "first"},
        3,
    )

    with output.publish(note="third"):
        pass
    assert [release.facts["note"] for release in output.releases()] == [
        "third",
        "first",
    ]
    with pytest.raises(FileNotFoundError):
        output.current().table("numbers")


def test_build_once_rebuilds_only_when_inputs_change(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    build_calls = []
    for inputs in ({"seed": (1, 2)}, {"seed": (1, 2)}, {"seed": (3, 4)}):
        output.build_once(inputs, build_calls.append)
    assert len(build_calls) == 2


def test_write_routed_splits_rows_by_table_and_allows_empty_tables(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    numbers_df = spark.range(5).selectExpr("id", "-id AS negated")
    columns_by_table = {"even": ["id"], "odd": ["negated", "id"], "neither": ["id"]}
    with output.publish() as release:
        assert (
            release.write_routed(
                numbers_df, expr("if(id % 2 = 0, 'even', 'odd')"), columns_by_table
            ).count()
            == 5
        )
    rows_by_table = {
        name: sorted(map(tuple, output.current().table(name).collect()))
        for name in columns_by_table
    }
    assert rows_by_table == {
        "even": [(0,), (2,), (4,)],
        "odd": [(-3, 3), (-1, 1)],
        "neither": [],
    }


def test_json_writes_non_finite_values_as_null_at_any_depth(spark, tmp_path):
    nested_expr = "named_struct('a', array(double('nan'), 1D), 'm', map('k', double('inf'))) AS nested"
    with JobOutput(spark, str(tmp_path)).publish() as release:
        release.write_json(
            "document",
            {"band": "35–49", "values": np.array([math.nan, 2.0]), "n": np.int64(3)},
        )
        release.write_report(
            "rows", spark.range(1).selectExpr("double('-inf') AS flat", nested_expr)
        )
    assert release.json("document") == {"band": "35–49", "values": [None, 2.0], "n": 3}
    text = "".join(
        path.read_text() for path in Path(release.child("rows.jsonl")).glob("part-*")
    )
    assert json.loads(text) == {
        "flat": None,
        "nested": {"a": [None, 1.0], "m": {"k": None}},
    }


def test_upsert_keeps_highest_version_across_compactions(spark, tmp_path):
    table = UpsertTable(
        JobOutput(spark, str(tmp_path)), "key", ["version"], max_pending=2
    )
    batches = [
        [(1, None), (2, 5)],
        [(1, 1), (3, 1), (3, 2)],
        [(2, 4)],
        [(4, 1), (1, 3)],
        [(3, 2), (4, 0)],
        [],
    ]
    expected = {}
    for batch in batches:
        with table.output.publish() as release:
            table.upsert(release, spark.createDataFrame(batch, "key int, version int"))
        for key, version in batch:
            expected[key] = (
                version if expected.get(key) is None else max(expected[key], version)
            )
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert sum("rows" in release.tables for release in table.output.releases()) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    with pytest.raises(ValueError, match="at most 4 numbers"):
        collect_at_most(materialized_df, 4, "numbers")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        [inner_df] = run_concurrently(spark, lambda: materialize(outer_df))
        inner_path = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.exists()
    assert materialize(outer_df).count() == 2


def test_lost_blocks_are_recomputed_with_all_updates(spark):
    with RowBlocks(
        spark.range(0, 100, 1, 4), lambda batch: [batch["id"].to_numpy()]
    ) as blocks:
        for _ in range(3):
            blocks.update(lambda ids: 2 * ids)
        # Unpersist every cached RDD to simulate losing all executors.
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        assert blocks.total(lambda ids: [("sum", ids.sum())]) == {"sum": 8 * 4950}


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda: spark.range(4).count(), lambda: "second"
    ) == [4, "second"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
