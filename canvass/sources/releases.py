"""Atomic publishing of a job's tables and reports.

Each run writes to a new numbered subdirectory of its output directory and commits by writing a
manifest last. Readers use the latest subdirectory that has a manifest. A new release therefore
supersedes the previous one atomically, an interrupted run leaves the previous one readable, and
nothing is ever overwritten or deleted. An output directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from canvass.parallel import run_concurrently
from canvass.sources import strict_json
from canvass.sources.folders import HadoopFolder
from canvass.sources.scratch import scratch_scope, get_checkpoint_dir

MANIFEST_FILE = "_MANIFEST.json"
_RELEASE_NAME_PATTERN = re.compile(r"release-([0-9]{8})")

DeferredFrame = DataFrame | Callable[[], DataFrame]


class Release(HadoopFolder):
    """The output files of a single run.

    ``facts`` is a small JSON record of run metadata, and ``tables`` maps each table written so far
    to its ``folder`` and ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        facts: dict[str, Any],
        tables: dict[str, dict[str, Any]],
    ):
        super().__init__(spark, path)
        self.facts = facts
        self.tables = tables

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and return the stored table."""
        df.write.parquet(self.child(name), partitionBy=list(partition_by) or None)
        self.tables[name] = {"folder": name, "schema": df.schema.jsonValue()}
        return self.table(name)

    def write_routed(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Write several tables in one pass, routing each row by ``target_table``, and return all rows.

        ``columns_by_table`` maps each table name to the columns of ``df`` that it exposes.
        """
        parent_dir = "_or_".join(columns_by_table)
        df.withColumn("table", target_table).write.parquet(
            self.child(parent_dir), partitionBy="table"
        )
        for name, columns in columns_by_table.items():
            partition_dir = f"{parent_dir}/table={name}"
            HadoopFolder(self.spark, self.child(partition_dir)).create()
            self.tables[name] = {
                "folder": partition_dir,
                "schema": df.select(*columns).schema.jsonValue(),
            }
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.child(parent_dir))
            .drop("table")
        )

    def write_tables(
        self,
        tables: Mapping[str, DeferredFrame],
        reports: Mapping[str, DeferredFrame] | None = None,
    ) -> None:
        """Write independent tables and reports concurrently. Each is a DataFrame or a callable that returns one."""

        def write(write_fn: Callable, name: str, source: DeferredFrame) -> None:
            write_fn(name, source if isinstance(source, DataFrame) else source())

        write_tasks = [
            partial(write, self.write_table, *entry) for entry in tables.items()
        ]
        write_tasks += [
            partial(write, self.write_report, *entry)
            for entry in (reports or {}).items()
        ]
        run_concurrently(self.spark, *write_tasks)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as both Parquet and strict JSON Lines, and return the stored table."""
        stored_df = self.write_table(name, df)
        strict_json.write_json_lines(stored_df, self.child(f"{name}.jsonl"))
        return stored_df

    def write_json(self, name: str, document: Any) -> None:
        """Write a small document as strict JSON."""
        self.write_text(f"{name}.json", strict_json.dumps(document))

    def table(self, name: str) -> DataFrame:
        """Read a table from this release."""
        return read_across_releases([self], name)

    def json(self, name: str) -> Any:
        """Read a JSON document from this release."""
        return json.loads(self.read_text(f"{name}.json"))


class JobOutput(HadoopFolder):
    """A job's output directory. Defaults to a new directory under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(
            spark,
            path or f"{get_checkpoint_dir(spark)}/canvass-output-{uuid.uuid4().hex}",
        )

    def releases(self) -> Iterator[Release]:
        """Yield the committed releases, newest first."""
        for name in reversed(self._release_names()):
            if self.has(f"{name}/{MANIFEST_FILE}"):
                manifest = json.loads(self.read_text(f"{name}/{MANIFEST_FILE}"))
                yield Release(
                    self.spark, self.child(name), manifest["facts"], manifest["tables"]
                )

    def latest(self) -> Release | None:
        """Return the latest committed release, or None if there is none."""
        return next(self.releases(), None)

    def current(self) -> Release:
        """Return the latest committed release, raising FileNotFoundError if there is none."""
        release = self.latest()
        if release is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return release

    @contextmanager
    def publish(self, **facts: Any) -> Iterator[Release]:
        """Open a new release and commit it only if the ``with`` block exits without an error."""
        release_numbers = [
            int(_RELEASE_NAME_PATTERN.fullmatch(name)[1])
            for name in self._release_names()
        ]
        release = Release(
            self.spark,
            self.child(f"release-{max(release_numbers, default=0) + 1:08d}"),
            facts,
            {},
        )
        release.create()
        yield release
        release.write_text(
            MANIFEST_FILE,
            strict_json.dumps({"facts": release.facts, "tables": release.tables}),
        )

    def finished(self, inputs: Any) -> Release | None:
        """Return the latest release if it was built from exactly these inputs, otherwise None.

        Also returns None if the release has ``has_errors`` set in ``facts``, so that a restart retries it.
        """
        release = self.latest()
        inputs_match = release and release.facts.get("inputs") == json.loads(
            strict_json.dumps(inputs)
        )
        return release if inputs_match and not release.facts.get("has_errors") else None

    def build_once(self, inputs: Any, build_fn: Callable[[Release], Any]) -> Release:
        """Return the finished release for these inputs, calling ``build_fn`` to create it if there is none."""
        release = self.finished(inputs)
        if release is None:
            with scratch_scope(self.spark), self.publish(inputs=inputs) as release:
                build_fn(release)
        return release

    def _release_names(self) -> list[str]:
        return [name for name in self.names() if _RELEASE_NAME_PATTERN.fullmatch(name)]


def read_across_releases(releases: Sequence[Release], name: str) -> DataFrame:
    """Read a table's rows from multiple releases in a single scan."""
    if not releases or any(name not in release.tables for release in releases):
        raise FileNotFoundError(f"No table {name} has been published")
    schema = StructType.fromJson(releases[0].tables[name]["schema"])
    paths = [release.child(release.tables[name]["folder"]) for release in releases]
    return (
        releases[0].spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)
    )
