"""Append-only tables that span releases, periodically compacted so that readers scan few directories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from canvass.sources.releases import JobOutput, Release


@dataclass(frozen=True)
class AppendOnlyTables:
    """Append-only tables with tiered compaction.

    The latest manifest lists each table's data directories and their compaction levels. Every
    ``fan_in`` directories at one level are compacted into one at the next. After n releases, each
    row has been written O(log n) times, and a read opens one manifest and O(log n) directories.
    """

    output: JobOutput
    fan_in: int = 16

    def extend(self, release: Release) -> None:
        """Append the tables written by an open release. The rows become visible when it is committed."""
        existing_parts = self._parts()
        release.facts["parts"] = {}
        for name in list(release.tables):
            parts, folders_to_compact, level = (
                existing_parts.get(name, []),
                [self._folder(release, name)],
                0,
            )
            while (
                sum(part_level == level for _, part_level in parts) >= self.fan_in - 1
            ):
                folders_to_compact += [
                    folder for folder, part_level in parts if part_level == level
                ]
                parts, level = [part for part in parts if part[1] != level], level + 1
            output_name = f"{name}_merged" if level else name
            if level:
                release.write_table(
                    output_name, self._scan(release, name, folders_to_compact)
                )
            release.facts["parts"][name] = [
                *parts,
                (self._folder(release, output_name), level),
            ]

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table as of the latest committed release."""
        return self._scan(
            self.output.current(), name, [folder for folder, _ in self._parts()[name]]
        )

    def _parts(self) -> dict[str, list]:
        """Return each table's (folder, level) parts. A release that lists no parts contributes only its own tables."""
        parts: dict[str, list] = {}
        for release in self.output.releases():
            manifest_parts = release.facts.get("parts")
            for name, table_parts in (
                manifest_parts
                or {name: [(self._folder(release, name), 0)] for name in release.tables}
            ).items():
                parts[name] = table_parts + parts.get(name, [])
            if manifest_parts:
                break
        return parts

    def _folder(self, release: Release, name: str) -> str:
        return release.child(release.tables[name]["folder"]).removeprefix(
            self.output.child("")
        )

    def _scan(self, release: Release, name: str, folders: Sequence[str]) -> DataFrame:
        schema = release.table(name).schema
        return (
            self.output.spark.read.schema(schema)
            .parquet(*map(self.output.child, folders))
            .select(*schema.names)
        )
