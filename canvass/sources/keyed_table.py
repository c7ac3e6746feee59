"""A merge-on-read table with one current row per key, maintained by upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from canvass.sources.releases import JobOutput, Release, read_across_releases


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the row with the highest ``version`` per ``key``, with nulls sorting lowest.

    Upserts are therefore idempotent and order-independent. Each upsert writes only a delta; the
    table is compacted into a new base once ``max_pending`` deltas have accumulated.
    """

    output: JobOutput
    key: str
    version: Sequence[str]
    max_pending: int = 16

    def read(self) -> DataFrame:
        """Read the current rows as of the latest committed release."""
        base_release, delta_releases = self._parts()
        if base_release is None:
            raise FileNotFoundError(f"Nothing has been published in {self.output.path}")
        base_df = base_release.table("rows")
        return (
            self._merge(base_df, read_across_releases(delta_releases, "changes"))
            if delta_releases
            else base_df
        )

    def upsert(self, release: Release, updates_df: DataFrame) -> None:
        """Write updates to an open release of the output. They become visible when it is committed."""
        base_release, delta_releases = self._parts()
        if base_release is None:
            release.write_table("rows", self._newest(updates_df))
            return
        changes_df = release.write_table("changes", self._newest(updates_df))
        if len(delta_releases) >= self.max_pending:
            release.write_table("rows", self._merge(self.read(), changes_df))

    def _parts(self) -> tuple[Release | None, list[Release]]:
        """Return the latest release that holds the full table, and the delta releases after it."""
        delta_releases = []
        for release in self.output.releases():
            if "rows" in release.tables:
                return release, delta_releases
            delta_releases.append(release)
        return None, delta_releases

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the base rows, deduplicating only the keys that changed."""
        changed_keys = changes_df.select(self.key)
        candidates_df = base_df.join(changed_keys, self.key, "semi").unionByName(
            changes_df
        )
        return base_df.join(changed_keys, self.key, "anti").unionByName(
            self._newest(candidates_df)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), struct(*self.version))
        return df.groupBy(self.key).agg(latest_row.alias("winner")).select("winner.*")
