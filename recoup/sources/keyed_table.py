"""A merge-on-read Parquet table with one current row per key, supporting batch upserts and deletes."""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recoup.operators.joins import null_safe_join
from recoup.operators.latest import latest_per_key
from recoup.operators.skew import Transform
from recoup.schemas import Schema, conform_to_schema, to_ddl
from recoup.sources import filesystem
from recoup.sources.files import SMALL_PAGE_OPTIONS, write_parquet
from recoup.sources.frames import create_empty_df

DELETED_COLUMN = "is_deleted"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class _Commit(NamedTuple):
    version: int
    kind: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table of immutable commit directories. An interrupted write leaves the last version readable.

    A merge writes only the changed keys, so its cost is proportional to the batch size. Once there are more
    than ``max_change_sets`` change sets, they are compacted into a new snapshot.

    For each key, the row with the greatest ``order`` values is current, with ties going to the latest merge.
    If the schema has an ``is_deleted`` column, a current row with that flag set is a tombstone for its key.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    max_change_sets: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        commits = self._live_commits()
        return commits[-1].version if commits else -1

    def read(self, only: Transform | None = None) -> DataFrame:
        """Return the current row for each non-deleted key. ``only`` filters keys before the commits are merged."""
        latest_df = self._winners(only)
        return (
            latest_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in self.schema
            else latest_df
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``. No-op if ``version`` (e.g. a batch ID) is already committed."""
        if version > self.version():
            self._write(rows, _Commit(version, _SNAPSHOT))

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes_df``, which must have at most one row per key. No-op if ``version`` is already committed."""
        commits = self._live_commits()
        latest_version = commits[-1].version if commits else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._write(changes_df, _Commit(version, _CHANGES if commits else _SNAPSHOT))
        if len(commits) > self.max_change_sets:
            compacted_df = self._winners()
            if DELETED_COLUMN in self.schema and not self.order:
                # Only ordered tables need to retain tombstones, to reject older rows that arrive after a delete.
                compacted_df = compacted_df.filter(~col(DELETED_COLUMN))
            self._write(compacted_df, _Commit(version, _SNAPSHOT))

    def superseded_folders(self) -> list[str]:
        """List directories older than the current snapshot. A retention job may delete them once they have no readers."""
        live_commits = self._live_commits()
        return [
            self._folder(commit)
            for commit in self._all_commits()
            if live_commits and commit < live_commits[0]
        ]

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        write_parquet(
            conform_to_schema(rows, self.schema).sortWithinPartitions(*self.keys),
            self._folder(commit),
            **SMALL_PAGE_OPTIONS,
        )

    def _winners(self, only: Transform | None = None) -> DataFrame:
        """Apply the change sets to the snapshot to get the latest row per key. Only changed keys are aggregated."""
        reader = self.spark.read.schema(to_ddl(self.schema))
        commit_dfs = [
            reader.parquet(self._folder(commit)) for commit in self._live_commits()
        ]
        commit_dfs = list(map(only, commit_dfs)) if only else commit_dfs
        if len(commit_dfs) <= 1:
            return (
                commit_dfs[0]
                if commit_dfs
                else create_empty_df(self.spark, self.schema)
            )
        snapshot_df, *change_dfs = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(commit_dfs)
        )
        candidates_df = reduce(DataFrame.unionByName, change_dfs)
        changed_keys_df = candidates_df.select(*self.keys)
        if self.order:
            candidates_df = candidates_df.unionByName(
                null_safe_join(snapshot_df, changed_keys_df, self.keys, "left_semi")
            )
        latest_df = latest_per_key(candidates_df, self.keys, [*self.order, "_layer"])
        return (
            null_safe_join(snapshot_df, changed_keys_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .drop("_layer")
        )

    def _all_commits(self) -> list[_Commit]:
        name_parts = (
            name.partition("-") for name in filesystem.list_dir(self.spark, self.path)
        )
        return sorted(
            _Commit(int(version), kind)
            for version, _, kind in name_parts
            if kind in (_SNAPSHOT, _CHANGES)
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the latest committed snapshot and the change sets committed after it."""
        live_commits = []
        for commit in reversed(self._all_commits()):
            if filesystem.get_commit_time(self.spark, self._folder(commit)) is not None:
                live_commits.insert(0, commit)
                if commit.kind == _SNAPSHOT:
                    break
        return live_commits

    def _folder(self, commit: _Commit) -> str:
        return filesystem.join(self.path, f"{commit.version:010d}-{commit.kind}")
