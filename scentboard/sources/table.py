"""A versioned Parquet table with overwrites, upserts and snapshot isolation for readers."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from scentboard.sources import filesystem
from scentboard.sources.inputs import empty_dataframe

_COMMIT_NAME_PATTERN = re.compile(
    r"([0-9]{10})-(?:(snapshot)|changes(?:-from-([0-9]{10}))?)"
)
_SNAPSHOT_FIRST_VERSION = -1


class _Commit(NamedTuple):
    """A directory covering versions ``first`` to ``last``; a snapshot covers all up to ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        if self.first == _SNAPSHOT_FIRST_VERSION:
            return f"{self.last:010d}-snapshot"
        suffix = f"-from-{self.first:010d}" if self.first < self.last else ""
        return f"{self.last:010d}-changes{suffix}"


@dataclass(frozen=True)
class Table:
    """A merge-on-read table stored as numbered commits: full snapshots followed by deltas.

    Commits are atomic, immutable and never deleted. An upsert writes a delta without reading
    existing rows; rows with the same ``key`` are merged at read time. The latest row per key is
    kept, unless ``combine`` is given to aggregate the rows to one per key. A table without a key
    is append-only. ``options`` are passed to the Parquet writer.

    Above ``max_changes`` active commits, the latest are compacted into one. An older commit is
    included only if it is not much larger, so many small updates never rewrite a large table.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_changes: int = 32
    options: Mapping[str, str] = field(default_factory=dict)

    def version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written."""
        return max((commit.last for commit in self._commits()), default=-1)

    def read(self) -> DataFrame:
        """Read the latest snapshot with all subsequent deltas applied."""
        commits = self._current_commits()
        return (
            self._merged(commits)
            if commits
            else empty_dataframe(self.spark, self.schema)
        )

    def read_commit(self, version: int) -> DataFrame:
        """Read the rows written in ``version``, even if they have since been compacted."""
        original_commit = max(
            commit for commit in self._commits() if commit.last == version
        )
        return self._merged([original_commit])

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write(
            df, _Commit(_SNAPSHOT_FIRST_VERSION, self.version() + 1), partition_by
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` (one row per key), replacing or combining with rows of the same key."""
        commits = self._current_commits()
        version = self.version() + 1 if version is None else version
        commits.append(
            _Commit(version if commits else _SNAPSHOT_FIRST_VERSION, version)
        )
        self._write(df, commits[-1])
        if len(commits) > self.max_changes:
            sizes = [
                filesystem.size(self.spark, self._data(commit)) for commit in commits
            ]
            start = len(commits) - 2
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._fold(commits[start:])

    def compact(self) -> None:
        """Compact all active commits into a new snapshot containing exactly the current rows."""
        if len(commits := self._current_commits()) > 1:
            self._fold(commits)

    def superseded(self) -> list[str]:
        """Return the paths of commits that no new reader needs, for a retention job to delete."""
        active_commits = self._current_commits()
        return [
            self._path(commit)
            for commit in self._commits()
            if commit not in active_commits
        ]

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder}/{commit.name}"

    def _data(self, commit: _Commit) -> str:
        return filesystem.resolve_read_path(self.spark, self._path(commit))

    def _commits(self) -> list[_Commit]:
        matches = map(
            _COMMIT_NAME_PATTERN.fullmatch,
            filesystem.list_committed_names(self.spark, self.folder),
        )
        return [
            _Commit(
                _SNAPSHOT_FIRST_VERSION if is_snapshot else int(first or last),
                int(last),
            )
            for last, is_snapshot, first in (
                match.groups() for match in matches if match
            )
        ]

    def _current_commits(self) -> list[_Commit]:
        """Return the minimal list of commits covering all versions, oldest first."""
        active_commits = []
        for commit in sorted(
            self._commits(), key=lambda commit: (-commit.last, commit.first)
        ):
            if not active_commits or commit.last < active_commits[-1].first:
                active_commits.append(commit)
        return active_commits[::-1]

    def _merged(self, commits: list[_Commit]) -> DataFrame:
        """Merge consecutive commits; unchanged rows in the base commit skip the aggregation."""
        reader = self.spark.read.schema(self.schema)
        key_columns = list(self.key)
        base_df, *delta_dfs = (
            reader.parquet(filesystem.literal(self._data(commit))) for commit in commits
        )
        if not (delta_dfs and key_columns):
            return reduce(DataFrame.union, delta_dfs, base_df)
        changes_df = reduce(DataFrame.union, delta_dfs)
        unchanged_df = base_df.join(
            changes_df.select(*key_columns), key_columns, "left_anti"
        )
        if self.combine:
            matched_df = base_df.join(
                changes_df.select(*key_columns), key_columns, "left_semi"
            )
            upserted_df = self.combine(changes_df.unionByName(matched_df))
        else:
            upserted_df = self._newest_rows(delta_dfs)
        return upserted_df.select(*base_df.columns).unionByName(unchanged_df)

    def _newest_rows(self, delta_dfs: list[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        numbered_dfs = [
            df.select(
                *self.key, struct("*").alias("row"), lit(commit_no).alias("commit_no")
            )
            for commit_no, df in enumerate(delta_dfs)
        ]
        latest_row = max_by("row", "commit_no").alias("row")
        return (
            reduce(DataFrame.union, numbered_dfs)
            .groupBy(*self.key)
            .agg(latest_row)
            .select("row.*")
        )

    def _fold(self, commits: list[_Commit]) -> None:
        self._write(self._merged(commits), _Commit(commits[0].first, commits[-1].last))

    def _write(
        self, df: DataFrame, commit: _Commit, partition_by: Sequence[str] = ()
    ) -> None:
        writer = (
            df.write.format("parquet")
            .options(**self.options)
            .partitionBy(*partition_by)
        )
        filesystem.publish(self.spark, writer, self._path(commit))
