"""Versioned Parquet tables with atomic writes, safe against job interruptions.

Every write goes to a new subdirectory and is committed once Spark creates its ``_SUCCESS`` marker,
so readers never see a partial write and nothing is overwritten. Each write has a version number. If
a version is retried, e.g. after a restart, the later attempt supersedes the earlier one. Each write
is sorted so that lookups can skip data. A table supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from reelkin import filesystem
from reelkin.operators.joins import matching
from reelkin.small_tables import create_df_from_rows
from reelkin.workspace import materialize, scan_parquet

# Tiered compaction: this many commits at one level are merged into one at the next. A table with n
# versions is therefore read from O(log n) directories, and each row is rewritten O(log n) times.
WRITES_PER_MERGE = 8

_SUCCESS_MARKER_PATTERN = re.compile(r"(.*/v(\d+)-attempt(\d+)-since(\d+))/_SUCCESS")


class _Commit(NamedTuple):
    """A directory containing the changes for versions ``since`` through ``version``."""

    version: int
    attempt: int
    since: int
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored under ``path``.

    With a ``key``, added rows replace all earlier rows with the same key; otherwise they are
    appended. Rows are sorted by ``order``, which defaults to the key.

    ``across_files`` enables a global sort, which costs a range-sampling pass and an extra shuffle.
    Otherwise rows are sorted within each file, and lookups read pages from every file until the
    commits are compacted.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    across_files: bool = True

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return max(
            (commit.version + 1 for commit in self._complete_writes()), default=0
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._combine(self._current_writes(before))

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Semi-join the snapshot with ``df`` on ``join_keys``, a prefix of the sort order."""
        commits = self._current_writes(before)
        return (
            matching(self._combine(commits), df, join_keys)
            if commits
            else self._combine([])
        )

    def add_missing(self, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` that are not already in the table."""
        df = materialize(df)
        existing = self.matching(df, self.order[:1])
        self.add(df.select(*existing.columns).distinct().subtract(existing))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(
            df, self.next_version() if version is None else version, since=0
        )

    def add(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert or append ``df`` without rewriting the table, and return the written rows."""
        version = self.next_version() if version is None else version
        written_df = self._write(df, version, since=version)
        merge_span = 1
        while (version + 1) % (merge_span * WRITES_PER_MERGE) == 0:
            merge_span *= WRITES_PER_MERGE
        if merge_span > 1:
            recent_commits = [
                c
                for c in self._current_writes(version + 1)
                if c.version > version - merge_span
            ]
            self._write(
                self._combine(recent_commits),
                version,
                recent_commits[0].since,
                is_merge=True,
            )
        return written_df

    def obsolete_folders(self) -> list[str]:
        """List commit directories unused by the last two versions, for a retention job to delete."""
        retained = {
            *self._current_writes(),
            *self._current_writes(self.next_version() - 1),
        }
        return [
            commit.path for commit in self._complete_writes() if commit not in retained
        ]

    def _write(
        self, df: DataFrame, version: int, since: int, is_merge: bool = False
    ) -> DataFrame:
        prefix = f"v{version:08d}-attempt"
        attempt_suffixes = (
            path.rpartition(prefix)[2] for path in self._glob(f"{prefix}*")
        )
        attempt = (
            max(
                (int(suffix.partition("-")[0]) for suffix in attempt_suffixes),
                default=0,
            )
            + 1
        )
        commit_dir = f"{self.path}/{prefix}{attempt}-since{since}"
        schema = StructType.fromDDL(self.schema)
        df = df.select(*schema.names).to(schema)
        sort_keys = self.order or self.key
        if sort_keys and (self.across_files or is_merge):
            df = df.orderBy(*sort_keys)
        elif sort_keys:
            # Spark skips this shuffle if the rows were just grouped or joined on the sort keys.
            df = df.repartition(*sort_keys).sortWithinPartitions(*sort_keys)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(commit_dir)
        return scan_parquet(self.spark, self.schema, commit_dir)

    def _glob(self, pattern: str) -> list[str]:
        return filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/{pattern}"
        )

    def _complete_writes(self) -> list[_Commit]:
        markers = filter(
            None, map(_SUCCESS_MARKER_PATTERN.fullmatch, self._glob("v*/_SUCCESS"))
        )
        return sorted(_Commit(int(m[2]), int(m[3]), int(m[4]), m[1]) for m in markers)

    def _current_writes(self, before: int | None = None) -> list[_Commit]:
        """Return the latest commits that together cover each version exactly once, oldest first."""
        commits = []
        for commit in reversed(self._complete_writes()):
            if before is None or commit.version < before:
                commits.insert(0, commit)
                before = commit.since
        return commits

    def _combine(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_df_from_rows(self.spark, [], self.schema)
        if len(commits) == 1 or not self.key:
            return scan_parquet(
                self.spark, self.schema, *(commit.path for commit in commits)
            )
        # The oldest commit is usually by far the largest, so anti-join it instead of ranking it.
        base_df, *delta_dfs = (
            scan_parquet(self.spark, self.schema, commit.path).withColumn(
                "_version", lit(commit.version)
            )
            for commit in commits
        )
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti")
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        latest_df = (
            changes_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )
        return latest_df.unionByName(unchanged_df).drop("_version")
