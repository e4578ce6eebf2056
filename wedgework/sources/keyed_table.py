"""A crash-safe Parquet result table that supports upserts.

Each write goes to its own folder and is committed by creating a marker file, so readers never see a partial
write and existing data is never overwritten. Writes are versioned, for example by streaming batch ID; rewriting
a version is a no-op, which makes replays idempotent. Only one job may write to a table at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate, empty_frame, sum_by
from wedgework.plans.joins import join_by_size
from wedgework.sources.folders import (
    OwnFolder,
    as_pattern,
    list_folders_with_marker,
    matching_paths,
    read_parquet,
)

MARKER = "_COMMITTED"
COMPACT_AFTER = 16
_COMMIT_PATH = re.compile(r".*/v(-?\d+)-(full|delta)-\w+")


class _Commit(NamedTuple):
    version: int
    full: bool
    path: str
    part: int | None = None


class KeyedTable:
    """A versioned table with one row per ``key``.

    Rows are deduplicated by keeping the one with the greatest values in the ``newest`` columns, or by default
    the one written last.

    ``partition`` names an integer key column. Each partition is stored in separate folders and is read,
    replaced and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        newest: Sequence[str] = (),
        partition: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.partition = partition
        self._schema = StructType.fromDDL(f"{schema}, _version bigint")
        self._columns = self._schema.names[:-1]
        self._precedence = [*newest, "_version"]
        self._written: list[OwnFolder] = []

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max((commit.version for commit in self._commits()), default=None)

    def next_version(self) -> int:
        """Return the next version, for writers that number their commits sequentially."""
        last_version = self.last_version()
        return 0 if last_version is None else last_version + 1

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        last_version = self.last_version()
        return last_version is not None and last_version >= version

    def read(self, among: Sized | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``among``."""
        commits = self._live_commits()
        df = self._scan(commits)
        if among:
            df = join_by_size(df, among.select(*self.key), self.key, "left_semi")
        return (self._newest(df) if len(commits) > 1 else df).selectExpr(*self._columns)

    def unmerged(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read all partitions, or only ``parts``, without deduplicating.

        This avoids a shuffle, but the result may include superseded rows.
        """
        return self._scan(
            [c for c in self._live_commits() if parts is None or c.part in parts]
        ).drop("_version")

    def upserted(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        commits = [
            commit
            for commit in self._commits()
            if commit.version == version and not commit.full
        ]
        return self._scan(commits).drop("_version")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have unique keys. The write cost depends only on the size of ``df``."""
        if not self.has(version):
            self._write(df, version, "delta")
            if self._scattered(COMPACT_AFTER):
                # Keep the folders this compaction supersedes until the next one, for in-flight readers.
                self.drop_history()
                self.compact(COMPACT_AFTER)

    def add(self, increments: DataFrame, version: int) -> None:
        """Add ``increments`` to a table of counts. Counts for new keys start at zero."""
        if not self.has(version):
            deltas = store(sum_by(increments, self.key))
            self.upsert(
                sum_by(self.read(among=deltas).unionByName(deltas.frame), self.key),
                version,
            )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table with ``df``. If the table is partitioned, replace only the partitions in ``df``."""
        if not self.has(version):
            self._write(df, version, "full")

    def compact(self, max_commits: int = 1) -> None:
        """Compact the table, or each partition, into one folder if it has more than ``max_commits`` live commits."""
        if commits := self._scattered(max_commits):
            self._write(self._newest(self._scan(commits)), self.last_version(), "full")

    def drop_history(self) -> None:
        """Delete superseded folders written by this instance. Folders from earlier runs are never deleted."""
        live_names = {
            name for commit in self._live_commits() for name in commit.path.split("/")
        }
        for folder in [
            f for f in self._written if f.path.rpartition("/")[2] not in live_names
        ]:
            folder.discard()
            self._written.remove(folder)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = OwnFolder(self.spark, self.folder, f"v{version}-{kind}")
        cast_exprs = [
            f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._schema[:-1]
        ]
        versioned_df = df.selectExpr(*cast_exprs, f"{version}L AS _version")
        if self.partition:
            rebalanced_df = versioned_df.selectExpr(
                "*", f"{self.partition} AS part"
            ).hint("rebalance", "part")
            rebalanced_df.write.partitionBy("part").parquet(folder.path)
        else:
            versioned_df.write.parquet(folder.path)
        folder.mark(MARKER)
        self._written.append(folder)

    def _commits(self) -> list[_Commit]:
        matches = map(
            _COMMIT_PATH.fullmatch,
            list_folders_with_marker(self.spark, self.folder, MARKER),
        )
        return sorted(
            _Commit(int(match[1]), match[2] == "full", match[0])
            for match in matches
            if match
        )

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        if self.partition:
            by_path = {commit.path: commit for commit in commits}
            paths = matching_paths(self.spark, f"{as_pattern(self.folder)}/*/part=*")
            splits = ((p, *p.rsplit("/part=", 1)) for p in paths)
            commits = sorted(
                by_path[root]._replace(path=p, part=int(n))
                for p, root, n in splits
                if root in by_path
            )
        last_full = {commit.part: commit for commit in commits if commit.full}
        return [
            commit for commit in commits if commit >= last_full.get(commit.part, commit)
        ]

    def _scattered(self, max_commits: int) -> list[_Commit]:
        commits = self._live_commits()
        commit_counts = Counter(commit.part for commit in commits)
        return [
            commit for commit in commits if commit_counts[commit.part] > max_commits
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._columns if name not in self.key + self._precedence
        ]
        newest = f"max(struct({', '.join(self._precedence + value_columns)}))"
        return aggregate(df, self.key, newest=newest).selectExpr(*self.key, "newest.*")

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if commits:
            return read_parquet(
                self.spark, self._schema, *(commit.path for commit in commits)
            )
        return empty_frame(self.spark, self._schema.toDDL())
