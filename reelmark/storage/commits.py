"""Parquet tables updated through atomic batch commits.

Each batch is written to one folder, ``commit=<number>-<label>``, with a subfolder per table. The folder
is published with a single rename, so all tables in a batch are updated atomically. Labels let a
restarted job identify completed batches. Assumes a single writer.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from reelmark.storage.buckets import read_buckets, write_buckets
from reelmark.storage.files import list_names, publishing
from reelmark.storage.scratch import temporary_tables, write_table

_PREFIX = "commit="


@dataclass
class CommitStore:
    """An ordered log of batch commits stored under ``path``."""

    spark: SparkSession
    path: str
    _before_open_commit: list[str] | None = field(default=None, init=False, repr=False)

    def commits(self) -> list[str]:
        """Return the completed commit paths, oldest first. The listing is cached while a commit is open."""
        if self._before_open_commit is not None:
            return self._before_open_commit
        names = list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name.startswith(_PREFIX)]

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {
            folder.rsplit(_PREFIX, 1)[1].partition("-")[2] for folder in self.commits()
        }

    @contextmanager
    def commit(self, label: str) -> Iterator[str]:
        """Yield a staging folder for a batch's tables and publish it if the block succeeds.

        Scratch tables created inside the block are deleted on exit.
        """
        self._before_open_commit = self.commits()
        commit_path = (
            f"{self.path}/{_PREFIX}{len(self._before_open_commit):09d}-{label}"
        )
        try:
            with publishing(self.spark, commit_path) as staging_path, temporary_tables(
                self.spark
            ):
                yield staging_path
        finally:
            self._before_open_commit = None

    def appended(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self.read(table, schema, self.commits()).drop("commit")

    def newest(self, table: str, schema: str) -> DataFrame:
        """Read the latest version of a table that every commit replaces in full."""
        return self.read(table, schema, self.commits()[-1:]).drop("commit")

    def read(self, table: str, schema: str, commits: Sequence[str]) -> DataFrame:
        """Read a table from the given commits, adding a ``commit`` column that sorts chronologically."""
        schema = f"{schema}, commit STRING"
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{folder}/{table}" for folder in commits))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each commit replaces all rows for the keys it writes.

    A batch writes only the changed keys. Every ``snapshot_every`` commits, a full snapshot is also
    written, so a reader never has to merge more than that many folders.
    Snapshots are bucketed by key, so merging a batch never shuffles them.
    """

    store: CommitStore
    name: str
    schema: str
    key: tuple[str, ...]
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        """Return the current rows. Versions are compared only for keys written since the last snapshot."""
        snapshot, changes = self._snapshot_and_changes()
        return self._overlay(snapshot, self._newest(changes))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        keys = keys_df.select(*self.key).distinct()
        snapshot, changes = (
            rows.join(keys, list(self.key), "left_semi")
            for rows in self._snapshot_and_changes()
        )
        return self._newest(
            changes.unionByName(snapshot, allowMissingColumns=True)
        ).select(*self._columns())

    def added(self, deltas: DataFrame) -> DataFrame:
        """Return the per-key sums of the non-key columns in ``deltas``, added to their current values."""
        sums = (
            F.sum(name).alias(name) for name in deltas.columns if name not in self.key
        )
        return (
            self.lookup(deltas)
            .select(*deltas.columns)
            .unionByName(deltas)
            .groupBy(*self.key)
            .agg(*sums)
        )

    def read_with(self, updates: DataFrame) -> DataFrame:
        """Return the table as it will be once ``updates`` is committed."""
        snapshot, changes = self._snapshot_and_changes()
        return self._overlay(snapshot, self._overlay(self._newest(changes), updates))

    def upsert(self, updates: DataFrame, commit_path: str) -> DataFrame:
        """Write ``updates`` to an open commit. Must be called for every commit in the store.

        Returns the written rows, which remain readable until the commit closes.
        """
        rows = updates.select(*self._columns())
        path = f"{commit_path}/{self.name}"
        version = len(self.store.commits())
        if not version:
            return write_buckets(rows, path, self.key)
        written = write_table(rows, path)
        if version % self.snapshot_every == 0:
            write_buckets(self.read_with(written), f"{path}_snapshot", self.key)
        return written

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _snapshot_and_changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and all rows written since. The first commit is the initial snapshot."""
        commits = self.store.commits()
        version = max(len(commits) - 1, 0) // self.snapshot_every * self.snapshot_every
        changes = self.store.read(self.name, self.schema, commits[version + 1 :])
        if not commits:
            return changes.drop("commit"), changes
        return (
            read_buckets(
                self.store.spark,
                f"{commits[version]}/{self.name}{'_snapshot' * bool(version)}",
            ),
            changes,
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("commit"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "commit")
        )

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = base.join(updates.select(*self.key), list(self.key), "left_anti")
        return unchanged.unionByName(updates).select(*base.columns)
