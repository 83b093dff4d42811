"""A merge-on-read Parquet table that applies each batch of upserts and deletes exactly once.

Each write goes to its own numbered directory and becomes visible only after Spark commits it. An
interrupted job therefore leaves the table unchanged, and write cost scales with the changes rather
than the table size. Each write has a label that acts as an idempotency key: a label that is already
committed is skipped. Concurrent jobs may write disjoint keys, but only a sole writer may compact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources import filesystem
from reelrank.sources.tables import to_struct_type, from_records

METADATA_FILE = "_table.json"
SNAPSHOT = "snapshot"
CHANGES = "changes"
COMPACTION = "compaction"
LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
FOLDER_PATTERN = re.compile(
    rf"([0-9]+)\.({SNAPSHOT}|{CHANGES}|{COMPACTION})\.({LABEL_PATTERN})"
)
# Between these counts, change commits are compacted once their size reaches the last snapshot's.
MIN_CHANGES_TO_COMPACT = 8
MAX_CHANGES = 256
# More keys than this touch nearly every Parquet page, so predicate pushdown would save nothing.
MAX_PUSHED_KEYS = 200


def valid_label(label: str) -> str:
    """Validate that the label is safe to use in a directory name, and return it."""
    if not re.fullmatch(LABEL_PATTERN, label):
        raise ValueError(
            f"The label {label!r} may hold only letters, digits and '_.-'."
        )
    return label


class Commit(NamedTuple):
    """Metadata for one write, encoded in its directory name."""

    number: int
    kind: str
    label: str


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per primary key. The ``keys`` columns must not be null."""

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table, loading its schema and keys from the metadata file."""
        metadata = filesystem.read_json(spark, f"{path}/{METADATA_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"There is no keyed table at {path}.")
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def read(self) -> DataFrame:
        """Return the current rows. Only changes since the last snapshot are deduplicated by key."""
        snapshot, changes = self._live_writes()
        snapshot_df = self._scan(snapshot).drop("_write", "_deleted")
        if not changes:
            return snapshot_df
        value_cols = [name for name in snapshot_df.columns if name not in self.keys]
        changes_df = self._scan(changes)
        if len(changes) > 1:
            latest_record = F.max_by(F.struct(*value_cols, "_deleted"), "_write").alias(
                "newest"
            )
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(latest_record)
                .select(*self.keys, "newest.*")
            )
        upserts_df = changes_df.filter(~F.col("_deleted")).select(snapshot_df.columns)
        if not snapshot:
            return upserts_df
        return upserts_df.unionByName(
            snapshot_df.join(changes_df, list(self.keys), "left_anti")
        )

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows whose keys appear in ``keys_df``.

        Snapshots are sorted by key, so for a few keys Parquet reads only the matching pages.
        """
        key_rows = keys_df.select(self.keys[0]).distinct().take(MAX_PUSHED_KEYS + 1)
        if len(key_rows) > MAX_PUSHED_KEYS:
            return self.read()
        return self.read().filter(
            F.col(self.keys[0]).isin([value for [value] in key_rows])
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(self._finished_writes(label))

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not any(self._finished_writes())

    def labels(self) -> list[str]:
        """Return the labels of all commits except compactions, oldest first."""
        return [
            commit.label
            for commit in self._finished_writes()
            if commit.kind != COMPACTION
        ][::-1]

    def written_under(self, label: str) -> DataFrame:
        """Return the rows committed with this label, for incremental downstream updates."""
        return self._scan(list(self._finished_writes(label))).drop("_write", "_deleted")

    def upsert(
        self, rows: DataFrame, label: str, delete_where: Column | None = None
    ) -> bool:
        """Upsert the given rows, deleting the keys of those that match ``delete_where``.

        Returns False without writing if the label is already committed.
        """
        return self._write(rows, CHANGES, label, delete_where)

    def replace(self, rows: DataFrame, label: str) -> bool:
        """Overwrite the table with the given rows, unless the label is already committed."""
        return self._write(rows, SNAPSHOT, label)

    def compact_if_due(self) -> None:
        """Compact changes into a snapshot once that is cheaper than merging them on every read."""
        snapshot, changes = self._live_writes()
        if len(changes) < MIN_CHANGES_TO_COMPACT:
            return
        if len(changes) >= MAX_CHANGES or self._bytes(changes) >= self._bytes(snapshot):
            self._write(self.read(), COMPACTION, f"up-to-{changes[0].number}")

    def _write(
        self, rows: DataFrame, kind: str, label: str, delete_where: Column | None = None
    ) -> bool:
        if self.has(valid_label(label)):
            return False
        commit_number = (
            next((commit.number for commit in self._finished_writes()), 0) + 1
        )
        if commit_number == 1:
            metadata = {
                "schema": to_struct_type(self.schema).jsonValue(),
                "keys": list(self.keys),
            }
            filesystem.write_json(self.spark, f"{self.path}/{METADATA_FILE}", metadata)
        output_df = rows.select(
            *to_struct_type(self.schema).names,
            F.lit(commit_number).cast("bigint").alias("_write"),
            (F.lit(False) if delete_where is None else delete_where).alias("_deleted"),
        )
        if kind != CHANGES:
            output_df = output_df.sortWithinPartitions(*self.keys)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(
            self._folder(Commit(commit_number, kind, label))
        )
        return True

    def _finished_writes(self, label: str | None = None) -> Iterator[Commit]:
        """Yield completed commits, newest first.

        ``_SUCCESS`` markers are checked lazily, so a long commit history adds little cost.
        """
        matches = map(
            FOLDER_PATTERN.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        commits = (
            Commit(int(match[1]), match[2], match[3]) for match in matches if match
        )
        for commit in sorted(commits, reverse=True):
            success_marker = f"{self._folder(commit)}/_SUCCESS"
            if label in (None, commit.label) and filesystem.exists(
                self.spark, success_marker
            ):
                yield commit

    def _live_writes(self) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, if any, and the change commits since, newest first."""
        changes = []
        for commit in self._finished_writes():
            if commit.kind != CHANGES:
                return [commit], changes
            changes.append(commit)
        return [], changes

    def _scan(self, commits: list[Commit]) -> DataFrame:
        file_schema = StructType(
            [
                *to_struct_type(self.schema),
                *to_struct_type("_write long, _deleted boolean"),
            ]
        )
        if not commits:
            return from_records(self.spark, [], file_schema)
        return self.spark.read.schema(file_schema).parquet(*map(self._folder, commits))

    def _bytes(self, commits: list[Commit]) -> int:
        return sum(
            filesystem.size_in_bytes(self.spark, self._folder(commit))
            for commit in commits
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.number:010d}.{commit.kind}.{commit.label}"
