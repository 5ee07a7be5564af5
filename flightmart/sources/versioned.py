"""A versioned, merge-on-read Parquet table that is updated by writing only the changed rows.

::

    <path>/changes/<version>/change=added/     rows inserted in this version
    <path>/changes/<version>/change=removed/   tombstones for rows from earlier versions
    <path>/snapshots/<version>/                the full table as of this version; or, if the folder contains a
                                               _SINCE_<first> file, the rows appended from version <first> onward

A folder is committed only once its marker file exists, and the marker is written last. A failed write therefore
leaves the last committed version readable, and a retry simply overwrites the uncommitted folder.
Versions are contiguous, so the latest is found by binary search, and readers walk back from it only as far as the
snapshots; the full history is never listed. This module never deletes files. Storage retention policies may expire
Parquet files superseded by a snapshot, but must preserve the markers. Concurrent writers are not supported.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightmart.errors import MissingInputError
from flightmart.operators.joins import in_key_ranges, bloom_prefilter
from flightmart.operators.sizing import has_small_inputs
from flightmart.schemas import ROW_ID
from flightmart.sources import storage

MARKER, SINCE = "_COMMITTED", "_SINCE_"
CHANGES, SNAPSHOTS = "changes", "snapshots"
ADDED, REMOVED = "added", "removed"
NO_VERSION = -1

_CHANGE, _VERSION = "change", "_version"
_ROW_KEY_MARKER = "identifies_row"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table stored as a changelog with periodic snapshots.

    ``identity`` lists the primary key columns, which are compared with null-safe equality. ``keys`` lists the lookup
    columns for ``matching``. Files are sorted by the first lookup key, and tombstones must include all of them.

    A snapshot is taken every ``snapshot_interval`` versions, which bounds the number of folders a reader opens. An
    append-only table needs no primary key. Its snapshots use tiered compaction: each covers only the last interval,
    and these are periodically compacted in turn, so each row is rewritten only a few times.
    """

    spark: SparkSession
    path: str
    schema: StructType
    identity: Sequence[str] = (ROW_ID,)
    keys: Sequence[str] = ()
    snapshot_interval: int = 50

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "VersionedTable | None":
        """Load the table at ``path``, inferring its schema and primary key. Return None if it has no committed data."""
        folders, _ = cls(spark, path, StructType())._current_folders()
        if not folders:
            return None
        schema = spark.read.parquet(folders[0]).drop(_VERSION).schema
        return cls(
            spark,
            path,
            schema,
            [field.name for field in schema if _ROW_KEY_MARKER in field.metadata],
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Like ``find``, but raise ``MissingInputError`` if the table does not exist."""
        if table := cls.find(spark, path):
            return table
        raise MissingInputError(f"No job has stored rows at {path}")

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if there is none."""

        def is_missing(version: int) -> bool:
            return not (
                self._is_marked(CHANGES, version) or self._is_marked(SNAPSHOTS, version)
            )

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return (
            bisect_left(
                range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
            )
            - 1
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest."""
        return self._assemble(*self._current_folders(as_of), self._scan)

    def matching(
        self, keys_df: DataFrame, key: str, as_of: int | None = None
    ) -> DataFrame:
        """Read the rows whose ``key`` (including null) appears in ``keys_df``. May return false positives.

        Files and pages outside the requested key ranges are pruned, and a Bloom filter is applied to the rest. Both
        apply to data rows and tombstones before they are joined, so shuffle size does not grow with the table.
        """
        if key not in (*self.keys, *self.identity):
            raise ValueError(f"{key} is not a key of the table at {self.path}")
        added, removed = self._current_folders(as_of)
        in_range = (
            F.lit(True)
            if not added or has_small_inputs(self._scan(added))
            else in_key_ranges(keys_df, key)
        )

        def scan_candidates(folders: Sequence[str]) -> DataFrame:
            return bloom_prefilter(self._scan(folders).filter(in_range), keys_df, key)

        return self._assemble(added, removed, scan_candidates)

    def added(self, version: int) -> DataFrame:
        """Return the rows inserted in ``version``."""
        return self._scan(self._change_folders(version, ADDED)).drop(_VERSION)

    def removed(self, version: int) -> DataFrame:
        """Return the rows deleted in ``version``. Columns omitted by the writer are null."""
        return self._scan(self._change_folders(version, REMOVED)).drop(_VERSION)

    def commit(
        self,
        added_df: DataFrame,
        removed_df: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically delete ``removed_df`` and insert ``added_df``.

        Streaming jobs pass the batch id as ``version`` for idempotency: an already committed batch is skipped.
        If ``version`` is omitted, the next version is committed, unless there are no changes.
        """
        changes_df = added_df.select(*self.schema.names, F.lit(ADDED).alias(_CHANGE))
        if removed_df is not None:
            changes_df = changes_df.unionByName(
                removed_df.withColumn(_CHANGE, F.lit(REMOVED)), allowMissingColumns=True
            )
        self._commit_changes(changes_df, version)

    def rewrite(self, df: DataFrame, version: int | None = None) -> None:
        """Like ``commit``, but update rows that must all already exist. Evaluates ``df`` only once."""
        value_columns = [
            name
            for name in self.schema.names
            if name not in (*self.identity, *self.keys)
        ]
        changes_df = df.select(
            *self.schema.names, F.explode(F.lit([ADDED, REMOVED])).alias(_CHANGE)
        )
        values_if_added = {
            name: F.when(F.col(_CHANGE) == ADDED, F.col(name)) for name in value_columns
        }
        self._commit_changes(changes_df.withColumns(values_if_added), version)

    def supersede(
        self, df: DataFrame, old_row_column: str, version: int | None = None
    ) -> None:
        """Like ``commit``, but delete the rows held in nullable struct ``old_row_column``. Evaluates ``df`` once."""
        change_types = F.when(F.isnull(old_row_column), F.lit([ADDED])).otherwise(
            F.lit([ADDED, REMOVED])
        )
        old_values = {
            name: F.col(old_row_column)[name]
            for name in df.schema[old_row_column].dataType.names
        }
        values = [
            F.when(F.col(_CHANGE) == ADDED, F.col(name))
            .otherwise(old_values.get(name))
            .alias(name)
            for name in self.schema.names
        ]
        self._commit_changes(
            df.withColumn(_CHANGE, F.explode(change_types)).select(*values, _CHANGE),
            version,
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``, unless ``version`` is already committed."""
        if self._advance_to(version):
            self._write(df.select(*self.schema.names), SNAPSHOTS, version)
            self._mark(SNAPSHOTS, version)

    def take_snapshot(self) -> None:
        """Compact changes up to the latest version into a snapshot, range-partitioned by the first lookup key."""
        latest = self.version()
        if latest == NO_VERSION or self._is_marked(SNAPSHOTS, latest):
            return
        span = self.snapshot_interval
        while (latest + 1) % (span * self.snapshot_interval) == 0 and span > 1:
            span *= self.snapshot_interval
        start = 0 if self.identity or (latest + 1) % span else latest + 1 - span
        added, removed, start = self._folders_since(start, latest)
        df = self._assemble(added, removed, self._scan)
        self._write(
            df.repartitionByRange(self.keys[0], *self.identity) if self.keys else df,
            SNAPSHOTS,
            latest,
        )
        if start:
            storage.create_marker(
                self.spark,
                storage.join_path(self._folder(SNAPSHOTS, latest), f"{SINCE}{start}"),
            )
        self._mark(SNAPSHOTS, latest)

    def _advance_to(self, version: int) -> bool:
        """Fill any gap before ``version`` with empty commits and return whether ``version`` is new."""
        latest = self.version()
        for skipped in range(latest + 1, version):
            self._write(
                self._scan([]).withColumn(_CHANGE, F.lit(ADDED)),
                CHANGES,
                skipped,
                partition_by=[_CHANGE],
            )
            self._mark(CHANGES, skipped)
        return version > latest

    def _commit_changes(self, changes_df: DataFrame, version: int | None) -> None:
        if version is not None and not self._advance_to(version):
            return
        target_version = self.version() + 1 if version is None else version
        self._write(changes_df, CHANGES, target_version, partition_by=[_CHANGE])
        has_changes = bool(self._change_folders(target_version, "*"))
        if version == 0 and not has_changes:
            # An empty snapshot still writes a file, which lets readers infer the schema.
            self.replace(self._scan([]), version)
        elif version is not None or has_changes:
            self._mark(CHANGES, target_version)
            if (target_version + 1) % self.snapshot_interval == 0:
                self.take_snapshot()

    def _folder(self, kind: str, version: int) -> str:
        return storage.join_path(self.path, kind, f"{version:010d}")

    def _is_marked(self, kind: str, version: int) -> bool:
        return storage.exists(
            self.spark, storage.join_path(self._folder(kind, version), MARKER)
        )

    def _change_folders(self, version: int, change_type: str) -> list[str]:
        return storage.glob(
            self.spark,
            storage.join_path(
                self._folder(CHANGES, version), f"{_CHANGE}={change_type}"
            ),
        )

    def _current_folders(self, as_of: int | None = None) -> tuple[list[str], list[str]]:
        latest = self.version()
        return self._folders_since(0, latest if as_of is None else min(as_of, latest))[
            :2
        ]

    def _folders_since(
        self, start: int, version: int
    ) -> tuple[list[str], list[str], int]:
        """Return the data and tombstone folders back to at least ``start``, and the earliest version they cover."""
        added, removed = [], []
        while version >= start:
            if self._is_marked(SNAPSHOTS, version):
                added.append(self._folder(SNAPSHOTS, version))
                since_markers = storage.glob(
                    self.spark, storage.join_path(added[-1], f"{SINCE}*")
                )
                version = (
                    int(since_markers[0].rpartition(SINCE)[2]) if since_markers else 0
                )
            else:
                for folder in self._change_folders(version, "*"):
                    (added if folder.endswith(ADDED) else removed).append(folder)
            version -= 1
        return added, removed, version + 1

    def _assemble(
        self,
        added: list[str],
        removed: list[str],
        scan: Callable[[list[str]], DataFrame],
    ) -> DataFrame:
        df = scan(added)
        if removed:
            keys_match = [
                F.col(f"stored.{name}").eqNullSafe(F.col(f"withdrawn.{name}"))
                for name in self.identity
            ]
            is_older = F.col(f"stored.{_VERSION}") < F.col(f"withdrawn.{_VERSION}")
            df = df.alias("stored").join(
                scan(removed).alias("withdrawn"), [*keys_match, is_older], "left_anti"
            )
        return df.drop(_VERSION)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        file_schema = StructType(
            [*self.schema.fields, StructField(_VERSION, LongType())]
        )
        df = self.spark.read.schema(file_schema).parquet(*folders)
        return df if folders else df.filter(F.lit(False))

    def _write(
        self, df: DataFrame, kind: str, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        for name in self.identity:
            df = df.withMetadata(name, {_ROW_KEY_MARKER: True})
        if self.keys:
            df = df.sortWithinPartitions(*partition_by, self.keys[0])
        writer = df.withColumn(_VERSION, F.lit(version).cast("long")).write.partitionBy(
            *partition_by
        )
        # Force a static overwrite, regardless of the session config, to clear files left by a failed attempt.
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(kind, version)
        )

    def _mark(self, kind: str, version: int) -> None:
        storage.create_marker(
            self.spark, storage.join_path(self._folder(kind, version), MARKER)
        )
