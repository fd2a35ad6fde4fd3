"""Versioned output tables that stay readable during repeated overwrites and upserts.

Overwriting a Parquet folder leaves it empty if the job fails partway. Instead, each write goes to
its own folder, which is committed only once Spark adds the ``_SUCCESS`` marker::

    full-0000000020/       full snapshot as of version 20
    changes-0000000021/    delta of the rows inserted or updated in version 21

Streams use the batch ID as the version, so a retried batch just overwrites its own folder.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tillroll.operators.lookup import join_null_safe
from tillroll.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    resolve_hadoop_path,
    materialize,
)

FULL, CHANGES = "full", "changes"
RETAINED_SNAPSHOTS = 3


class Version(NamedTuple):
    """A committed write: either a full snapshot or a delta."""

    number: int
    kind: str


class VersionedTable:
    """A versioned Parquet table with the DDL schema ``columns`` and the upsert key ``keys``.

    After ``max_changes`` consecutive deltas, the next upsert compacts them into a full snapshot.
    This limits the number of deltas that a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str] = (),
        max_changes: int = 50,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        self.keys = list(keys)
        self.max_changes = max_changes
        self._written_here: list[Version] = []

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 for a new table."""
        return max((version.number + 1 for version in self._versions()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before`` if given."""
        versions = _get_versions_since_snapshot(self._versions(before))
        snapshot_df = self._scan(
            [version for version in versions if version.kind == FULL]
        )
        deltas = [version for version in versions if version.kind == CHANGES]
        if not deltas:
            return snapshot_df.drop("version")
        latest_row = max_by(struct(*self.schema.names), "version").alias("row")
        updates_df = (
            self._scan(deltas).groupBy(*self.keys).agg(latest_row).select("row.*")
        )
        return self._overlay(snapshot_df.drop("version"), updates_df)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot and delete this run's expired versions."""
        self._write(df, Version(version, FULL))
        self._remove_own(_get_expired_versions(self._written_here))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key, leaving all other rows unchanged."""
        prior_versions = _get_versions_since_snapshot(self._versions(version))
        if not prior_versions:
            self.replace(df, version)
        elif len(prior_versions) <= self.max_changes:
            self._write(df, Version(version, CHANGES))
        else:
            self.replace(
                self._overlay(self.read(before=version), materialize(df)), version
            )

    def superseded(self) -> list[str]:
        """List the expired folders that precede the last ``RETAINED_SNAPSHOTS`` snapshots.

        Readers no longer need them. A job deletes only the folders it wrote, so each earlier run
        leaves a few that must be cleaned up separately.
        """
        return [
            self._folder(version) for version in _get_expired_versions(self._versions())
        ]

    def purge(self) -> list[str]:
        """Delete this run's folders older than the latest snapshot; return those of other runs."""
        versions = self._versions()
        stale_versions = set(versions) - set(_get_versions_since_snapshot(versions))
        other_run_versions = sorted(stale_versions.difference(self._written_here))
        self._remove_own(
            [version for version in self._written_here if version in stale_versions]
        )
        return [self._folder(version) for version in other_run_versions]

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            base_df, updates_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(updates_df)

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{version.kind}-{version.number:010d}"

    def _versions(self, before: int | None = None) -> list[Version]:
        file_system, glob = resolve_hadoop_path(self.spark, f"{self.path}/*-*/_SUCCESS")
        names = [
            status.getPath().getParent().getName()
            for status in file_system.globStatus(glob)
        ]
        versions = [
            Version(int(number), kind) for kind, number in (n.split("-") for n in names)
        ]
        return sorted(v for v in versions if before is None or v.number < before)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        return self.spark.read.schema(schema).parquet(*map(self._folder, versions))

    def _write(self, df: DataFrame, version: Version) -> None:
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        output_df = df.select(
            *typed_columns, lit(version.number).cast("long").alias("version")
        )
        output_df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(version)
        )
        self._written_here.append(version)

    def _remove_own(self, versions: list[Version]) -> None:
        for version in versions:
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, self._folder(version)
            )
            file_system.delete(hadoop_path, True)
            self._written_here.remove(version)


def _get_expired_versions(versions: list[Version]) -> list[Version]:
    snapshots = [version for version in versions if version.kind == FULL]
    return [
        v
        for v in versions
        if len(snapshots) > RETAINED_SNAPSHOTS and v < snapshots[-RETAINED_SNAPSHOTS]
    ]


def _get_versions_since_snapshot(versions: list[Version]) -> list[Version]:
    start = max(
        (i for i, version in enumerate(versions) if version.kind == FULL), default=0
    )
    return versions[start:]
