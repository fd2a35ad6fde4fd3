"""Table of clean lines whose monthly partitions can be overwritten individually and atomically.

Each write creates a revision folder, which is committed once Spark adds the ``_SUCCESS`` marker.
Each partition is read from the latest revision that contains it::

    revision-0000000000/period=202301/    superseded
    revision-0000000000/period=202302/
    revision-0000000001/period=202301/
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.dates import year_and_month
from tillroll.functions.money import MONEY_TYPE
from tillroll.session import CONCURRENT_WRITER_SETTINGS, overridden
from tillroll.sources.folders import SUCCESS_MARKER_OPTIONS, resolve_hadoop_path
from tillroll.sources.line_store import CLEAN_LINE_SCHEMA, month_number
from tillroll.sources.schema import LINE_COLUMNS


def period() -> Column:
    """Return the invoice month as a YYYYMM integer, such as 202301, or 0 if the date is null."""
    return month_number(*year_and_month()).alias("period")


class RevisedLineStore:
    """A table of clean lines, versioned by partition. Unlike ``LineStore``, it allows duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written_here: set[int] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._revisions())

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the latest revision of each month, scanning only ``periods`` if given."""
        latest_revisions = {month: revision for revision, month in self._parts()}
        months = [
            month for month in latest_revisions if periods is None or month in periods
        ]
        folders = [
            self._part_folder(latest_revisions[month], month) for month in months
        ]
        return self.spark.read.schema(CLEAN_LINE_SCHEMA).parquet(*folders)

    def replace_months(self, lines_df: DataFrame, arranged: bool = False) -> None:
        """Atomically overwrite the monthly partitions present in ``lines_df``.

        Set ``arranged`` to skip the shuffle if the input is clustered by date or comes from ``read``.
        """
        revision = max(self._revisions(), default=-1) + 1
        df = lines_df.select(
            *LINE_COLUMNS, col("total_price").cast(MONEY_TYPE), period()
        )
        writer = (df if arranged else df.hint("rebalance", "period")).write.mode(
            "overwrite"
        )
        writer = writer.options(
            **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        )
        with overridden(self.spark, CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy("period").parquet(self._revision_folder(revision))
        self._written_here.add(revision)

    def purge(self) -> list[str]:
        """Delete this run's superseded partitions and return the paths of those from other runs."""
        partitions = self._parts()
        latest_revisions = {month: revision for revision, month in partitions}
        stale_folders = []
        for revision, month in partitions:
            folder = self._part_folder(revision, month)
            if revision < latest_revisions[month] and revision in self._written_here:
                file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
                file_system.delete(hadoop_path, True)
            elif revision < latest_revisions[month]:
                stale_folders.append(folder)
        return stale_folders

    def _revision_folder(self, revision: int) -> str:
        return f"{self.path}/revision-{revision:010d}"

    def _part_folder(self, revision: int, month: int) -> str:
        return f"{self._revision_folder(revision)}/period={month}"

    def _entries(self, pattern: str) -> list[tuple[int, str]]:
        """List ``(revision, name)`` for each revision folder entry that matches ``pattern``."""
        file_system, glob = resolve_hadoop_path(
            self.spark, f"{self.path}/revision-*/{pattern}"
        )
        paths = [status.getPath() for status in file_system.globStatus(glob)]
        return [
            (int(path.getParent().getName().split("-")[1]), path.getName())
            for path in paths
        ]

    def _revisions(self) -> set[int]:
        return {revision for revision, _ in self._entries("_SUCCESS")}

    def _parts(self) -> list[tuple[int, int]]:
        """List ``(revision, month)`` for each committed partition, oldest revision first."""
        committed = self._revisions()
        folders = self._entries("period=*")
        partitions = [
            (revision, int(name.removeprefix("period="))) for revision, name in folders
        ]
        return sorted(
            partition for partition in partitions if partition[0] in committed
        )
