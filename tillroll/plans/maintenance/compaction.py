"""Compact the feed's many small files into a few large files per arrival day.

Each write creates a numbered version folder, visible to readers only once it has a commit marker::

    0000000003-chunks/arrival_day=2025-01-02/part=17/    one small file per delivered chunk
    0000000004-compact/arrival_day=2025-01-02/part=0/    all of the day's data as of this version

A day's data is its latest compacted folder plus any later chunks. Compaction is therefore atomic,
and an interruption at any point neither loses nor duplicates lines.
"""

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from tillroll.functions.dates import utc_day
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import resolve_hadoop_path, resolve_output_folder
from tillroll.sources.schema import FEED_SCHEMA
from tillroll.sources.tables import read_feed

TARGET_FILE_BYTES = 128 * 1024**2
CHUNKS = "chunks"
COMPACT = "compact"
COMPLETE = "_COMPLETE"
# Small files inflate a day's size estimate, so the first attempt may write too many files.
MAX_ATTEMPTS = 3


class FeedArchive:
    """Archive of raw feed lines under ``root``. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written_here: set[str] = set()

    def read(self) -> DataFrame:
        """Return every line with its ``arrival_day``, ``stored_file`` and file size."""
        return self._scan(chain(*self._current().values())).drop("place")

    def store(self, feed: DataFrame) -> None:
        """Append one file for each chunk and arrival day that isn't stored yet."""
        join_keys = ["chunk_id", "arrival_day"]
        feed_with_day = feed.withColumn("arrival_day", utc_day("arrived_at"))
        new_lines = feed_with_day.join(
            self.read().select(*join_keys).distinct(), join_keys, "left_anti"
        )
        if not new_lines.isEmpty():
            self._complete(self._write(new_lines, col("chunk_id"), CHUNKS))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite only the days that have chunk files into files of about ``target_bytes``.

        The new files are committed, superseding the old ones, only if each day's row count matches.
        """
        pending_days = {
            day: folders
            for day, folders in self._current().items()
            if _parse_folder_kind(folders[-1]) == CHUNKS
        }
        if not pending_days:
            return
        lines = self._scan(chain(*pending_days.values()))
        source_stats = stats = _collect_daily_stats(lines)
        for _ in range(MAX_ATTEMPTS):
            part_counts = {
                day: ceil(size / target_bytes) for day, (_, size, _) in stats.items()
            }
            part_count_map = map_from_arrays(
                lit(list(part_counts)), lit(list(part_counts.values()))
            )
            # Hashing file and row index spreads out duplicate lines and is deterministic on retry.
            part = pmod(
                xxhash64("stored_file", "place"), part_count_map[col("arrival_day")]
            )
            version_dir = self._write(lines, part, COMPACT)
            stats = _collect_daily_stats(self._scan([version_dir]))
            if all(
                num_files <= 1 + 4 * size / target_bytes
                for _, size, num_files in stats.values()
            ):
                break
        for day, (count, _, _) in source_stats.items():
            if stats.get(day, [0])[0] != count:
                raise RuntimeError(
                    f"the compacted files of {day} don't have its {count} lines"
                )
        self._complete(version_dir)
        for folder in self.superseded():
            if folder.rpartition("/")[0] in self._written_here:
                file_system, folder_path = resolve_hadoop_path(self.spark, folder)
                file_system.delete(folder_path, True)

    def superseded(self) -> list[str]:
        """Return the day folders that were superseded or never committed.

        A job deletes only the folders it wrote; the storage owner must clean up the rest.
        """
        active = set(chain(*self._current().values()))
        return [
            folder
            for folder in self._listed("*-*/arrival_day=*")
            if folder not in active
        ]

    def _listed(self, pattern: str) -> list[str]:
        file_system, glob_path = resolve_hadoop_path(
            self.spark, f"{self.root}/{pattern}"
        )
        paths = [
            status.getPath().toString().split("/")
            for status in file_system.globStatus(glob_path)
        ]
        return sorted(
            "/".join([self.root, *path[-1 - pattern.count("/") :]]) for path in paths
        )

    def _current(self) -> dict[str, list[str]]:
        """Return the active folders for each day, oldest first."""
        commit_markers = set(self._listed(f"*-*/{COMPLETE}"))
        folders_by_day = defaultdict(list)
        for folder in self._listed("*-*/arrival_day=*"):
            version_dir, _, day = folder.rpartition("/")
            if f"{version_dir}/{COMPLETE}" in commit_markers:
                folders_by_day[day] = (
                    [folder]
                    if _parse_folder_kind(folder) == COMPACT
                    else [*folders_by_day[day], folder]
                )
        return folders_by_day

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(*folders).select(
            "*",
            utc_day("arrived_at").alias("arrival_day"),
            col("_metadata.file_path").alias("stored_file"),
            col("_metadata.file_size").alias("stored_bytes"),
            col("_metadata.row_index").alias("place"),
        )

    def _write(self, lines: DataFrame, part: Column, kind: str) -> str:
        """Write an uncommitted version, one file per arrival day and ``part``; return its path."""
        versions = [
            int(path.rpartition("/")[2].partition("-")[0])
            for path in self._listed("*-*")
        ]
        version_dir = f"{self.root}/{max(versions, default=-1) + 1:010d}-{kind}"
        partition_columns = ["arrival_day", "part"]
        rows = lines.withColumn("part", part).drop(
            "stored_file", "stored_bytes", "place"
        )
        repartitioned = rows.repartition(
            get_shuffle_partitions(self.spark), *partition_columns
        )
        repartitioned.write.partitionBy(*partition_columns).parquet(version_dir)
        self._written_here.add(version_dir)
        return version_dir

    def _complete(self, version_dir: str) -> None:
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{version_dir}/{COMPLETE}"
        )
        file_system.createNewFile(marker_path)


def _parse_folder_kind(day_folder: str) -> str:
    return day_folder.rpartition("/")[0].rpartition("-")[2]


def _collect_daily_stats(lines: DataFrame) -> dict:
    """Return the row count, size in bytes and file count for each arrival day."""
    file_stats = lines.groupBy("arrival_day", "stored_file", "stored_bytes").count()
    daily_stats = file_stats.groupBy("arrival_day").agg(
        F.sum("count"), F.sum("stored_bytes"), F.count("*")
    )
    return {day: stats for day, *stats in daily_stats.collect()}


def run_compact_feed_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store the feed as one file per chunk, compact each arrival day, and read every line back."""
    archive = FeedArchive(
        spark, resolve_output_folder(spark, output_root, "feed_archive")
    )
    archive.store(read_feed(spark, data_dir))
    archive.compact()
    return archive.read()
