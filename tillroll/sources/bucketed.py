"""Large hash-bucketed tables that support looking up a small batch of keys without a full scan.

Rows are stored in one Parquet folder per hash bucket of their key and tagged with the ID of the
batch that added them. A batch is committed once Spark writes ``_SUCCESS`` to its folder::

    bucket=3-of-200/                 initial load; never rewritten
    batches-1-8/bucket=3-of-200/     eight compacted batches
    batches-9-9/bucket=3-of-200/     the latest batch, overwritten on retry

Compacted folders are compacted again, so the folder count is logarithmic in the number of batches.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.operators.lookup import filter_new_rows
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    resolve_hadoop_path,
    materialize,
)

BUCKETS_SETTING = "spark.tillroll.tableBuckets"
FOLDERS_PER_COMPACTION = 8


class BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in one folder."""

    first: int
    last: int

    @property
    def size(self) -> int:
        """The number of batches in the range."""
        return self.last - self.first + 1


class BucketedTable:
    """An append-only table with the given columns and null-safe comparison of ``keys``.

    The first write fixes the bucket count: ``spark.tillroll.tableBuckets`` if set, otherwise the
    number of shuffle partitions. It is encoded in each bucket's name, as in ``bucket=3-of-200``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        folders_per_fold: int = FOLDERS_PER_COMPACTION,
    ):
        if folders_per_fold < 2:
            raise ValueError("a fold needs two or more folders")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        self.keys = list(keys)
        self.folders_per_fold = folders_per_fold
        self._written_here: set[BatchRange] = set()

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._scan(self._stored_buckets()).drop("batch")

    def near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the stored rows, with their ``batch``, from the buckets that keys in ``df`` hash to.

        All other buckets are pruned. If ``before`` is set, that batch and later ones are excluded.
        """
        bucket_paths = self._stored_buckets()
        bucket = self._bucket(self._bucket_count(bucket_paths))
        target_buckets = set(
            df.agg(collect_set(bucket)).first()[0] if bucket_paths else []
        )
        candidates = self._scan(
            [
                folder
                for folder in bucket_paths
                if folder.rpartition("=")[2] in target_buckets
            ]
        )
        return (
            candidates if before is None else candidates.filter(col("batch") < before)
        )

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the rows of ``df`` whose key is not in any earlier batch.

        ``df`` must already be deduplicated. Retrying a batch is idempotent: it returns the same
        rows, and each is stored only once.
        """
        incoming_rows = materialize(df)
        new_rows = materialize(
            filter_new_rows(
                incoming_rows, self.near(incoming_rows, before=batch_id), self.keys
            )
        )
        self.append(new_rows, batch_id)
        return new_rows

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the latest batch without checking for existing keys, and compact if due.

        Small batches need only a few write tasks.
        """
        num_buckets = self._bucket_count(self._stored_buckets())
        self._store(
            self._stamped(df, batch_id), BatchRange(batch_id, batch_id), num_buckets
        )
        while ranges_to_compact := self._due_for_folding(before=batch_id):
            compacted_df = self._scan(
                self._buckets_in(map(self._folder, ranges_to_compact))
            )
            self._store(
                compacted_df,
                BatchRange(ranges_to_compact[0].first, ranges_to_compact[-1].last),
                num_buckets,
            )
            for batch_range in self._written_here.intersection(ranges_to_compact):
                file_system, batch_path = resolve_hadoop_path(
                    self.spark, self._folder(batch_range)
                )
                file_system.delete(batch_path, True)
                self._written_here.remove(batch_range)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as batch 0, using one task per bucket."""
        num_buckets = self._bucket_count([])
        bucketed_df = self._stamped(df, 0).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        bucket_id = substring_index("bucket", "-", 1).cast("int")
        _write(bucketed_df.repartitionById(num_buckets, bucket_id), self.path)

    def superseded(self) -> list[str]:
        """List earlier runs' folders superseded by compaction; a job deletes only its own."""
        return [
            self._folder(batch_range)
            for batch_range in sorted(set(self._finished()) - set(self._current()))
        ]

    def _folder(self, batch_range: BatchRange) -> str:
        return f"{self.path}/batches-{batch_range.first}-{batch_range.last}"

    def _finished(self) -> list[BatchRange]:
        file_system, marker_pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/batches-*/_SUCCESS"
        )
        names = [
            status.getPath().getParent().getName()
            for status in file_system.globStatus(marker_pattern)
        ]
        return [BatchRange(*map(int, name.split("-")[1:])) for name in names]

    def _current(self) -> list[BatchRange]:
        """Return the committed batch ranges not contained in a larger range, oldest first."""
        active_ranges: list[BatchRange] = []
        for batch_range in sorted(self._finished(), key=lambda r: (r.first, -r.last)):
            if not active_ranges or batch_range.last > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def _due_for_folding(self, before: int) -> list[BatchRange]:
        """Return the latest batch ranges to compact, if there are enough of similar size.

        Only batches that can no longer be retried are eligible.
        """
        candidates = [
            batch_range for batch_range in self._current() if batch_range.last < before
        ]
        candidates = candidates[-self.folders_per_fold :]
        has_enough_folders = len(candidates) == self.folders_per_fold
        return (
            candidates
            if has_enough_folders
            and candidates[0].size < len(candidates) * candidates[-1].size
            else []
        )

    def _stored_buckets(self) -> list[str]:
        return self._buckets_in([self.path, *map(self._folder, self._current())])

    def _buckets_in(self, folders: Iterable[str]) -> list[str]:
        bucket_paths = []
        for folder in folders:
            file_system, pattern = resolve_hadoop_path(self.spark, f"{folder}/bucket=*")
            names = [
                status.getPath().getName() for status in file_system.globStatus(pattern)
            ]
            bucket_paths += [f"{folder}/{name}" for name in names]
        return bucket_paths

    def _bucket_count(self, bucket_paths: Sequence[str]) -> int:
        configured_count = self.spark.conf.get(
            BUCKETS_SETTING, None
        ) or get_shuffle_partitions(self.spark)
        return int(
            bucket_paths[0].rpartition("-")[2] if bucket_paths else configured_count
        )

    def _bucket(self, num_buckets: int) -> Column:
        return concat(
            pmod(xxhash64(*self.keys), lit(num_buckets)), lit(f"-of-{num_buckets}")
        )

    def _scan(self, bucket_paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        )
        return reader.parquet(*bucket_paths)

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*typed_columns, lit(batch_id).cast("long").alias("batch"))

    def _store(
        self, batch_df: DataFrame, batch_range: BatchRange, num_buckets: int
    ) -> None:
        bucketed_df = batch_df.withColumn("bucket", self._bucket(num_buckets))
        _write(bucketed_df.hint("rebalance", "bucket"), self._folder(batch_range))
        self._written_here.add(batch_range)


def _write(bucketed_df: DataFrame, folder: str) -> None:
    writer = bucketed_df.write.partitionBy("bucket").mode("overwrite")
    writer.options(**SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static").parquet(
        folder
    )
