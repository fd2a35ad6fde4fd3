"""Shared storage helpers for job output, temporary tables and streaming input.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks,
they survive executor loss, and downstream steps benefit from column pruning.
"""

import secrets
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.money import cast_decimals_to_double
from tillroll.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BYTES_PER_BATCH = 256 * 1024**3

# Write option for tables that rely on the ``_SUCCESS`` marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = f"file:{tempfile.mkdtemp(prefix='tillroll-')}"
    _remove_at_exit(spark, temp_folder)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, prefixed with ``label``."""
    return f"{get_shared_root(spark)}/{label}-{uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_root: str | None, name: str
) -> str:
    """Return the path of ``name`` under ``output_root``, or under a new shared folder if unset."""
    return f"{output_root or new_temp_folder(spark, 'output')}/{name}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, truncating its lineage.

    The table is deleted when the enclosing ``short_lived_work_tables`` block or application exits.
    """
    spark = df.sparkSession
    temp_folder = new_temp_folder(spark, "work")
    df.write.partitionBy(*partition_by).parquet(temp_folder)
    _schedule_cleanup(spark, temp_folder)
    return spark.read.schema(df.schema).parquet(temp_folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with named aggregates of the written table."""
    materialized_df = materialize(df)
    (row,) = materialized_df.agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    ).collect()
    return materialized_df, row.asDict()


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize the result of ``job(*args)`` and immediately delete its intermediate tables."""
    with short_lived_work_tables(spark):
        result_df = materialize(job(*args))
        result_folder = _scoped_temp_folders.get().pop()
    _schedule_cleanup(spark, result_folder)
    return result_df


@contextmanager
def short_lived_work_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary tables on exit, so long-running jobs don't accumulate them."""
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for temp_folder in temp_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, temp_folder)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder path on shared storage and delete the folder on exit."""
    temp_folder = new_temp_folder(spark, label)
    try:
        yield temp_folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, temp_folder)
        file_system.delete(hadoop_path, True)


def unique_staging_options() -> dict[str, int]:
    """Return a write option that stops an append from committing a killed job's staged files.

    By default, Hadoop uses one staging path for all writes to a folder and commits all its content.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def publish(df: DataFrame, output_root: str | None, name: str) -> DataFrame:
    """Overwrite the Parquet output ``name``, casting decimals to double, and read it back."""
    spark = df.sparkSession
    path = resolve_output_folder(spark, output_root, name)
    output_df = cast_decimals_to_double(df)
    output_df.write.mode("overwrite").parquet(path)
    return spark.read.schema(output_df.schema).parquet(path)


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age and limits the micro-batch size.

    By default, Spark ignores files more than a week old and reads all others in a single batch.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def _schedule_cleanup(spark: SparkSession, temp_folder: str) -> None:
    if (temp_folders := _scoped_temp_folders.get()) is None:
        _remove_at_exit(spark, temp_folder)
    else:
        temp_folders.append(temp_folder)


def _remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_folder)
    file_system.deleteOnExit(hadoop_path)
