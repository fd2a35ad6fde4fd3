"""Run streaming queries with a configurable trigger and time limit, always stopping on exit."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import is_local, overridden, get_shuffle_partitions
from tillroll.sources.folders import short_lived_work_tables

log = logging.getLogger(__name__)

PublishCallback = Callable[[DataFrame], None]
POLL_SECONDS = 0.1

# For low-cardinality state keyed by country, day or hour. Input tasks do a partial aggregation
# first, so with many shuffle partitions the state stores would mostly write empty files.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# For state that grows with the data: RocksDB keeps it off the heap, with changelog checkpointing.
ROCKSDB_CONF_PREFIX = "spark.sql.streaming.stateStore.rocksdb"
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{ROCKSDB_CONF_PREFIX}.changelogCheckpointing.enabled": "true",
    f"{ROCKSDB_CONF_PREFIX}.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and time limit settings for a streaming query.

    The query polls for new files every ``interval_seconds`` and stops after ``time_limit_seconds``
    (None means no limit), letting any in-progress micro-batch finish first. With ``drain``, it uses
    the ``availableNow`` trigger to process the existing data and then stop.
    """

    interval_seconds: float = 10
    time_limit_seconds: float | None = 120
    drain: bool = False


LIVE_TRIGGER = TriggerConfig()
DRAIN_TRIGGER = TriggerConfig(time_limit_seconds=None, drain=True)

_query_start_lock = Lock()


def for_each_batch(
    stream_df: DataFrame,
    output_mode: str,
    batch_handler: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger: TriggerConfig,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run ``batch_handler(batch_df, batch_id)`` per batch; failed batches replay on restart."""

    def handle_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_work_tables(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        handle_batch_with_cleanup
    )
    _run(stream_df.sparkSession, writer, job_dir, trigger, settings or {})


def append_to_folder(
    stream_df: DataFrame, job_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Append a stream's rows to the job's Parquet folder ``table``, and return its contents.

    Spark's file sink records each committed batch in a metadata log that readers use to list files.
    """
    spark = stream_df.sparkSession
    output_path = f"{job_dir}/table"
    writer = stream_df.writeStream.format("parquet").option("path", output_path)
    _run(spark, writer, job_dir, trigger, {})
    return spark.read.schema(stream_df.schema).parquet(output_path)


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    trigger: TriggerConfig,
    settings: Mapping[str, str],
) -> None:
    if trigger.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.interval_seconds} seconds")
    if settings and is_local(spark):
        # Non-empty settings indicate a stateful query. Each shuffle partition commits a state
        # store on every trigger, so default to at most one partition per core.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings = {"spark.sql.shuffle.partitions": str(num_partitions), **settings}
    # A query copies the session config at start; the lock isolates concurrent queries' overrides.
    with _query_start_lock, overridden(spark, settings):
        query = writer.option("checkpointLocation", f"{job_dir}/checkpoint").start()
    try:
        query.awaitTermination(trigger.time_limit_seconds)
        _await_current_batch(query)
    finally:
        query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-progress batch, so batches longer than the time limit can still complete."""

    def get_last_progress_timestamp() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    def is_busy() -> bool:
        status = query.status
        return status["isTriggerActive"] or status["message"].startswith("Initializing")

    initial_progress_timestamp = get_last_progress_timestamp()
    while not query.awaitTermination(POLL_SECONDS):
        if not is_busy() or get_last_progress_timestamp() != initial_progress_timestamp:
            if is_busy() and query.status["isDataAvailable"]:
                log.warning(
                    "the time limit is reached; files may be left for the next run"
                )
            return
