"""Enforce a retention period by erasing lapsed customers' ids while keeping their purchases.

Their lines are retained with a null customer id, so monthly line counts, order counts and revenue
are unchanged. Only the months in which they made purchases are rewritten.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    when,
)

from tillroll.functions.dates import epoch_day
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.lookup import Lookup
from tillroll.plans.cleaning.lines import get_accepted_lines, clean_lines
from tillroll.plans.customers.rfm import rfm_segments
from tillroll.sources.folders import (
    materialize_with_metrics,
    resolve_output_folder,
    short_lived_work_tables,
)
from tillroll.sources.revised_lines import RevisedLineStore, period
from tillroll.sources.tables import read_feed, read_history
from tillroll.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RETENTION_DAYS = 365
SEGMENT_SCHEMA = """
    customer_id string, recency int, frequency bigint, monetary double,
    r_score int, f_score int, m_score int, rfm_score int, segment string
"""


class ErasureResult(NamedTuple):
    """Counts of the ``customers`` and ``lines`` affected by an erasure run.

    A job deletes only the files it wrote. ``left_behind`` lists superseded folders from earlier
    runs: they are no longer read, but may contain erased ids until they are deleted.
    """

    customers: int
    lines: int
    left_behind: list[str]


def lapsed_customers(
    lines: DataFrame, raw_feed: DataFrame, retention_days: int
) -> DataFrame:
    """Return customers inactive for over ``retention_days`` as of the latest date in ``lines``.

    Purchases in the feed also count as activity. Each row has the customer's line count (``lines``)
    and the ``periods`` containing those lines. Customers with no dated purchases are not lapsed.
    """
    last_day = F.max(epoch_day())
    customer_stats = lines.groupBy("customer_id").agg(
        last_day.alias("last_day"),
        count("*").alias("lines"),
        collect_set(period()).alias("periods"),
    )
    materialized_stats, metrics = materialize_with_metrics(
        customer_stats, last_day=F.max("last_day")
    )
    cutoff = lit(metrics["last_day"]).cast("int") - retention_days
    feed_activity = (
        get_accepted_lines(raw_feed)
        .groupBy("customer_id")
        .agg(last_day.alias("feed_day"))
    )
    return (
        materialized_stats.dropna(subset="customer_id")
        .join(feed_activity, "customer_id", "left")
        .filter(greatest("last_day", "feed_day") < cutoff)
        .select("customer_id", "lines", "periods")
    )


class CustomerTables:
    """The two tables under ``root`` that contain customer ids: ``history`` and ``segments``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history = RevisedLineStore(spark, f"{root}/clean_lines")
        self.segments = VersionedTable(spark, f"{root}/rfm_segments", SEGMENT_SCHEMA)

    def store(self, lines: DataFrame, arranged: bool = False) -> None:
        """Store clean lines and their customers' segments, skipping tables that already exist."""
        if not self.history.exists():
            self.history.replace_months(lines, arranged)
        if self.segments.next_version() == 0:
            with short_lived_work_tables(self.spark):
                self.segments.replace(rfm_segments(self.history.read()), 0)

    def erase_lapsed(
        self, raw_feed: DataFrame, retention_days: int = RETENTION_DAYS
    ) -> ErasureResult:
        """Set ``customer_id`` to null in lapsed customers' lines and delete their segment rows.

        Segments are deleted first, so after a failure the next run picks up any lapsed customers
        that remain in the history.
        """
        if retention_days < 0:
            raise ValueError("a negative retention period would erase every customer")
        with short_lived_work_tables(self.spark):
            lapsed, metrics = materialize_with_metrics(
                lapsed_customers(self.history.read(), raw_feed, retention_days),
                customers=count("*"),
                lines=coalesce(F.sum("lines"), lit(0)),
            )
            if metrics["customers"]:
                self._erase(lapsed)
        result = ErasureResult(
            **metrics, left_behind=self.segments.purge() + self.history.purge()
        )
        log.info("erased %d customers from %d lines", result.customers, result.lines)
        if result.left_behind:
            log.warning(
                "the erasure is complete only once %s are removed", result.left_behind
            )
        return result

    def lines_with_segments(self) -> DataFrame:
        """Return every stored line with its customer's ``segment`` (null for erased customers)."""
        lines = self.history.read()
        segments = Lookup(
            self.segments.read().select("customer_id", "segment"), ["customer_id"]
        )
        return segments.attach(lines, "left")

    def _erase(self, lapsed: DataFrame) -> None:
        retained_segments = self.segments.read().join(
            lapsed, "customer_id", "left_anti"
        )
        self.segments.replace(retained_segments, self.segments.next_version())

        affected_months = lapsed.select(explode("periods").alias("period")).agg(
            collect_set("period")
        )
        lapsed_lookup = Lookup(
            lapsed.select("customer_id", lit(True).alias("lapsed")), ["customer_id"]
        )
        flagged_lines = lapsed_lookup.attach(
            self.history.read(affected_months.first()[0]), "left"
        )
        retained_id = when(col("lapsed").isNull(), col("customer_id"))
        self.history.replace_months(
            flagged_lines.withColumn("customer_id", retained_id), lapsed_lookup.is_small
        )


def run_erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Initialize the history and segment tables if needed, then erase lapsed customers."""
    tables = CustomerTables(
        spark, resolve_output_folder(spark, output_root, "customer_records")
    )
    tables.store(
        clean_lines(read_history(spark, data_dir), by_date=True), arranged=True
    )
    tables.erase_lapsed(read_feed(spark, data_dir), retention_days)
    return cast_decimals_to_double(tables.lines_with_segments())
