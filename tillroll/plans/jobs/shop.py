"""The shop's main job: batch reports, streaming revenue by country, or both in that order."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.plans.jobs.batch import BatchResults, run_batch_job
from tillroll.sources.csv_files import FEED_FORMAT, CsvFormat, stream_csv_lines
from tillroll.streaming.revenue import track_revenue_by_country
from tillroll.streaming.running import LIVE_TRIGGER, PublishCallback, TriggerConfig


@dataclass(frozen=True)
class ShopResults:
    """Results of the batch and streaming stages. A skipped stage is None."""

    batch: BatchResults | None
    live_totals: DataFrame | None

    def countries(self) -> DataFrame:
        """Return revenue per ``stage`` and country, with order (batch) or line (stream) counts."""
        null_long = lit(None).cast("long")
        stages = []
        if self.batch is not None:
            table = self.batch.published["revenue_by_country"]
            stages.append(
                table.withColumns({"stage": lit("batch"), "transactions": null_long})
            )
        if self.live_totals is not None:
            table = self.live_totals
            stages.append(
                table.withColumns({"stage": lit("stream"), "orders": null_long})
            )
        columns = ["stage", "country", "revenue", "orders", "transactions"]
        return reduce(
            DataFrame.unionByName, [stage.select(*columns) for stage in stages]
        )


def run_shop_job(
    spark: SparkSession,
    export_path: str | None,
    watched_folder: str | None,
    output_root: str,
    *,
    analysis_only: bool = False,
    streaming_only: bool = False,
    charts: bool = True,
    pace: TriggerConfig = LIVE_TRIGGER,
    csv_format: CsvFormat = FEED_FORMAT,
    on_batch_done: Callable[[BatchResults], None] | None = None,
    on_publish: PublishCallback | None = None,
) -> ShopResults:
    """Publish the batch reports for an export, then stream CSV files from a watched folder.

    The stream stores its checkpoint and totals in ``live_revenue_by_country`` under
    ``output_root`` and is stopped before this function returns. The callbacks receive each result
    as soon as it is published.
    """
    if analysis_only and streaming_only:
        raise ValueError("analysis_only and streaming_only exclude each other")
    if export_path is None and not streaming_only:
        raise ValueError("the analysis needs an export to read")
    if watched_folder is None and not analysis_only:
        raise ValueError("the stream needs a folder to watch")

    batch = live_totals = None
    if not streaming_only:
        batch = run_batch_job(spark, export_path, output_root, charts, csv_format)
        if on_batch_done:
            on_batch_done(batch)
    if not analysis_only:
        feed = stream_csv_lines(spark, watched_folder, csv_format)
        job_dir = f"{output_root}/live_revenue_by_country"
        live_totals = track_revenue_by_country(feed, job_dir, pace, on_publish)
    return ShopResults(batch, live_totals)
