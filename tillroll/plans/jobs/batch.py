"""End-to-end batch job: clean an export once, compute all core reports from it, and publish."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.functions.money import MONEY_TYPE, cast_decimals_to_double
from tillroll.plans.cleaning.audit import CleanExport, clean_export
from tillroll.plans.customers.rfm import rfm_segment_summary, rfm_segments
from tillroll.plans.customers.spend import top_customers
from tillroll.plans.products.bestsellers import (
    top_products_by_country,
    top_products_by_quantity,
    top_products_by_revenue,
)
from tillroll.plans.sales.charts import chart_feeds
from tillroll.plans.sales.kpis import kpis_of_rollups
from tillroll.plans.sales.revenue import (
    monthly_revenue,
    revenue_by_country,
    revenue_by_weekday,
)
from tillroll.plans.sales.rollups import (
    select_order_rollup,
    select_product_rollup,
    materialize_rollups,
)
from tillroll.session import run_concurrently
from tillroll.sources.csv_files import FEED_FORMAT, CsvFormat
from tillroll.sources.folders import materialize, publish

PUBLISHED_REPORTS = (
    "monthly_revenue",
    "top_products",
    "top_products_by_country",
    "rfm_segments",
    "revenue_by_country",
)


@dataclass(frozen=True)
class BatchResults:
    """Outputs of a batch run. Every DataFrame is already materialized and cheap to read."""

    export: CleanExport
    published: dict[str, DataFrame]
    reports: dict[str, DataFrame]
    charts: DataFrame | None


def run_batch_job(
    spark: SparkSession,
    export_path: str,
    output_root: str,
    charts: bool = True,
    csv_format: CsvFormat = FEED_FORMAT,
) -> BatchResults:
    """Analyse a CSV export and overwrite the ``PUBLISHED_REPORTS`` folders under ``output_root``.

    The source files and the clean lines are each read once. The remaining reports are returned
    without being published.
    """
    export = clean_export(spark, export_path, csv_format)
    rollups = materialize_rollups(export.lines)
    orders = select_order_rollup(rollups)
    products = select_product_rollup(rollups)
    core_reports = {
        "rfm_segments": partial(rfm_segments, orders),
        "global_kpis": partial(kpis_of_rollups, rollups),
        "monthly_revenue": partial(monthly_revenue, orders),
        "revenue_by_weekday": partial(revenue_by_weekday, orders),
        "revenue_by_country": partial(revenue_by_country, orders),
        "top_customers": partial(top_customers, orders),
        "top_products": partial(top_products_by_revenue, products),
        "top_products_by_quantity": partial(top_products_by_quantity, products),
        "top_products_by_country": partial(top_products_by_country, products),
    }
    results = _materialize_reports(spark, core_reports, output_root)
    published = {name: results.pop(name) for name in PUBLISHED_REPORTS}

    derived_reports = {
        "rfm_segment_summary": partial(rfm_segment_summary, published["rfm_segments"])
    }
    if charts:
        derived_reports["charts"] = partial(
            chart_feeds,
            published["monthly_revenue"],
            published["top_products"],
            published["revenue_by_country"],
            published["rfm_segments"],
        )
    results |= _materialize_reports(spark, derived_reports, output_root)
    chart_data = results.pop("charts", None)
    return BatchResults(export, published, results, chart_data)


def compute_control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total revenue of each published folder, for reconciliation."""

    def compute_totals(folder: str, table: DataFrame) -> DataFrame:
        amount = col("revenue" if "revenue" in table.columns else "monetary")
        return table.agg(
            lit(folder).alias("folder"),
            count("*").alias("row_count"),
            F.sum(amount.cast(MONEY_TYPE)).alias("revenue"),
        )

    return cast_decimals_to_double(
        reduce(
            DataFrame.unionByName, [compute_totals(*item) for item in published.items()]
        )
    )


def _materialize_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[], DataFrame]],
    output_root: str,
) -> dict[str, DataFrame]:
    """Run reports concurrently, writing each to its published folder or to a work table."""

    def write_report(name: str) -> DataFrame:
        result = cast_decimals_to_double(reports[name]())
        return (
            publish(result, output_root, name)
            if name in PUBLISHED_REPORTS
            else materialize(result)
        )

    return run_concurrently(
        spark, {name: partial(write_report, name) for name in reports}
    )
