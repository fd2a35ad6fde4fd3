"""Cleaning audit: row counts per rule, dropped lines and rejection reasons."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillroll.functions.money import cast_decimals_to_double, sum_where
from tillroll.functions.parsing import parse_price, parse_quantity
from tillroll.plans.cleaning.lines import (
    get_accepted_lines,
    rejection_reason,
    deduplicate_with_counts,
    with_total_price,
)
from tillroll.sources.csv_files import FEED_FORMAT, CsvFormat, read_csv_lines
from tillroll.sources.folders import materialize_with_cleanup, materialize, publish
from tillroll.sources.tables import read_history

log = logging.getLogger(__name__)


class CleanExport(NamedTuple):
    """An export's materialized clean lines and its ``cleaning_funnel`` counts."""

    lines: DataFrame
    counts: dict[str, int]


def clean_export(
    spark: SparkSession, path: str, csv_format: CsvFormat = FEED_FORMAT
) -> CleanExport:
    """Load a CSV export, clean it and report its row counts, all in one pass over the files."""
    raw = read_csv_lines(spark, path, csv_format)
    line_counts = materialize_with_cleanup(
        spark,
        lambda: with_total_price(_count_clean_and_rejected_lines(materialize(raw))),
    )
    funnel_counts = _aggregate_funnel(line_counts).first().asDict()
    log.info(
        "%(raw_lines)d raw lines, %(not_cancelled)d after cancellations, %(clean_lines)d clean",
        funnel_counts,
    )
    return CleanExport(
        line_counts.filter(col("reason").isNull()).drop("reason", "copies"),
        funnel_counts,
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Return a single row with the number of lines remaining after each cleaning rule."""
    return _aggregate_funnel(_count_clean_and_rejected_lines(raw))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return invalid raw lines as is, with a ``reason``. Duplication alone is not a rejection."""
    reason = rejection_reason(
        parse_quantity(col("quantity")), parse_price(col("unit_price"))
    )
    return raw.withColumn("reason", reason).filter(col("reason").isNotNull())


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Return the accepted lines that have duplicates, with the revenue removed by deduplication."""
    duplicates = deduplicate_with_counts(get_accepted_lines(raw), raw).filter(
        col("copies") > 1
    )
    removed_amount = col("total_price") * (col("copies") - 1)
    return (
        with_total_price(duplicates)
        .withColumn("removed_amount", removed_amount)
        .drop("total_price")
    )


def _count_clean_and_rejected_lines(raw: DataFrame) -> DataFrame:
    """Count ``copies`` per clean line and per rejection ``reason`` (with null line columns)."""
    rejected = rejected_lines(raw).groupBy("reason").agg(count("*").alias("copies"))
    return deduplicate_with_counts(get_accepted_lines(raw), raw).unionByName(
        rejected, allowMissingColumns=True
    )


def _aggregate_funnel(line_counts: DataFrame) -> DataFrame:
    return line_counts.agg(
        *[expr.alias(name) for name, expr in _funnel_count_exprs().items()]
    )


def _funnel_count_exprs() -> dict[str, Column]:
    is_accepted = col("reason").isNull()

    def count_excluding(*reasons: str) -> Column:
        return sum_where(is_accepted | ~col("reason").isin(*reasons), col("copies"))

    return {
        "raw_lines": sum_where(lit(True), col("copies")),
        "not_cancelled": count_excluding("cancelled"),
        "with_required": count_excluding("cancelled", "no_customer", "no_description"),
        "positive_lines": sum_where(is_accepted, col("copies")),
        "clean_lines": count_if(is_accepted),
        "clean_undated": count_if(is_accepted & col("invoice_date").isNull()),
    }


def run_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history lines remaining after each cleaning rule."""
    return cleaning_funnel(read_history(spark, data_dir))


def run_quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the rejected history lines and their reasons as ``quarantined_lines``."""
    return publish(
        rejected_lines(read_history(spark, data_dir)), output_root, "quarantined_lines"
    )


def run_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate history lines and the revenue removed by deduplication."""
    return cast_decimals_to_double(duplicate_lines(read_history(spark, data_dir)))
