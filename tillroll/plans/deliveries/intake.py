"""Jobs that validate, scan and ingest delivered CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    countDistinct,
    count_if,
    sha2,
    size,
    when,
)

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.lookup import Lookup
from tillroll.plans.cleaning.lines import clean_lines
from tillroll.plans.deliveries.scan import (
    OK,
    has_usable_header,
    lines_by_header,
    records,
    with_header,
)
from tillroll.sources.folders import materialize, resolve_output_folder, publish
from tillroll.sources.line_store import LineStore
from tillroll.sources.tables import read_deliveries

log = logging.getLogger(__name__)


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's header status and total, short and long record counts; flag duplicates.

    ``copy_of`` is the first earlier file with identical content, compared by SHA-256 digest. All
    checks are computed in a single pass over the file contents.
    """
    metadata_columns = {"width": size("header"), "digest": sha2("file_bytes", 256)}
    files_with_header = with_header(files).withColumns(metadata_columns)
    file_stats = materialize(
        records(files_with_header, "header_status", *metadata_columns, keep_empty=True)
        .groupBy("file_id", "header_status", "digest")
        .agg(
            F.count("fields").alias("records"),
            count_if(array_size("fields") < col("width")).alias("short_records"),
            count_if(array_size("fields") > col("width")).alias("long_records"),
        )
    )
    originals = file_stats.groupBy("digest").agg(
        F.min("file_id").alias("original"), F.count("*").alias("copies")
    )
    copy_of = when(col("original") < col("file_id"), col("original"))
    joined = Lookup(originals.filter(col("copies") > 1), ["digest"]).attach(
        file_stats, "left"
    )
    return joined.select(*file_stats.drop("digest").columns, copy_of.alias("copy_of"))


def quarantine_files(files: DataFrame, output_root: str | None) -> DataFrame:
    """Publish files that cannot safely be parsed by column position to ``quarantined_files``."""
    invalid_files = with_header(files).filter(col("header_status") != OK).drop("header")
    return publish(invalid_files, output_root, "quarantined_files")


def report_unreadable_files(files: DataFrame, output_root: str | None) -> DataFrame:
    """List files without a usable header in ``unreadable_files`` and warn if there are any."""
    skipped_files = (
        with_header(files).filter(~has_usable_header()).drop("header", "file_bytes")
    )
    report = publish(skipped_files, output_root, "unreadable_files")
    if count := report.count():
        log.warning(
            "%d files have no usable header; unreadable_files lists them", count
        )
    return report


def ingest_files(files: DataFrame, output_root: str | None) -> LineStore:
    """Clean the lines of all readable files as one batch and overwrite ``delivered_lines``."""
    report_unreadable_files(files, output_root)
    spark = files.sparkSession
    store = LineStore(
        spark, resolve_output_folder(spark, output_root, "delivered_lines")
    )
    store.replace(clean_lines(lines_by_header(files)))
    return store


def summarize_stored_months(store: LineStore) -> DataFrame:
    """Return line, order and customer counts and revenue for each month in the store."""
    return (
        store.read()
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("line_count"),
            countDistinct("invoice_no").alias("orders"),
            countDistinct("customer_id").alias("customers"),
            F.sum("total_price").alias("revenue"),
        )
    )


def run_validate_csv_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate delivered files against the schema and quarantine those with a header mismatch."""
    files = read_deliveries(spark, data_dir)
    quarantine_files(files, output_root)
    return validate_files(files)


def run_scan_csv_by_header(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return the raw lines of the delivered files and report files without a usable header."""
    files = read_deliveries(spark, data_dir)
    report_unreadable_files(files, output_root)
    return lines_by_header(files)


def run_ingest_csv_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store the delivered files' clean lines by month and return a summary of each month."""
    return cast_decimals_to_double(
        summarize_stored_months(
            ingest_files(read_deliveries(spark, data_dir), output_root)
        )
    )
