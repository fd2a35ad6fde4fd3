"""Read and write invoice lines as semicolon-delimited CSV with a header and string columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index

from tillroll.sources.folders import unique_staging_options, build_stream_reader
from tillroll.sources.schema import CSV_NAMES, RAW_LINE_SCHEMA

# Multiline and compressed files are not splittable, so each is read by a single task.
LINES_PER_FILE = 250_000


@dataclass(frozen=True)
class CsvFormat:
    """CSV format settings that vary by sender.

    ``multi_line`` preserves line breaks inside quoted values, but prevents Spark from splitting
    the file across tasks. When it is disabled, line breaks in values are written as spaces.
    """

    encoding: str = "ISO-8859-1"
    multi_line: bool = False

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV options shared by readers and writers."""
        return {
            "header": True,
            "sep": ";",
            "encoding": self.encoding,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            **({"multiLine": True, "lineSep": "\n"} if self.multi_line else {}),
        }


FEED_FORMAT = CsvFormat()
LOSSLESS_FORMAT = CsvFormat(encoding="UTF-8", multi_line=True)


def read_csv_lines(
    spark: SparkSession, path: str, csv_format: CsvFormat = FEED_FORMAT
) -> DataFrame:
    """Read a CSV export from a file or folder, selecting the eight columns by name.

    All files must have the same header; a mismatch fails the read instead of misaligning columns.
    Use ``tillroll.plans.deliveries`` for deliveries with mixed headers.
    """
    csv_df = spark.read.options(**csv_format.options, enforceSchema=False).csv(path)
    return csv_df.select(
        *[col(header).alias(name) for name, header in CSV_NAMES.items()]
    )


def stream_csv_lines(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = FEED_FORMAT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files from a folder, mapping the eight columns by position."""
    reader = build_stream_reader(spark, files_per_batch).schema(RAW_LINE_SCHEMA)
    return reader.options(**csv_format.options).csv(path)


def append_csv_lines(
    raw_df: DataFrame,
    path: str,
    csv_format: CsvFormat = FEED_FORMAT,
    compression: str = "none",
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Append raw lines as CSV files, each with a header and at most ``lines_per_file`` records.

    Readers infer the ``compression`` codec, such as "gzip" or "lz4", from the file extension.

    Spark writes to a hidden staging folder and commits completed files under unique names, so a
    streaming reader never sees a partial file or a file name that it has already processed.
    """
    columns = {header: col(name) for name, header in CSV_NAMES.items()}
    if not csv_format.multi_line:
        for newline in ("\r", "\n"):
            columns = {
                header: replace(column, lit(newline), lit(" "))
                for header, column in columns.items()
            }
    csv_df = raw_df.select(
        *[column.alias(header) for header, column in columns.items()]
    )
    writer = csv_df.write.mode("append").options(
        **csv_format.options, **unique_staging_options()
    )
    writer.option("maxRecordsPerFile", lines_per_file).csv(
        path, compression=compression
    )


def read_delivered_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's non-empty files into the ``csv_files`` table layout, keyed by file path."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            col("path").alias("file_id"),
            substring_index("path", "/", -1).alias("file_name"),
            col("modificationTime").alias("arrived_at"),
            col("content").alias("file_bytes"),
        )
    )
