"""Parse delivered files (one row of ``file_id`` and latin-1 ``file_bytes`` each) into raw lines.

Spark's CSV source applies one header to all files. Each delivered file has its own header, so the
files are parsed with column expressions instead. Values are not trimmed or cast here: empty and
missing fields become null, and extra fields are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    decode,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tillroll.functions.csv_text import non_blank_lines, split_fields
from tillroll.functions.parsing import empty_to_null
from tillroll.session import get_shuffle_partitions
from tillroll.sources.csv_files import FEED_FORMAT
from tillroll.sources.schema import CSV_NAMES, LINE_COLUMNS

EXPECTED_HEADER = [name.lower() for name in CSV_NAMES.values()]
FIRST_LINE = r"( *+[^ \r\n][^\r\n]*+)"

LINES_PER_BLOCK = 10_000

EMPTY = "empty"
OK = "ok"
BY_NAME = "by_name"
UNUSABLE = "unusable"


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header`` (the lowercased fields of the first non-blank line) and ``header_status``.

    The status is ``ok`` if the header matches exactly, ``by_name`` if each expected column appears
    once but the order differs or there are extra columns, ``empty`` if the file has no non-blank
    lines, and ``unusable`` otherwise.
    """
    first_line = regexp_extract(_decode_file_bytes(), FIRST_LINE, 1)
    header = col("header")
    expected = lit(EXPECTED_HEADER)
    known_columns = F.filter(header, lambda name: name.isin(EXPECTED_HEADER))
    status = (
        when(col("first_line") == "", EMPTY)
        .when(header == expected, OK)
        .when(sort_array(known_columns) == sort_array(expected), BY_NAME)
        .otherwise(UNUSABLE)
    )
    return (
        files.withColumn("first_line", _evaluate_once(first_line))
        .withColumn("header", split_fields(lower("first_line")))
        .withColumn("header_status", status)
        .drop("first_line")
    )


def has_usable_header() -> Column:
    """Return a predicate for ``with_header`` rows whose columns can be resolved by name."""
    return col("header_status").isin(OK, BY_NAME)


def records(
    files: DataFrame, *extra_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Return ``file_id``, ``extra_columns`` and ``fields`` for each line after a file's header.

    File contents are read once. Each file is split into blocks of lines and repartitioned by block
    so that a very large file doesn't cause task skew. With ``keep_empty``, a file without data
    lines yields one row with null ``fields``.
    """
    columns = ["file_id", *extra_columns]
    starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(LINES_PER_BLOCK))
    blocks = transform(starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK))
    return (
        files.select(
            *columns,
            _evaluate_once(non_blank_lines(_decode_file_bytes())).alias("lines"),
        )
        .select(*columns, posexplode(blocks).alias("block", "lines"))
        .repartition(get_shuffle_partitions(files.sparkSession), "file_id", "block")
        .select(
            *columns, (explode_outer if keep_empty else explode)("lines").alias("line")
        )
        .select(*columns, _evaluate_once(split_fields(col("line"))).alias("fields"))
    )


def lines_by_header(files: DataFrame) -> DataFrame:
    """Parse all files with a usable header, resolving columns by each file's own header."""
    positions = transform(
        lit(EXPECTED_HEADER),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    usable_files = (
        with_header(files).filter(has_usable_header()).withColumn("places", positions)
    )
    return records(usable_files, "places").select(
        "file_id",
        *[
            _extract_field(name, get("places", i))
            for i, name in enumerate(LINE_COLUMNS)
        ],
    )


def parse_lines_by_position(files: DataFrame) -> DataFrame:
    """Map fields to the fixed schema by position, always skipping each file's first line."""
    return records(files).select(
        "file_id",
        *[_extract_field(name, lit(i)) for i, name in enumerate(LINE_COLUMNS)],
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst won't inline it into each filter."""
    return explode(array(expr))


def _decode_file_bytes() -> Column:
    return decode("file_bytes", FEED_FORMAT.encoding)


def _extract_field(name: str, position: Column) -> Column:
    return empty_to_null(get("fields", position)).alias(name)
