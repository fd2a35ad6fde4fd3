"""Profile each raw column for null, whitespace-padded and unparseable values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit

from tillroll.functions.choices import first_match
from tillroll.functions.money import sum_where
from tillroll.functions.parsing import PARSERS, empty_to_null
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.tables import read_feed, read_history


def profile_raw_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per source and line column, including for empty sources.

    Value counts are computed in a single shuffle, so the checks run once per distinct value
    rather than once per line.
    """
    value_counts = reduce(
        DataFrame.unionByName,
        [
            _value_counts(raw).withColumn("source", lit(name))
            for name, raw in sources.items()
        ],
    )
    value, rows = col("value"), col("rows")
    fails_to_parse = first_match(
        (col("column_name") == name, parse(value).isNull())
        for name, parse in PARSERS.items()
    )
    return value_counts.groupBy("source", "column_name").agg(
        F.sum(rows).alias("row_count"),
        sum_where(value.isNull(), rows).alias("null_count"),
        count(value).alias("distinct_count"),
        sum_where(value.startswith(" ") | value.endswith(" "), rows).alias(
            "padded_count"
        ),
        F.max(length(value)).alias("max_length"),
        sum_where(value.isNotNull() & fails_to_parse, rows).alias("unreadable_count"),
    )


def _value_counts(raw: DataFrame) -> DataFrame:
    counts = (
        raw.unpivot([], LINE_COLUMNS, "column_name", "value")
        .groupBy("column_name", empty_to_null(col("value")).alias("value"))
        .agg(count("*").alias("rows"))
    )
    zero_counts = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(LINE_COLUMNS)).alias("column_name"), lit(0).alias("rows")
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def run_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns of the history and feed tables."""
    history = read_history(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return profile_raw_columns({"invoice_lines": history, "feed_lines": feed})
