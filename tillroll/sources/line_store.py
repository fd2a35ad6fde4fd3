"""Parquet table of clean invoice lines, partitioned by year and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit

from tillroll.functions.dates import year_and_month
from tillroll.functions.money import MONEY_TYPE
from tillroll.functions.parsing import PRICE_TYPE
from tillroll.operators.lookup import filter_new_rows
from tillroll.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    resolve_hadoop_path,
    materialize,
    unique_staging_options,
)
from tillroll.sources.schema import LINE_COLUMNS

PARSED_LINE_SCHEMA = f"""
    invoice_no string, stock_code string, description string, quantity int,
    invoice_date timestamp, unit_price {PRICE_TYPE}, customer_id string, country string
"""
CLEAN_LINE_SCHEMA = f"{PARSED_LINE_SCHEMA}, total_price {MONEY_TYPE}"


class LineStore:
    """A table of deduplicated clean lines. ``labels`` names additional string columns to store."""

    def __init__(self, spark: SparkSession, path: str, labels: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.labels = list(labels)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{self.path}/_SUCCESS"
        )
        return file_system.exists(marker_path)

    def read(self) -> DataFrame:
        """Read all stored lines, including the label, ``year`` and ``month`` columns."""
        label_fields = [f"{name} string" for name in self.labels]
        schema = ", ".join([CLEAN_LINE_SCHEMA, *label_fields, "year int, month int"])
        return self.spark.read.schema(schema).parquet(self.path)

    def read_months_of(self, lines_df: DataFrame) -> DataFrame:
        """Read the stored lines for the months in ``lines_df``, pruning all other partitions."""
        months = lines_df.agg(collect_set(month_number(*year_and_month()))).first()[0]
        return self.read().filter(month_number(col("year"), col("month")).isin(months))

    def unseen(self, lines_df: DataFrame) -> DataFrame:
        """Materialize and return the clean lines in ``lines_df`` that are not already stored.

        Both sides are deduplicated, so the join has no hot key. Lines from months that are not
        stored yet cannot match, so they bypass the join and its shuffle.
        """
        incoming_df = materialize(lines_df)
        stored_df = self.read_months_of(incoming_df)
        months = stored_df.agg(
            collect_set(month_number(col("year"), col("month")))
        ).first()[0]
        in_stored_month = month_number(*year_and_month()).isin(months)
        late_df = filter_new_rows(
            incoming_df.filter(in_stored_month), stored_df, LINE_COLUMNS
        )
        return materialize(late_df.unionByName(incoming_df.filter(~in_stored_month)))

    def replace(self, lines_df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the table. Set ``arranged`` to skip the shuffle for input clustered by date."""
        self._write(lines_df, "overwrite", arranged)

    def append(self, lines_df: DataFrame) -> None:
        """Append lines that ``unseen`` has already deduplicated against the table."""
        self._write(lines_df, "append")

    def _write(self, lines_df: DataFrame, mode: str, arranged: bool = False) -> None:
        total_price = col("total_price").cast(MONEY_TYPE)
        output_df = lines_df.select(
            *LINE_COLUMNS, total_price, *self.labels, *year_and_month()
        )
        # Rebalancing splits large months across tasks and writes one file per small month.
        partitioned_df = (
            output_df if arranged else output_df.hint("rebalance", "year", "month")
        )
        writer = partitioned_df.write.partitionBy("year", "month")
        options = {
            **SUCCESS_MARKER_OPTIONS,
            **unique_staging_options(),
            "partitionOverwriteMode": "static",
        }
        writer.mode(mode).options(**options).parquet(self.path)


def month_number(year: Column, month: Column) -> Column:
    """Encode a year and month as a YYYYMM integer, such as 202301, or 0 if either is null."""
    return coalesce(year * 100 + month, lit(0))
