"""Date spines for reports that zero-fill days and months with no activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, sequence

from tillroll.operators.lookup import join_null_safe


def build_date_spine(
    df: DataFrame, period_col: str, unit: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``unit`` ("day" or "month") from the minimum to maximum ``period_col``.

    Every ``within`` group gets the same full date range. ``df`` should be materialized.
    """
    periods = sequence(F.min(period_col), F.max(period_col), expr(f"interval 1 {unit}"))
    date_range = df.agg(periods.alias("periods"))
    if within:
        date_range = (
            df.select(*within).distinct().withColumn("periods", date_range.scalar())
        )
    return date_range.select(*within, explode("periods").alias(period_col))


def fill_missing_periods(date_spine: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join ``metrics`` onto the date spine and fill null measures with 0."""
    measures = [name for name in metrics.columns if name not in date_spine.columns]
    joined = join_null_safe(date_spine, metrics, date_spine.columns, "left")
    return joined.withColumns({name: coalesce(name, lit(0)) for name in measures})
