"""Top-N rows, globally or per group. Each task selects its local top N before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, desc, rank, row_number


def get_top_n(df: DataFrame, n: int, metric_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by ``metric_col``, with their row number in ``pos``.

    Ties are broken by ``keys`` ascending, nulls first, so the result is deterministic.
    """
    sort_order = [desc(metric_col), *map(asc_nulls_first, keys)]
    top_rows = df.orderBy(*sort_order).limit(n)
    # The unpartitioned window is safe because it covers at most n rows.
    return top_rows.withColumn("pos", row_number().over(Window.orderBy(*sort_order)))


def get_top_n_with_ties(
    df: DataFrame, n: int, metric_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's rows with ``rank`` <= ``n`` by descending metric, including ties."""
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(metric_col))
    return df.withColumn("rank", rank().over(rank_window)).filter(col("rank") <= n)
