"""Grouping set aggregations that label each row with its grain."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.choices import first_match


def aggregate_at_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over several named grouping sets at once.

    Columns outside a row's grouping set are null. The ``grain`` column distinguishes these
    subtotals from groups with a null key.
    """
    columns = list(dict.fromkeys(name for grain in grains.values() for name in grain))

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in grain
        )

    label = first_match(
        (F.grouping_id() == grouping_id(cols), name) for name, cols in grains.items()
    )
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *columns)
    totals = grouped.agg(*aggregates, label.alias("grain"))
    return totals.select("grain", *totals.columns[:-1])
