"""Select a value per row by condition or by index."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, split, when


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first rule whose condition is true, or ``default`` if none is."""
    case = None
    for condition, value in rules:
        case = when(condition, value) if case is None else case.when(condition, value)
    return lit(default) if case is None else case.otherwise(default)


def lookup_int(values: Iterable[int], index: Column) -> Column:
    """Return the integer at the zero-based ``index`` of a list with one entry per task or bucket.

    Passing the list as a string takes one JVM call instead of thousands, and Spark folds it into
    a constant.
    """
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")[index]
