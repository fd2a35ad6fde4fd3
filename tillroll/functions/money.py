"""Exact arithmetic for monetary amounts.

Amounts stay decimals from the line item to the final aggregate, so totals don't depend on
partitioning or summation order. They are cast to double only for output.
"""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(38,2)"
AMOUNT_TYPE = "decimal(35,10)"
CURRENCY_SIGN = "£"


def times(units: Column, price: Column) -> Column:
    """Multiply integer units by the original decimal value of a parsed price.

    The result is truncated, not rounded, to ten decimal places, so rounding to cents stays exact.
    """
    # Fast path: typical prices are a whole number of micros whose product with any quantity fits
    # in a long. This avoids the string conversion involved in casting a double to a decimal.
    price_micros = rint(price * 1e6)
    use_fast_path = (price_micros / 1e6 == price) & (F.abs(price) < 4000)
    fast_amount = (units * price_micros.cast("long")) * Decimal("0.000001")
    units = units.cast("decimal(10,0)")
    precise = units * price.cast("decimal(27,20)")
    return (
        when(use_fast_path, fast_amount.cast(AMOUNT_TYPE))
        .when(
            F.abs(price) < 1e7,
            (precise - precise % Decimal("0.0000000001")).cast(AMOUNT_TYPE),
        )
        .otherwise((units * price.cast("decimal(25,10)")).cast(AMOUNT_TYPE))
    )


@cache
def line_amount(units: str = "quantity") -> Column:
    """Return the unrounded product of the ``units`` column and ``unit_price``."""
    return times(col(units), col("unit_price"))


def round_to_cents(amount: Column) -> Column:
    """Round to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0))


def mean_in_cents(total: Column, count: Column) -> Column:
    """Divide a non-negative total by ``count``, rounding half up to cents; null if count is 0.

    Decimal division already rounds to a few digits, and double rounding can be off by a cent
    with millions of rows. Subtracting the remainder first makes the division exact.
    """
    dividend = total * 200 + count
    whole_cents = try_divide(dividend - try_mod(dividend, count * 2), count * 2)
    return (whole_cents / 100).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def display_money(amount: Column) -> Column:
    """Text such as ``£1,234,567.80``, the same in every locale."""
    return concat(lit(CURRENCY_SIGN), format_number(amount, 2))


def display_count(count: Column) -> Column:
    """Format a count like ``12,345``, regardless of locale."""
    return format_number(count, 0)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column of a final result to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
