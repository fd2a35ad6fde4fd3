"""Parse the string fields of an invoice line into typed values.

Malformed values become null and never fail a job, with ANSI mode on or off. Every cast is guarded
by a regex: Spark's casts accept more than the export format allows, and each failed ``try_cast``
costs a JVM exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    replace,
    timestamp_seconds,
    unix_date,
    when,
)

from tillroll.functions.dates import SECONDS_PER_DAY

PRICE_TYPE = "double"
# At this magnitude a double can no longer resolve tenths, and exact totals would exceed 38 digits.
PRICE_LIMIT = 1e15

# Export formats: integers, numbers with a decimal comma or point, and dd/MM/yyyy HH:mm.
INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?0*\d{1,3})? *+\z"
TIMESTAMP_PATTERN = r"^\d\d/\d\d/(?!0000)\d\d\d\d (?:[01]\d|2[0-3]):[0-5]\d\z"
# Fast path: nearly all prices match this pattern and need no further validation.
COMMON_PRICE_PATTERN = r"^\d{1,9}+,\d++\z"

CANCELLATION_PREFIX = "C"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return when(text != "", text)


def parse_quantity(text: Column) -> Column:
    """Parse a signed 32-bit integer. Fractional values become null instead of being truncated."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a number of any scale, with a decimal comma or point, to the nearest double.

    Magnitudes of ``PRICE_LIMIT`` or more become null, so the line is rejected for an invalid price.
    """
    price = replace(text, lit(","), lit(".")).try_cast(PRICE_TYPE)
    is_valid = text.rlike(DECIMAL_PATTERN) & (F.abs(price) < PRICE_LIMIT)
    # Adding 0 normalizes negative zero ("-0,00") to 0.0.
    return when(text.rlike(COMMON_PRICE_PATTERN) | is_valid, price + 0.0)


def parse_moment(text: Column) -> Column:
    """Strictly parse a ``dd/MM/yyyy HH:mm`` timestamp as UTC, ignoring the session time zone."""

    def extract(start: int, length: int) -> Column:
        # Slicing bytes avoids recounting characters for each component.
        return text.cast("binary").substr(start, length).cast("string")

    day = concat_ws("-", extract(7, 4), extract(4, 2), extract(1, 2)).try_cast("date")
    minutes = extract(12, 2).try_cast("int") * 60 + extract(15, 2).try_cast("int")
    seconds = unix_date(day).cast("long") * SECONDS_PER_DAY + minutes * 60
    return when(text.rlike(TIMESTAMP_PATTERN), timestamp_seconds(seconds))


def is_cancellation(invoice_no: Column) -> Column:
    """Return whether the invoice number starts with an uppercase ``C``; false if it is null."""
    return coalesce(invoice_no.startswith(CANCELLATION_PREFIX), lit(False))


PARSERS = {
    "quantity": parse_quantity,
    "invoice_date": parse_moment,
    "unit_price": parse_price,
}
