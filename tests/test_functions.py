"""Test the parsing, money and date expressions on hand-picked values."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support import ordered_rows
from tillroll.functions.csv_text import non_blank_lines, split_fields
from tillroll.functions.dates import month_label, utc_day, utc_hour, year_and_month
from tillroll.functions.money import (
    display_count,
    display_money,
    mean_in_cents,
    round_to_cents,
    times,
)
from tillroll.functions.parsing import (
    is_cancellation,
    parse_moment,
    parse_price,
    parse_quantity,
)
from tillroll.session import overridden


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that an expression maps each string to its expected value, with ANSI mode on and off."""

    def assert_results(expression, expected):
        input_df = spark.createDataFrame(pa.table({"text": list(expected)}))
        assert (
            dict(ordered_rows(input_df.select("text", expression(col("text")))))
            == expected
        )

    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_results


def test_parse_quantity(check):
    valid = {
        "6": 6,
        " 6 ": 6,
        "+6": 6,
        "-0": 0,
        "0" * 40 + "6": 6,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        " ",
        "2,5",
        "12.7",
        "1e3",
        "6 pcs",
        "--6",
        "2147483648",
        "6\n",
        "\t6",
        "٦",
    ]
    check(parse_quantity, valid | dict.fromkeys([None, *invalid]))


def test_parse_price(check):
    valid = {"2,40": "2.4", " 2.4 ": "2.4", ",5": ".5", "5,": "5", "-1": "-1"}
    valid |= {
        "4,20E-02": ".042",
        "1e12": "1e12",
        "4E-7": "4e-7",
        "1,0000001": "1.0000001",
    }
    invalid = ["", ",", "NaN", "Infinity", "1.180,00", "£2", "2d", "0x1p3"]
    invalid += ["1e99", "1e-99999999"]
    expected = {text: float(value) for text, value in valid.items()}
    check(parse_price, expected | dict.fromkeys([None, *invalid]))


def test_timestamp_parsing(check):
    valid = {
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "31/12/1969 00:01": datetime(1969, 12, 31, 0, 1),
        "10/10/1582 12:00": datetime(1582, 10, 10, 12),
        # This time falls in a daylight saving gap in the session time zone.
        "29/09/2024 03:00": datetime(2024, 9, 29, 3),
    }
    out_of_range = [
        "29/02/2023 10:00",
        "31/04/2024 10:00",
        "00/00/0000 00:00",
        "01/01/2024 24:00",
    ]
    other_formats = [
        "1/12/2010 8:26",
        "01/12/2010 08:26:00",
        "01/12/2010",
        " 01/12/2010 08:26",
    ]
    check(
        parse_moment, valid | dict.fromkeys([None, "", *out_of_range, *other_formats])
    )


def test_timestamp_validation_matches_python_datetime(check):
    def datetime_or_none(*fields):
        try:
            return datetime(*fields)
        except ValueError:
            return None

    years = (0, 1, 1900, 2000, 2023, 2024, 9999)
    clock_times = ((0, 0), (23, 59), (12, 60), (29, 0))
    expected = {
        f"{day:02}/{month:02}/{year:04} {hour:02}:{minute:02}": datetime_or_none(
            year, month, day, hour, minute
        )
        for year, month, day, (hour, minute) in product(
            years, range(14), range(33), clock_times
        )
    }
    check(parse_moment, expected)


def test_cancellation_requires_uppercase_c_prefix(check):
    check(
        is_cancellation, {"C1": True, "C": True, "c1": False, " C1": False, None: False}
    )


def test_rounds_half_away_from_zero(check):
    expected = {
        "1,005": Decimal("1.01"),
        "0,285": Decimal("0.29"),
        "-2,675": Decimal("-2.68"),
    }
    check(lambda text: round_to_cents(times(lit(1), parse_price(text))), expected)


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.05", 2, Decimal("0.03")),
        ("1.00", 3, Decimal("0.33")),
        # Just below half a cent; double rounding would incorrectly round this up.
        ("4999999999999.99", 10**15, Decimal("0.00")),
        ("2147483646978525163.53", 1, Decimal("2147483646978525163.53")),
        ("0.00", 0, None),
    ],
)
def test_mean_is_rounded_once(check, total, count, mean):
    row_count = lit(count).cast("long")
    check(
        lambda text: mean_in_cents(text.cast("decimal(38,2)"), row_count), {total: mean}
    )


def test_formats_money_and_counts_for_display(check):
    amounts = {"1234567.8": "£1,234,567.80", "0.5": "£0.50", None: None}
    check(lambda text: display_money(parse_price(text)), amounts)
    check(
        lambda text: display_count(parse_quantity(text)), {"12345": "12,345", "0": "0"}
    )


def test_calendar_fields_are_in_utc(spark):
    timestamp_df = spark.range(1).select(
        parse_moment(lit("31/12/1969 23:59")).alias("at")
    )
    fields_df = timestamp_df.select(
        utc_day("at"), utc_hour("at"), month_label(*year_and_month("at"))
    )
    assert ordered_rows(fields_df) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23), "1969-12")
    ]


def test_splits_text_into_non_blank_lines(check):
    expected = {
        "": [],
        "a\r\nb\rc\n": ["a", "b", "c"],
        " \n\t\n a\x85b": ["\t", " a\x85b"],
    }
    check(non_blank_lines, expected)


def test_splits_csv_line_into_fields(check):
    long_text = 'say "hi"; ' * 3000
    expected = {
        ";a;;": ["", "a", "", ""],
        '"a;b";c;': ["a;b", "c", ""],
        ';"";x': ["", "", "x"],
        '9" lid;2" pin': ['9" lid', '2" pin'],
        '9" lid;"a;b"': ['9" lid', "a;b"],
        '"never closed;x': ['"never closed', "x"],
        '"' + long_text.replace('"', '""') + '";x': [long_text, "x"],
    }
    check(split_fields, expected)
