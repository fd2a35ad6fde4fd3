"""Test the batch and streaming cleaning rules on a few hand-written invoice lines."""

import logging
from datetime import datetime
from decimal import Decimal

from tests.support import Line, assert_same_result, query_shop, create_raw_df, rows
from tillroll.catalog import load_sql_statement
from tillroll.plans.cleaning.audit import clean_export, cleaning_funnel, rejected_lines
from tillroll.plans.cleaning.lines import clean_lines, stream_counted_lines
from tillroll.sources.csv_files import LOSSLESS_FORMAT, append_csv_lines
from tillroll.sources.tables import read_history

VALID_LINES = [
    Line(),
    Line(invoice_no=None),
    Line(invoice_no="c1000"),
    Line(stock_code=""),
    Line(description=" "),
    Line(invoice_date="31/02/2024 10:00"),
    Line(country=None),
]
DUPLICATE_LINES = [
    Line(),
    Line(quantity="+02", unit_price="2.5"),
    Line(invoice_date="later"),
]
REJECTED_LINES = {
    Line(invoice_no="C1000", customer_id=None): "cancelled",
    Line(customer_id="", description=None): "no_customer",
    Line(description="", quantity="0"): "no_description",
    Line(quantity="2,5", unit_price="0"): "bad_quantity",
    Line(unit_price="Infinity"): "bad_price",
}
LINES = [*VALID_LINES, *DUPLICATE_LINES, *REJECTED_LINES]


def test_casts_columns_and_computes_exact_total_price(spark):
    cleaned_df = clean_lines(
        create_raw_df(spark, [Line(quantity="3", unit_price="0,335")])
    )
    timestamp = datetime(2024, 3, 15, 10, 30)
    price = 0.335
    total = Decimal("1.01")
    assert rows(cleaned_df) == [
        (*Line(quantity=3, invoice_date=timestamp, unit_price=price), total)
    ]


def test_extreme_and_high_precision_prices_stay_distinct_and_totals_round_once(spark):
    totals = {
        ("3", "1e12"): "3000000000000",
        ("2147483647", "99999999999999,9"): "214748364699999785251635.30",
        ("1", "12345678901,235"): "12345678901.24",
        ("2000000000", "4E-7"): "800",
        ("1", "1e-300"): "0",
        ("100000", "1,0000001"): "100000.01",
        ("100000", "1,0000002"): "100000.02",
        ("1", "0,0049996"): "0",
        ("1", "0,004999999999996"): "0",
    }
    cleaned_df = clean_lines(
        create_raw_df(
            spark, [Line(quantity=qty, unit_price=price) for qty, price in totals]
        )
    )
    expected = [
        (float(price.replace(",", ".")), Decimal(total))
        for (_, price), total in totals.items()
    ]
    assert rows(cleaned_df.select("unit_price", "total_price")) == rows(expected)


def test_removes_rejected_and_duplicate_lines(spark):
    cleaned_rows = rows(clean_lines(create_raw_df(spark, LINES[::-1] * 3)))
    assert len(cleaned_rows) == len(VALID_LINES)
    assert cleaned_rows == rows(clean_lines(create_raw_df(spark, VALID_LINES)))


def test_funnel_counts_each_step(spark):
    assert rows(cleaning_funnel(create_raw_df(spark, LINES))) == [
        (15, 14, 12, 10, 7, 1)
    ]


def test_rejected_lines_keep_raw_values_and_report_first_failed_rule(spark):
    expected = [(*line, reason) for line, reason in REJECTED_LINES.items()]
    assert rows(rejected_lines(create_raw_df(spark, LINES))) == rows(expected)


def test_stream_requires_only_country_and_positive_quantity_and_price(spark):
    valid_lines = [Line("C1", None, None, "1", "never", "0,005", None)] * 2
    invalid_lines = [Line(country=""), Line(quantity="-1"), Line(unit_price="NaN")]
    amounts_df = stream_counted_lines(
        create_raw_df(spark, valid_lines + invalid_lines)
    ).select("amount")
    assert rows(amounts_df) == [(Decimal("0.005"),)] * 2


def test_cleans_csv_export_and_logs_funnel_counts(spark, awkward_dir, tmp_path, caplog):
    append_csv_lines(read_history(spark, awkward_dir), str(tmp_path), LOSSLESS_FORMAT)
    with caplog.at_level(logging.INFO, "tillroll"):
        export = clean_export(spark, str(tmp_path), LOSSLESS_FORMAT)
    assert_same_result(
        export.lines, query_shop(awkward_dir, load_sql_statement("clean_lines"))
    )
    assert [export.counts] == query_shop(
        awkward_dir, load_sql_statement("cleaning_funnel")
    ).to_pylist()
    assert f"{export.counts['not_cancelled']} after cancellations" in caplog.text
