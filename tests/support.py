"""Test helpers for building small synthetic shop datasets and comparing results."""

import random
from datetime import datetime, timedelta
from math import isclose
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.operators.grouping import ROWS_PER_TASK_SETTING
from tillroll.operators.lookup import BROADCAST_SETTING
from tillroll.sources.schema import LINE_COLUMNS

LINE_FIELDS = [(name, pa.string()) for name in LINE_COLUMNS]
FEED_FIELDS = [
    ("chunk_id", pa.int64()),
    ("arrived_at", pa.timestamp("us")),
    *LINE_FIELDS,
]
FILE_FIELDS = [
    ("file_id", pa.int64()),
    ("file_name", pa.string()),
    ("arrived_at", pa.timestamp("us")),
    ("file_bytes", pa.binary()),
]
FEED_START = datetime(2024, 12, 31, 21, 30)

# Force the large-scale code paths on small data: many partitions, no broadcasts, salted joins.
LARGE_SCALE_SETTINGS = {
    BROADCAST_SETTING: "0",
    ROWS_PER_TASK_SETTING: "300",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Large memory pages and the optimizing JIT compiler slow down the thousands of tiny test jobs.
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


class Line(NamedTuple):
    """A raw invoice line with valid defaults for every field."""

    invoice_no: str | None = "1000"
    stock_code: str | None = "300001"
    description: str | None = "TEAL MUG"
    quantity: str | None = "2"
    invoice_date: str | None = "15/03/2024 10:30"
    unit_price: str | None = "2,50"
    customer_id: str | None = "7"
    country: str | None = "Brevonia"


def create_arrow_table(records, fields):
    schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def create_raw_df(spark, lines):
    return spark.createDataFrame(create_arrow_table(lines, LINE_FIELDS))


def make_file_rows(contents, first_id=1):
    return [
        (file_id, "sales.csv", FEED_START, data)
        for file_id, data in enumerate(contents, first_id)
    ]


def append_part_file(shop_dir, table_name, records, fields):
    """Append a Parquet part file to a table's directory."""
    table_dir = Path(shop_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(records, fields),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_shop(shop_dir, history=(), feed=(), files=()):
    append_part_file(shop_dir, "invoice_lines", history, LINE_FIELDS)
    append_part_file(shop_dir, "feed_lines", feed, FEED_FIELDS)
    append_part_file(shop_dir, "csv_files", make_file_rows(files), FILE_FIELDS)
    return str(shop_dir)


def _make_edge_case_lines(rng, count, days, customers):
    """Yield deliberately corrupted synthetic lines, using small value pools to force collisions."""

    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    timestamps = [
        f"{day} {time}" for day in days for time in ("00:00", "12:30", "23:59")
    ]
    descriptions = [
        "MUG",
        "mug ",
        " MUG",
        "CAFÉ £",
        "café £",
        "JUG; 2",
        'LID 9"',
        "Ｚ",
        "😀",
        "A",
        "B",
    ]
    for _ in range(count):
        code = rng.randrange(14)
        yield Line(
            sample_value(
                ["1"] * 30
                + [str(number) for number in range(2, 70)]
                + ["C1", "C2", "C3"] * 4,
                [None, "", "c5", " C5", "B7", "C"],
            ),
            sample_value(
                [str(code), str(code), "HOT"], [None, "", "7a", "7A ", "Ｚ", "😀"]
            ),
            sample_value(
                [f"ITEM {code}"] * 30 + descriptions[code : code + 1],
                [None, "", " ", "\u00a0"],
            ),
            sample_value(
                ["1", "2", "3"],
                [None, "", "0", "-2", " 6 ", "+2", "002", "2,5", "6 pcs", "1e3"],
            ),
            sample_value(
                timestamps,
                [None, "", "31/02/2024 10:00", "7/3/2024 10:02", "2024-03-07 10:02"],
            ),
            sample_value(
                ["2,50", "2.5", "1,00", "0,125", "0,005"],
                [
                    None,
                    "0,00",
                    "-1,00",
                    "12,50",
                    "12,51",
                    "0,19",
                    "4,20E-02",
                    "NaN",
                    "1.180,00",
                ],
            ),
            sample_value(
                ["77"] * 12 + customers, [None, "", "077", "77 ", "77,0", "Ｚ", "😀"]
            ),
            sample_value(
                ["Home"] * 30 + [f"Land {n}" for n in range(18)],
                [None, "", "home", "Home "],
            ),
        )


def make_edge_case_history():
    rng = random.Random(1)
    days = [
        "31/12/2022",
        "01/01/2023",
        "31/01/2023",
        "01/02/2023",
        "02/03/2023",
        "30/12/2023",
    ]
    days += ["01/01/2024", "07/01/2024", "29/02/2024"]
    lines = list(
        _make_edge_case_lines(
            rng, 700, days, [str(number) for number in range(95, 118)]
        )
    )
    lines += [Line()] * 200 + rng.sample(lines, 40)
    lines += [
        Line(customer_id="never dated", invoice_date="soon", stock_code="UNDATED"),
        Line(customer_id="never numbered", invoice_no=None, description="TWO\r\nLINES"),
        Line(customer_id="free", quantity="1", unit_price="0,001", country="Nowhere"),
        Line(
            "90",
            "BULK",
            "BULK",
            "2147483647",
            unit_price="999999999,99",
            country="Bulk",
        ),
        Line("91", "BULK", "BULK", "2147483647", country="Bulk"),
        Line("C91", "GONE", "BULK", "-2147483648", "05/06/2021 08:00"),
        Line(*[None] * 8),
    ]
    lines += [
        Line(str(200 + n), f"T{n}", f"TIED {n}", country="Tied") for n in range(13)
    ]
    rng.shuffle(lines)
    return lines


def make_edge_case_feed():
    rng = random.Random(2)
    days = ["31/01/2023", "30/06/2023", "31/12/2024", "01/01/2025", "02/01/2025"]
    lines = list(
        _make_edge_case_lines(
            rng, 250, days, [str(number) for number in range(110, 125)]
        )
    )
    lines += rng.sample(lines, 60) + rng.sample(make_edge_case_history(), 90)
    rng.shuffle(lines)
    return [
        (i // 40, FEED_START + timedelta(minutes=30 * (i // 40)), *line)
        for i, line in enumerate(lines)
    ]


def query_shop(shop_dir, sql):
    """Run DuckDB SQL over a shop's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in ("invoice_lines", "feed_lines", "csv_files"):
            path = Path(shop_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def ordered_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps as naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in as_arrow(result).columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def rows(result):
    """Return the rows of a DataFrame, Arrow table or list of tuples, sorted with nulls last."""
    records = result if isinstance(result, list) else ordered_rows(result)
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_same_result(actual, expected):
    """Assert that columns and rows match, allowing floating-point error far below one cent."""
    actual = as_arrow(actual)
    assert actual.column_names == expected.column_names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert tuple(map(_snap_to_expected, actual_row, expected_row)) == expected_row


def _snap_to_expected(actual, expected):
    both_doubles = isinstance(actual, float) and isinstance(expected, float)
    return (
        expected
        if both_doubles and isclose(actual, expected, rel_tol=1e-15)
        else actual
    )
