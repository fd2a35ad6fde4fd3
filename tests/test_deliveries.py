"""Test CSV file ingestion against a reference parser built on Python's ``csv`` module."""

import csv
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    FILE_FIELDS,
    Line,
    append_part_file,
    assert_same_result,
    make_file_rows,
    get_physical_plan,
    query_shop,
    rows,
    write_shop,
)
from tillroll.catalog import inline_sql_dependencies, load_sql_statement
from tillroll.plans.cleaning.lines import clean_lines
from tillroll.plans.deliveries import scan
from tillroll.plans.deliveries.channels import run_channel_overlap
from tillroll.plans.deliveries.intake import (
    run_ingest_csv_files,
    run_scan_csv_by_header,
    run_validate_csv_files,
)
from tillroll.sources.schema import CSV_NAMES
from tillroll.sources.tables import read_deliveries
from tillroll.streaming.landing import run_stream_scan_csv

COLUMN_NAMES = [name.lower() for name in CSV_NAMES.values()]
HEADER = ";".join(CSV_NAMES.values())
RECORD = ";".join(Line())
QUOTED_RECORD = ";".join(Line("1001", description='"CAFÉ; £2"', country='9" LAND'))

# Deliberately malformed synthetic files.
EDGE_CASE_FILES = [
    text.encode("latin-1")
    for text in [
        f"{HEADER}\n{RECORD}\n{QUOTED_RECORD}\n",
        f"{HEADER}\n{RECORD}\n{QUOTED_RECORD}\n",
        f"\r\n  \r\n{HEADER.lower()}\r\n{RECORD};surplus\r\n \r\nshort;line\r;;;;;;;\n\t",
        ";".join(COLUMN_NAMES[::-1])
        + "\n"
        + ";".join(Line("1002", invoice_date="")[::-1]),
        f'"Sales; Channel";{HEADER};Note;Note\nweb;{QUOTED_RECORD};x;y',
        HEADER.replace("Country", '"Country"') + f"\n {RECORD} ",
        f"{HEADER};Country\n{RECORD};twice",
        f" {HEADER}\n{RECORD}",
        f"{RECORD}\n{QUOTED_RECORD}",
        HEADER,
        "",
        "",
        " \n\n",
    ]
]
STORED_MONTHS_SQL = """
-- uses: clean_lines
SELECT
    year(invoice_date) AS year, month(invoice_date) AS month, count(*) AS line_count,
    count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
    sum(total_price)::DOUBLE AS revenue
FROM clean_lines
GROUP BY ALL
"""


class Delivery:
    def __init__(self, file_id, content):
        self.file_id, self.content = file_id, content
        lines = [
            line
            for line in re.split("[\r\n]", content.decode("latin-1"))
            if line.strip(" ")
        ]
        raw_header, *self.records = [
            next(csv.reader([line], delimiter=";")) for line in lines
        ] or [[]]
        self.header = [name.lower() for name in raw_header]
        self.usable = all(self.header.count(name) == 1 for name in COLUMN_NAMES)

    @property
    def status(self):
        if self.usable:
            return "ok" if self.header == COLUMN_NAMES else "by_name"
        return "unusable" if self.header else "empty"

    def lines(self, column_indices):
        indexed_records = [dict(enumerate(record)) for record in self.records]
        return [
            (self.file_id, *[fields.get(i) or None for i in column_indices])
            for fields in indexed_records
        ]

    def lines_by_header(self):
        return (
            self.lines([self.header.index(name) for name in COLUMN_NAMES])
            if self.usable
            else []
        )


def deliveries(shop_dir):
    files = query_shop(shop_dir, "SELECT file_id, file_bytes FROM csv_files")
    return [Delivery(*row) for row in rows(files)]


@pytest.fixture(params=["sample", "odd"])
def shop(request, shop_dir, tmp_path):
    return (
        shop_dir
        if request.param == "sample"
        else write_shop(tmp_path / "in", files=EDGE_CASE_FILES)
    )


def test_scan_by_header_reports_skipped_files(spark, shop, tmp_path):
    files = deliveries(shop)
    expected = [line for file in files for line in file.lines_by_header()]
    assert rows(run_scan_csv_by_header(spark, shop, str(tmp_path))) == rows(expected)
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files").select(
        "file_id", "header_status"
    )
    assert rows(unreadable_df) == [
        (file.file_id, file.status) for file in files if not file.usable
    ]


def test_validation_quarantines_files_unchanged(spark, shop, tmp_path):
    files = deliveries(shop)
    expected = []
    first_id_by_content = {}
    for file in files:
        field_count_diffs = [len(record) - len(file.header) for record in file.records]
        counts = (
            len(field_count_diffs),
            sum(n < 0 for n in field_count_diffs),
            sum(n > 0 for n in field_count_diffs),
        )
        expected.append(
            (file.file_id, file.status, *counts, first_id_by_content.get(file.content))
        )
        first_id_by_content.setdefault(file.content, file.file_id)
    assert rows(run_validate_csv_files(spark, shop, str(tmp_path))) == expected

    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_files")
    assert rows(quarantined_df.select("file_id", "file_bytes", "header_status")) == [
        (file.file_id, file.content, file.status)
        for file in files
        if file.status != "ok"
    ]


def test_ingestion_is_idempotent(spark, shop, tmp_path):
    lines = [line[1:] for file in deliveries(shop) for line in file.lines_by_header()]
    expected = query_shop(
        write_shop(tmp_path / "flat", lines), inline_sql_dependencies(STORED_MONTHS_SQL)
    )
    for _ in range(2):
        assert_same_result(run_ingest_csv_files(spark, shop, str(tmp_path)), expected)
    assert list(tmp_path.glob("delivered_lines/year=2024/month=3/*.parquet"))


def test_computes_channel_overlap_per_segment(spark, shop_dir, tmp_path):
    lines = [
        line[1:] for file in deliveries(shop_dir) for line in file.lines_by_header()
    ]
    primary_pdf, secondary_pdf = (
        query_shop(data_dir, load_sql_statement("rfm_segments"))
        .to_pandas()
        .set_index("customer_id")
        for data_dir in (shop_dir, write_shop(tmp_path, lines))
    )
    customers_pdf = primary_pdf.join(
        secondary_pdf.monetary.rename("spend"), how="outer"
    ).fillna({"segment": ""})
    expected = [
        (
            segment or None,
            len(group),
            group.spend.count(),
            *group[["monetary", "spend"]].sum().round(2),
        )
        for segment, group in customers_pdf.groupby("segment")
    ]
    assert rows(run_channel_overlap(spark, shop_dir)) == rows(expected)


def test_stream_maps_fields_by_position(spark, shop):
    expected = [line for file in deliveries(shop) for line in file.lines(range(8))]
    assert rows(run_stream_scan_csv(spark, shop)) == rows(expected)


def test_restarted_stream_ingests_only_new_files(spark, tmp_path):
    shop_dir = write_shop(tmp_path / "in", files=EDGE_CASE_FILES)
    run_stream_scan_csv(spark, shop_dir, str(tmp_path))
    append_part_file(
        shop_dir,
        "csv_files",
        make_file_rows(EDGE_CASE_FILES[:1], first_id=100),
        FILE_FIELDS,
    )
    expected = [line for file in deliveries(shop_dir) for line in file.lines(range(8))]
    assert rows(run_stream_scan_csv(spark, shop_dir, str(tmp_path))) == rows(expected)


def test_field_filters_do_not_duplicate_split_expressions(spark, shop_dir):
    lines_df = scan.lines_by_header(read_deliveries(spark, shop_dir))
    split_counts = [
        get_physical_plan(df).count("split(")
        for df in (lines_df, clean_lines(lines_df))
    ]
    assert 0 < split_counts[1] == split_counts[0]


def test_file_bytes_are_scanned_once_for_records_and_twice_for_validation(
    spark, shop_dir, monkeypatch
):
    def count_scans(df):
        plan = get_physical_plan(df).splitlines()
        return sum("FileScan" in line and "file_bytes#" in line for line in plan)

    scans_per_write = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: scans_per_write.append(count_scans(df))
        or original_init(self, df),
    )
    assert count_scans(scan.records(read_deliveries(spark, shop_dir))) == 1
    assert (
        count_scans(run_validate_csv_files(spark, shop_dir)) + sum(scans_per_write) == 2
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    row_count = 100_000
    large_csv = "\n".join(
        [HEADER, *[";".join(Line(str(n))) for n in range(row_count)]]
    ).encode()
    lines_df = scan.lines_by_header(
        read_deliveries(spark, write_shop(tmp_path, files=[large_csv]))
    )
    result_pdf = lines_df.selectExpr(
        "int(invoice_no)", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(result_pdf.invoice_no) == list(range(row_count))
    assert result_pdf.task.value_counts().max() <= row_count / 2
