"""Test erasure of lapsed customers on synthetic data, including reruns and interrupted runs."""

import pyarrow.parquet as pq
import pytest

from tests.support import Line, create_raw_df, rows
from tillroll.plans.cleaning.lines import clean_lines
from tillroll.plans.maintenance.retention import CustomerTables, ErasureResult
from tillroll.plans.sales.revenue import monthly_revenue
from tillroll.sources.revised_lines import RevisedLineStore

# The latest invoice date in the history is 15 March 2024, so the cutoff is 16 March 2023.
HISTORY = [
    Line(customer_id="active"),
    Line(customer_id="on the cutoff", invoice_date="16/03/2023 00:00"),
    Line(customer_id="gone", invoice_date="15/03/2023 23:59"),
    Line(customer_id="gone", invoice_date=None),
    Line(customer_id="gone too", invoice_date="15/03/2023 23:59"),
    Line(customer_id="back in the feed", invoice_date="01/01/2023 10:00"),
    Line(customer_id="never dated", invoice_date=None),
]
FEED = [
    Line(customer_id="back in the feed", invoice_date="01/01/2026 10:00"),
    Line("C1000", customer_id="gone"),
]
RETAINED_CUSTOMER_IDS = {"active", "on the cutoff", "back in the feed", "never dated"}


@pytest.fixture
def records(spark, tmp_path):
    tables = CustomerTables(spark, str(tmp_path))
    tables.store(clean_lines(create_raw_df(spark, HISTORY)))
    return tables


def files(folder):
    return sorted(folder.rglob("*.parquet"))


def read_customer_ids(paths):
    return {
        customer_id
        for path in paths
        for customer_id in pq.read_table(path)["customer_id"].to_pylist()
    }


def test_erasure_removes_ids_from_all_files_and_preserves_revenue(
    spark, records, tmp_path
):
    revenue = rows(monthly_revenue(records.history.read()))
    segments = rows(records.segments.read())
    original_files = files(tmp_path)
    assert records.erase_lapsed(create_raw_df(spark, FEED)) == ErasureResult(2, 3, [])

    assert read_customer_ids(files(tmp_path)) == RETAINED_CUSTOMER_IDS | {None}
    assert records.history.read().count() == len(HISTORY)
    assert rows(monthly_revenue(records.history.read())) == revenue
    assert rows(records.segments.read()) == [
        row for row in segments if row[0] in RETAINED_CUSTOMER_IDS
    ]
    unchanged_partitions = {
        path.parent.name for path in original_files if path.exists()
    }
    assert unchanged_partitions == {"period=202301", "period=202403"}

    files_after_erasure = files(tmp_path)
    assert records.erase_lapsed(create_raw_df(spark, FEED)) == ErasureResult(0, 0, [])
    assert files(tmp_path) == files_after_erasure
    assert records.erase_lapsed(
        create_raw_df(spark, FEED), retention_days=364
    ) == ErasureResult(1, 1, [])


def test_retry_completes_erasure_and_reports_folders_it_cannot_delete(
    spark, records, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RevisedLineStore, "replace_months", raise_interrupt)
        records.erase_lapsed(create_raw_df(spark, FEED))
    first_run_files = files(tmp_path)

    erasure = CustomerTables(spark, str(tmp_path)).erase_lapsed(
        create_raw_df(spark, FEED)
    )
    assert (erasure.customers, erasure.lines) == (2, 3)
    assert all(path.exists() for path in first_run_files)
    current_files = [
        path for path in files(tmp_path) if str(path.parent) not in erasure.left_behind
    ]
    assert read_customer_ids(current_files) == RETAINED_CUSTOMER_IDS | {None}


def test_rejects_negative_retention_period(spark, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        CustomerTables(spark, str(tmp_path)).erase_lapsed(create_raw_df(spark, []), -1)
