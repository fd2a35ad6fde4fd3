"""Tests for streaming jobs across multiple micro-batches, restarts and mid-batch failures."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FEED_FIELDS,
    FEED_START,
    Line,
    append_part_file,
    assert_same_result,
    make_edge_case_feed,
    make_edge_case_history,
    query_shop,
    create_raw_df,
    rows,
    write_shop,
)
from tillroll.catalog import reports, sql_files, load_sql_statement
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.customers.rfm import compute_customer_totals
from tillroll.sources.bucketed import BucketedTable
from tillroll.sources.csv_files import append_csv_lines, stream_csv_lines
from tillroll.sources.tables import stream_feed
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.customers import customer_table
from tillroll.streaming.revenue import (
    country_revenue_table,
    resume_revenue_by_country,
    track_revenue_by_country,
)
from tillroll.streaming.running import DRAIN_TRIGGER, LIVE_TRIGGER, TriggerConfig

STREAMING_REPORTS = [
    name for name in reports() if name.startswith("stream_") and name in sql_files()
]


@pytest.fixture
def shop(tmp_path):
    """Write a shop dataset with every other feed line; ``append_remaining_feed`` adds the rest."""
    return write_shop(
        tmp_path / "in", make_edge_case_history(), make_edge_case_feed()[::2]
    )


def append_remaining_feed(shop):
    append_part_file(shop, "feed_lines", make_edge_case_feed()[1::2], FEED_FIELDS)


@pytest.mark.parametrize("name", STREAMING_REPORTS)
def test_lines_are_processed_exactly_once_across_restart(spark, shop, tmp_path, name):
    reports()[name](spark, shop, str(tmp_path))
    append_remaining_feed(shop)
    result_df = reports()[name](spark, shop, str(tmp_path))
    assert_same_result(result_df, query_shop(shop, load_sql_statement(name)))
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("name", "write", "failing_batch"),
    [
        ("stream_daily_revenue", "upsert", 0),
        ("stream_top_products", "replace", 0),
        ("stream_revenue_by_segment", "replace", 0),
        ("stream_price_alerts", "upsert", 0),
        ("stream_customer_upsert", "upsert", 0),
        ("stream_customer_upsert", "upsert", 1),
    ],
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, shop, tmp_path, monkeypatch, name, write, failing_batch
):
    original_write = getattr(VersionedTable, write)

    def write_and_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id == failing_batch:
            raise OSError("power cut")

    # The initial customer table is written before the stream starts, so its OSError is not wrapped.
    expected_failure = pytest.raises(
        (StreamingQueryException, OSError), match="power cut"
    )
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(VersionedTable, write, write_and_fail)
        reports()[name](spark, shop, str(tmp_path))
    append_remaining_feed(shop)
    result_df = reports()[name](spark, shop, str(tmp_path))
    assert_same_result(result_df, query_shop(shop, load_sql_statement(name)))


def test_customer_table_is_bootstrapped_from_history_only_once(spark, shop, tmp_path):
    reports()["stream_customer_upsert"](spark, shop, str(tmp_path))
    initial_df = customer_table(spark, f"{tmp_path}/live_customers").read(before=1)
    assert rows(initial_df) == rows(
        compute_customer_totals(load_clean_history(spark, shop))
    )

    append_remaining_feed(shop)
    expected = query_shop(shop, load_sql_statement("stream_customer_upsert"))
    for path in tmp_path.glob("in/invoice_lines.parquet/*"):
        path.write_text("made unreadable for this test")
    assert_same_result(
        reports()["stream_customer_upsert"](spark, shop, str(tmp_path)), expected
    )


def test_publishes_full_country_table_after_every_batch(spark, shop, tmp_path):
    append_remaining_feed(shop)
    snapshots = []
    feed_df = stream_feed(spark, shop, files_per_batch=1)
    totals_df = track_revenue_by_country(
        feed_df,
        str(tmp_path),
        DRAIN_TRIGGER,
        on_publish=lambda df: snapshots.append(rows(df)),
    )
    assert_same_result(
        totals_df, query_shop(shop, load_sql_statement("stream_revenue_by_country"))
    )
    assert len(snapshots) == 2 and snapshots[0] != snapshots[1] == rows(totals_df)


def test_restart_preserves_totals_and_skips_processed_files(spark, tmp_path):
    input_dir = tmp_path / "watched"
    job_dir = str(tmp_path / "job")
    half_cent_line = Line(quantity="1", unit_price="0,005", country="Côte")
    append_csv_lines(create_raw_df(spark, [half_cent_line]), str(input_dir))
    track_revenue_by_country(
        stream_csv_lines(spark, str(input_dir)), job_dir, DRAIN_TRIGGER
    )
    assert rows(country_revenue_table(spark, job_dir).read()) == [("Côte", 0.01, 1)]

    for processed_file in input_dir.glob("*.csv"):
        processed_file.write_text("made unreadable for this test")
    append_csv_lines(create_raw_df(spark, [half_cent_line, Line()]), str(input_dir))
    resumed_df = resume_revenue_by_country(
        stream_csv_lines(spark, str(input_dir)), job_dir, DRAIN_TRIGGER
    )
    assert rows(resumed_df) == [("Brevonia", 0, 0, 5.0, 1), ("Côte", 0.01, 1, 0.01, 2)]
    unchanged_df = resume_revenue_by_country(
        stream_csv_lines(spark, str(input_dir)), job_dir, DRAIN_TRIGGER
    )
    assert rows(unchanged_df) == [
        ("Brevonia", 5.0, 1, 5.0, 1),
        ("Côte", 0.01, 2, 0.01, 2),
    ]


def test_live_run_processes_old_files_and_stops_at_time_limit(spark, tmp_path):
    input_dir = tmp_path / "watched"
    staging_dir = tmp_path / "elsewhere"
    for directory in (input_dir, staging_dir):
        append_csv_lines(create_raw_df(spark, [Line()]), str(directory))

    def deliver_old_file(_):
        for path in staging_dir.glob("*.csv"):
            os.utime(path, (1e9, 1e9))
            path.rename(input_dir / path.name)

    start_time = time.monotonic()
    feed_df = stream_csv_lines(spark, str(input_dir))
    totals_df = track_revenue_by_country(
        feed_df, str(tmp_path / "job"), TriggerConfig(0.5, 15), deliver_old_file
    )
    assert 15 <= time.monotonic() - start_time < 90
    assert rows(totals_df) == [("Brevonia", 10.0, 2)]
    assert spark.streams.active == []
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batch_running_past_time_limit_is_committed(spark, tmp_path):
    append_csv_lines(create_raw_df(spark, [Line()]), str(tmp_path / "watched"))
    feed_df = stream_csv_lines(spark, str(tmp_path / "watched"))
    totals_df = track_revenue_by_country(
        feed_df, str(tmp_path), TriggerConfig(10, 0.01), lambda _: time.sleep(1)
    )
    assert rows(totals_df) == [("Brevonia", 5.0, 1)]
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


@pytest.mark.parametrize(
    "name",
    ["stream_customer_upsert", "stream_clean_lines", "stream_revenue_by_segment"],
)
def test_small_batch_reads_one_bucket_per_table_without_state_store(
    spark, shop, tmp_path, monkeypatch, name
):
    def record_buckets_read(table, *args, **kwargs):
        pruned_df = original_near(table, *args, **kwargs)
        buckets_read.append({path.split("/")[-2] for path in pruned_df.inputFiles()})
        return pruned_df

    reports()[name](spark, shop, str(tmp_path))
    append_part_file(shop, "feed_lines", [(9, FEED_START, *Line("new"))], FEED_FIELDS)
    buckets_read = []
    original_near = BucketedTable.near
    monkeypatch.setattr(BucketedTable, "near", record_buckets_read)
    result_df = reports()[name](spark, shop, str(tmp_path))
    assert_same_result(result_df, query_shop(shop, load_sql_statement(name)))
    assert {len(buckets) for buckets in buckets_read} == {1} and len(
        list(tmp_path.rglob("bucket=*"))
    ) > 4
    assert not list(tmp_path.glob("*/checkpoint/state"))


def test_live_trigger_has_ten_second_interval_and_two_minute_limit():
    assert (
        LIVE_TRIGGER.interval_seconds,
        LIVE_TRIGGER.time_limit_seconds,
        LIVE_TRIGGER.drain,
    ) == (10, 120, False)
