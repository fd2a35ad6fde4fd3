"""Tests that wide transformations bound partition size and shuffle volume with correct results."""

import random
import re
from collections import Counter
from contextlib import contextmanager
from math import sqrt

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.support import Line, get_physical_plan, create_raw_df, rows, write_shop
from tillroll.operators.grouping import ROWS_PER_TASK_SETTING
from tillroll.operators.lookup import BROADCAST_SETTING, filter_new_rows
from tillroll.plans.cleaning import audit
from tillroll.plans.cleaning.lines import clean_lines
from tillroll.plans.customers.segments import get_top_products_by_segment
from tillroll.plans.estimates import sketches
from tillroll.plans.maintenance import history
from tillroll.plans.maintenance.retention import CustomerTables
from tillroll.plans.models import demand, unusual
from tillroll.plans.products import catalog
from tillroll.plans.sales.charts import run_chart_feeds
from tillroll.plans.sales.revenue import build_revenue_cube
from tillroll.plans.sales.rollups import materialize_rollups
from tillroll.session import overridden
from tillroll.sources.bucketed import BucketedTable
from tillroll.sources.csv_files import LOSSLESS_FORMAT, append_csv_lines, read_csv_lines
from tillroll.sources.folders import materialize

LOW_BROADCAST_LIMIT_SETTINGS = {
    BROADCAST_SETTING: "12000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def small_tasks(spark):
    with overridden(spark, {ROWS_PER_TASK_SETTING: "100"}):
        yield


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # Long sessions evict skipped stages from the status store; those wrote no shuffle data.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            counts.append(
                context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )


def make_random_baskets():
    rng = random.Random(0)
    return [rng.sample(range(200), size) for size in [1, 150, 180, *range(2, 22)]]


def create_basket_items_df(spark, baskets):
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(entries, "basket long, item long")


def make_invoices(count=100):
    """Build ten lines per invoice, assigning invoices round-robin to ten customers."""
    return [
        Line(str(invoice_no), str(code), customer_id=str(invoice_no % 10))
        for invoice_no in range(count)
        for code in range(10)
    ]


def test_cleaning_colocates_invoice_lines_in_bounded_partitions(spark, small_tasks):
    lines_df = clean_lines(create_raw_df(spark, make_invoices())).withColumn(
        "task", spark_partition_id()
    )
    invoice_partitions = rows(lines_df.select("invoice_no", "task"))
    assert (len(invoice_partitions), len(set(invoice_partitions))) == (1_000, 100)
    assert (
        max(Counter(partition_id for _, partition_id in invoice_partitions).values())
        <= 200
    )


def test_cleaning_deduplicates_skewed_invoices(spark, small_tasks):
    lines = make_invoices(10) + [
        Line(invoice_no, str(code)) for invoice_no in ("x", "") for code in range(200)
    ]
    cleaned_df = clean_lines(create_raw_df(spark, [*lines, *lines, Line(None, "0")]))
    expected = [(line.invoice_no or None, line.stock_code) for line in lines]
    assert rows(cleaned_df.select("invoice_no", "stock_code")) == rows(expected)


def test_few_stored_keys_are_shuffled_when_input_exceeds_broadcast_limit(spark):
    with overridden(spark, LOW_BROADCAST_LIMIT_SETTINGS), shuffled_rows(
        spark
    ) as counts:
        new_rows = rows(
            filter_new_rows(spark.range(-2, 998), spark.range(50_000), ["id"])
        )
    assert new_rows == [(-2,), (-1,)]
    assert max(counts) < 5_000


def test_overwrite_history_shuffles_lines_once(spark, small_tasks, tmp_path):
    store = history.get_history_store(spark, str(tmp_path))
    with shuffled_rows(spark) as counts:
        history.overwrite_history(create_raw_df(spark, make_invoices() * 2), store)
    assert store.read().count() == 1_000
    assert [count for count in counts if count >= 1_000] == [2_000]


def test_merging_large_feed_does_not_shuffle_history(spark, tmp_path):
    store = history.get_history_store(spark, str(tmp_path))
    history.overwrite_history(create_raw_df(spark, make_invoices(500)), store)
    with overridden(spark, LOW_BROADCAST_LIMIT_SETTINGS), shuffled_rows(
        spark
    ) as counts:
        history.merge_feed(create_raw_df(spark, make_invoices(510)[-600:]), store)
    assert rows(store.read().groupBy("origin").count()) == [
        ("feed", 100),
        ("history", 5_000),
    ]
    assert max(counts) < 1_000


def test_large_batch_does_not_shuffle_stored_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(50_000))
    with overridden(spark, LOW_BROADCAST_LIMIT_SETTINGS), shuffled_rows(
        spark
    ) as counts:
        assert rows(table.admit(spark.range(-1, 999), 1)) == [(-1,)]
    assert max(counts) < 5_000


def test_monthly_refresh_shuffles_orders_instead_of_lines(spark, tmp_path):
    root = str(tmp_path)
    store = history.get_history_store(spark, root)
    table = history.get_monthly_table(spark, root)
    history.overwrite_history(create_raw_df(spark, make_invoices(500)), store)
    feed_df = create_raw_df(spark, make_invoices(510)[-600:])
    with overridden(spark, LOW_BROADCAST_LIMIT_SETTINGS), shuffled_rows(
        spark
    ) as counts:
        monthly_rows = rows(history.refresh_monthly_revenue(feed_df, store, table))
    assert monthly_rows == [(2024, 3, 25_500.0, 510, "inserted")]
    assert max(counts) < 1_000


def test_stored_keys_are_prefiltered_when_input_is_several_times_broadcast_limit(spark):
    with overridden(spark, LOW_BROADCAST_LIMIT_SETTINGS), shuffled_rows(
        spark
    ) as counts:
        new_rows = rows(
            filter_new_rows(spark.range(-2, 3_998), spark.range(100_000), ["id"])
        )
    assert new_rows == [(-2,), (-1,)]
    assert max(counts) < 8_000


def test_unseen_skips_comparison_for_new_month_partitions(spark, tmp_path):
    store = history.get_history_store(spark, str(tmp_path))
    undated_line = Line("undated", invoice_date=None)
    history.overwrite_history(
        create_raw_df(spark, [*make_invoices(), undated_line]), store
    )
    april_lines = [
        line._replace(invoice_date="01/04/2024 00:00") for line in make_invoices()
    ]
    new_lines = [*april_lines, Line("late"), Line("also undated", invoice_date=None)]
    feed_df = materialize(
        clean_lines(create_raw_df(spark, [*make_invoices(2), undated_line, *new_lines]))
    )
    with overridden(spark, LOW_BROADCAST_LIMIT_SETTINGS), shuffled_rows(
        spark
    ) as counts:
        unseen_df = store.unseen(feed_df)
    assert rows(unseen_df.select("invoice_no", "stock_code")) == rows(
        [line[:2] for line in new_lines]
    )
    assert max(counts) < 100


def test_compressed_csv_files_round_trip(spark, tmp_path):
    lines = [*make_invoices(), Line(description='TWO\r\nLINES; 9" É')]
    append_csv_lines(
        create_raw_df(spark, lines), str(tmp_path), LOSSLESS_FORMAT, compression="lz4"
    )
    assert rows(read_csv_lines(spark, str(tmp_path), LOSSLESS_FORMAT)) == rows(lines)
    assert sum(path.stat().st_size for path in tmp_path.glob("part-*")) < 20 * len(
        lines
    )


def test_cleaned_export_stores_each_invoice_in_one_file(spark, small_tasks, tmp_path):
    append_csv_lines(create_raw_df(spark, make_invoices()), str(tmp_path))
    export = audit.clean_export(spark, str(tmp_path))
    invoice_files = set(rows(export.lines.select("invoice_no", input_file_name())))
    assert export.counts["clean_lines"] == 1_000
    assert (len(invoice_files), len({file for _, file in invoice_files})) == (100, 10)


def test_erasure_rewrites_month_partitions_without_shuffling_lines(spark, tmp_path):
    customer_tables = CustomerTables(spark, str(tmp_path))
    latest_line = Line(invoice_date="01/01/2026 10:00")
    customer_tables.store(
        clean_lines(create_raw_df(spark, [*make_invoices(), latest_line]))
    )
    with shuffled_rows(spark) as counts:
        assert customer_tables.erase_lapsed(create_raw_df(spark, []))[:2] == (9, 900)
    assert rows(customer_tables.history.read().groupBy("customer_id").count()) == [
        ("7", 101),
        (None, 900),
    ]
    assert max(counts) < 100


def test_csv_writer_limits_lines_per_file(spark, tmp_path):
    append_csv_lines(
        create_raw_df(spark, make_invoices()).coalesce(1),
        str(tmp_path),
        lines_per_file=250,
    )
    assert [path.read_text().count("\n") for path in tmp_path.glob("*.csv")] == [
        251
    ] * 4
    assert rows(read_csv_lines(spark, str(tmp_path))) == rows(make_invoices())


def shuffle_keys(df):
    """Return the keys and partition count of each hash shuffle in the plan, last shuffle first."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?)\), [A-Z]", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_segment_buyers_are_counted_in_one_shuffle_by_product(spark, small_tasks):
    top_products_df = get_top_products_by_segment(
        clean_lines(create_raw_df(spark, make_invoices()))
    )
    assert shuffle_keys(top_products_df) == ["segment, 8", "stock_code, 10"]


def capture_work_table_shuffles(monkeypatch, module):
    """Patch ``module.materialize`` and return a list that collects each call's ``shuffle_keys``."""
    shuffles = []

    def record_and_materialize(df):
        shuffles.append(shuffle_keys(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return shuffles


def test_unusual_order_detection_uses_bounded_partitions(
    spark, small_tasks, monkeypatch
):
    shuffles = capture_work_table_shuffles(monkeypatch, unusual)
    assert (
        unusual.unusual_orders(
            clean_lines(create_raw_df(spark, make_invoices()))
        ).count()
        == 100
    )
    assert shuffles == [["invoice_no, 10"]] * 2


def test_distinct_count_sketches_use_bounded_partitions(spark, small_tasks):
    summaries_df = sketches.monthly_summaries(
        clean_lines(create_raw_df(spark, make_invoices(200)))
    )
    assert shuffle_keys(summaries_df)[1:] == ["invoice_no, 20"]


def test_quantile_sketches_use_bounded_partitions(spark, small_tasks):
    quantiles_df = sketches.estimate_line_amount_quantiles(
        clean_lines(create_raw_df(spark, make_invoices(300)))
    )
    assert shuffle_keys(quantiles_df)[1:] == ["invoice_no, 30"]


def test_weekly_product_demand_is_aggregated_in_one_shuffle(
    spark, small_tasks, monkeypatch
):
    shuffles = capture_work_table_shuffles(monkeypatch, demand)
    demand.product_demand_forecast(clean_lines(create_raw_df(spark, make_invoices())))
    assert shuffles == [["stock_code, 10"]]


def test_revenue_cube_does_not_shuffle_orders_per_grouping_set(spark):
    lines_df = materialize(clean_lines(create_raw_df(spark, make_invoices())))
    with shuffled_rows(spark) as counts:
        assert (
            rows(build_revenue_cube(lines_df).select("orders", "customers"))
            == [(100, 10)] * 6
        )
    assert max(counts) == 100 + 10


def test_product_collections_reuse_invoice_partitioning_for_baskets(
    spark, small_tasks, monkeypatch
):
    shuffles = capture_work_table_shuffles(monkeypatch, catalog)
    assert (
        catalog.find_product_collections(
            clean_lines(create_raw_df(spark, make_invoices()))
        ).count()
        == 10
    )
    assert shuffles[0] == ["invoice_no, 10"]


def test_null_invoice_skew_keeps_other_baskets_colocated(spark, small_tasks, tmp_path):
    null_invoice_lines = [
        Line(None, "0", quantity=str(units)) for units in range(1, 201)
    ]
    shop = write_shop(tmp_path, make_invoices(300) + null_invoice_lines)
    with shuffled_rows(spark) as counts:
        groups = rows(catalog.run_product_collections(spark, shop))
    assert groups == [
        ("0", "0", 1, 51_750.0),
        *[(code, code, 1, 1_500.0) for code in "123456789"],
    ]
    # Three large shuffles: cleaning lines, collecting basket items into lists, and counting lists.
    # One invoice hashes to the same bucket as the null-invoice lines and is cleaned with them.
    assert [count for count in counts if count > 1_000] == [2_990, 3_000, 2_700]


def test_rollups_shuffle_each_order_once(spark, as_if_large):
    lines_df = materialize(clean_lines(create_raw_df(spark, make_invoices(600))))
    with shuffled_rows(spark) as counts:
        materialize_rollups(lines_df)
    assert max(counts) <= 600 + 10 * len(lines_df.inputFiles())


def test_chart_feeds_do_not_shuffle_products_per_country(spark, small_tasks, tmp_path):
    shop = write_shop(
        tmp_path, [line._replace(country=line.invoice_no) for line in make_invoices()]
    )
    with shuffled_rows(spark) as counts:
        amounts = rows(
            run_chart_feeds(spark, shop)
            .filter("chart = 'top_products'")
            .select("amount")
        )
    assert amounts == [(500.0,)] * 10
    assert [count for count in counts if count > 500] == [1_000]


def test_cleaning_funnel_deduplicates_in_bounded_partitions(spark, small_tasks):
    funnel_df = audit.cleaning_funnel(
        create_raw_df(spark, make_invoices(50) * 2 + [Line("C1")])
    )
    assert shuffle_keys(funnel_df) == ["invoice_no, 11", "reason, 8"]
    assert rows(funnel_df) == [(1_001, 1_000, 1_000, 1_000, 500, 0)]


@pytest.mark.parametrize("report", [audit.duplicate_lines])
def test_duplicates_are_counted_in_bounded_partitions(spark, small_tasks, report):
    assert (
        shuffle_keys(report(create_raw_df(spark, make_invoices())))[-1]
        == "invoice_no, 10"
    )
