"""Scalability tests: query plan optimizations, data skew handling and task retry safety."""

import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, every

from tests.support import (
    LARGE_SCALE_SETTINGS,
    FEED_FIELDS,
    FEED_START,
    LINE_FIELDS,
    TEST_SETTINGS,
    Line,
    append_part_file,
    rows,
)
from tillroll.catalog import reports
from tillroll.operators.grouping import ROWS_PER_TASK_SETTING
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import with_row_number
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.products.bestsellers import top_products_by_country
from tillroll.session import build_session

LINES, FILES = 60_000, 12
SKEW_SENSITIVE_REPORTS = [
    "rfm_segments_by_country",
    "order_value_percentiles",
    "price_outlier_lines",
    "match_cancellations",
    "unbacked_cancellations",
    "repair_invoice_lines",
    "product_identity_groups",
    "product_pair_affinity",
    "stream_customer_upsert",
]


def make_skewed_line(index):
    """Build one line of a skewed dataset.

    A third of the lines are duplicates, a third share an invoice number and description,
    and a third share a stock code.
    """
    unique_value = str(index)
    if index < 3:
        return Line("C1", country=None)
    if index % 3 == 0:
        return Line()
    if index % 3 == 1:
        return Line(
            "huge", unique_value, "ONE NAME", country=None if index % 2 else "Brevonia"
        )
    return Line(
        unique_value,
        "popular",
        unique_value,
        unit_price=unique_value,
        customer_id=unique_value,
    )


def run_without_broadcasts(shop, event_log):
    settings = {
        **TEST_SETTINGS,
        **LARGE_SCALE_SETTINGS,
        "spark.sql.shuffle.partitions": "16",
        ROWS_PER_TASK_SETTING: str(LINES // 16),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_log,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("local[8]", settings) as spark:
        for name in SKEW_SENSITIVE_REPORTS:
            spark.sparkContext.setLocalProperty("report", name)
            reports()[name](spark, shop).write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module")
def largest_tasks(tmp_path_factory):
    """Return each report's maximum shuffle records read per task, from the Spark event log."""
    shop = tmp_path_factory.mktemp("skewed")
    event_log = tmp_path_factory.mktemp("events")
    for part in range(FILES):
        lines = [
            make_skewed_line(part * LINES // FILES + offset)
            for offset in range(LINES // FILES)
        ]
        append_part_file(shop, "invoice_lines", lines, LINE_FIELDS)
        append_part_file(
            shop,
            "feed_lines",
            [(part, FEED_START, *line) for line in lines],
            FEED_FIELDS,
        )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_without_broadcasts, str(shop), str(event_log)).result()

    report_by_stage = {}
    max_records_read = dict.fromkeys(SKEW_SENSITIVE_REPORTS, 0)
    with next(event_log.glob("local-*")).open(encoding="utf-8") as events:
        for event in map(json.loads, events):
            if event["Event"] == "SparkListenerJobStart":
                report_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"]["report"]
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                name = report_by_stage[event["Stage ID"]]
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_records_read[name] = max(max_records_read[name], records_read)
    return max_records_read


@pytest.mark.parametrize("name", SKEW_SENSITIVE_REPORTS)
def test_each_task_reads_less_than_half_of_a_skewed_group(largest_tasks, name):
    assert 0 < largest_tasks[name] < LINES / 3 / 2


def test_plan_pushes_down_filters_and_limits_ranks_before_shuffle(
    spark, shop_dir, capsys
):
    top_products_by_country(load_clean_history(spark, shop_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(description)" in plan
    assert ", 5, Partial" in plan


class TestRepeatedTasks:
    def failing_once(self, df):
        """Return the same rows, but fail each task's first attempt after it emits all its rows."""

        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return df.mapInArrow(fail_first_attempt, df.schema)

    def test_lookup_stores_and_counts_rows_exactly_once(self, spark):
        lookup = Lookup(self.failing_once(spark.range(30_000, numPartitions=2)), ["id"])
        assert lookup.row_count == lookup.table.count() == 30_000

    def test_row_numbers_have_no_gaps_or_duplicates(self, spark, as_if_large):
        input_df = self.failing_once(spark.range(1, 501, numPartitions=2))
        numbered_df = with_row_number(input_df, ["id"])
        assert rows(numbered_df.agg(count("*"), every(col("id") == col("pos")))) == [
            (500, True)
        ]
