"""Test that reports match their reference SQL and avoid cross joins and row-wise Python UDFs."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_result,
    get_physical_plan,
    query_shop,
)
from tillroll.catalog import reports, sql_files, load_sql_statement
from tillroll.session import overridden

SHOPS = [
    ("shop_dir", "small"),
    ("awkward_dir", "small"),
    ("awkward_dir", "as_if_large"),
    ("empty_dir", "small"),
]
CASES = [
    (name, shop, size)
    for name in reports()
    for shop, size in SHOPS
    if name in sql_files() or shop == "empty_dir"
]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def check_plan_scalability(df):
    plan = get_physical_plan(df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    return df


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases in a thread pool, since one small report leaves most cores idle."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        original_init(writer, check_plan_scalability(df))

    def run_report(name, data_dir, size):
        session = spark.newSession()
        with overridden(session, LARGE_SCALE_SETTINGS if size == "as_if_large" else {}):
            return check_plan_scalability(reports()[name](session, data_dir)).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield {
            (name, shop, size): pool.submit(
                run_report, name, request.getfixturevalue(shop), size
            )
            for name, shop, size in map(
                itemgetter("name", "shop", "size"), selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop", "size"), CASES)
def test_report_matches_reference_sql(results, request, name, shop, size):
    result = results[name, shop, size].result()
    if name in sql_files():
        assert_same_result(
            result, query_shop(request.getfixturevalue(shop), load_sql_statement(name))
        )
    else:
        assert result.num_rows == 0
