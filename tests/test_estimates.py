"""Test that approximate results match exact results within their documented error bounds."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    FEED_FIELDS,
    FEED_START,
    Line,
    append_part_file,
    query_shop,
    rows,
    write_shop,
)
from tillroll.catalog import inline_sql_dependencies, load_sql_statement
from tillroll.plans.estimates.bootstrap import run_bootstrap_order_value
from tillroll.plans.estimates.sketches import (
    run_approx_distinct_kpis,
    run_approx_line_amount_quantiles,
    run_approx_rfm_scores,
)
from tillroll.plans.jobs.exports import run_sample_with_replacement
from tillroll.session import overridden
from tillroll.streaming.products import MAX_TRACKED_CODES, run_approx_frequent_products

DISTINCT_COUNTS_SQL = """
-- uses: clean_lines
SELECT
    CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END, year, month,
    count(*), count(DISTINCT invoice_no), count(DISTINCT customer_id), count(DISTINCT stock_code)
FROM (SELECT *, year(invoice_date) AS year, month(invoice_date) AS month FROM clean_lines)
GROUP BY ROLLUP (year, month)
"""
LINE_AMOUNTS_SQL = """
-- uses: clean_lines
SELECT country, year(invoice_date), month(invoice_date), list(total_price::VARCHAR::DOUBLE)
FROM clean_lines
GROUP BY ALL
"""
ORDER_VALUES_SQL = """
-- uses: order_totals
SELECT date_trunc('month', order_date)::DATE, list(order_total)
FROM order_totals
WHERE invoice_no IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
"""
LINES_PER_CODE_SQL = """
-- uses: stream_counted_lines
SELECT stock_code, count(*) FROM stream_counted_lines WHERE stock_code IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def shop(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(shop_dir, sql):
    return rows(query_shop(shop_dir, inline_sql_dependencies(sql)))


def assert_is_quantile(values, estimate, probability, error):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, shop):
    estimates = rows(run_approx_distinct_kpis(spark, shop))
    for estimate, exact in zip(
        estimates, query_exact_rows(shop, DISTINCT_COUNTS_SQL), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.05, abs=2)


def test_amount_quantiles_are_observed_values_within_rank_error(spark, shop):
    estimates = rows(run_approx_line_amount_quantiles(spark, shop))
    for estimate, (*group_key, amounts) in zip(
        estimates, query_exact_rows(shop, LINE_AMOUNTS_SQL), strict=True
    ):
        assert estimate[:4] == (*group_key, len(amounts))
        for quantile, probability in zip(estimate[4:], (0.5, 0.9, 0.99), strict=True):
            assert quantile in amounts
            assert_is_quantile(amounts, quantile, probability, error=0.001)


def test_approximate_scores_follow_quartile_thresholds(spark, shop):
    scores_df = run_approx_rfm_scores(spark, shop)
    measures = query_shop(shop, load_sql_statement("rfm_measures"))
    assert rows(scores_df.select(measures.column_names[:3])) == rows(
        measures.select([0, 1, 2])
    )
    rules = query_shop(shop, load_sql_statement("segment_rules")).drop_columns(
        "rfm_score"
    )
    assert set(rows(scores_df.select(rules.column_names))) <= set(rows(rules))

    customers_pdf = scores_df.toPandas()
    assert (customers_pdf.r_score[customers_pdf.recency.isna()] == 4).all()
    non_null_pdf = customers_pdf.dropna()
    for values, quartiles in [
        (non_null_pdf.recency, 5 - non_null_pdf.r_score),
        (customers_pdf.frequency, customers_pdf.f_score),
        (customers_pdf.monetary, customers_pdf.m_score),
    ]:
        for quartile in (1, 2, 3):
            threshold = values[quartiles <= quartile].max()
            assert (values[quartiles > quartile] > threshold).all()
            assert_is_quantile(values, threshold, quartile / 4, error=0.01)


def test_bootstrap_intervals_match_theoretical_width(spark, shop):
    monthly_estimates = rows(run_bootstrap_order_value(spark, shop))
    for actual, (month, values) in zip(
        monthly_estimates, query_exact_rows(shop, ORDER_VALUES_SQL), strict=True
    ):
        mean, std_error, ci_lower, ci_upper = actual[2:]
        assert actual[:3] == (month, len(values), pytest.approx(np.mean(values)))
        assert min(values) <= ci_lower <= ci_upper <= max(values)
        if len(values) >= 100:
            expected_error = np.std(values) / np.sqrt(len(values))
            assert std_error == pytest.approx(expected_error, rel=0.3)
            assert 0.8 <= (mean - ci_lower) / expected_error <= 3.5
            assert 0.8 <= (ci_upper - mean) / expected_error <= 3.5
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows(run_bootstrap_order_value(spark, shop)) == monthly_estimates


def test_sample_approximates_source_country_distribution(spark, shop):
    population = query_exact_rows(shop, "SELECT * FROM invoice_lines")
    sample = [row[1:] for row in rows(run_sample_with_replacement(spark, shop))]
    assert len(sample) == 200 and set(sample) <= set(population)
    sample_counts = Counter(line[-1] for line in sample)
    for country, line_count in Counter(line[-1] for line in population).items():
        assert sample_counts[country] / 200 == pytest.approx(
            line_count / len(population), abs=0.15
        )


class TestFrequentProducts:
    def check(self, result_df, shop_dir):
        exact_counts = dict(query_exact_rows(shop_dir, LINES_PER_CODE_SQL))
        total = sum(exact_counts.values())
        estimates = rows(result_df)
        assert {
            code for code in exact_counts if exact_counts[code] >= 0.002 * total
        } <= {row[0] for row in estimates}
        for code, estimate, total_lines in estimates:
            assert total_lines == total and exact_counts[code] >= 0.001 * total
            assert estimate == pytest.approx(exact_counts[code], abs=0.001 * total)

    def test_single_batch(self, spark, shop):
        self.check(run_approx_frequent_products(spark, shop), shop)

    def test_restarts_with_cardinality_above_sketch_capacity(self, spark, tmp_path):
        rng = random.Random(0)
        shop_dir = write_shop(tmp_path / "in")
        for run in range(3):
            codes = [f"once {run} {n}" for n in range(3 * MAX_TRACKED_CODES)]
            codes += [f"often {int(rng.expovariate(1 / 30))}" for _ in range(8000)]
            rng.shuffle(codes)
            feed = [(run, FEED_START, *Line(stock_code=code)) for code in codes]
            append_part_file(shop_dir, "feed_lines", feed, FEED_FIELDS)
            self.check(
                run_approx_frequent_products(spark, shop_dir, str(tmp_path)), shop_dir
            )
