"""Test that the models beat simple baselines on the holdout period without data leakage."""

import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, reverse, when

from tests.support import Line, query_shop, create_raw_df, rows
from tillroll.catalog import inline_sql_dependencies, load_sql_statement
from tillroll.functions.dates import utc_day
from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.cleaning.lines import load_clean_history, clean_lines
from tillroll.plans.models.clusters import customer_clusters
from tillroll.plans.models.customer_value import (
    churn_prediction,
    customer_spend_prediction,
)
from tillroll.plans.models.demand import product_demand_forecast
from tillroll.plans.models.elasticity import estimate_price_elasticity
from tillroll.plans.models.unusual import unusual_orders
from tillroll.sources.folders import materialize

DATED_SALES_SQL = """
-- uses: clean_lines
SELECT customer_id, stock_code, invoice_date::DATE AS day, quantity, total_price::DOUBLE AS spend
FROM clean_lines
WHERE invoice_date IS NOT NULL
"""
RFM_COLUMNS = ["recency", "frequency", "monetary"]


@pytest.fixture(scope="module")
def lines(spark, shop_dir):
    return materialize(load_clean_history(spark, shop_dir))


@pytest.fixture(scope="module")
def sales(shop_dir):
    return query_shop(shop_dir, inline_sql_dependencies(DATED_SALES_SQL)).to_pandas()


@pytest.fixture(scope="module")
def cutoff(sales):
    return sales.day.max() - timedelta(90)


def perturb_holdout_lines(lines_df, cutoff_date):
    """Alter the customer, product, quantity and total price of lines after the cutoff date."""
    is_holdout = utc_day() > cutoff_date
    perturbed = {
        "customer_id": reverse("customer_id"),
        "stock_code": reverse("stock_code"),
        "quantity": col("quantity") * 9,
        "total_price": col("total_price") * 9,
    }
    columns = {
        name: when(is_holdout, value).otherwise(col(name))
        for name, value in perturbed.items()
    }
    return lines_df.withColumns(columns).repartition(3)


def predict_with_leakage_check(model, lines_df, cutoff_date, label_col):
    """Run a model and assert that only ``label_col`` depends on the holdout period."""
    result_df = model(lines_df)
    perturbed_df = model(perturb_holdout_lines(lines_df, cutoff_date))
    assert rows(result_df.drop(label_col)) == rows(perturbed_df.drop(label_col))
    return cast_decimals_to_double(result_df).toPandas()


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean(skipna=False)


def test_churn_prediction_beats_baselines(lines, sales, cutoff):
    result = predict_with_leakage_check(
        churn_prediction, lines, cutoff, "churned"
    ).set_index("customer_id")
    last_purchase = sales[sales.day <= cutoff].groupby("customer_id").day.max()
    assert result.recency.to_dict() == {
        customer: (cutoff - day).days for customer, day in last_purchase.items()
    }
    assert (
        result.churned != result.index.isin(sales.customer_id[sales.day > cutoff])
    ).all()

    probability = result.churn_probability
    churned = result.churned
    assert probability.between(0, 1).all()
    assert roc_auc(probability, churned) >= roc_auc(result.recency, churned)
    assert mean_squared_error(probability, churned) < 0.75 * churned.var(ddof=0)


def test_spend_prediction_beats_baselines(lines, sales, cutoff):
    result = predict_with_leakage_check(
        customer_spend_prediction, lines, cutoff, "actual_spend"
    )
    period_masks = {
        "previous_spend": sales.day.between(cutoff - timedelta(89), cutoff),
        "actual_spend": sales.day > cutoff,
    }
    for name, mask in period_masks.items():
        spend = result.customer_id.map(
            sales[mask].groupby("customer_id").spend.sum()
        ).fillna(0)
        assert list(result[name]) == pytest.approx(list(spend))

    log_spend = np.log1p(result.drop(columns="customer_id"))
    error = mean_squared_error(log_spend.predicted_spend, log_spend.actual_spend)
    assert (result.predicted_spend >= 0).all()
    assert error < 0.9 * mean_squared_error(
        log_spend.previous_spend, log_spend.actual_spend
    )
    assert error < log_spend.actual_spend.var(ddof=0)


def test_demand_forecast_beats_baseline(lines, sales):
    valid_sales = sales.dropna()
    end_exclusive = valid_sales.day.max() + timedelta(1)
    start = end_exclusive - timedelta(end_exclusive.weekday() + 28)
    result = predict_with_leakage_check(
        product_demand_forecast, lines, start - timedelta(1), "actual_units"
    )

    week_starts = valid_sales.day.map(lambda day: day - timedelta(day.weekday()))
    weekly_units = (
        valid_sales.groupby(["stock_code", week_starts]).quantity.sum().to_dict()
    )
    assert result.set_index(["stock_code", "week_start"]).actual_units.to_dict() == {
        (code, week_start): weekly_units.get((code, week_start), 0)
        for code in set(valid_sales.stock_code[valid_sales.day < start])
        for week_start in (start + timedelta(weeks=week) for week in range(4))
    }
    recent_sales = valid_sales[
        valid_sales.day.between(start - timedelta(weeks=8), start - timedelta(1))
    ]
    mean_units = result.stock_code.map(
        recent_sales.groupby("stock_code").quantity.sum() / 8
    ).fillna(0)
    assert (result.forecast_units >= 0).all()
    error = mean_squared_error(result.forecast_units, result.actual_units)
    assert error < mean_squared_error(mean_units, result.actual_units)


def test_forecast_trains_on_all_prior_weeks_and_units(spark, monkeypatch):
    def fake_fit_linear(examples, features, target, **_):
        training_targets.extend(units for (units,) in rows(examples.select(target)))
        return lit(0.0)

    training_targets = []
    units = [2] * 20 + [90_000] + [2] * 83
    sundays = [
        f"{date(2022, 1, 2) + timedelta(weeks=week):%d/%m/%Y} 10:00"
        for week in range(104)
    ]
    lines = [
        Line(quantity=str(n), invoice_date=sunday) for n, sunday in zip(units, sundays)
    ]
    monkeypatch.setattr("tillroll.plans.models.demand.fit_linear", fake_fit_linear)
    product_demand_forecast(clean_lines(create_raw_df(spark, lines)))
    # The first four weeks lack the history to forecast from, and the last four are the holdout set.
    assert training_targets == sorted(units[4:-4])


def test_recovers_elasticities_despite_seasonality_bulk_orders_and_typos(spark):
    rng = np.random.default_rng(0)
    true_elasticities = {"keen": -2, "mild": -0.7, "deaf": 0}
    lines = []
    for day in range(500):
        timestamp = f"{date(2023, 1, 1) + timedelta(day):%d/%m/%Y} 10:00"
        price = (11 if day > 300 else 10) * (0.75 if day % 47 < 12 else 1)
        seasonality = 1 + 0.6 * np.sin(day / 58)
        demand = [
            (code, 6 * seasonality * (price / 10) ** elasticity, price)
            for code, elasticity in true_elasticities.items()
        ]
        for code, rate, list_price in [*demand, ("fixed", 200, 5)]:
            for order in range(rng.poisson(rate * (0.3 if day % 7 > 4 else 1))):
                units, factor = [(2, 1), (60, 0.85), (2, 100)][
                    rng.choice(3, p=[0.89, 0.1, 0.01])
                ]
                lines.append(
                    Line(
                        str(order),
                        code,
                        code,
                        str(units),
                        timestamp,
                        str(list_price * factor),
                    )
                )
    estimates_df = estimate_price_elasticity(clean_lines(create_raw_df(spark, lines)))
    result = estimates_df.toPandas().set_index("stock_code")
    assert result.elasticity.isna().to_dict() == {
        **dict.fromkeys(true_elasticities, False),
        "fixed": True,
    }
    for code, elasticity in true_elasticities.items():
        assert (
            abs(result.elasticity[code] - elasticity) < 3 * result.std_error[code] < 0.6
        )


def test_logs_fallback_when_model_cannot_be_fitted(spark, caplog):
    churn_prediction(
        clean_lines(
            create_raw_df(spark, [Line(), Line(invoice_date="01/01/2023 10:00")])
        )
    )
    assert "follow a fixed rule" in caplog.text


class TestClusters:
    def test_clusters_fit_better_than_rfm_segments(self, lines, shop_dir):
        clusters_df = cast_decimals_to_double(customer_clusters(lines))
        assert rows(clusters_df) == rows(
            cast_decimals_to_double(customer_clusters(lines.repartition(3)))
        )
        result = clusters_df.toPandas().set_index("customer_id")
        segments = (
            query_shop(shop_dir, load_sql_statement("rfm_segments"))
            .to_pandas()
            .dropna()
        )
        segments = segments.set_index("customer_id")
        assert result[RFM_COLUMNS].to_dict() == segments[RFM_COLUMNS].to_dict()

        log_rfm = np.log1p(result[RFM_COLUMNS])
        points = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
        centroids = points.groupby(result.cluster).mean()
        distances = pd.DataFrame(
            {
                cluster: np.linalg.norm(points - centroid, axis=1)
                for cluster, centroid in centroids.iterrows()
            }
        )
        assigned_distances = distances.to_numpy()[
            range(len(result)), result.cluster - 1
        ]
        assert list(result.groupby("cluster").monetary.mean().sort_values().index) == [
            1,
            2,
            3,
            4,
        ]
        assert list(result.distance) == pytest.approx(list(assigned_distances))
        assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
        segment_residuals = points - points.groupby(segments.segment).transform("mean")
        assert (assigned_distances**2).sum() < (segment_residuals**2).to_numpy().sum()

    @pytest.mark.parametrize("twins", [0, 30])
    @pytest.mark.parametrize("quantities", [[1], [1, 50], [1, 2, 3, 1_000_000]])
    def test_cluster_count_drops_only_with_fewer_distinct_points(
        self, spark, quantities, twins
    ):
        order_quantities = [quantities[0]] * twins + quantities
        raw_lines = [
            Line(quantity=str(units), customer_id=str(i))
            for i, units in enumerate(order_quantities)
        ]
        clusters_df = customer_clusters(clean_lines(create_raw_df(spark, raw_lines)))
        actual_df = clusters_df.select(
            "monetary", "cluster", F.round("distance", 9)
        ).distinct()
        assert rows(actual_df) == [
            (2.5 * units, i, 0) for i, units in enumerate(quantities, 1)
        ]


def test_flags_injected_anomalies_for_review_with_reason(spark, lines, sales):
    codes = list(sales.stock_code.value_counts().index)
    prices = (sales.spend / sales.quantity).groupby(sales.stock_code).median()

    def make_line(
        invoice_no, customer_id, code=codes[0], quantity=4, markup=1, country="Brevonia"
    ):
        price = f"{prices[code] * markup:.3f}"
        return Line(
            invoice_no, code, "ITEM", str(quantity), None, price, customer_id, country
        )

    # Each synthetic customer has 30 normal orders and one with a different type of anomaly.
    anomalies = {
        "price": [make_line("odd", "price", markup=100)],
        "quantity": [make_line("odd", "quantity", quantity=40_000)],
        "breadth": [
            make_line("odd", "breadth", code, quantity=1) for code in codes[:200]
        ],
        "country": [make_line("odd", "country", country="Elsewhere")],
    }
    normal = [
        make_line(f"ok {n}", customer, codes[n % 9], 2 + n % 5)
        for customer in anomalies
        for n in range(30)
    ]
    injected_df = clean_lines(create_raw_df(spark, sum(anomalies.values(), normal)))
    ranked = (
        unusual_orders(lines.unionByName(injected_df)).toPandas().sort_values("pos")
    )

    assert list(ranked.pos) == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing
    assert ranked.needs_review.mean() < 0.02
    assert not ranked.needs_review[ranked.invoice_no.str.startswith("ok")].any()
    anomalous_orders = ranked[ranked.invoice_no == "odd"].set_index("customer_id")
    assert anomalous_orders.reason.to_dict() == {reason: reason for reason in anomalies}
    assert anomalous_orders.needs_review.all()
    assert list(anomalous_orders.stock_code[["price", "quantity"]]) == [codes[0]] * 2


@pytest.mark.parametrize(
    ("model", "estimate"),
    [
        (churn_prediction, "churn_probability"),
        (customer_spend_prediction, "predicted_spend"),
        (product_demand_forecast, "forecast_units"),
        (customer_clusters, "distance"),
        (unusual_orders, "score"),
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, awkward_dir, model, estimate):
    values = (
        model(load_clean_history(spark, awkward_dir))
        .select(estimate)
        .toPandas()[estimate]
    )
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()
