"""Test that pattern detection reports find only the patterns injected into small datasets."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import Line, query_shop, create_raw_df, rows
from tillroll.catalog import load_sql_statement
from tillroll.plans.cleaning.lines import (
    get_accepted_lines,
    get_cancelled_lines,
    clean_lines,
)
from tillroll.plans.cleaning.repair import repair_lines
from tillroll.plans.customers.aliases import find_customer_id_aliases
from tillroll.plans.customers.rfm import rfm_measures
from tillroll.plans.customers.second_purchase import compute_second_purchase_curve
from tillroll.plans.maintenance.history import (
    get_history_store,
    merge_feed,
    overwrite_history,
)
from tillroll.plans.products.catalog import run_product_collections
from tillroll.plans.products.specialties import (
    find_country_specialties,
    find_seasonal_peaks,
)
from tillroll.plans.products.stockouts import detect_stockouts
from tillroll.plans.quality.volumes import (
    detect_count_anomalies,
    detect_unusual_trading_days,
)
from tillroll.plans.returns.cancellations import unbacked_cancellations
from tillroll.plans.sales.bridge import compute_revenue_bridge


def day(offset):
    return date(2023, 1, 2) + timedelta(offset)


def on(offset, **fields):
    return Line(invoice_date=f"{day(offset):%d/%m/%Y} 00:00", **fields)


@pytest.fixture
def cleaned(spark):
    return lambda lines: clean_lines(create_raw_df(spark, lines))


class TestRepairs:
    """All malformed lines in these tests are synthetic."""

    def test_normalizes_unambiguous_values(self, spark):
        cases = [
            ("quantity", " 12  pcs", "12"),
            ("unit_price", "£2,40", "2,40"),
            ("unit_price", "£1.180,00", "1180,00"),
            ("invoice_date", "2024-03-07 10:02:59", "07/03/2024 10:02"),
            ("invoice_date", "7/3/2024", "07/03/2024 00:00"),
        ]
        unrepairable = Line(
            None, quantity="2,5", invoice_date="2024-02-31 10:00", unit_price="£NaN"
        )
        malformed = [Line(None, **{field: text}) for field, text, _ in cases]
        expected = [
            (*Line(None, **{field: normalized}), 2, field)
            for field, _, normalized in cases
        ]
        repaired = rows(
            repair_lines(create_raw_df(spark, [*malformed, unrepairable] * 2))
        )
        assert [row[:10] for row in repaired] == rows(expected)
        assert rows([row[11:] for row in repaired]) == rows(
            [line[2:] for line in malformed]
        )

    def test_fills_missing_fields_only_from_invoices_without_conflicts(self, spark):
        missing_fields = {"invoice_date": "####", "customer_id": None, "country": None}
        lines = [Line("1"), Line("1", invoice_date="15/03/2024 10:31")]
        lines += [Line("2"), Line("2", customer_id="8")]
        lines += [
            Line(invoice_no, description="", **missing_fields) for invoice_no in "12"
        ]
        # Invoice numbers reused by a guest order on another day or in another country.
        lines += [
            Line("3"),
            Line("3", invoice_date="2023-01-25 09:00", customer_id=None),
        ]
        lines += [Line("4"), Line("4", customer_id=None, country="Elsewhere")]
        assert [
            row[:10] for row in rows(repair_lines(create_raw_df(spark, lines)))
        ] == [
            (*Line("1"), 1, "description, invoice_date, customer_id, country"),
            (*Line("2", **missing_fields), 1, "description"),
            (
                *Line("3", invoice_date="25/01/2023 09:00", customer_id=None),
                1,
                "invoice_date",
            ),
        ]

    def test_reingesting_added_lines_does_not_double_count(self, spark, tmp_path):
        lines = [
            Line(),
            Line(stock_code="B", country=None),
            Line(stock_code="C", quantity="2 pcs"),
        ]
        raw_df = create_raw_df(spark, [*lines, Line(stock_code="B", customer_id=None)])
        repaired_df = repair_lines(raw_df)
        store = get_history_store(spark, str(tmp_path))
        expected_actions = [("B", "replace"), ("B", "replace"), ("C", "add")]
        assert rows(repaired_df.select("stock_code", "action")) == expected_actions
        overwrite_history(raw_df, store)
        merge_feed(repaired_df.filter("action = 'add'"), store)
        assert rows(store.read().select("stock_code")) == [("300001",), ("B",), ("C",)]


def test_numerically_equal_customer_ids_are_aliases(cleaned):
    ids = ["120", "0120", "120,0", " 120 ", "12", "1200", "120,5", "x120"]
    aliases_df = find_customer_id_aliases(
        cleaned([Line(customer_id=raw_id) for raw_id in ids])
    )
    assert rows(aliases_df) == rows(
        [(raw_id, 1, 5, "120", 4, 20) for raw_id in ids[:4]]
    )


def test_recency_handles_year_mistyped_centuries_too_early(cleaned):
    lines = [
        Line(invoice_date=f"{day_str}/10/1582 12:00", customer_id=day_str)
        for day_str in ("01", "10")
    ]
    assert [row[:2] for row in rows(rfm_measures(cleaned(lines)))] == [
        ("01", 9),
        ("10", 0),
    ]


def test_second_purchase_curve_censors_recent_customers(cleaned):
    visits = {"quick": [0, 10, 11], "slow": [0, 40], "never": [0], "new": [20]}
    lines = [
        on(offset, customer_id=customer)
        for customer in visits
        for offset in visits[customer]
    ]
    assert rows(
        compute_second_purchase_curve(cleaned(lines)).drop("cohort_quarter")
    ) == [
        (10, 4, 1, 0.25),
        (40, 2, 1, 0.625),
    ]


def test_revenue_bridge_separates_volume_price_and_assortment_effects(cleaned):
    lines = [
        on(0, stock_code="kept", quantity="10", unit_price="2"),
        on(365, stock_code="kept", quantity="13", unit_price="3"),
        on(0, stock_code="dropped", quantity="1", unit_price="7"),
        on(365, stock_code="launched", quantity="1", unit_price="100"),
    ]
    assert rows(compute_revenue_bridge(cleaned(lines))) == [
        (date(2024, 1, 1), 27, 6, 13, 100, -7, 139)
    ]


def test_stockouts_exclude_shop_closures(cleaned):
    open_days = [*range(70), *range(100, 110)]
    lines = [
        on(offset, stock_code=f"steady {n}") for offset in open_days for n in range(3)
    ]
    lines += [
        on(offset, stock_code="gone") for offset in open_days if not 25 <= offset < 55
    ]
    assert rows(detect_stockouts(cleaned(lines))) == [
        ("gone", day(24), day(55), 22.5, 112.5)
    ]


def test_stockouts_include_one_off_gaps_but_not_seasonal_or_random_gaps(cleaned):
    rng, days = random.Random(0), range(780)
    sale_days = {
        f"random {n}": [offset for offset in days if rng.random() < 0.05 + n / 50]
        for n in range(40)
    }
    sale_days["seasonal"] = [offset for offset in days if not 120 <= offset % 365 < 210]
    sale_days["gap"] = [offset for offset in days if not 120 <= offset < 210]
    lines = [
        on(offset, stock_code=code) for code in sale_days for offset in sale_days[code]
    ]
    stockouts_df = detect_stockouts(cleaned(lines))
    assert [row[:3] for row in rows(stockouts_df)] == [("gap", day(119), day(210))]


@pytest.mark.parametrize("level", [100, 10_000])
def test_count_anomalies_include_missing_and_doubled_days_but_not_growth(spark, level):
    factors_by_country = {"smooth": {}, "eventful": {80: 0, 101: 2}}
    counts = [
        (
            country,
            day(offset),
            round(level * 1.012 ** (offset / 7) * factors.get(offset, 1)),
        )
        for country, factors in factors_by_country.items()
        for offset in range(140)
    ]
    daily_df = spark.createDataFrame(counts, ["country", "day", "orders"]).filter(
        "orders > 0"
    )
    anomalies_df = detect_count_anomalies(daily_df).select("country", "sale_day")
    assert rows(anomalies_df) == [("eventful", day(80)), ("eventful", day(101))]


def test_unusual_trading_days_include_missing_weekday_but_not_weekends(cleaned):
    trading_days = [
        offset for offset in range(70) if day(offset).weekday() < 5 and offset != 64
    ]
    lines = [
        on(offset, invoice_no=str(order))
        for offset in trading_days
        for order in range(9)
    ]
    assert rows(detect_unusual_trading_days(cleaned(lines))) == [
        ("Brevonia", day(64), 0, 9.0, -6.0)
    ]


def test_specialty_requires_many_buyers_in_one_country(cleaned):
    country_products = [
        ("North", "MUG"),
        ("North", "SKI"),
        ("South", "MUG"),
        ("South", "FAN"),
    ]
    lines = [
        Line(stock_code=code, customer_id=f"{country} {number}", country=country)
        for country, code in country_products
        for number in range(5)
    ]
    lines += [
        Line(str(n), "BULK", country=country)
        for n in range(9)
        for country in ("North", "South")
    ]
    assert rows(find_country_specialties(cleaned(lines))) == [
        ("North", "SKI", 5, 2.0, 1),
        ("South", "FAN", 5, 2.0, 1),
    ]


def test_seasonal_peaks_exclude_one_off_promotions(cleaned):
    peak_days = {"steady": [], "seasonal": [70, 435], "offered": [100]}
    lines = [
        on(n, invoice_no=str(n), stock_code=code)
        for n in range(0, 729, 3)
        for code in peak_days
    ]
    lines += [
        on(offset, invoice_no=f"rush {order}", stock_code=code)
        for code, offsets in peak_days.items()
        for offset in offsets
        for order in range(30)
    ]
    assert [row[:3] for row in rows(find_seasonal_peaks(cleaned(lines)))] == [
        ("seasonal", 3, 2)
    ]


def test_basket_collections_match_series_in_product_names(spark, shop_dir):
    products = query_shop(shop_dir, load_sql_statement("product_catalog")).to_pandas()
    collections = (
        run_product_collections(spark, shop_dir).filter("group_size > 1").toPandas()
    )
    members = collections.merge(products)
    series_names = members.description.str.upper().str.split().str[0]
    top_series_counts = series_names.groupby(members.group_code).agg(
        lambda names: names.value_counts().max()
    )
    assert len(members) > len(products) / 2
    assert top_series_counts.sum() > 0.9 * len(members)


def test_purchase_matches_only_one_later_cancellation(spark):
    histories = {"fair": "PC", "twice": "PCC", "early": "CP"}
    lines = [
        on(offset, invoice_no=f"{prefix}{offset}", customer_id=customer)
        for customer, prefixes in histories.items()
        for offset, prefix in enumerate(prefixes)
    ]
    raw_df = create_raw_df(spark, lines * 2)
    assert rows(
        unbacked_cancellations(get_accepted_lines(raw_df), get_cancelled_lines(raw_df))
    ) == [
        ("early", "300001", 2, 2, 2, datetime(2023, 1, 2)),
        ("twice", "300001", 2, 4, 2, datetime(2023, 1, 4)),
    ]
