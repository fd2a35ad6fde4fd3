"""Test reports on a dataset of seven purchase lines against hand-calculated values."""

from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest

from tests.support import Line, rows, write_shop
from tillroll.catalog import reports
from tillroll.plans.customers.rfm import with_segment


def make_sale(invoice_no, stock_code, quantity, price, day, customer_id, country):
    return Line(
        invoice_no,
        stock_code,
        stock_code,
        quantity,
        f"{day}/2024 10:00",
        price,
        customer_id,
        country,
    )


# Revenue is 80 for A, 15 for B and 5 for C: 60 in January, 20 in February and 20 in April.
PURCHASES = [
    make_sale("1", "A", "4", "10", "10/01", "ann", "North"),
    make_sale("1", "B", "2", "5", "10/01", "ann", "North"),
    make_sale("2", "A", "1", "10", "20/01", "bo", "South"),
    make_sale("3", "A", "1", "20", "09/02", "ann", "North"),
    make_sale("4", "A", "1", "10", "09/04", "bo", "South"),
    make_sale("5", "B", "1", "5", "19/04", "cy", "North"),
    make_sale("5", "C", "3", "1,665", "19/04", "cy", "North"),
]
EXCLUDED_LINES = [
    PURCHASES[1],
    make_sale("C6", "A", "1", "10", "12/02", "ann", "North"),
    make_sale("2", "B", "1", "7", "21/01", None, "South"),
]
FEED = [
    (
        1,
        datetime(2024, 5, 1, 12),
        *make_sale("7", "A", "3", "10", "01/05", "ann", "North"),
    ),
    (
        2,
        datetime(2024, 5, 4, 12),
        *make_sale("7", "A", "3", "10", "01/05", "ann", "North"),
    ),
    (
        2,
        datetime(2024, 5, 4, 12),
        *make_sale("8", "A", "1", "10", "02/05", "di", "South"),
    ),
    (2, datetime(2024, 5, 4, 12), *PURCHASES[0]),
]
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("by_hand"), PURCHASES + EXCLUDED_LINES, FEED
    )


def test_rolling_windows_span_seven_and_thirty_days(spark, shop):
    kpis_by_day = {
        day: kpis for day, *kpis in rows(reports()["daily_rolling_kpis"](spark, shop))
    }
    assert len(kpis_by_day) == 101
    assert [kpis_by_day[date(2024, 1, day)] for day in (10, 16, 17)] == [
        [50, 1, 50, 1],
        [0, 0, 50, 1],
        [0, 0, 0, 1],
    ]
    assert [kpis_by_day[date(2024, 2, day)][-1] for day in (18, 19)] == [2, 1]


def test_assigns_expected_segment_to_every_rfm_score_combination(spark):
    # One row per recency score, one group per frequency score, one letter per monetary score.
    segment_matrix = [
        "LLL. LL.. L.RR ..RR",
        "LL.. L... ..RR ..RC",
        "L... .... ...C ..CC",
        ".... ...C ..CC .CCC",
    ]
    segment_names = {
        "C": "Champions",
        "R": "Clients a risque",
        "L": "Clients perdus",
        ".": "Clients reguliers",
    }
    segment_codes = "".join(segment_matrix).replace(" ", "")
    assert Counter(segment_codes) == {"C": 10, "R": 7, "L": 10, ".": 37}

    scores = list(product(range(1, 5), repeat=3))
    segments_df = with_segment(
        spark.createDataFrame(scores, ["r_score", "f_score", "m_score"])
    )
    assert rows(segments_df) == [
        (*rfm, sum(rfm), segment_names[code])
        for rfm, code in zip(scores, segment_codes)
    ]
