"""End-to-end query tests on a synthetic store chain, checked against hand-computed results.

The fact rows, as (amount; days late): in France, Action in January (2.00; 1) and February (3.00; 0)
and Comedy in February (1.00; 1); in Japan, one Comedy rental in April with three payments (4.00,
4.00 and -1.00; 2). Rental 5 is unpaid and has not been returned.
"""

from datetime import date
from functools import partial
from math import sqrt

import pytest

from reelmart.analytics.queries import occupancy_recent, occupancy_trend
from reelmart.concurrency import run_concurrently
from reelmart.registry import all_queries
from tests.builders import rows, write_extracts
from tests.support import values

LONG_TITLE = "A TITLE OF 19 SIGNS"
TABLES = {
    "addresses": rows(
        "address_id city country phone",
        (1, "Lyon", "France", ""),
        (2, "Kobe", "Japan", "55"),
    ),
    "staff": rows("staff_id address_id", (1, 1), (2, 404)),
    "stores": rows("store_id address_id", (1, 1), (2, 2), (3, 2)),
    "customers": rows("customer_id address_id active", (1, 1, True), (2, 2, False)),
    "films": rows(
        "film_id title categories rental_rate replacement_cost",
        (1, "ZULU", ["Action"], "2.00", "20.00"),
        (2, LONG_TITLE, ["Comedy"], "1.00", "10.00"),
    ),
    "inventory": rows(
        "inventory_id film_id store_id", (1, 1, 1), (2, 2, 1), (3, 2, 2), (4, 1, 1)
    ),
    "rentals": rows(
        "rental_id inventory_id customer_id rental_date return_date",
        (1, 1, 1, "2005-01-10", "2005-01-14"),
        (2, 1, 1, "2005-02-01", "2005-02-04"),
        (3, 2, 1, "2005-02-10", "2005-02-14"),
        (4, 3, 2, "2005-04-01", "2005-04-06"),
        *[(5, 1, 2, "2006-12-15", None)] * 2,
    ),
    "payments": rows(
        "payment_id rental_id customer_id amount payment_date",
        (1, 1, 1, "2.00", "2005-01-10"),
        (2, 2, 1, "3.00", "2005-02-01"),
        (3, 3, 1, "1.00", "2005-03-01"),
        (4, 4, 2, "4.00", "2005-04-01 10:00"),
        (5, 4, 2, "4.00", "2005-04-01 11:00"),
        *[(6, 4, 2, "-1.00", "2005-04-02")] * 2,
    ),
}

JANUARY, FEBRUARY, MARCH, APRIL = (date(2005, month, 1) for month in range(1, 5))
CRAMERS_V = pytest.approx(sqrt(0.5))
EXPECTED_RESULTS = {
    "revenue_monthly_totals": [(1, "Janvier", 2), (2, "Février", 4), (4, "Avril", 7)],
    "late_fee_stores": [(1, "Lyon", "ANN LEE"), (2, "Kobe", "ANN LEE")],
    "store_late_fees store_id pos label total_late_fees nb_rentals is_default_store": [
        (1, 1, "A TITLE OF 19 SIGN…", 1, 1, True),
        (1, 2, "ZULU", 1, 1, True),
        (2, 1, "A TITLE OF 19 SIGN…", 6, 3, False),
    ],
    "country_favorites": [("France", "Action", 2, 6), ("Japan", "Comedy", 3, 7)],
    "top_countries": [(1, "France", 3), (2, "Japan", 3)],
    "country_heatmap": [
        (1, "France", "Action", 2, 3, 2 / 3),
        (1, "France", "Comedy", 1, 3, 1 / 3),
        (2, "Japan", "Action", 0, 3, 0),
        (2, "Japan", "Comedy", 3, 3, 1),
    ],
    "country_category_association": [
        ("France", "Action", 2, 1, 2, CRAMERS_V),
        ("France", "Comedy", 1, 2, 0.5, CRAMERS_V),
        ("Japan", "Action", 0, 1, 0, CRAMERS_V),
        ("Japan", "Comedy", 3, 2, 1.5, CRAMERS_V),
    ],
    "occupancy_summary": [(2, 0, 2, 0, 100)],
    "revenue_rollup period category total_revenue nb_customers": [
        ("2005", None, 13, 2),
        ("2005", "Action", 5, 1),
        ("2005", "Comedy", 8, 2),
        ("2005-01", None, 2, 1),
        ("2005-01", "Action", 2, 1),
        ("2005-02", None, 4, 1),
        ("2005-02", "Action", 3, 1),
        ("2005-02", "Comedy", 1, 1),
        ("2005-04", None, 7, 1),
        ("2005-04", "Comedy", 7, 1),
        ("2005-Q1", None, 6, 1),
        ("2005-Q1", "Action", 5, 1),
        ("2005-Q1", "Comedy", 1, 1),
        ("2005-Q2", None, 7, 1),
        ("2005-Q2", "Comedy", 7, 1),
        ("all", None, 13, 2),
        ("all", "Action", 5, 1),
        ("all", "Comedy", 8, 2),
    ],
    "revenue_by_segment_at_rental": [
        (JANUARY, "Occasionnel", 2, 1),
        (FEBRUARY, "Occasionnel", 4, 2),
        (APRIL, "Occasionnel", 7, 3),
    ],
    "customer_list id city notes": [(1, "Lyon", "active"), (2, "Kobe", "")],
    "staff_list id name country sid": [(1, "ANN LEE", "France", 1)],
    "customer_monthly_statement": [
        (1, JANUARY, 3, 2, 1),
        (1, FEBRUARY, 4, 3, 2),
        (1, MARCH, 0, 1, 1),
        (2, APRIL, 3, 7, -4),
        (2, date(2006, 12, 1), 2, 0, -2),
    ],
    "receivables_aging": [
        (1, 1, 0, 0, 0, 1, 0, date(2005, 2, 10)),
        (2, -2, 0, 0, 0, 0, -2, None),
    ],
    "replacement_charges": [(5, 2, 1, 1, False, 28, 20)],
    "overdue_rentals": [(5, 1, 2, "ANN LEE", "55", "ZULU", 28, 28)],
    "double_charges": [(4, 1, 4, 1, 3)],
    "stock_turnover": [(1, 1, 2, 1, 1, 0.5), (1, 2, 1, 1, 0, 0), (2, 2, 1, 1, 0, 0)],
    "customer_cohort_retention cohort_month months_since retention": [
        (JANUARY, 0, 1),
        (JANUARY, 1, 1),
        (APRIL, 0, 1),
        (APRIL, 20, 1),
    ],
    "approx_popular_films year film_id approx_rentals": [
        (2005, 1, 2),
        (2005, 2, 2),
        (2006, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(name, *columns):
        return values(all_queries()[name](spark, folder), *columns)

    jobs = [partial(run_query, *case.split()) for case in EXPECTED_RESULTS]
    return dict(zip(EXPECTED_RESULTS, run_concurrently(spark, jobs)))


@pytest.mark.parametrize("case", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(results, case):
    assert results[case] == EXPECTED_RESULTS[case]


def test_quality_checks_count_each_invalid_row_once(spark, tmp_path):
    invalid_tables = {
        "rentals": rows("rental_id staff_id", *[(n, 404) for n in (1, 2, 2, 3, 4)]),
        "films": rows(
            "film_id rating title", (1, "pg", "x" * 255), (2, "PG", "x" * 256)
        ),
    }
    folder = write_extracts(tmp_path, **TABLES | invalid_tables)

    foreign_key_violations, domain_violations = (
        values(all_queries()[name](spark, folder).where("violations > 0"))
        for name in ("check_foreign_keys", "check_domains")
    )

    assert foreign_key_violations == [
        ("rentals", "staff_id", 4),
        ("staff", "address_id", 1),
    ]
    assert domain_violations == [("films", "rating", 1), ("films", "title", 1)]


def test_occupancy_is_relative_to_anchor_dates(spark, folder):
    recent_df = occupancy_recent(spark, folder, months=1, anchor=date(2005, 3, 10))
    trend_df = occupancy_trend(
        spark, folder, [date(2005, 3, 10), date(2005, 1, 10)], months=1
    )

    assert values(recent_df, "film_id", "times_rented") == [(1, 0), (2, 1)]
    assert values(trend_df) == [
        (date(2005, 1, 10), "Action", 1, 1, 0, 0),
        (date(2005, 1, 10), "Comedy", 1, 0, 0, 1),
        (date(2005, 3, 10), "Action", 1, 0, 1, 0),
        (date(2005, 3, 10), "Comedy", 1, 1, 0, 0),
    ]
