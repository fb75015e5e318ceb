from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart.reports import accounts, sales, stock
from reelmart.settings import AS_OF, DateRange
from tests import small_chain
from tests.builders import make_minimal_tables, rows
from tests.support import get_final_plan, values


@pytest.fixture
def source(make_source):
    return make_source(**small_chain.TABLES)


def test_sales_count_uncategorised_films_by_store_and_multi_category_films_in_full(
    source,
):
    assert values(sales.by_store(source), "store_id", "store", "total_sales") == [
        (1, "Lyon,France", Decimal("11.97")),
        (2, "Lyon,France", Decimal("0.99")),
    ]
    assert values(sales.by_category(source)) == [
        ("Action", Decimal("11.97")),
        ("Comedy", Decimal("4.99")),
    ]


def test_balances_exclude_overdue_fees_for_open_rentals(source):
    balances_df = accounts.balances(source, datetime(2005, 9, 1))

    assert values(balances_df, "customer_id", "balance") == [
        (1, Decimal("5.98")),
        (2, 0),
        (3, 0),
    ]


def test_customer_filter_is_pushed_down_to_scans(source):
    balance_df = accounts.balances(source, datetime(2005, 9, 1)).where(
        "customer_id = 2"
    )

    scans = [
        line for line in get_final_plan(balance_df).splitlines() if "FileScan" in line
    ]
    assert all(
        "EqualTo(customer_id,2)" in scan for scan in scans if "customer_id" in scan
    )


def test_reward_eligibility_requires_exceeding_both_thresholds(make_source):
    spending = {1: ["5.01", "5", "5", "5"], 2: ["5"] * 4, 3: ["9"] * 3, 404: ["9"] * 4}
    payments = [
        (customer_id, amount)
        for customer_id, amounts in spending.items()
        for amount in amounts
    ]
    source = make_source(
        customers=rows("customer_id", (1,), (2,), (3,)),
        payments=rows(
            "payment_id customer_id amount payment_date",
            *(
                (payment_id, *row, "2006-12-31 23:59:59")
                for payment_id, row in enumerate(payments)
            ),
        ),
    )

    eligible_df = accounts.reward_eligible_customers(source, AS_OF, 3, Decimal(20))

    assert values(eligible_df, "customer_id", "count_rewardees") == [(1, 2)]


@pytest.mark.parametrize(
    "thresholds", [(0, Decimal(20)), (3, Decimal(0)), (-1, Decimal(20))]
)
def test_reward_thresholds_must_be_positive(source, thresholds):
    with pytest.raises(ValueError, match="above zero"):
        accounts.reward_eligible_customers(source, AS_OF, *thresholds)


def test_copies_by_film_filters_by_film_or_store(source):
    assert values(stock.copies_by_film(source, True, store_id=1), "film_id") == [(2,)]
    assert values(stock.copies_by_film(source, False, film_id=1, store_id=1)) == [
        (1, 1, 1, 1)
    ]


@pytest.fixture
def double_booked(make_source):
    rentals = rows(
        "rental_id rental_date return_date",
        (1, "2005-06-01", "2005-06-03"),
        (1, "2005-06-01", "2005-06-03"),
        (2, "2005-06-02", "2005-06-03"),
        (3, "2005-06-03", "2005-06-02"),
        (4, "2005-06-05", None),
        (5, "2005-06-05", None),
        (6, "2005-06-06", "2005-06-07"),
    )
    return make_source(
        **make_minimal_tables(
            rentals=rentals, inventory=rows("inventory_id", (1,), (2,))
        )
    )


def test_holder_is_null_for_copy_with_two_open_rentals(double_booked):
    assert values(stock.holders(double_booked)) == [(1, None, 2), (2, None, 0)]


def test_overlaps_report_blocking_rental_with_latest_return(double_booked):
    overlaps_df = stock.find_overlapping_rentals(double_booked)

    assert values(overlaps_df, "rental_id", "blocking_rental_id") == [
        (2, 1),
        (5, 4),
        (6, 4),
    ]


def test_utilisation_counts_each_copy_once(double_booked):
    utilisation_df = stock.daily_utilisation(
        double_booked, DateRange(date(2005, 6, 2), date(2005, 6, 7))
    )

    assert [
        utilisation
        for _, utilisation in values(utilisation_df, "full_date", "utilisation")
    ] == [
        0.5,
        0,
        0,
        0.5,
        0.5,
        0.5,
    ]
