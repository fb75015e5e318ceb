from datetime import date
from decimal import Decimal

import pytest

from reelmart.operators.loading import LoadCounts
from reelmart.settings import CALENDAR, DateRange
from reelmart.warehouse.storage import Warehouse
from tests.builders import make_minimal_tables, rows
from tests.support import values

JUNE, JULY = date(2005, 6, 11), date(2005, 7, 1)
ADDRESSES = rows(
    "address_id city country", (1, "Lyon", "France"), (2, "LYON", "France")
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_load_dates_inserts_only_missing_dates(warehouse):
    assert warehouse.load_dates(DateRange(JULY, JUNE)) == LoadCounts(0)
    assert warehouse.load_dates(
        DateRange(date(2004, 2, 29), date(2004, 3, 1))
    ) == LoadCounts(2)
    assert values(warehouse.dim_date.read()) == [
        (
            20040229,
            date(2004, 2, 29),
            29,
            2,
            "Février",
            1,
            2004,
            7,
            "Dimanche",
            True,
            False,
        ),
        (20040301, date(2004, 3, 1), 1, 3, "Mars", 1, 2004, 1, "Lundi", False, False),
    ]
    assert warehouse.load_dates(CALENDAR) == LoadCounts(1094)


def test_load_films_preserves_existing_rows_and_surrogate_keys(warehouse, make_source):
    columns = "film_id title categories"
    initial = make_source(films=rows(columns, (5, "OLD", ["B", "A"]), (6, "X", [])))
    updated = make_source(films=rows(columns, (5, "NEW", ["C"]), (6, "Y", ["A"])))

    load_counts = [
        warehouse.load_films(source.films) for source in (initial, updated, updated)
    ]

    assert load_counts == [LoadCounts(2), LoadCounts(1), LoadCounts(0)]
    assert values(
        warehouse.dim_film.read(), "film_key", "film_id", "category", "title"
    ) == [
        (1, 5, "A", "OLD"),
        (2, 5, "B", "OLD"),
        (3, 6, "A", "Y"),
    ]


def test_customer_scd2_tracks_only_city_country_and_segment(warehouse, make_source):
    columns = "customer_id address_id first_name"
    before = rows(
        columns, (1, 1, "MOVES"), (2, 1, "RENAMED"), (3, 1, "LEAVES"), (4, 1, "RENTS")
    )
    after = rows(
        columns, (1, 2, "MOVES"), (2, 1, "OTHER"), (4, 1, "RENTS"), (5, 1, "JOINS")
    )
    rentals = rows("rental_id customer_id", *((rental_id, 4) for rental_id in range(4)))
    updated_source = make_source(addresses=ADDRESSES, customers=after, rentals=rentals)
    warehouse.load_customers(make_source(addresses=ADDRESSES, customers=before), JUNE)

    assert warehouse.load_customers(updated_source, JULY) == LoadCounts(
        inserted=1, changed=2
    )
    assert warehouse.load_customers(updated_source, JULY) == LoadCounts()

    dim_columns = (
        "customer_key",
        "first_name",
        "segment",
        "is_current",
        "date_from",
        "date_to",
    )
    assert values(warehouse.dim_customer.read(), *dim_columns) == [
        (1, "MOVES", "Occasionnel", False, JUNE, date(2005, 6, 30)),
        (2, "RENAMED", "Occasionnel", True, JUNE, None),
        (3, "LEAVES", "Occasionnel", True, JUNE, None),
        (4, "RENTS", "Occasionnel", False, JUNE, date(2005, 6, 30)),
        (5, "MOVES", "Occasionnel", True, JULY, None),
        (6, "RENTS", "Régulier", True, JULY, None),
        (7, "JOINS", "Occasionnel", True, JULY, None),
    ]


@pytest.fixture
def changed_source(warehouse, make_source):
    """Load June, then return a source with rental 1 returned and paid again, and rental 2 now paid."""

    def make_snapshot(return_date, payments):
        rentals = rows(
            "rental_id return_date",
            (1, return_date),
            (2, "2005-06-02"),
            (3, "2005-06-02"),
        )
        payment_rows = rows("payment_id rental_id", *payments)
        return make_source(
            **make_minimal_tables(rentals=rentals, payments=payment_rows)
        )

    june_source = make_snapshot(None, [(1, 1), (2, 3)])
    warehouse.load_dimensions(june_source, JUNE, CALENDAR)
    warehouse.load_facts(june_source, JUNE)
    return make_snapshot("2005-06-20", [(1, 1), (2, 3), (3, 1), (4, 2)])


def read_stored_facts(warehouse):
    columns = ("rental_key", "payment_id", "late_fee", "is_returned")
    return values(warehouse.fact_rental.read(), *columns)


def test_load_facts_leaves_loaded_rentals_unchanged_and_retries_skipped(
    warehouse, changed_source
):
    assert warehouse.load_facts(changed_source, JULY) == LoadCounts(1)
    assert warehouse.load_facts(changed_source, JULY) == LoadCounts(0)

    assert read_stored_facts(warehouse) == [
        (1, 1, 7, False),
        (2, 2, 0, True),
        (3, 4, 0, True),
    ]


def test_refresh_upserts_open_rentals_without_rewriting_returned_partition(
    warehouse, changed_source
):
    parts_before = set(warehouse.fact_rental.state().parts)

    assert warehouse.refresh_facts(changed_source, JULY) == LoadCounts(
        inserted=2, changed=1
    )
    assert warehouse.refresh_facts(changed_source, JULY) == LoadCounts()

    late_fee = Decimal("16.00")
    assert read_stored_facts(warehouse) == [
        (1, 1, late_fee, True),
        (2, 2, 0, True),
        (3, 3, late_fee, True),
        (4, 4, 0, True),
    ]
    (unchanged_part,) = parts_before & set(warehouse.fact_rental.state().parts)
    assert unchanged_part.endswith("is_returned=true")


def test_refresh_skips_customers_missing_from_source(warehouse, changed_source):
    without_customers = changed_source.replace(
        customers=changed_source.customers.limit(0)
    )

    assert warehouse.refresh_facts(without_customers, JULY) == LoadCounts()
    assert read_stored_facts(warehouse) == [(1, 1, 7, False), (2, 2, 0, True)]
