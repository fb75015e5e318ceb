"""Check dashboard metrics for the ``small_chain`` dataset against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from reelmart.analytics import countries, late_fees, measures, occupancy, revenue
from reelmart.plans.load import load_warehouse
from reelmart.sources.tables import store
from reelmart.warehouse.star import build_lazy_star
from reelmart.warehouse.storage import open_warehouse
from tests import small_chain
from tests.builders import rows
from tests.support import get_final_plan, values


@pytest.fixture
def star(make_source):
    return build_lazy_star(make_source(**small_chain.TABLES), small_chain.AS_OF)


def test_headline_figures(star):
    assert values(measures.headline_figures(star)) == [
        (Decimal("11.97"), 16, 5, 2, 4, 2)
    ]


def test_revenue_is_attributed_to_rental_month(star):
    monthly = revenue.aggregate_monthly_by_category(star)

    assert values(
        monthly, "month", "month_name", "category", "total_revenue", "nb_rentals"
    ) == [
        (5, "Mai", "Action", Decimal("3.99"), 1),
        (6, "Juin", "Comedy", Decimal("4.99"), 3),
        (8, "Août", "Action", Decimal("2.99"), 1),
    ]
    series = revenue.build_chart_series(monthly).where("category = 'Comedy'")
    assert values(series, "month", "revenue") == [(5, 0), (6, Decimal("4.99")), (8, 0)]


def test_pivot_has_one_column_per_category(spark, tmp_path):
    records = [(1, name, 2) for name in ("Misc. `Shorts`", "Noir", "noir", "total")]
    monthly = spark.createDataFrame(
        records, "month int, category string, total_revenue long"
    )

    pivoted = store(
        revenue.pivot_month_table(revenue.build_month_table(monthly)), str(tmp_path)
    )

    assert pivoted.columns[2:] == [
        "Misc. `Shorts`",
        "Noir",
        "noir (2)",
        "total (2)",
        "total",
    ]
    assert values(pivoted) == [(1, "Janvier", 2, 2, 2, 2, 8)]


def test_top_films_keep_ties_and_count_only_late_rentals(star):
    columns = ("title", "total_late_fees", "nb_rentals", "rnk")
    top_films = late_fees.get_top_films(star, ranks=1)
    ranking = late_fees.rank_films_by_store(
        star, late_fees.aggregate_fees_by_film(star.fact_rental)
    )

    assert values(top_films, *columns) == [("ALPHA", 8, 2, 1), ("BETA", 8, 2, 1)]
    assert values(ranking, *columns) == [("ALPHA", 8, 2, 1), ("BETA", 8, 3, 1)]
    assert "1, Partial" in get_final_plan(top_films)


def test_all_time_and_last_month_occupancy(star):
    columns = ("title", "category", "times_rented", "last_rental_date")
    recent = occupancy.compute_recent_occupancy(
        star, occupancy.count_daily_rentals(star), months=1
    )

    assert values(occupancy.compute_all_time_occupancy(star), *columns) == [
        ("ALPHA", "Action", 2, None),
        ("BETA", "Action", 0, None),
        ("BETA", "Comedy", 3, None),
        ("GAMMA", "Comedy", 0, None),
    ]
    assert values(recent.where("status = 'Loué'"), *columns) == [
        ("ALPHA", "Action", 1, date(2005, 8, 22))
    ]


def test_country_change_excludes_earlier_facts_from_current_country_revenue(
    spark, make_source
):
    warehouse = open_warehouse(spark)
    load_warehouse(make_source(**small_chain.TABLES), warehouse, small_chain.AS_OF)
    customers_in_japan = rows("customer_id address_id", (1, 2))
    updated_source = make_source(
        **small_chain.TABLES | {"customers": customers_in_japan}
    )

    warehouse.load_customers(updated_source, date(2005, 10, 1))

    assert values(countries.revenue(warehouse.star())) == [
        ("Japan", Decimal("7.98"), 3, 1)
    ]
    assert values(countries.compute_historical_revenue(warehouse.star())) == [
        ("France", Decimal("3.99"), 2, 1, 0, 0),
        ("Japan", Decimal("7.98"), 3, 1, Decimal("7.98"), 3),
    ]
