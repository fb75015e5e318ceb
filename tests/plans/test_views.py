import re
from datetime import date
from decimal import Decimal

import pytest

from reelmart.definitions import load_definition
from reelmart.plans.load import load_warehouse
from reelmart.plans.views import query_warehouse, register_source_views
from reelmart.sources.extracts import read_extracts
from reelmart.warehouse.storage import open_warehouse
from tests import small_chain
from tests.support import assert_same_rows, connect_duckdb, get_final_plan, values


@pytest.fixture(scope="module")
def star(spark, messy_dir):
    warehouse = open_warehouse(spark)
    load_warehouse(read_extracts(spark, messy_dir), warehouse)
    return warehouse.star()


@pytest.mark.parametrize(
    ("view", "query"),
    [
        ("v_revenue_monthly_category", "revenue_monthly_view"),
        ("v_top_films_late_fee", "late_fee_ranking"),
        ("v_country_category", "country_category"),
        ("v_occupancy_rate", "film_occupancy"),
    ],
)
def test_warehouse_views_match_reference_sql(star, messy_dir, view, query):
    view_df = query_warehouse(star, f"SELECT * FROM {view}").drop(
        "store_key", "film_key"
    )

    assert assert_same_rows(view_df, connect_duckdb(messy_dir), load_definition(query))


def test_yearly_view_prunes_partitions_by_year(star):
    plan = get_final_plan(
        query_warehouse(star, "SELECT * FROM v_revenue_monthly_category")
    )

    assert "PartitionFilters: [isnotnull(rental_year" in plan


def test_bound_parameters_prevent_sql_injection(star):
    query = "SELECT DISTINCT title FROM dim_film WHERE title = ?"

    assert values(query_warehouse(star, query, ["O'HARA-LI"])) == [("O'HARA-LI",)]
    # Simulate a SQL injection attempt.
    assert values(query_warehouse(star, query, ["' OR '1' = '1"])) == []


def test_inventory_balance_and_rewards_sql_functions(spark, make_source):
    register_source_views(make_source(**small_chain.TABLES), as_of=date(2005, 7, 15))
    expected_by_query = {
        "SELECT inventory_in_stock(1), inventory_in_stock(2)": [(False, True)],
        "SELECT inventory_held_by_customer(1), inventory_held_by_customer(2)": [
            (2, None)
        ],
        "SELECT * FROM film_in_stock(2, 1)": [(2,)],
        "SELECT * FROM film_in_stock(1, 1)": [],
        "SELECT * FROM film_not_in_stock(1, 1)": [(1,)],
        "SELECT get_customer_balance(1, TIMESTAMP_NTZ '2005-09-01')": [
            (Decimal("5.98"),)
        ],
        "SELECT get_customer_balance(3, TIMESTAMP_NTZ '2005-09-01')": [(0,)],
        "SELECT customer_id, count_rewardees FROM rewards_report(2, 5)": [(2, 1)],
    }

    assert {
        query: values(spark.sql(query)) for query in expected_by_query
    } == expected_by_query
    with pytest.raises(Exception, match="above zero"):
        spark.sql("SELECT * FROM rewards_report(0, 20)").collect()


def test_customer_balance_per_rental_uses_only_equi_joins(spark, messy_dir):
    register_source_views(read_extracts(spark, messy_dir))
    query_template = "SELECT rental_id, {} AS balance FROM rentals r"
    reference_subquery = f"""(
        SELECT coalesce(sum(rent + overdue - paid), 0)::DECIMAL(18, 2)
        FROM ({load_definition("account_postings")}) p
        WHERE p.customer_id = r.customer_id AND posted_at <= rental_date
    )"""

    balances_df = spark.sql(
        query_template.format("get_customer_balance(customer_id, rental_date)")
    )

    assert assert_same_rows(
        balances_df,
        connect_duckdb(messy_dir),
        query_template.format(reference_subquery),
    )
    assert not re.search("Cartesian|NestedLoop", get_final_plan(balances_df))
