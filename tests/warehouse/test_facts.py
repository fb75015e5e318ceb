import re
from decimal import Decimal

from reelmart.analytics.queries import revenue_monthly
from reelmart.sources.extracts import read_extracts
from reelmart.warehouse.facts import build_rental_facts, build_source_lookups
from reelmart.warehouse.star import build_lazy_star
from tests import small_chain
from tests.support import LARGE_SCALE_CONF, get_final_plan, sample_dir, settings, values


def test_builds_expected_facts_for_small_chain(make_source):
    source = make_source(**small_chain.TABLES)

    facts_df = build_rental_facts(
        source, build_source_lookups(source), small_chain.AS_OF
    )

    columns = (
        "rental_id",
        "amount",
        "category",
        "rental_duration",
        "late_fee",
        "is_returned",
    )
    assert values(facts_df, *columns) == [
        (1, Decimal("3.99"), "Action", 4, 1, True),
        (2, Decimal("0.00"), "Comedy", 5, 0, True),
        (3, Decimal("0.99"), "Comedy", 9, 4, True),
        (3, Decimal("4.00"), "Comedy", 9, 4, True),
        (4, Decimal("2.99"), "Action", 10, 7, False),
    ]


def test_year_filter_pushes_down_date_and_rental_id_predicates(spark):
    plan = get_final_plan(revenue_monthly(spark, sample_dir("sf0.001"), year=2006))

    assert (
        "GreaterThanOrEqual(rental_date,2006-01-01T00:00), LessThan(rental_date,2007-01"
        in plan
    )
    assert "GreaterThanOrEqual(rental_id," in plan


def test_rentals_shuffle_three_times_with_late_fee_filter_before_customer_join(spark):
    with settings(spark, LARGE_SCALE_CONF):
        facts_df = build_lazy_star(
            read_extracts(spark, sample_dir("sf0.001"))
        ).fact_rental
        plan = (
            facts_df.where("late_fee > 0")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    plan_above_rentals_scan = plan[: plan.index("rentals.parquet")]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", plan_above_rentals_scan
    )
    assert shuffle_keys == ["customer_id", "inventory_id", "rental_id"]
    assert (
        "> 0.00"
        in plan_above_rentals_scan.partition("Exchange hashpartitioning(customer_id")[2]
    )
