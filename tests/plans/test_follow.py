from datetime import date
from decimal import Decimal

import pytest

from reelmart.plans import capture
from reelmart.plans.follow import diff_facts, apply_change_feeds
from reelmart.plans.load import load_warehouse
from reelmart.plans.refresh import MaterialisedReports
from reelmart.sources.extracts import read_extracts
from reelmart.sources.literals import literal_rows
from reelmart.sources.scratch import materialize
from reelmart.warehouse import corrections
from reelmart.warehouse.drill_through import FactIndex
from reelmart.warehouse.facts import build_rental_facts, build_source_lookups
from reelmart.warehouse.storage import Warehouse, open_warehouse
from tests import small_chain
from tests.builders import rows
from tests.plans.test_refresh import assert_equals_a_full_recomputation
from tests.support import values

NEXT_DAY = date(2005, 9, 2)


def build_change_feeds(old_source, new_source):
    def diff_table(table):
        return capture.diff_rows(
            old_source.table(table).distinct(), new_source.table(table).distinct()
        )

    return {
        table: materialize(diff_table(table))
        for table in ("rentals", "payments", "inventory")
    }


def fail(*_):
    raise OSError("stopped on purpose")


def test_applying_change_feeds_matches_initial_load_facts(spark, messy_dir):
    new_source = read_extracts(spark, messy_dir)

    def mutate_table(table, **overrides):
        df = new_source.table(table).distinct()
        bucket_expr = f"pmod(hash({df.columns[0]}), 12)"
        column_exprs = {
            column: f"if({bucket_expr} = {bucket}, {overrides[column]}, {column}) AS {column}"
            for bucket, column in enumerate(overrides, 1)
        }
        mutated_df = df.where(f"{bucket_expr} > 0").selectExpr(
            *(column_exprs.get(c, c) for c in df.columns)
        )
        return materialize(mutated_df)

    old_source = new_source.replace(
        rentals=mutate_table(
            "rentals", return_date="NULL", customer_id="1", inventory_id="1"
        ),
        payments=mutate_table("payments", amount="-amount", rental_id="5"),
        inventory=mutate_table("inventory", store_id="1", film_id="1"),
    )
    new_source = new_source.replace(
        rentals=new_source.rentals.where("rental_id % 9 != 2"),
        payments=new_source.payments.where("payment_id % 7 != 2"),
    )
    warehouse = open_warehouse(spark)
    load_warehouse(old_source, warehouse, small_chain.AS_OF)
    before_df = warehouse.fact_rental.read()

    counts_df = apply_change_feeds(
        new_source, build_change_feeds(old_source, new_source), warehouse, NEXT_DAY
    )

    expected_df = materialize(
        build_rental_facts(new_source, build_source_lookups(new_source), NEXT_DAY)
    ).drop("customer_key")
    # A fact is retained while its payment and rental exist, even if an initial load would now skip it.
    matched_payments_df = new_source.payments.join(
        new_source.rentals, "rental_id", "left_semi"
    )
    retained_df = before_df.join(
        matched_payments_df, ["payment_id", "rental_id"], "left_semi"
    )
    retained_df = retained_df.join(expected_df, "payment_id", "left_anti").select(
        expected_df.columns
    )
    after_df = warehouse.fact_rental.read()
    assert values(after_df, *expected_df.columns) == values(
        expected_df.union(retained_df)
    )
    changed_df = diff_facts(before_df, after_df).where("change_kind != 'unchanged'")
    assert values(changed_df.groupBy("change_kind").count()) == values(counts_df)


def test_reports_and_fact_index_stay_consistent_across_failure_and_replay(
    spark, make_source, tmp_path
):
    tables = small_chain.TABLES
    path = str(tmp_path / "warehouse")
    payment_values = [(1, 1, "2.99"), (3, 3, "0.99"), (5, 4, "2.99"), (7, 5, "4.99")]
    corrected_payments = rows("payment_id rental_id amount", *payment_values)
    moved_customers = rows("customer_id address_id", (1, 2))
    old_source = make_source(**tables)
    new_source = make_source(
        **tables | {"payments": corrected_payments, "customers": moved_customers}
    )
    warehouse, fact_index = Warehouse(spark, path), FactIndex(
        spark, str(tmp_path / "arranged")
    )
    load_warehouse(old_source, warehouse, small_chain.AS_OF)
    MaterialisedReports(warehouse).refresh()
    assert fact_index.catch_up(warehouse) == 5
    corrections.erase(
        warehouse, literal_rows(spark, [(2,)], "struct<customer_id:long>"), NEXT_DAY
    )
    feeds = build_change_feeds(old_source, new_source)
    facts_before = values(warehouse.fact_rental.read())

    warehouse.fact_rental.append = fail
    with pytest.raises(OSError):
        apply_change_feeds(new_source, feeds, warehouse, NEXT_DAY)
    warehouse = Warehouse(spark, path)
    assert values(warehouse.fact_rental.read()) == facts_before
    counts = [
        values(apply_change_feeds(new_source, feeds, warehouse, NEXT_DAY))
        for _ in range(2)
    ]

    assert counts[0] == [("deleted", 2), ("inserted", 1), ("updated", 1)]
    assert counts[1] == [("deleted", 0), ("inserted", 0), ("updated", 0)]
    columns = ("rental_key", "payment_id", "amount", "late_fee", "customer_country")
    first_customer_facts = [
        (1, 1, Decimal("2.99"), 1, "France"),
        (6, 7, Decimal("4.99"), 0, "Japan"),
    ]
    erased_customer_facts = [
        (3, 3, Decimal("0.99"), 4, "Japan"),
        (5, 5, Decimal("2.99"), 7, "Japan"),
    ]
    facts_df = warehouse.fact_rental.read()
    assert values(facts_df, *columns) == sorted(
        first_customer_facts + erased_customer_facts
    )
    MaterialisedReports(warehouse).refresh()
    assert_equals_a_full_recomputation(warehouse)
    assert [fact_index.catch_up(warehouse) for _ in range(2)] == [5, 0]
    assert (
        values(fact_index.find("customer_id", 1).facts, *columns)
        == first_customer_facts
    )
