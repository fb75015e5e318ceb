from datetime import date
from decimal import Decimal

import pytest

from reelmart.plans.deliveries import DeliveryLoader, _merge_backlog
from reelmart.plans.load import load_warehouse
from reelmart.settings import BusinessRules
from reelmart.sources import layers
from reelmart.sources.extracts import read_extracts
from reelmart.warehouse.storage import Warehouse, open_warehouse
from tests import small_chain
from tests.support import logged_shuffles, values, make_wide_rows

FIRST_DAY = date(2005, 9, 1)
SECOND_DAY = date(2005, 9, 11)


def fail(*_):
    raise OSError("stopped on purpose")


def test_backlog_resolves_late_arriving_rows_across_failure_and_replay(
    spark, make_source, tmp_path
):
    def make_delivery(**ids_by_table):
        all_tables = small_chain.TABLES
        subsets = {
            table: [all_tables[table][n - 1] for n in ids]
            for table, ids in ids_by_table.items()
        }
        return make_source(**all_tables | subsets)

    def load_delivery(delivery_number, source, load_date, inject_failure=False):
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.fact_rental.read = fail
        if inject_failure:
            warehouse.fact_rental.append = fail
        return DeliveryLoader(warehouse).load(
            delivery_number, source, load_date, rules=BusinessRules(regular_from=3)
        )

    first_delivery = make_delivery(
        rentals=[1, 3, 3, 5], payments=[1, 3, 5], films=[2], stores=[1]
    )
    second_delivery = make_delivery(
        rentals=[2, 3, 4, 5], payments=[2, 3, 4], films=[1, 3, 4], stores=[2]
    )

    load_delivery(1, first_delivery, FIRST_DAY)
    with pytest.raises(OSError):
        load_delivery(2, second_delivery, SECOND_DAY, inject_failure=True)
    backlog_df = DeliveryLoader(Warehouse(spark, str(tmp_path))).backlog("rentals")
    assert values(backlog_df, "rental_id") == [(1,), (5,)]
    load_delivery(2, second_delivery, SECOND_DAY)
    replay_report_df = load_delivery(2, second_delivery, SECOND_DAY)

    warehouse = Warehouse(spark, str(tmp_path))
    assert set(values(replay_report_df, "inserted", "versioned")) == {(0, 0)}
    assert values(DeliveryLoader(warehouse).progress()) == [
        (1, 1, 2, 1, Decimal("3.99"), 1, 0),
        (2, 2, 2, 1, 0, 0, 0),
        (3, 1, 1, 1, Decimal("0.99"), 4, 1),
        (4, 2, 2, 1, Decimal("2.99"), 17, 0),
        (5, 1, None, 0, 0, 0, 0),
    ]
    current_customers_df = warehouse.dim_customer.read().where(
        "is_current AND customer_id < 3"
    )
    assert values(current_customers_df, "customer_id", "segment") == [
        (1, "Régulier"),
        (2, "Occasionnel"),
    ]


def test_full_extracts_loaded_as_deliveries_match_standard_loads(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(layers, "DEEPEST", 1)
    current_source = read_extracts(spark, messy_dir)
    previous_source = current_source.replace(
        rentals=current_source.rentals.where("rental_id % 4 > 0"),
        payments=current_source.payments.where("payment_id % 3 > 0"),
        films=current_source.films.where("film_id % 5 > 0"),
    )
    standard_warehouse = open_warehouse(spark)
    delivery_warehouse = open_warehouse(spark)

    for number, (source, load_date) in enumerate(
        [(previous_source, FIRST_DAY), (current_source, SECOND_DAY)]
    ):
        expected_df = load_warehouse(source, standard_warehouse, load_date)
        assert values(
            DeliveryLoader(delivery_warehouse).load(number, source, load_date)
        ) == values(expected_df)
    DeliveryLoader(delivery_warehouse).load(2, current_source, SECOND_DAY)

    assert list(map(values, delivery_warehouse.star())) == list(
        map(values, standard_warehouse.star())
    )
    with pytest.raises(ValueError, match="came from no delivery"):
        DeliveryLoader(standard_warehouse).load(0, current_source, SECOND_DAY)


def test_merge_backlog_shuffles_only_redelivered_rows(spark, tmp_path):
    delivered_df = make_wide_rows(spark, 10_000)
    backlog_df = spark.range(-1, 1).selectExpr("id", "'waiting' AS text")

    with logged_shuffles(spark, tmp_path) as shuffles:
        merged_rows = values(
            _merge_backlog(delivered_df.union(make_wide_rows(spark, 100)), backlog_df)
        )

    assert merged_rows == [
        (-1, "waiting", False),
        *((n, text, n > 0) for n, text in values(delivered_df)),
    ]
    assert shuffles.bytes < 10_000 * 32
