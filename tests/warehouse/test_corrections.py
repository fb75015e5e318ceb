"""Tests for warehouse restatement, erasure and adoption on the ``small_chain`` dataset."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.analytics import countries
from reelmart.plans.load import load_warehouse
from reelmart.settings import BusinessRules
from reelmart.warehouse import corrections
from reelmart.warehouse.adoption import AdoptionError, adopt
from reelmart.warehouse.storage import Warehouse
from tests import small_chain
from tests.builders import rows
from tests.support import values

NEXT_DAY = date(2005, 9, 2)

# A synthetic external warehouse that already contains the first rental in small_chain.
DELIVERED_TABLES = {
    "dim_date": [],
    "dim_film": rows(
        "film_key film_id title category rating language rental_duration",
        (70, 1, "ALPHA", "Action", "G", "Kelmic", 3),
    ),
    "dim_customer": rows(
        "customer_key customer_id first_name last_name city country segment date_from",
        (80, 1, "ANN", "LEE", "Oslo", "Norway", "Occasionnel", "2005-01-01"),
    ),
    "dim_store": rows(
        "store_key store_id address city country manager_name",
        (90, 1, "1 Pier", "Lyon", "France", "ANN"),
    ),
    "fact_rental": rows(
        "rental_key date_key film_key customer_key store_key rental_id inventory_id"
        " rental_duration amount",
        (500, 20050524, 70, 80, 90, 1, 1, 4, "3.99"),
    ),
}


@pytest.fixture
def source(make_source):
    return make_source(**small_chain.TABLES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def write_delivered_tables(output_dir: Path, **overrides: list[dict]) -> str:
    for table, records in (DELIVERED_TABLES | overrides).items():
        (output_dir / table).write_text(
            "".join(f"{json.dumps(record)}\n" for record in records)
        )
    return str(output_dir)


def test_restate_updates_fees_and_customer_versions_idempotently(source, warehouse):
    load_warehouse(
        source, warehouse, small_chain.AS_OF, rules=BusinessRules(Decimal("0.50"), 3, 9)
    )
    original_star = warehouse.star()
    new_rules = BusinessRules(Decimal("1.25"), 1, 3)

    first_run, rerun = (
        corrections.restate(warehouse, source, new_rules, NEXT_DAY) for _ in "12"
    )

    assert [list(run.values()) for run in (first_run, rerun)] == [
        [(0, 2), (0, 4)],
        [(0, 0), (0, 0)],
    ]
    assert values(corrections.compare_restatement(original_star, warehouse.star())) == [
        (1, "Régulier", "Fidèle", NEXT_DAY, Decimal("0.50"), Decimal("1.25"), 1),
        (2, "Régulier", "Fidèle", NEXT_DAY, Decimal("7.50"), Decimal("18.75"), 3),
        (3, "Occasionnel", "Occasionnel", small_chain.AS_OF, 0, 0, 0),
    ]
    assert values(countries.category_cells(warehouse.star())) == []
    assert countries.category_cells(warehouse.star(), current_only=False).count() == 4


def test_erase_removes_customer_name_from_all_files(make_source, warehouse):
    addresses = small_chain.TABLES["addresses"]
    customers = rows("customer_id first_name", (1, "GONE"), (2, "BACK"))
    warehouse.load_customers(
        make_source(addresses=addresses, customers=customers), small_chain.AS_OF
    )
    history = rows(
        "customer_id op", (1, "delete"), (1, "delete"), (2, "delete"), (404, "delete")
    )
    updated_source = make_source(customers=customers[1:], customer_history=history)
    deleted_ids = corrections.get_deleted_customer_ids(updated_source)

    results = [corrections.erase(warehouse, deleted_ids, NEXT_DAY) for _ in "12"]

    assert results == [((0, 1), []), ((0, 0), [])]
    columns = ("customer_key", "first_name", "is_current", "date_to")
    assert values(warehouse.dim_customer.read(), *columns) == [
        (1, "", False, small_chain.AS_OF),
        (2, "BACK", True, None),
    ]
    for path in Path(warehouse.path).rglob("*.parquet"):
        assert "GONE" not in pq.ParquetFile(path).read()["first_name"].to_pylist()


def test_load_after_adoption_continues_surrogate_keys_without_duplicates(
    source, warehouse, tmp_path
):
    adopt(warehouse, write_delivered_tables(tmp_path))

    load_warehouse(source, warehouse, small_chain.AS_OF, refresh=True)

    columns = (
        "rental_key",
        "rental_id",
        "payment_id",
        "film_key",
        "customer_country",
        "late_fee",
    )
    assert values(warehouse.fact_rental.read(), *columns) == [
        (500, 1, None, 70, "Norway", 0),
        (501, 2, 2, 72, "France", 0),
        (502, 3, 3, 72, "Japan", 4),
        (503, 3, 4, 72, "Japan", 4),
        (504, 4, 5, 70, "Japan", 7),
    ]
    with pytest.raises(AdoptionError, match="already holds facts"):
        adopt(warehouse, str(tmp_path))


@pytest.mark.parametrize(
    ("stores", "problem"),
    [
        (DELIVERED_TABLES["dim_store"] * 2, "store_key 90 more than once"),
        ([], "store_key 90, which dim_store lacks"),
        (
            [DELIVERED_TABLES["dim_store"][0] | {"store_id": "one"}],
            "invalid, for example in store_id",
        ),
    ],
)
def test_adopt_rejects_invalid_star_schema(warehouse, tmp_path, stores, problem):
    with pytest.raises(AdoptionError, match=problem):
        adopt(warehouse, write_delivered_tables(tmp_path, dim_store=stores))

    assert not Path(warehouse.path).exists()
