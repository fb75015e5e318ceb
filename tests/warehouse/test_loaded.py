import pytest
from pyspark.sql.functions import expr

from reelmart.plans.load import load_warehouse
from reelmart.settings import AS_OF
from reelmart.sources import layers
from reelmart.sources.scratch import materialize
from reelmart.warehouse.loaded import LoadedRentalIndex
from reelmart.warehouse.storage import Warehouse
from tests.builders import make_minimal_tables, rows
from tests.support import logged_shuffles, values

HISTORY_SIZE = 64_000


@pytest.fixture
def chain(spark, make_source):
    """Return a factory for sources of a given size, where every 1000th rental has inventory_id 2."""

    def build_source(rental_count: int, unpaid: str = "false", copies: int = 1):
        inventory = rows("inventory_id", (1,), (2,))[:copies]
        source = make_source(
            **make_minimal_tables(rentals=[{}], payments=[{}], inventory=inventory)
        )
        ids_df = spark.range(rental_count, numPartitions=2)
        inventory_id = expr("if(id % 1000 = 0, 2L, 1L)")
        overrides = {
            "rental_id": ids_df.id,
            "payment_id": ids_df.id,
            "inventory_id": inventory_id,
        }

        def replicate(df, row_ids_df):
            return materialize(
                row_ids_df.crossJoin(df).withColumns(overrides).select(df.columns)
            )

        payments_df = replicate(source.payments, ids_df.where(f"NOT ({unpaid})"))
        return source.replace(
            rentals=replicate(source.rentals, ids_df), payments=payments_df
        )

    return build_source


def test_incremental_load_does_not_shuffle_or_read_existing_facts(
    spark, chain, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    load_warehouse(chain(HISTORY_SIZE, unpaid="id IN (7, 8)"), warehouse)
    assert (
        warehouse.load_facts(chain(HISTORY_SIZE, unpaid="id = 7"), AS_OF).inserted == 1
    )
    source = chain(HISTORY_SIZE + 10, copies=2)
    fact_files = {
        path: path.read_bytes() for path in tmp_path.glob("fact_rental/**/*.parquet")
    }

    # Temporarily corrupt the stored fact files so the load fails if it reads them.
    for path in fact_files:
        path.write_bytes(b"spoiled")
    with logged_shuffles(spark, tmp_path) as shuffles:
        load_counts = Warehouse(spark, str(tmp_path)).load_facts(source, AS_OF)
    for path, content in fact_files.items():
        path.write_bytes(content)

    assert load_counts.inserted == 1 + HISTORY_SIZE // 1000 + 10
    assert shuffles.rows() < HISTORY_SIZE / 16
    facts_df = Warehouse(spark, str(tmp_path)).fact_rental.read()
    assert values(facts_df, "rental_id") == list(zip(range(HISTORY_SIZE + 10)))


def test_stale_or_compacted_index_does_not_cause_duplicates(
    spark, chain, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "DEEPEST", 1)
    warehouse = Warehouse(spark, str(tmp_path))
    load_warehouse(chain(100), warehouse)
    warehouse.load_facts(chain(200), AS_OF)
    with monkeypatch.context() as patch:
        patch.setattr(LoadedRentalIndex, "catch_up", lambda _: None)
        warehouse.load_facts(chain(300), AS_OF)

    inserted_counts = [
        warehouse.load_facts(chain(400, copies=2), AS_OF).inserted for _ in range(2)
    ]

    assert inserted_counts == [101, 0]
    assert values(warehouse.fact_rental.read(), "rental_id") == list(zip(range(400)))


def test_rental_is_reloaded_after_its_facts_are_deleted(spark, chain, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_warehouse(chain(100), warehouse)
    warehouse.load_facts(chain(200), AS_OF)
    facts_df = warehouse.fact_rental.read()
    warehouse.fact_rental.merge(
        facts_df.limit(0), "rental_key", facts_df.where("rental_id = 50")
    )

    assert warehouse.load_facts(chain(200), AS_OF).inserted == 1
