import pytest
from pyspark.sql import functions as F

from reelmart.plans.load import load_warehouse
from reelmart.warehouse.star import build_lazy_star
from reelmart.warehouse.storage import Warehouse, open_warehouse
from tests import small_chain
from tests.support import values


@pytest.fixture
def source(make_source):
    return make_source(**small_chain.TABLES)


def test_repeated_load_writes_nothing(spark, source, tmp_path):
    first_report_df = load_warehouse(source, Warehouse(spark, str(tmp_path)))
    files_before = sorted(tmp_path.rglob("*"))

    second_report_df = load_warehouse(source, Warehouse(spark, str(tmp_path)))

    assert [row.inserted for row in first_report_df.collect()] == [1096, 4, 3, 2, 5]
    assert set(values(second_report_df, "inserted", "versioned")) == {(0, 0)}
    assert sorted(tmp_path.rglob("*")) == files_before


def test_stored_facts_match_lazy_star_facts(spark, source):
    warehouse = open_warehouse(spark)
    lazy_facts_df = build_lazy_star(source).fact_rental

    load_warehouse(source, warehouse)

    measures = ("amount", "late_fee", "count_rental")
    grouped_facts = warehouse.star().fact_rental.groupBy(
        *lazy_facts_df.drop(*measures).columns
    )
    aggregated_df = grouped_facts.agg(*(F.sum(name).alias(name) for name in measures))
    assert values(aggregated_df, *lazy_facts_df.columns) == values(lazy_facts_df)


def test_restarted_load_matches_uninterrupted_load(spark, source, tmp_path):
    def run_load(failing_table=None):
        warehouse = Warehouse(spark, str(tmp_path))
        if failing_table:
            table = warehouse.tables()[failing_table]
            table.create()
            table.log.write_entry = lambda *_: 1 / 0
        load_warehouse(source, warehouse)

    def read_committed_tables():
        return [values(df) for df in Warehouse(spark, str(tmp_path)).star()]

    baseline_warehouse = open_warehouse(spark)
    load_warehouse(source, baseline_warehouse)
    expected = [values(df) for df in baseline_warehouse.star()]

    with pytest.raises(ZeroDivisionError):
        run_load("dim_customer")
    assert read_committed_tables() == [*expected[:2], [], [], []]
    with pytest.raises(ZeroDivisionError):
        run_load("fact_rental")
    assert read_committed_tables() == [*expected[:4], []]
    run_load()
    assert read_committed_tables() == expected
