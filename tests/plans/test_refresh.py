from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from reelmart.analytics import countries, measures
from reelmart.plans.load import load_warehouse
from reelmart.plans.refresh import MaterialisedReports
from reelmart.settings import BusinessRules
from reelmart.sources import layers
from reelmart.warehouse import corrections
from reelmart.warehouse.storage import Warehouse
from tests import small_chain
from tests.builders import rows
from tests.support import values


def assert_equals_a_full_recomputation(warehouse):
    reports_df = MaterialisedReports(warehouse).read()
    star = warehouse.star()
    column_mapping = {"total_rentals": "nb_rentals", "total_customers": "nb_customers"}
    recomputed_reports = {
        "kpis": measures.headline_figures(star).withColumnsRenamed(column_mapping),
        "revenue_by_country": countries.revenue(star),
        "country_category": countries.category_cells(star),
    }
    for name, expected_df in recomputed_reports.items():
        assert values(
            reports_df.where(col("report") == name), *expected_df.columns
        ) == values(expected_df)


def test_refresh_reflects_address_change_refund_and_new_fee(
    spark, make_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "DEEPEST", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    tables = dict(small_chain.TABLES)
    load_warehouse(make_source(**tables), warehouse, small_chain.AS_OF)
    assert MaterialisedReports(warehouse).refresh()
    assert_equals_a_full_recomputation(warehouse)
    initial_fact_files = {
        path: path.read_bytes() for path in tmp_path.glob("fact_rental/**/*.parquet")
    }

    tables["customers"] = rows("customer_id address_id", (1, 2), (2, 2))
    tables["payments"] = tables["payments"] + rows(
        "payment_id rental_id amount", (7, 5, "4.99")
    )
    load_warehouse(make_source(**tables), warehouse, date(2005, 9, 2))
    # Corrupt the initial load's fact files to verify that the incremental refresh does not read them.
    for path in initial_fact_files:
        path.write_bytes(b"spoiled")
    assert MaterialisedReports(warehouse).refresh()
    for path, content in initial_fact_files.items():
        path.write_bytes(content)
    assert_equals_a_full_recomputation(warehouse)
    assert ("France",) not in values(MaterialisedReports(warehouse).read(), "country")

    tables["payments"] = tables["payments"] + rows(
        "payment_id rental_id amount", (8, 3, "-4.00")
    )
    load_warehouse(make_source(**tables), warehouse, date(2005, 9, 9), refresh=True)
    assert MaterialisedReports(warehouse).refresh()
    assert not MaterialisedReports(warehouse).refresh()
    assert_equals_a_full_recomputation(warehouse)

    incremental_rows = values(MaterialisedReports(warehouse).read())
    assert MaterialisedReports(warehouse).refresh(rebuild=True)
    assert values(MaterialisedReports(warehouse).read()) == incremental_rows


def test_refresh_reflects_erasure_and_restatement(spark, make_source, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    source = make_source(**small_chain.TABLES)
    load_warehouse(source, warehouse, small_chain.AS_OF)
    MaterialisedReports(warehouse).refresh()

    corrections.erase(
        warehouse, source.customers.where("customer_id = 2"), date(2005, 9, 2)
    )
    assert MaterialisedReports(warehouse).refresh()
    assert_equals_a_full_recomputation(warehouse)

    corrections.restate(
        warehouse, source, BusinessRules(Decimal("2.50"), 2, 3), date(2005, 9, 3)
    )
    assert MaterialisedReports(warehouse).refresh()
    assert_equals_a_full_recomputation(warehouse)
