"""Test that no task gets a whole hot key (a third of all rows), even without the recommended config."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from reelmart.analytics.countries import category_cells
from reelmart.analytics.spellings import compute_variant_totals
from reelmart.catalogue.edits import Catalogue
from reelmart.catalogue.text_index import TextIndex
from reelmart.plans.deliveries import DeliveryLoader
from reelmart.plans.refresh import MaterialisedReports
from reelmart.quality import audit, checks, ingest
from reelmart.quality.purge import purge
from reelmart.quality.renumber import renumber
from reelmart.reports.accounts import overdue_call_list
from reelmart.reports.settlement import BucketedTables
from reelmart.sources.extracts import read_extracts
from reelmart.sources.scratch import materialize
from reelmart.warehouse.drill_through import FactIndex
from reelmart.warehouse.facts import (
    paid_rentals,
    build_rental_facts,
    build_source_lookups,
)
from reelmart.warehouse.star import build_lazy_star
from reelmart.warehouse.storage import Warehouse
from tests.builders import make_minimal_tables, write_extracts
from tests.small_chain import AS_OF
from tests.support import (
    LARGE_SCALE_CONF,
    get_final_plan,
    largest_task_share,
    logged_shuffles,
    settings,
)

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    session = spark.newSession()
    tables = make_minimal_tables(rentals=[{}], payments=[{}], film_changes=[{}])
    source = read_extracts(
        session, write_extracts(tmp_path_factory.mktemp("one"), **tables)
    )
    n = col("n")

    def replicate(table, count, **overrides):
        df = source.table(table).withColumn("n", explode(sequence(lit(1), lit(count))))
        keyed_df = df.withColumns({df.columns[0]: xxhash64(n), **overrides})
        return materialize(keyed_df.drop("n").repartition(4))

    def make_skewed_key(key_range):
        return xxhash64(when(n % 3 == 0, 1).otherwise(n % key_range + 1))

    customer_id = make_skewed_key(500)
    rental_id = when(n % 3 != 1, make_skewed_key(ROW_COUNT))
    tables = source.replace(
        inventory=replicate("inventory", 500),
        customers=replicate("customers", 450),
        rentals=replicate(
            "rentals",
            ROW_COUNT,
            inventory_id=xxhash64(n % 500 + 1),
            customer_id=customer_id,
        ),
        payments=replicate(
            "payments", ROW_COUNT, rental_id=rental_id, customer_id=customer_id
        ),
        film_changes=replicate(
            "film_changes",
            ROW_COUNT,
            film_id=make_skewed_key(ROW_COUNT),
            op=lit("insert"),
        ),
    )
    with settings(session, LARGE_SCALE_CONF):
        yield tables


def country_cells(source):
    star = build_lazy_star(source)
    facts_df = source.rentals.selectExpr(
        "customer_id AS customer_key",
        "'Japan' AS customer_country",
        "'Noir' AS category",
        "1 AS count_rental",
        "1.00 AS amount",
        "0.00 AS late_fee",
    )
    versions_df = star.dim_customer.withColumn(
        "is_current", col("customer_id") % 2 == 0
    )
    return category_cells(
        star._replace(fact_rental=facts_df, dim_customer=materialize(versions_df))
    )


JOBS = {
    "facts": paid_rentals,
    "references": lambda source: checks.find_broken_references(
        source, "payments", "payment_id"
    ),
    "ingest": lambda source: ingest.validate_rows(source, "payments"),
    "reconciliation": audit.payment_outcomes,
    "overdue": lambda source: overdue_call_list(source, AS_OF),
    "countries": country_cells,
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_each_task_reads_under_a_quarter_of_a_shuffle(skewed, job):
    assert largest_task_share(job(skewed), at_least=1000) < 0.25


def test_fact_load_uses_aqe_skew_join_on_inventory_and_customer(skewed):
    facts_df = build_rental_facts(skewed, build_source_lookups(skewed), AS_OF)

    plan = get_final_plan(facts_df.select("payment_id"))

    for join_key in ("inventory_id", "customer_id"):
        assert f"(skew=true) [{join_key}" in plan


def deliver_and_report(source, path):
    warehouse = Warehouse(source.spark, path)
    DeliveryLoader(warehouse).load(1, source, AS_OF)
    MaterialisedReports(warehouse).refresh()
    FactIndex(source.spark, f"{path}/arranged").catch_up(warehouse)
    compute_variant_totals(warehouse.star()).collect()


def settle(source, path):
    tables = BucketedTables(source.spark, path)
    tables.store(source, lane_size=250)
    tables.settlement().collect()


def purge_and_renumber(source, path):
    tables = {
        table: source.table(table) for table in ("customers", "rentals", "payments")
    }
    customer_requests_df, rental_requests_df = (
        df.select(lit(name), df[0], F.hash(df[0])).toDF(
            "table_name", "row_id", "new_id"
        )
        for name, df in list(tables.items())[:2]
    )
    for job in (purge, renumber):
        job(tables, customer_requests_df.union(rental_requests_df), path)


def edit_and_search(source, path):
    catalogue = Catalogue(source.spark, path)
    index = TextIndex(source.spark, f"{path}/index")
    catalogue.start_from(source.films)
    catalogue.apply(source.film_changes, {"inventory": source.inventory})
    index.build(source.films)
    index.update(source.film_changes)
    index.rank(["alpha"]).collect()


@pytest.mark.parametrize(
    "job", [deliver_and_report, settle, purge_and_renumber, edit_and_search]
)
def test_write_jobs_do_not_shuffle_hot_key_to_single_task(skewed, tmp_path, job):
    with logged_shuffles(skewed.spark, tmp_path) as shuffles:
        job(skewed, str(tmp_path / "output"))

    assert shuffles.largest_share(at_least=ROW_COUNT // 4) < 0.3
