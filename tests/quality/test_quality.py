from pyspark.sql.functions import col

from reelmart.plans.load import load_warehouse
from reelmart.quality import audit, checks, ingest
from reelmart.warehouse.storage import open_warehouse
from tests import small_chain
from tests.builders import make_minimal_tables, rows
from tests.support import values


def test_lookup_key_check_counts_rows_and_distinct_missing_parents(spark):
    def make_table(columns, *records):
        return spark.sql(f"SELECT * FROM VALUES {', '.join(records)} AS t({columns})")

    tables = {
        "country": make_table("country_id", "(1)"),
        "city": make_table("city_id, country_id", "(1, 1)", "(2, 9)"),
        "address": make_table("city_id", "(1)", "(2)", "(7)", "(7)", "(8)"),
        "language": make_table("language_id", "(1)", "(1)"),
        "film": make_table(
            "film_id, language_id, original_language_id", "(1, 1, NULL)", "(2, 1, 5)"
        ),
        "category": make_table("category_id", "(1)"),
        "film_category": make_table("film_id, category_id", "(2, 1)", "(3, 1)"),
    }

    assert values(checks.validate_lookup_keys(tables)) == [
        ("address", "city_id", 5, 3, 2),
        ("city", "country_id", 2, 1, 1),
        ("film", "language_id", 2, 0, 0),
        ("film", "original_language_id", 1, 1, 1),
        ("film_category", "category_id", 2, 0, 0),
        ("film_category", "film_id", 2, 1, 1),
    ]


def test_required_field_check_counts_nulls_and_blanks_in_distinct_rows(make_source):
    actor_rows = [
        (1, None, "LEE"),
        (1, None, "LEE"),
        (2, "", "  "),
        (3, None, "\t"),
        (4, "ANN", ""),
    ]
    actors_df = make_source(
        actors=rows("actor_id first_name last_name", *actor_rows)
    ).actors

    assert values(checks.validate_required_fields({"actors": actors_df})) == [
        ("actors", "actor_id", 4, 0, 0),
        ("actors", "first_name", 4, 2, 1),
        ("actors", "last_name", 4, 0, 2),
        ("actors", "last_update", 4, 0, 0),
    ]


def test_unique_key_check_flags_rows_differing_only_in_null_position(make_source):
    addresses = rows("address2 postal_code", (None, "7"), (None, "7"), ("7", None))
    source = make_source(addresses=addresses)

    violations_df = checks.validate_unique_keys(source).where("violations > 0")

    assert values(violations_df) == [("addresses", "address_id", 2, 1)]


def test_ingest_quarantines_with_reasons_and_keeps_child_rows(
    spark, make_source, tmp_path
):
    customers = rows(
        "customer_id address_id first_name", (1, 404, "A" * 46), (2, 1, " as is ")
    )
    source = make_source(**make_minimal_tables(customers=customers, rentals=[{}, {}]))

    for _ in range(2):
        report_df = ingest.ingest(source, str(tmp_path))

    assert values(
        report_df.where("table_name IN ('customers', 'rentals', 'actors')")
    ) == [
        ("actors", 0, 0, 0, 0),
        ("customers", 2, 0, 1, 1),
        ("rentals", 2, 1, 0, 1),
    ]
    quarantined_df = ingest.quarantined(spark, str(tmp_path), "customers")
    assert values(quarantined_df, "customer_id", "broken_rules") == [
        (1, ("first_name", "address_id"))
    ]
    accepted = ingest.read_accepted(spark, str(tmp_path))
    assert values(accepted.customers) == values(
        source.customers.where("customer_id = 2")
    )


def test_audit_detects_injected_integrity_violations(spark, make_source):
    warehouse = open_warehouse(spark)
    load_warehouse(make_source(**small_chain.TABLES), warehouse)
    baseline_star = warehouse.star()
    corrupted_star = baseline_star._replace(
        dim_date=baseline_star.dim_date.where("month <> 5"),
        dim_film=baseline_star.dim_film.where("film_id <> 2"),
        dim_store=baseline_star.dim_store.union(baseline_star.dim_store),
        dim_customer=baseline_star.dim_customer.withColumn(
            "is_current", col("customer_id") != 1
        ),
    )

    assert values(
        audit.audit_warehouse_integrity(baseline_star).where("violations > 0")
    ) == [("fact_rental", "repeated_rental", 1)]
    assert values(
        audit.audit_warehouse_integrity(corrupted_star).where("violations > 0")
    ) == [
        ("dim_customer", "one_current", 1),
        ("dim_store", "primary_key", 2),
        ("fact_rental", "closed_version", 2),
        ("fact_rental", "date_key", 1),
        ("fact_rental", "film_key", 3),
        ("fact_rental", "repeated_rental", 1),
    ]


def test_reconciliation_lists_excluded_payments(make_source):
    monthly_df, excluded_df = audit.reconcile_payments(
        make_source(**small_chain.TABLES)
    )

    assert values(monthly_df, "outcome", "nb_payments") == [
        ("loaded", 5),
        ("no_category", 1),
    ]
    assert values(excluded_df, "payment_id", "outcome") == [(6, "no_category")]
