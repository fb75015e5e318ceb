from datetime import datetime
from decimal import Decimal

from reelmart.definitions import load_definition
from reelmart.reports.settlement import BucketedTables
from reelmart.settings import AS_OF
from reelmart.sources.extracts import read_extracts
from tests.builders import make_minimal_tables, rows
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_final_plan,
    sample_dir,
    values,
)


def test_new_session_joins_bucketed_tables_without_shuffle(spark, tmp_path):
    source_dir = sample_dir("sf0.001")
    output_path = str(tmp_path / "it's matched")
    BucketedTables(spark, output_path).store(
        read_extracts(spark, source_dir), buckets=5
    )

    tables = BucketedTables(spark.newSession(), output_path)

    results = {"rental_settlement": tables.settlement()}
    results["paid_rental_measures"] = tables.paid_measures(AS_OF)
    for name, result_df in results.items():
        assert assert_same_rows(
            result_df, connect_duckdb(source_dir), load_definition(name)
        )
        assert "Exchange" not in get_final_plan(result_df)
    assert spark.sql("SHOW TABLES LIKE 'reelmart_*'").isEmpty()


def test_payments_of_skewed_rental_are_split_across_buckets(spark, messy_dir, tmp_path):
    tables = BucketedTables(spark, str(tmp_path))

    tables.store(read_extracts(spark, messy_dir), buckets=12, lane_size=10)

    payments_df = spark.read.parquet(*map(str, tmp_path.glob("*/payments.parquet")))
    counts_by_file_df = (
        payments_df.where("rental_id = 4")
        .groupBy(payments_df["_metadata.file_name"])
        .count()
    )
    row_counts = [count for _, count in values(counts_by_file_df)]
    assert sum(row_counts) > payments_df.count() / 5
    assert max(row_counts) < sum(row_counts) / 3
    assert_same_rows(
        tables.settlement(),
        connect_duckdb(messy_dir),
        load_definition("rental_settlement"),
    )
    measures_df = tables.paid_measures(AS_OF)
    assert_same_rows(
        measures_df, connect_duckdb(messy_dir), load_definition("paid_rental_measures")
    )
    assert "Exchange" not in get_final_plan(measures_df)


def test_covered_at_is_last_time_running_total_reached_charge(
    spark, make_source, tmp_path
):
    by_rental = {
        1: [(1, "2.99"), (2, "-1.00"), (3, "1.00"), (4, "5.00")],
        2: [(1, "2.99"), (2, "-2.99"), (2, "2.99")],
        3: [(1, "9.99"), (1, "-9.00")],
        5: [(1, "2.99")],
    }
    payments = [
        (key, datetime(2005, 6, day), amount)
        for key in by_rental
        for day, amount in by_rental[key]
    ]
    payment_rows = (
        (payment_id, *payment) for payment_id, payment in enumerate(payments)
    )
    tables = BucketedTables(spark, str(tmp_path))
    extracts = make_minimal_tables(
        rentals=rows(
            "rental_id return_date", (1, "2005-06-06"), (2, None), (3, None), (4, None)
        ),
        payments=rows("payment_id rental_id payment_date amount", *payment_rows),
    )

    tables.store(make_source(**extracts))

    assert values(
        tables.settlement(), "rental_id", "charge", "status", "covered_at"
    ) == [
        (1, Decimal("4.99"), "over", datetime(2005, 6, 4)),
        (2, Decimal("2.99"), "settled", datetime(2005, 6, 1)),
        (3, Decimal("2.99"), "short", None),
        (4, Decimal("2.99"), "unpaid", None),
        (5, None, "unknown", None),
    ]
