"""Tests for streaming jobs. Each job is recreated for every input batch to simulate a restart."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.settings import BusinessRules
from reelmart.streaming import film_text, ledger, payments, segments, stock, unpaid
from reelmart.streaming.jobs import read_inbox
from reelmart.warehouse.storage import Warehouse
from tests import small_chain
from tests.builders import make_minimal_tables, rows, write_table
from tests.support import LARGE_SCALE_CONF, logged_shuffles, settings, values


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write input rows and run a job, simulating a crash after the batch write to force a replay."""

    def run_job(make_job, **tables):
        for table, records in tables.items():
            (tmp_path / table).mkdir(exist_ok=True)
            write_table(tmp_path / table / f"{uuid4().hex}.parquet", table, records)
        streams = [read_inbox(spark, str(tmp_path), table) for table in tables]
        failing_job = make_job(*streams)

        def write_then_crash(batch_df, batch_id):
            failing_job.apply(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            replace(failing_job, apply=write_then_crash).catch_up()
        restarted_job = make_job(*streams)
        restarted_job.catch_up()
        return restarted_job.result()

    return run_job


def test_fact_load_deduplicates_payments(spark, deliver, make_source, output):
    source = make_source(**small_chain.TABLES)
    payment_rows = small_chain.TABLES["payments"]

    def make_job(stream):
        return payments.fact_load(
            stream, source, Warehouse(spark, output), small_chain.AS_OF
        )

    deliver(make_job, payments=payment_rows[3:] * 2)
    facts_df = deliver(make_job, payments=payment_rows[:4])

    assert values(facts_df, "rental_key", "payment_id", "film_key", "late_fee") == [
        (1, 4, 3, 4),
        (2, 5, 1, 7),
        (3, 1, 1, 1),
        (4, 2, 3, 0),
        (5, 3, 3, 4),
    ]
    assert values(payments.read_skipped_payments(spark, output)) == [
        (6, 6, Decimal("0.99"))
    ]


def test_fact_load_uses_configured_daily_fee(spark, deliver, make_source, output):
    source = make_source(**small_chain.TABLES)
    rules = BusinessRules(daily_fee=Decimal("2.50"))

    def make_job(stream):
        warehouse = Warehouse(spark, output)
        return payments.fact_load(stream, source, warehouse, small_chain.AS_OF, rules)

    facts_df = deliver(make_job, payments=small_chain.TABLES["payments"][3:])

    assert values(facts_df, "payment_id", "late_fee") == [
        (4, 10),
        (5, Decimal("17.50")),
    ]


def test_fact_load_shuffles_only_rentals_referenced_by_batch(
    spark, make_source, output, tmp_path
):
    payment_rows = [(n, n) for n in range(0, 5000, 250)]
    rentals = rows("rental_id", *zip(range(5000)))
    tables = make_minimal_tables(
        rentals=rentals, payments=rows("payment_id rental_id", *payment_rows)
    )
    source = make_source(**tables)
    job = payments.fact_load(source.payments, source, Warehouse(spark, output))

    with settings(spark, LARGE_SCALE_CONF), logged_shuffles(
        spark, tmp_path
    ) as shuffle_metrics:
        job.apply(job.rows, 0)

    assert values(job.result(), "payment_id", "rental_id") == payment_rows
    assert shuffle_metrics.rows() < 1000


def test_late_arriving_payments_update_monthly_revenue_exactly_once(
    deliver, make_source, output
):
    source = make_source(**small_chain.TABLES)
    payment_rows = small_chain.TABLES["payments"]

    def make_job(stream):
        return payments.monthly_revenue(stream, source, output)

    assert values(
        deliver(make_job, payments=payment_rows[3:]), "month", "nb_rentals"
    ) == [(6, 1), (8, 1)]
    assert values(
        deliver(make_job, payments=payment_rows[3:]), "month", "nb_rentals"
    ) == [(6, 1), (8, 1)]
    assert values(deliver(make_job, payments=payment_rows[:4])) == [
        (2005, 5, "Action", Decimal("3.99"), 1),
        (2005, 6, "Comedy", Decimal("4.99"), 3),
        (2005, 8, "Action", Decimal("2.99"), 1),
    ]


def test_late_arriving_rentals_backdate_tier_start(deliver, output):
    def make_job(stream):
        return segments.customer_segments(stream, output)

    def make_rentals(*days):
        return rows(
            "rental_id rental_date", *((day, datetime(2005, 6, day)) for day in days)
        )

    assert values(deliver(make_job, rentals=make_rentals(20, 21, 22, 23, 23))) == [
        (1, 4, "Régulier", datetime(2005, 6, 23), None)
    ]
    assert values(
        deliver(make_job, rentals=make_rentals(*range(1, 9), *range(23, 30)))
    ) == [(1, 18, "Fidèle", datetime(2005, 6, 4), datetime(2005, 6, 21))]


def test_customer_segments_use_configured_thresholds(spark, deliver, output):
    def make_job(stream):
        return segments.customer_segments(
            stream, output, BusinessRules(regular_from=2, loyal_from=3)
        )

    rentals = rows(
        "rental_id rental_date", *((day, datetime(2005, 6, day)) for day in range(1, 5))
    )

    assert values(deliver(make_job, rentals=rentals)) == [
        (1, 4, "Fidèle", datetime(2005, 6, 2), datetime(2005, 6, 3))
    ]
    with pytest.raises(ValueError, match="lower top tier"):
        segments.read_customer_segments(
            spark, output, BusinessRules(regular_from=2, loyal_from=4)
        )


def test_late_arriving_rental_updates_stock_for_subsequent_days(
    deliver, make_source, output
):
    inventory_df = make_source(inventory=[{}]).inventory
    columns = "rental_id inventory_id rental_date return_date"
    first_batch = rows(
        columns, (2, 1, "2005-06-02", "2005-06-03"), (3, 404, "2005-06-02", None)
    )

    def make_job(stream):
        return stock.store_stock(stream, inventory_df, output)

    deliver(make_job, rentals=first_batch)
    assert values(
        deliver(
            make_job, rentals=first_batch + rows(columns, (1, 1, "2005-06-01", None))
        )
    ) == [
        (1, date(2005, 6, 1), 1, 0, 1),
        (1, date(2005, 6, 2), 1, 0, 2),
        (1, date(2005, 6, 3), 0, 1, 1),
    ]


def test_payment_settles_rental_regardless_of_arrival_order(deliver, output):
    def make_job(rental_stream, payment_stream):
        return unpaid.unpaid_rentals(rental_stream, payment_stream, output)

    def make_rentals(*ids):
        return rows(
            "rental_id rental_date",
            *((rental_id, "2005-06-01 12:00") for rental_id in ids),
        )

    def make_payments(*records):
        return rows("rental_id payment_date", *records)

    early_payments = make_payments(
        (3, "2005-06-01 12:00"), (1, "2005-06-01 11:59"), (None, "2005-06-01 12:00")
    )
    late_payments = make_payments(
        (2, "2005-06-02 12:00"), (2, "2005-06-02 13:00"), (1, "2005-06-02 12:00:01")
    )

    assert values(
        deliver(make_job, rentals=make_rentals(1, 2), payments=early_payments),
        "rental_id",
    ) == [(1,), (2,)]
    assert values(
        deliver(make_job, rentals=make_rentals(3, 4), payments=late_payments),
        "rental_id",
    ) == [(1,), (4,)]
    assert values(
        deliver(make_job, rentals=make_rentals(2, 4), payments=[]), "rental_id"
    ) == [(1,), (4,)]


def test_stale_changes_do_not_overwrite_newer_updates_or_deletes(
    deliver, make_source, output
):
    films_df = make_source(films=rows("film_id", (1,), (2,), (3,))).films
    columns = "seq op film_id title"

    def make_job(stream):
        return film_text.film_text_sync(stream, films_df, output)

    deliver(
        make_job,
        film_changes=rows(columns, (8, "update", 1, "NEW"), (9, "delete", 2, None)),
    )
    late_changes = rows(
        columns,
        (-1, "update", 1, "OLD"),
        (2, "update", 2, "OLD"),
        (3, "insert", 4, "NEW"),
    )

    assert values(deliver(make_job, film_changes=late_changes), "film_id", "title") == [
        (1, "NEW"),
        (3, "ALPHA"),
        (4, "NEW"),
    ]


def test_ledger_buffers_returns_and_payments_until_checkout_arrives(
    deliver, make_source, output
):
    source = make_source(**small_chain.TABLES)
    columns = "rental_id rental_date inventory_id customer_id return_date"
    return_messages = rows(columns, (1, None, None, None, "2005-06-06"))
    checkout_messages = rows(
        columns, (1, "2005-06-01", 1, 2, None), (2, "2005-08-30", 3, 1, None)
    )
    payment_rows = rows(
        "payment_id rental_id amount",
        (1, 1, "2.99"),
        (2, 1, "-1.00"),
        (3, None, "9.99"),
    )

    def make_job(message_stream, payment_stream):
        return ledger.rental_ledger(
            message_stream, payment_stream, source, output, small_chain.AS_OF
        )

    assert (
        values(
            deliver(
                make_job, rental_messages=return_messages, payments=payment_rows[:1]
            )
        )
        == []
    )
    assert values(
        deliver(make_job, rental_messages=checkout_messages * 2, payments=payment_rows)
    ) == [
        (1, 2, 1, 1, 2, Decimal("1.99"), True, 5, 2),
        (2, 1, 3, 2, 0, 0, False, 2, 0),
    ]
