"""Tests of held-out model quality on the largest sample, future data leakage and edge cases."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from reelmart.definitions import load_definition
from reelmart.models import churn, forecast, late_returns, queries
from reelmart.models.queries import CUT_OFF, FIRST_FORECAST_WEEK
from reelmart.settings import AS_OF
from reelmart.sources.extracts import read_extracts
from reelmart.sources.tables import read_stored
from tests.builders import make_minimal_tables, rows
from tests.support import assert_same_rows, connect_duckdb, sample_dir, values


def area_under_roc(labelled_scores):
    negatives = sorted(score for label, score in labelled_scores if not label)
    return fmean(
        (bisect_left(negatives, score) + bisect_right(negatives, score))
        / 2
        / len(negatives)
        for label, score in labelled_scores
        if label
    )


def test_late_returns_are_labelled_and_scored(spark, source_dir):
    scored_df = queries.late_return_model(spark, source_dir)

    labels_sql = f"""SELECT rental_id, days_kept > allowed_days AS is_late
                 FROM ({load_definition("film_rentals")}) WHERE rental_date >= '2006-07-01'"""
    assert_same_rows(
        scored_df.drop("late_probability"), connect_duckdb(source_dir), labels_sql
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in values(scored_df, "late_probability")
    )


def test_late_return_quality(spark, tmp_path):
    scored_df = queries.late_return_model(spark, sample_dir("sf0.1"), str(tmp_path))

    labelled_scores = values(scored_df, "is_late", "late_probability")
    report = read_stored(spark, f"{tmp_path}/late_returns/quality").first()
    assert area_under_roc(labelled_scores) >= 0.65
    assert (
        abs(fmean(probability - is_late for is_late, probability in labelled_scores))
        <= 0.08
    )
    assert report.area_under_roc == pytest.approx(
        area_under_roc(labelled_scores), abs=1e-3
    )


def test_late_return_scores_ignore_future_returns(spark, messy_dir, tmp_path):
    source = read_extracts(spark, messy_dir)
    snapshot_date = CUT_OFF + timedelta(days=100)
    known_return_date = when(col("return_date") < snapshot_date, col("return_date"))
    past_rentals_df = source.rentals.where(col("rental_date") < snapshot_date)

    def score_rentals(rentals_df):
        snapshot = source.replace(rentals=rentals_df)
        scored_df = late_returns.predict(snapshot, CUT_OFF, AS_OF, str(tmp_path))
        return dict(values(scored_df, "rental_id", "late_probability"))

    snapshot_scores = score_rentals(
        past_rentals_df.withColumn("return_date", known_return_date)
    )
    current_scores = score_rentals(source.rentals)

    assert snapshot_scores and snapshot_scores == pytest.approx(
        {rental: current_scores[rental] for rental in snapshot_scores}
    )


def test_churn_is_labelled_and_scored(spark, source_dir):
    scored_df = queries.customer_churn_model(spark, source_dir)

    labels_sql = """SELECT customer_id,
                       count(DISTINCT rental_id) FILTER (day BETWEEN -180 AND -1) AS recent_rentals,
                       NOT bool_or(day BETWEEN 0 AND 179) AS churned
                FROM (SELECT *, rental_date::DATE - DATE '2006-07-01' AS day FROM rentals)
                JOIN customers USING (customer_id) GROUP BY ALL HAVING recent_rentals > 0"""
    assert_same_rows(
        scored_df.drop("churn_probability"), connect_duckdb(source_dir), labels_sql
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in values(scored_df, "churn_probability")
    )


def test_churn_meets_auc_threshold_without_data_leakage(spark, tmp_path):
    source = read_extracts(spark, sample_dir("sf0.1"))
    snapshot = source.replace(
        rentals=source.rentals.where(col("rental_date") < CUT_OFF)
    )

    scored_df, snapshot_scored_df = (
        churn.predict(tables, CUT_OFF, str(tmp_path)) for tables in (source, snapshot)
    )

    assert area_under_roc(values(scored_df, "churned", "churn_probability")) >= 0.62
    columns = ("customer_id", "churn_probability")
    assert dict(values(snapshot_scored_df, *columns)) == pytest.approx(
        dict(values(scored_df, *columns))
    )


def test_forecast_covers_eight_weeks_per_store(spark, source_dir):
    forecast_df = queries.store_revenue_forecast(spark, source_dir)

    actuals_sql = f"""SELECT store_id, week_start, coalesce(sum(amount), 0) AS actual_revenue
                  FROM (
                      SELECT store_id,
                             DATE '2006-11-06' + unnest(range(0, 56, 7))::INT AS week_start
                      FROM stores
                  ) LEFT JOIN (
                      SELECT *, date_trunc('week', payment_date)::DATE AS week_start
                      FROM ({load_definition("copy_payments")})
                  ) USING (store_id, week_start) GROUP BY ALL"""
    assert_same_rows(
        forecast_df.drop("forecast_revenue"), connect_duckdb(source_dir), actuals_sql
    )
    assert all(
        0 <= revenue < math.inf
        for (revenue,) in values(forecast_df, "forecast_revenue")
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, tmp_path):
    source = read_extracts(spark, sample_dir("sf0.1"))
    past_payments_df = source.payments.where(col("payment_date") < FIRST_FORECAST_WEEK)

    snapshot_forecast_df = forecast.forecast(
        source.replace(payments=past_payments_df), FIRST_FORECAST_WEEK, str(tmp_path)
    )
    forecast_df = forecast.forecast(source, FIRST_FORECAST_WEEK, str(tmp_path))

    report = read_stored(spark, f"{tmp_path}/quality").first()
    assert report.absolute_error <= 0.95 * float(report.naive_error)
    assert [row[3] for row in values(snapshot_forecast_df)] == pytest.approx(
        [row[3] for row in values(forecast_df)]
    )


def test_chain_forecast_uses_prior_year_seasonality_or_stays_flat():
    last_year = {week: 100.0 if week < -53 else 200.0 for week in range(-60, -8)}
    recent = dict.fromkeys(range(-8, 0), 225.0)

    assert forecast.forecast_chain_totals(last_year | recent, 2) == [400, 400]
    assert forecast.forecast_chain_totals(recent, 2) == [225, 225]


def test_late_return_model_learns_from_customer_history(make_source, tmp_path):
    days = [datetime(2005, 1, 1) + timedelta(days=20 * step) for step in range(36)]
    rental_events = [(customer, day) for customer in range(6) for day in days]
    rentals = rows(
        "rental_id customer_id rental_date return_date",
        *(
            (n, customer, day, day + timedelta(days=9 * (customer % 2)))
            for n, (customer, day) in enumerate(rental_events)
        ),
    )
    source = make_source(**make_minimal_tables(rentals=rentals * 2))

    scored_df = late_returns.predict(source, CUT_OFF, AS_OF, str(tmp_path))

    assert area_under_roc(values(scored_df, "is_late", "late_probability")) == 1


def test_one_time_customers_are_predicted_to_churn(make_source, tmp_path):
    days = [datetime(2005, 1, 1) + timedelta(days=20 * step) for step in range(36)]
    rental_events = [
        *((customer, day) for customer in range(5) for day in days),
        *enumerate(days, 100),
    ]
    source = make_source(
        customers=rows("customer_id", *{(customer,) for customer, _ in rental_events}),
        rentals=rows(
            "rental_id customer_id rental_date",
            *((n, *event) for n, event in enumerate(rental_events)),
        ),
    )

    scored_df = churn.predict(source, CUT_OFF, str(tmp_path))

    assert area_under_roc(values(scored_df, "churned", "churn_probability")) == 1


def test_models_default_to_50_percent_probability_without_history(
    make_source, tmp_path
):
    rentals = rows("rental_id rental_date", (1, "2006-06-30"), (2, "2006-08-01"))
    source = make_source(**make_minimal_tables(rentals=rentals))

    assert values(late_returns.predict(source, CUT_OFF, AS_OF, str(tmp_path))) == [
        (2, True, 0.5)
    ]
    assert values(churn.predict(source, CUT_OFF, str(tmp_path))) == [(1, 1, False, 0.5)]


def test_store_with_only_old_revenue_gets_small_nonzero_forecast(make_source, tmp_path):
    source = make_source(
        stores=rows("store_id", (1,), (2,)),
        inventory=rows("inventory_id store_id", (1, 1), (2, 2)),
        rentals=rows("rental_id inventory_id", (1, 1), (2, 2)),
        payments=rows(
            "payment_id rental_id payment_date",
            (1, 1, "2004-06-01"),
            (2, 2, "2006-11-01"),
        ),
    )

    forecast_df = forecast.forecast(source, FIRST_FORECAST_WEEK, str(tmp_path), weeks=1)

    (_, inactive_forecast), (_, active_forecast) = values(
        forecast_df, "store_id", "forecast_revenue"
    )
    assert 0 < inactive_forecast < active_forecast / 100
