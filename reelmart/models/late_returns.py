"""Predict at checkout whether a rental will be returned late."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    to_date,
)

from reelmart.functions.dates import days_between, month_index
from reelmart.functions.rentals import days_kept
from reelmart.models import classifier
from reelmart.operators.joins import join_summary
from reelmart.operators.ordering import preceding_rows_window
from reelmart.sources.entities import film_rentals
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import store

# The allowed rental duration is capped at this many days when used as a feature.
_LONG_RENTAL_DAYS = 14


def predict(source: Source, cut_off: date, as_of: date, output_dir: str) -> DataFrame:
    """Train on rentals due before ``cut_off``, and score rentals made on or after it.

    A rental's label is final at the end of its due date, whether or not it has been returned.
    Selecting training examples by due date avoids both data leakage and a bias towards quick
    returns. The model, scores and evaluation metrics are written to ``output_dir``.
    """
    rentals = materialize(_rental_outcomes(source, as_of))
    features = _feature_columns()
    examples = materialize(
        join_summary(
            rentals, _customer_return_history(rentals), ["customer_id", "month"]
        )
        .withColumn("features", array(*features))
        .select("rental_id", "rental_day", "due_day", "is_late", "features")
    )
    model_dir = f"{output_dir}/model"
    train_df = examples.where(col("due_day") < cut_off)
    classifier.train(train_df, "is_late", len(features), model_dir)
    test_df = examples.where(col("rental_day") >= cut_off).drop("rental_day", "due_day")
    scored = classifier.score(test_df, "late_probability", model_dir)
    scored = store(scored, f"{output_dir}/scores")
    store(
        classifier.quality(scored, "is_late", "late_probability"),
        f"{output_dir}/quality",
    )
    return scored


def _rental_outcomes(source: Source, as_of: date) -> DataFrame:
    allowed = col("allowed_days")
    rental_day = to_date("rental_date")
    days_to_due = greatest(least(allowed, days_between(rental_day, lit(as_of))), lit(0))
    return film_rentals(source, "customer_id", "rental_date", "return_date").select(
        "rental_id",
        "customer_id",
        "allowed_days",
        rental_day.alias("rental_day"),
        month_index(rental_day).alias("month"),
        date_add(rental_day, days_to_due.cast("int")).alias("due_day"),
        (days_kept(as_of) > allowed).alias("is_late"),
    )


def _customer_return_history(rentals: DataFrame) -> DataFrame:
    """Return each customer's cumulative late and on-time counts as of the start of each month.

    Aggregating by month limits window partitions to a few dozen rows, even for the walk-in account.
    """
    events = array(
        struct("month", lit(None).cast("boolean").alias("is_late")),
        struct(month_index("due_day").alias("month"), "is_late"),
    )
    window = preceding_rows_window(["customer_id"], "month")
    outcomes = {"late": col("is_late"), "on_time": ~col("is_late")}
    return (
        rentals.select("customer_id", inline(events))
        .groupBy("customer_id", "month")
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
        .withColumns(
            {name: coalesce(F.sum(name).over(window), lit(0)) for name in outcomes}
        )
    )


def _feature_columns() -> list[Column]:
    capped_days = greatest(least("allowed_days", lit(_LONG_RENTAL_DAYS)), lit(0))
    num_outcomes = col("late") + col("on_time")
    late_log_odds = log((col("late") + 1) / (col("on_time") + 1))
    confidence = num_outcomes / (num_outcomes + 5)
    return [log1p(capped_days), late_log_odds, confidence]
