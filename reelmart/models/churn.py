"""Predict churn for recently active customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from reelmart.models import classifier
from reelmart.sources.entities import distinct_rentals
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import store

# Length of the lookback and label windows. A customer is recently active if they rented in the
# window before the reference date, and churned if they did not rent in the window starting on it.
WINDOW_DAYS = 180


def predict(source: Source, cut_off: date, output_dir: str) -> DataFrame:
    """Score the customers who were recently active at ``cut_off``.

    The model is trained on a snapshot from one window earlier, whose labels are fully observed by
    the cut-off. The model, scores and evaluation metrics are written to ``output_dir``.
    """
    daily_rentals = materialize(
        distinct_rentals(source, "customer_id", to_date("rental_date").alias("day"))
        .groupBy("customer_id", "day")
        .count()
        .join(source.customers.select("customer_id"), "customer_id")
    )
    model_dir = f"{output_dir}/model"
    train_df = _build_examples(daily_rentals, cut_off - timedelta(days=WINDOW_DAYS))
    classifier.train(train_df, "churned", len(_feature_columns()), model_dir)
    scored = classifier.score(
        _build_examples(daily_rentals, cut_off), "churn_probability", model_dir
    )
    scored = store(scored, f"{output_dir}/scores")
    store(
        classifier.quality(scored, "churned", "churn_probability"),
        f"{output_dir}/quality",
    )
    return scored


def _build_examples(daily_rentals: DataFrame, reference_date: date) -> DataFrame:
    """Build features and churn labels for customers recently active as of ``reference_date``."""
    days_ago = datediff(lit(reference_date), "day")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, WINDOW_DAYS)
    customer_activity = daily_rentals.groupBy("customer_id").agg(
        F.sum(when(is_recent, col("count"))).alias("recent_rentals"),
        count_if(is_recent).alias("recent_days"),
        count_if(is_past).alias("active_days"),
        F.min(when(is_past, days_ago)).alias("quiet_days"),
        F.max(when(is_past, days_ago)).alias("tenure_days"),
        (~bool_or(days_ago.between(1 - WINDOW_DAYS, 0))).alias("churned"),
    )
    return customer_activity.where(col("recent_days") > 0).select(
        "customer_id",
        "recent_rentals",
        "churned",
        array(*_feature_columns()).alias("features"),
    )


def _feature_columns() -> list[Column]:
    mean_gap_days = (col("tenure_days") + 30) / col("active_days")
    return [
        log("recent_days"),
        log("active_days"),
        log(mean_gap_days),
        col("quiet_days") / WINDOW_DAYS,
        log1p(col("quiet_days") / mean_gap_days),
    ]
