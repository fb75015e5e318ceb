"""Recommend films that a customer's home store stocks and that they have not rented.

A film's score is its popularity at the store (``appeal``) times the customer's affinity for its
category (``liking``). Within a category, the ranking is therefore the same for all customers of a
store, so the best unseen films are at the top of a few ranked candidate pools (``shelf``). Only
those candidates are scored, and the result is still the exact top k.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from reelmart.functions.arrays import distinct_non_null
from reelmart.operators.joins import join_summary
from reelmart.operators.ordering import row_number_within
from reelmart.sources.entities import film_rentals, copies_with_film
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import store

NUM_RECOMMENDATIONS = 10

# Pseudo-count of rentals with the average category mix, added to smooth short customer histories.
_PREFERENCE_PRIOR = 3.0
# Weight of a store's expected rentals (at the chain-wide rate per copy) relative to actual rentals.
_CHAIN_WEIGHT = 1.0
# Candidate pools are joined in pages of this many films.
_PAGE_SIZE = 8
_STORE_POOL = "store"


class PreferenceModel(NamedTuple):
    """Film popularity per store (``appeal``) and category affinity per customer (``liking``)."""

    appeal: DataFrame
    liking: DataFrame


def recommend(
    source: Source, cut_off: date, output_dir: str, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Fit on rentals before ``cut_off``; write the model, recommendations and holdout hit count."""
    rentals = materialize(_aggregate_rental_history(source, cut_off))
    history = rentals.where(col("rentals") > 0)
    fitted = fit(source, history)
    model = PreferenceModel(
        *(
            store(table, f"{output_dir}/model/{name}")
            for name, table in fitted._asdict().items()
        )
    )
    recs = store(
        recommend_unseen_films(model, history, top_k), f"{output_dir}/recommendations"
    )
    holdout = (
        rentals.where("rented_later")
        .select("customer_id", "film_id", "rented_later")
        .distinct()
    )
    metrics = recs.join(holdout, ["customer_id", "film_id"], "left").agg(
        count_if(col("pos") == 1).alias("customers"),
        count("*").alias("recommendations"),
        count("rented_later").alias("hits"),
    )
    store(metrics, f"{output_dir}/quality")
    return recs


def fit(source: Source, history: DataFrame) -> PreferenceModel:
    """Estimate popularity from store and chain rentals, and affinity from each customer's rentals.

    Affinity is relative to a category that the customer has never rented, so it is at least 1.
    """
    store_films = (
        copies_with_film(source)
        .select("store_id", "film_id", "category", lit(1).alias("copies"))
        .unionByName(
            history.select("store_id", "film_id", "category", "rentals"),
            allowMissingColumns=True,
        )
        .groupBy("store_id", "film_id", "category")
        .agg(count("copies").alias("copies"), F.sum("rentals").alias("rentals"))
    )
    rates = store_films.groupBy("film_id").agg(
        (F.sum("rentals") / F.sum("copies")).alias("per_copy")
    )
    expected_rentals = col("per_copy") * col("copies")
    popularity = join_summary(store_films, rates.dropna(), ["film_id"]).select(
        "store_id",
        "film_id",
        "category",
        (coalesce("rentals", lit(0)) + _CHAIN_WEIGHT * expected_rentals).alias(
            "appeal"
        ),
    )

    categorised = history.where(col("category").isNotNull())
    share = F.sum("rentals") / categorised.agg(F.sum("rentals")).scalar()
    category_shares = categorised.groupBy("category").agg(share.alias("share"))
    counts = categorised.groupBy("customer_id", "category").agg(
        F.sum("rentals").alias("rentals")
    )
    affinity = join_summary(counts, category_shares, ["category"]).withColumn(
        "liking", 1 + col("rentals") / (_PREFERENCE_PRIOR * col("share"))
    )
    return PreferenceModel(
        popularity, affinity.select("customer_id", "category", "liking")
    )


def recommend_unseen_films(
    model: PreferenceModel, history: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's ``top_k`` films from their home store, excluding those already rented.

    Candidates come from the pool of each category that the customer has rented and, with an
    affinity of 1, from the store-wide pool. Each pool only needs to be searched to a depth of
    ``top_k`` plus the number of its films that the customer has already rented.
    """
    candidate_pools = row_number_within(
        model.appeal.select(
            "store_id", "film_id", "appeal", _explode_candidate_pools()
        ),
        ["store_id", "shelf"],
        [desc("appeal"), "film_id"],
        "place",
    ).withColumn("page", ceil(col("place") / _PAGE_SIZE))
    affinities = model.liking.select(
        "customer_id", _category_pool().alias("shelf"), "liking"
    )
    page_requests = (
        history.select(
            "customer_id",
            col("home_store_id").alias("store_id"),
            _explode_candidate_pools(),
        )
        .groupBy("customer_id", "store_id", "shelf")
        .agg((count("*") + top_k).alias("depth"))
        .join(affinities, ["customer_id", "shelf"], "left")
        .withColumn("page", explode(sequence(lit(1), ceil(col("depth") / _PAGE_SIZE))))
    )
    scored = (
        page_requests.join(candidate_pools, ["store_id", "shelf", "page"])
        .where(col("place") <= col("depth"))
        .join(history, ["customer_id", "film_id"], "left_anti")
        .groupBy("customer_id", "film_id")
        .agg(F.max(col("appeal") * coalesce("liking", lit(1.0))).alias("score"))
    )
    pos = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "film_id")
    )
    ranked = scored.select("customer_id", pos.alias("pos"), "film_id", "score")
    return ranked.where(col("pos") <= top_k)


def _aggregate_rental_history(source: Source, cut_off: date) -> DataFrame:
    """Count rentals before the cut-off per customer, store and film; flag any on or after it."""
    home_stores = source.customers.select(
        "customer_id", col("store_id").alias("home_store_id")
    )
    is_holdout = (col("rental_date") >= cut_off).alias("later")
    return (
        film_rentals(source, "customer_id", is_holdout)
        .groupBy("customer_id", "store_id", "film_id", "category")
        .agg(
            count_if(~col("later")).alias("rentals"),
            bool_or("later").alias("rented_later"),
        )
        .join(home_stores, "customer_id")
    )


def _category_pool() -> Column:
    return concat(lit("category "), "category")


def _explode_candidate_pools() -> Column:
    pools = distinct_non_null(array(lit(_STORE_POOL), _category_pool()))
    return explode(pools).alias("shelf")
