"""Cluster customers by the category distribution of their rentals."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform,
)

from reelmart.operators.joins import join_summary
from reelmart.operators.ordering import number_rows
from reelmart.sources.entities import film_rentals
from reelmart.sources.extracts import Source
from reelmart.sources.schemas import columns
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import store

NUM_CLUSTERS = 8
MIN_RENTALS = 4


def cluster_customers(
    source: Source, output_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on the category shares of customers with at least ``MIN_RENTALS`` rentals.

    Profiles are sparse vectors, so any number of categories is supported. Each cluster's size and
    non-zero mean category shares are written to ``output_dir``.
    """
    counts = materialize(_rentals_by_category(source))
    index, dimensions = number_rows(
        counts.select("category").distinct(), ["category"], "index", 0
    )
    profiles = materialize(_build_profiles(join_summary(counts, index, ["category"])))
    assignments = _assign_clusters(profiles, dimensions, k)
    store(_summarise_clusters(assignments), f"{output_dir}/clusters")
    return assignments.select("customer_id", "rental_count", "cluster_id")


def _rentals_by_category(source: Source) -> DataFrame:
    return (
        film_rentals(source, "customer_id")
        .where(col("category").isNotNull())
        .groupBy("customer_id", "category")
        .count()
        .join(source.customers.select("customer_id"), "customer_id")
    )


def _build_profiles(counts: DataFrame) -> DataFrame:
    """Return each customer's ``rental_count`` and their ``shares``, sorted by category index."""
    entries = sort_array(collect_list(struct("index", "category", "count")))
    shares = transform(
        "entries",
        lambda e: e.withField("share", e["count"] / col("rental_count")).dropFields(
            "count"
        ),
    )
    return (
        counts.groupBy("customer_id")
        .agg(F.sum("count").alias("rental_count"), entries.alias("entries"))
        .where(col("rental_count") >= MIN_RENTALS)
        .select("customer_id", "rental_count", shares.alias("shares"))
    )


def _assign_clusters(profiles: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Add ``cluster_id``. k-means needs two distinct points; with fewer, all rows get cluster 0."""
    (has_distinct_profiles,) = profiles.agg(F.min("shares") != F.max("shares")).first()
    if not has_distinct_profiles:
        return profiles.withColumn("cluster_id", lit(0))
    feature_vector = _sparse_vector(
        dimensions, col("shares.index"), col("shares.share")
    )
    features_df = profiles.withColumn("features", feature_vector)
    # The block solver, which Spark would pick for many categories, fails with fewer than k points.
    estimator = KMeans(k=k, maxIter=100, tol=1e-3, seed=1, solver="row")
    return (
        estimator.setPredictionCol("cluster_id").fit(features_df).transform(features_df)
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since Spark has no built-in for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    udt_struct = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(udt_struct)), columns(vector=VectorUDT()))["vector"]


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster_id").agg(count("*").alias("size"))
    mean_shares = collect_list(struct("category", col("shares") / col("size")))
    return (
        assignments.select("cluster_id", inline("shares"))
        .groupBy("cluster_id", "category")
        .agg(F.sum("share").alias("shares"))
        .join(cluster_sizes, "cluster_id")
        .groupBy("cluster_id", "size")
        .agg(map_from_entries(sort_array(mean_shares)).alias("mean_profile"))
    )
