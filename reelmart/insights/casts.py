"""Analysis of the co-star graph, which connects actors who appear in the same film."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from reelmart.operators.graphs import distances
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize


def compute_degrees_of_separation(source: Source) -> DataFrame:
    """Compute each actor's shortest-path distance to the most credited one; null if unreachable."""
    cast_edges = materialize(
        source.film_actors.join(source.actors, "actor_id", "left_semi")
        .join(source.films, "film_id", "left_semi")
        .select(col("film_id").alias("group"), col("actor_id").alias("node"))
    )
    actors = source.actors.select(col("actor_id").alias("node"))
    credit_counts = actors.join(cast_edges.groupBy("node").count(), "node", "left")
    actor_distances = distances(
        cast_edges, credit_counts.orderBy(desc_nulls_last("count"), "node").limit(1)
    )
    centre_actor_id = (
        actor_distances.where(col("distance") == 0).select("node").scalar()
    )
    return actors.join(actor_distances, "node", "left").select(
        col("node").alias("actor_id"),
        centre_actor_id.alias("centre_actor_id"),
        col("distance").alias("separation"),
    )
