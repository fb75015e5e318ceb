"""Connected components and shortest distances for nodes linked by shared group membership.

A group of n members implies n^2 edges, which are never materialized. Values propagate from members
to their group and back instead, so the work is linear in the memberships even if one group holds a
third of them. Every loop runs until convergence and writes its state to shared scratch storage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from reelmart.operators.joins import join_summary, with_group_totals
from reelmart.sources.scratch import (
    IterationMaterializer,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

# Distances at which the search rewrites the memberships to drop nodes it has already expanded.
_PRUNING_DISTANCES = (5, 20, 80, 320)


def components(members: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node connected to it through shared ``group`` values.

    The result has ``node`` and ``root``, and omits nodes that are their own root. It uses the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations grows logarithmically with path length.
    """
    stars = with_group_totals(members, ["group"], F.min("node").alias("root"))
    edges = stars.where(col("node") != col("root")).select("node", "root").distinct()
    state = IterationMaterializer()
    edges, num_changed = state.advance(edges, F.count("*"))
    while num_changed:
        edges, num_changed = state.advance(
            _small_star(_large_star(edges)), count_if("moved")
        )
    return edges.select("node", "root")


def distances(members: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Compute the minimum number of shared-group hops from ``source_nodes`` to each reachable node.

    The result has ``node`` and ``distance``. Each level of the breadth-first search scans the
    memberships twice. Most nodes are reached early, so pruning them periodically keeps a long tail
    of iterations cheap.
    """
    spark = members.sparkSession
    scratch_path = new_scratch_path(spark, "distances")
    frontier = source_nodes.select("node")
    previous = source_nodes.select("node").limit(0)
    for distance in count():
        level = frontier.withColumn("distance", lit(distance))
        level, level_size = materialize_with_metrics(
            level, F.count("*"), folder=scratch_path
        )
        reader = spark.read.schema(level.schema).option("recursiveFileLookup", True)
        if not level_size:
            return reader.parquet(scratch_path)
        if distance in _PRUNING_DISTANCES:
            visited = reader.parquet(scratch_path).where(col("distance") < distance)
            members = materialize(members.join(visited, "node", "left_anti"))
        nodes = level.select("node")
        groups = members.join(nodes, "node", "left_semi").select("group").distinct()
        neighbours = join_summary(members, groups, ["group"]).select("node").distinct()
        # A neighbour is at most one level back, so earlier levels need not be excluded.
        frontier = neighbours.join(nodes.union(previous), "node", "left_anti")
        previous = nodes


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its root to that root's own minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    return join_summary(edges, min_roots, ["root"], "left").select(
        "node",
        coalesce("lower", "root").alias("root"),
        col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node to its minimum root only, and link its other roots to that root."""
    is_other_root = col("root") != col("lowest")
    return (
        with_group_totals(edges, ["node"], F.min("root").alias("lowest"))
        .groupBy(
            when(is_other_root, col("root")).otherwise(col("node")).alias("node"),
            col("lowest").alias("root"),
        )
        .agg(bool_or(col("moved") | is_other_root).alias("moved"))
    )
