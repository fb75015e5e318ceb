"""Build near-duplicate clusters from edges between groups of exact duplicates.

Exact duplicates are collapsed before any search, regardless of group size. Each group is a ``node``
whose ``first_id`` is the smallest ID in the group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from reelmart.operators.graphs import components
from reelmart.operators.joins import with_group_totals


def merge(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by edges (``a``, ``b``) and update each node's ``component``."""
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), col("a").alias("group")
    )
    roots = components(endpoints).withColumnRenamed("node", "component")
    merged = nodes.join(roots, "component", "left")
    return merged.withColumn("component", coalesce("root", "component")).drop("root")


def with_component_id(nodes: DataFrame, linked_nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the node's component.

    ``linked_nodes`` maps each ``node`` to its ``component`` and may omit isolated nodes.
    """
    members = linked_nodes.select("node", "component").join(
        nodes.select("node", "first_id"), "node"
    )
    component_ids = with_group_totals(
        members, ["component"], F.min("first_id").alias("component_id")
    )
    joined = nodes.join(component_ids.select("node", "component_id"), "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "first_id"))
