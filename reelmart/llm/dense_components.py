"""Refine components with saturated neighbour lists using exact comparisons.

A saturated list contains only nodes from its own component, so it can omit links both within and
out of that component. Each such *dense* component is compared with the vectors that list one of its
members as a neighbour. Other dense components list none, so all are partitioned into cells, and a
second NN-descent over the cell pivots finds adjacent cells. The triangle inequality prunes most
candidates.
"""

from dataclasses import replace
from math import acos, cos, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from reelmart.llm import vector_kernels
from reelmart.llm.classes import merge
from reelmart.llm.nn_descent import NNDescent
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.vector_joins import (
    count_neighbours,
    find_matched_candidates,
    with_cosine_similarity,
)
from reelmart.llm.vector_kernels import CODE_BITS, SKETCH_ERROR
from reelmart.operators.joins import join_summary, with_group_totals
from reelmart.sources.scratch import materialize, materialize_with_metrics

# Number of hyperplanes that partition a component's peripheral members into cells.
_CELL_BITS = 16
# Tolerance that prevents rounding errors from pruning a valid link.
_MARGIN = 1e-5


def merge_dense_components(
    linked_nodes: DataFrame, nodes: DataFrame, graph: DataFrame, descent: NNDescent
) -> DataFrame:
    """Merge dense components with every component they link to, and recount their members' links.

    ``linked_nodes`` and the result hold the ``component`` and ``links`` of each linked ``node``.
    """
    while True:
        members, member_count = _find_dense_members(linked_nodes, nodes, graph)
        if not member_count:
            return linked_nodes
        cross_links, link_count = materialize_with_metrics(
            _find_cross_component_links(members, linked_nodes, nodes, graph, descent),
            count("*"),
        )
        if not link_count:
            counts = _count_exact_links(members, descent.threshold).toDF(
                "node", "counted"
            )
            recounted_nodes = linked_nodes.join(counts, "node", "left")
            links = coalesce("counted", "links").alias("links")
            return materialize(recounted_nodes.select("node", "component", links))
        expanded_nodes = linked_nodes.join(
            cross_links.select(col("b").alias("node")).distinct(), "node", "full"
        )
        linked_nodes = materialize(
            merge(_fill_singleton_components(expanded_nodes), cross_links)
        )


def _find_dense_members(
    linked_nodes: DataFrame, nodes: DataFrame, graph: DataFrame
) -> tuple[DataFrame, int]:
    """Return the nodes of components with a saturated neighbour list, and their count.

    ``closeness`` is the cosine similarity to the centre, the node whose ID labels the component.
    """
    saturated_nodes = graph.where("saturated AND rank = 1").select("node")
    dense_components = (
        linked_nodes.join(saturated_nodes, "node", "left_semi")
        .select("component")
        .distinct()
    )
    members = join_summary(
        linked_nodes.select("node", "component"), dense_components, ["component"]
    )
    members = members.join(nodes.select("node", "copies", "sketch"), "node")
    scored_members = with_cosine_similarity(members, nodes, "component", "closeness")
    return materialize_with_metrics(scored_members, count("*"))


def _find_cross_component_links(
    members: DataFrame,
    linked_nodes: DataFrame,
    nodes: DataFrame,
    graph: DataFrame,
    descent: NNDescent,
) -> DataFrame:
    """Return the linked pairs of a dense component ``a`` and another component ``b``."""
    cells = materialize(_assign_cells(members, descent.threshold).drop("vector"))
    adjacent_cells = _find_adjacent_cells(members, cells, descent)
    are_linked = col("cosine") > descent.threshold + SKETCH_ERROR
    cell_candidates = join_summary(
        cells, adjacent_cells.where(~are_linked), ["pivot"]
    ).select("family", "node")

    edges = graph.where("NOT saturated").select("node", "other")
    member_components = members.select("node", "component").toDF("other", "family")
    graph_candidates = join_summary(
        edges.union(edges.select("other", "node")), member_components, ["other"]
    )
    candidates = cell_candidates.union(
        graph_candidates.select("family", "node")
    ).distinct()
    labelled_candidates = _fill_singleton_components(
        join_summary(candidates, linked_nodes, ["node"], "left")
    )
    radii = (
        members.groupBy("component")
        .agg(_angle(F.min("closeness")))
        .toDF("family", "radius")
    )
    external_nodes = join_summary(
        labelled_candidates.where("component != family"), radii, ["family"]
    )
    within_radius = _is_within_radius(col("radius"), descent.threshold)
    nearby_nodes, nearby_count = materialize_with_metrics(
        with_cosine_similarity(external_nodes, nodes, "family", "cosine").where(
            within_radius
        ),
        count("*"),
    )

    cross_links = adjacent_cells.where(are_linked).select("family", "pivot_family")
    if nearby_count:
        member_vectors = members.selectExpr("component AS group", "node", "vector")
        candidate_vectors = nearby_nodes.selectExpr("family AS group", "node", "vector")
        matches = find_matched_candidates(
            member_vectors, candidate_vectors, descent.threshold
        ).toDF("family", "node")
        matched_nodes = nearby_nodes.join(matches, ["family", "node"])
        cross_links = cross_links.union(matched_nodes.select("family", "component"))
    return cross_links.toDF("a", "b").distinct()


def _assign_cells(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member a cell ``pivot``, with its cosine similarity to that pivot as ``reach``.

    All members linked to the centre share one cell, so a group of duplicates has a single pivot.
    """
    hashed_members = with_computed_columns(
        members.select("node", "component", "closeness", "sketch"),
        col("sketch"),
        "code long",
        lambda sketches: [vector_kernels.codes(sketches, range(1)).ravel()],
    )
    hash_bucket = shiftright("code", CODE_BITS - _CELL_BITS)
    cell = when(col("closeness") >= threshold, -1).otherwise(hash_bucket).alias("cell")
    node_cells = materialize(hashed_members.select("node", "component", cell))
    node_pivots = with_group_totals(
        node_cells, ["component", "cell"], F.min("node").alias("pivot")
    )
    return with_cosine_similarity(
        node_pivots.select("node", "pivot"), members, "pivot", "reach"
    )


def _find_adjacent_cells(
    members: DataFrame, cells: DataFrame, descent: NNDescent
) -> DataFrame:
    """Find each ``pivot`` whose cell may link to a cell of another component, ``family``."""
    radii = cells.groupBy("pivot").agg(_angle(F.min("reach"))).toDF("node", "radius")
    pivots = members.selectExpr("node", "component AS family", "sketch").join(
        radii, "node"
    )
    pivots, pivot_count = materialize_with_metrics(pivots, count("*"))
    relaxed_descent = replace(
        descent, threshold=cos(min(pi, 2 * acos(descent.threshold)))
    )
    graph = relaxed_descent.search(pivots, pivot_count, range(descent.seeds))

    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "pivot"
    )
    pivot_metadata = pivots.select("node", "family", "radius")
    pairs = (
        graph.groupBy(*endpoints)
        .agg(F.max("cosine").alias("cosine"))
        .join(pivot_metadata, "node")
        .drop("node")
        .join(pivot_metadata.toDF("pivot", "pivot_family", "pivot_radius"), "pivot")
    )
    combined_radius = col("radius") + col("pivot_radius")
    return materialize(
        pairs.where(_is_within_radius(combined_radius, descent.threshold, SKETCH_ERROR))
    )


def _count_exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count the ``links`` of each member of a dense component without materializing pairs.

    Members within half the threshold angle of the centre form the core. The triangle inequality
    guarantees that they are all linked, so a large group of near duplicates takes linear time. The
    other members are compared with the rest of their component in blocks.
    """
    is_core = col("closeness") > cos(acos(threshold) / 2) + _MARGIN
    core = members.where(is_core)
    non_core = members.where(~is_core)
    core_totals = with_group_totals(
        core, ["component"], F.sum("copies").alias("all_copies")
    )

    def with_group_key(df: DataFrame, is_core_query: bool) -> DataFrame:
        group = (2 * col("component") + int(is_core_query)).alias("group")
        return df.select(group, "node", "copies", "vector")

    queries = with_group_key(non_core, False).union(with_group_key(core, True))
    neighbour_counts = count_neighbours(
        queries,
        with_group_key(members, False).union(with_group_key(non_core, True)),
        threshold,
    )
    counts = neighbour_counts.union(
        core_totals.select("node", col("all_copies") - col("copies"))
    )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _is_within_radius(
    radius: Column, threshold: float, margin: float = _MARGIN
) -> Column:
    """Check whether the angle of ``cosine`` is at most the threshold angle plus ``radius``."""
    return col("cosine") >= F.cos(least(radius + acos(threshold), lit(pi))) - margin


def _angle(cosine: Column) -> Column:
    return F.acos(greatest(lit(-1.0), least(lit(1.0), cosine)))


def _fill_singleton_components(df: DataFrame) -> DataFrame:
    """Assign each unlinked node to its own singleton component."""
    return df.withColumn("component", coalesce("component", "node"))
