"""Find near-duplicate embeddings as the connected components of an NN-descent graph.

Identical vectors are deduplicated into one node. Graph edges that meet the similarity threshold are
links, and components with saturated neighbour lists are refined using exact comparisons. Recall is
then audited against a brute-force search, and NN-descent is retried with new seeds until it passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm import dense_components, vector_kernels
from reelmart.llm.classes import merge, with_component_id
from reelmart.llm.nn_descent import NNDescent
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.vector_joins import count_neighbours, with_cosine_similarity
from reelmart.llm.vector_kernels import SKETCH_ERROR
from reelmart.operators.joins import join_salted, join_summary
from reelmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_steps,
)

_MAX_SEARCHES = 8


@releasing_steps
def near_duplicates(
    vectors: DataFrame,
    descent: NNDescent = NNDescent(),
    min_recall: float = 0.99,
    audit_every: int = 50,
) -> DataFrame:
    """Return the link count and near-duplicate cluster of each (``vec_id``, ``embedding``) row.

    Vectors are linked if their cosine similarity is at least ``descent.threshold``. Returns only
    ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest ID in the component), ``kept`` (whether that is the row's ID) and ``audited_recall``.

    Links have no false positives, but some may be missed. Every vector whose ID is divisible by
    ``audit_every`` is compared with all others, and ``audited_recall`` is the mean fraction of
    their links that were found, or null if they have none. While it is below ``min_recall``, the
    search continues with the total number of seeds doubled, raising an error after seven retries.

    Vectors that are null, empty or zero, or that contain non-finite values, have no links. Vectors
    of different dimensions are never linked to each other. A row with a null ID has no links, is
    kept and has a null component. Duplicate rows are linked to each other, ties in similarity all
    count, and empty input returns no rows.
    """
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    digest = struct(xxhash64(embedding), xxhash64(size(embedding), embedding))
    hashed_df = vectors.select(
        "vec_id", embedding, when(is_valid, digest).alias("digest")
    )
    distinct_vectors = (
        hashed_df.where(is_valid)
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            bool_or(col("vec_id") % audit_every == 0).alias("audited"),
            first(embedding).alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    nodes, node_count = materialize_with_metrics(
        prepare_nodes(distinct_vectors), count("*")
    )
    ground_truth = _count_true_links(nodes, descent.threshold)

    graph, seeds = None, range(descent.seeds)
    for _ in range(_MAX_SEARCHES):
        graph = descent.search(nodes, node_count, seeds, graph)
        linked_nodes = _resolve_neighbour_links(nodes, graph, descent.threshold)
        linked_nodes = dense_components.merge_dense_components(
            linked_nodes, nodes, graph, descent
        )
        recall = _compute_recall(ground_truth, linked_nodes)
        if recall is None or recall >= min_recall:
            break
        seeds = range(seeds.stop, 2 * seeds.stop)
    else:
        raise RuntimeError(f"recall is {recall:.4f} after {_MAX_SEARCHES} searches")

    n_links = zeroifnull("links") + col("copies") - 1
    labelled_nodes = (
        with_component_id(nodes, linked_nodes)
        .join(linked_nodes, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return join_salted(
        hashed_df.drop("embedding"), labelled_nodes, ["digest"], "vec_id", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def prepare_nodes(vectors: DataFrame) -> DataFrame:
    """Add the ``sketch`` of each ``vector`` and set ``family`` to ``node``, for NN-descent."""
    sketched_df = with_computed_columns(
        vectors,
        col("vector"),
        "sketch binary",
        lambda batch: [vector_kernels.compute_sketches(batch)],
    )
    return sketched_df.withColumn("family", col("node"))


def _resolve_neighbour_links(
    nodes: DataFrame, graph: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``component`` and ``links``, counted in rows, of each linked or saturated node.

    Edges within the sketch error of the threshold are verified using the full vectors.
    """
    margin = col("cosine") - threshold
    borderline_edges = graph.where(F.abs(margin) <= SKETCH_ERROR).select(
        "node", "other"
    )
    verified_edges = with_cosine_similarity(
        borderline_edges, nodes, "other", "cosine"
    ).where(margin >= 0)
    confident_edges = graph.where(margin > SKETCH_ERROR).select("node", "other")
    edges = materialize(
        confident_edges.union(verified_edges.select("node", "other")).toDF("a", "b")
    )
    symmetric_edges = edges.union(edges.select("b", "a")).distinct()
    weighted_edges = join_summary(
        symmetric_edges, nodes.select("node", "copies").toDF("b", "links"), ["b"]
    )
    saturated_nodes = graph.where("saturated AND rank = 1").select(
        "node", lit(0).alias("links")
    )
    link_counts = saturated_nodes.union(weighted_edges.select("a", "links")).groupBy(
        "node"
    )
    link_counts = link_counts.agg(F.sum("links").alias("links")).withColumn(
        "component", col("node")
    )
    return materialize(merge(link_counts, edges))


def _count_true_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Count each audited node's ``true_links`` by brute force, omitting nodes with none."""
    columns = (size("vector").cast("long").alias("group"), "node", "copies", "vector")
    counts = count_neighbours(
        nodes.where("audited").select(*columns), nodes.select(*columns), threshold
    )
    return materialize(counts.where("links > 0").toDF("node", "true_links"))


def _compute_recall(ground_truth: DataFrame, linked_nodes: DataFrame) -> float | None:
    node_recall = least(zeroifnull("links") / col("true_links"), lit(1.0))
    return (
        ground_truth.join(linked_nodes, "node", "left").agg(avg(node_recall)).first()[0]
    )
