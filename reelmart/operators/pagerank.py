"""PageRank on a graph with edges from all senders of a group to all of its receivers.

The edges of a large group are never materialized. Its senders contribute to one intermediate node,
called a pool, and each receiver gets the pool's total, so an iteration is linear in the memberships
regardless of group size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from reelmart.operators.joins import join_summary, with_group_totals
from reelmart.operators.membership import split_by_bloom_filter
from reelmart.sources.scratch import (
    IterationMaterializer,
    materialize,
    materialize_with_metrics,
)

# A pool forwards its total either to a group's receivers or to a single node.
_OF_GROUP, _OF_NODE = range(2)
# Up to this many receivers, direct edges are cheaper because they can be aggregated by node.
_SMALL_GROUP_RECEIVERS = 4
# Iterations that run in a single query, and so reuse the pool shuffles.
_ITERATIONS_PER_QUERY = 4
# Relative score changes below this are floating-point noise from summing in a different order.
_EPSILON = 1e-12


def pagerank(
    nodes: DataFrame,
    senders: DataFrame,
    receivers: DataFrame,
    damping: float = 0.85,
    relative_error: float = 0.009,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` to within ``relative_error`` of the fixed point.

    Each ``group`` adds weight 1 from each of its distinct senders to each of its distinct
    receivers, excluding self-loops. A dangling node, with no outgoing weight, distributes its score
    over all nodes.

    The base score that every node receives is a scalar, aggregated while a query writes its scores.
    Whatever its value, the iteration converges to a multiple of the ranks. Once no score changes by
    more than a fraction of the base score, every score is within that fraction of its limit, and
    normalising by their sum at most doubles the error.
    """
    sized_receivers = materialize(
        with_group_totals(receivers, ["group"], count("*").alias("reach"))
    )
    edges = materialize(_build_pool_edges(senders, sized_receivers))
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("weight"))
    is_dangling = col("weight") == 0
    nodes, num_nodes, total_weight, num_dangling = materialize_with_metrics(
        nodes.join(out_weights, "node", "left").fillna({"weight": 0}),
        count("*"),
        F.sum("weight"),
        count_if(is_dangling),
    )
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))
    # Every query shuffles these by node, and the rows compress well when sorted by node.
    inflows = materialize(_inflows(nodes, edges).sortWithinPartitions("node"))
    outflows = materialize(_outflows(nodes, sized_receivers))

    def update_scores(scores: DataFrame, base_score: float) -> DataFrame:
        pool_totals = (
            join_summary(inflows, scores, ["node"])
            .groupBy("kind", "pool")
            .agg(F.sum(col("score") * col("share")).alias("content"))
        )
        contributions = join_summary(outflows, pool_totals, ["kind", "pool"]).groupBy(
            "node"
        )
        return contributions.agg(
            (base_score + damping * F.sum("content")).alias("score")
        )

    # High-degree nodes end up with high scores, so initialising by weight speeds up convergence.
    scores = nodes.select(
        "node", ((col("weight") + 1) / (total_weight + num_nodes)).alias("score")
    )
    total_mass = 1.0
    dangling_mass = num_dangling / (total_weight + num_nodes)
    max_delta_expr = F.max(
        F.abs(col("score") - col("before")) - col("score") * _EPSILON
    )
    mass_exprs = F.sum("score"), F.sum(when(is_dangling, col("score")).otherwise(0.0))
    state = IterationMaterializer()
    while True:
        base_score = ((1 - damping) * total_mass + damping * dangling_mass) / num_nodes
        for _ in range(_ITERATIONS_PER_QUERY - 1):
            scores = update_scores(scores, base_score)
        previous_scores = scores.toDF("node", "before").join(nodes, "node")
        comparison = update_scores(scores, base_score).join(previous_scores, "node")
        comparison, max_delta, total_mass, dangling_mass = state.advance(
            comparison, max_delta_expr, *mass_exprs
        )
        scores = comparison.select("node", "score")
        if max_delta <= base_score * relative_error / (2 + relative_error):
            return scores.select("node", (col("score") / total_mass).alias("score"))


def _pool_key(kind: int, pool_id: Column) -> tuple[Column, Column]:
    return lit(kind).alias("kind"), pool_id.cast("bigint").alias("pool")


def _build_pool_edges(senders: DataFrame, sized_receivers: DataFrame) -> DataFrame:
    """Build node-to-pool edges with their multiplicity (``times``) and outgoing ``weight``.

    A sender that also receives from a group's pool gets a negative edge to its own pool, which
    cancels the self-loop.
    """
    node, fan_out = col("node"), col("reach")
    small_groups = sized_receivers.where(fan_out <= _SMALL_GROUP_RECEIVERS)
    large_groups = sized_receivers.where(fan_out > _SMALL_GROUP_RECEIVERS)
    group_pools = large_groups.select(
        "group", *_pool_key(_OF_GROUP, col("group")), fan_out
    ).distinct()
    target_pools = group_pools.union(
        small_groups.select("group", *_pool_key(_OF_NODE, node), lit(1))
    )
    is_self_loop = (col("kind") == _OF_NODE) & (col("pool") == node)
    edges = senders.join(target_pools, "group").where(~is_self_loop)
    join_sides = (
        df.select("*", *_pool_key(_OF_GROUP, col("group")))
        for df in (senders, large_groups)
    )
    pooled_self_loops = split_by_bloom_filter(*join_sides, "pool")[0].join(
        large_groups, ["group", "node"]
    )
    return (
        edges.select("kind", "pool", node, lit(1).alias("times"), fan_out)
        .union(
            pooled_self_loops.select(*_pool_key(_OF_NODE, node), node, lit(-1), lit(-1))
        )
        .groupBy("kind", "pool", "node")
        .agg(F.sum("times").alias("times"), F.sum(fan_out).alias("weight"))
    )


def _inflows(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``share`` of its score that each node contributes to each pool."""
    weight = col("weight")
    out_edges = edges.drop("weight").join(nodes.where(weight > 0), "node")
    # A zero contribution to its own pool keeps a node with no incoming edges in the scores.
    return out_edges.select(
        "kind", "pool", "node", (col("times") / weight).alias("share")
    ).union(nodes.select(*_pool_key(_OF_NODE, col("node")), "node", lit(0.0)))


def _outflows(nodes: DataFrame, sized_receivers: DataFrame) -> DataFrame:
    """Return the edges from each pool to its receiving nodes."""
    large_groups = sized_receivers.where(col("reach") > _SMALL_GROUP_RECEIVERS)
    node_pools = nodes.select(*_pool_key(_OF_NODE, col("node")), "node")
    return large_groups.select(*_pool_key(_OF_GROUP, col("group")), "node").union(
        node_pools
    )
