"""Build an approximate nearest neighbour graph using NN-descent.

Implements Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011): a neighbour of a neighbour is likely to be a neighbour. Nodes have ``node``,
``sketch`` and ``family`` columns, and nodes in the same family are never neighbours. The graph has
one row per neighbour list entry: ``node``, ``other``, the ``cosine`` similarity of their sketches,
and ``saturated``, which is true if matches fill a maximum-size list. A match is a neighbour that
meets the similarity threshold, allowing for sketch error.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    nth_value,
    octet_length,
    pmod,
    posexplode,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from reelmart.llm import vector_kernels
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.vector_kernels import CODE_BITS, SKETCH_ERROR
from reelmart.operators.joins import join_summary, with_group_totals
from reelmart.sources.scratch import IterationMaterializer, materialize

_NO_THRESHOLD = -2.0
# Target number of windows a task sorts together for one random ordering. The cap is four times this.
_WINDOWS_PER_CELL = 8


@dataclass(frozen=True)
class NNDescent:
    """NN-descent search whose neighbour lists start at ``shortest_list`` and double as matches fill them.

    At most ``group_size`` vectors are compared at once. Lists are initialized from ``seeds`` random
    spatial orderings, regardless of table size. From the second iteration on, the search converges
    when, among unsaturated nodes with matches, the fraction that gained one is at most ``settled``.
    """

    threshold: float = 0.9
    shortest_list: int = 16
    longest_list: int = 64
    group_size: int = 256
    seeds: int = 3
    settled: float = 0.005

    def search(
        self,
        nodes_df: DataFrame,
        node_count: int,
        orderings: range,
        graph_df: DataFrame | None = None,
    ) -> DataFrame:
        """Initialize or extend a graph from the given random orderings and refine it to convergence."""
        materializer = IterationMaterializer()
        graph_df, _, _ = self._merge(
            materializer, graph_df, self.seed(nodes_df, node_count, orderings)
        )
        for iteration in count(1):
            graph_df, num_updated, num_matched = self._merge(
                materializer, graph_df, self._step(nodes_df, graph_df)
            )
            if iteration > 1 and num_updated <= self.settled * num_matched:
                return graph_df

    def seed(self, nodes_df: DataFrame, node_count: int, orderings: range) -> DataFrame:
        """Generate candidate neighbours from nodes that are close in any of the random orderings."""
        encoded_df = with_computed_columns(
            nodes_df.select("node", "family", "sketch"),
            col("sketch"),
            "codes array<long>",
            lambda sketches: [list(vector_kernels.codes(sketches, orderings))],
        )
        cell_bits = (node_count // (_WINDOWS_PER_CELL * self.group_size)).bit_length()
        cell = shiftright("code", CODE_BITS - cell_bits)
        group_key = xxhash64(
            octet_length("sketch"), col("order") + orderings.start, cell
        )
        members_df = (
            materialize(encoded_df)
            .select(
                "node", "family", "sketch", posexplode("codes").alias("order", "code")
            )
            .withColumns(
                {"group": group_key, "fresh": lit(True), "bar": lit(_NO_THRESHOLD)}
            )
        )
        partitioned_df = _partition_active_groups(
            members_df, 4 * _WINDOWS_PER_CELL * self.group_size
        )
        return self._compare(
            partitioned_df.withColumn("draw", xxhash64("group", "node")), "code", "draw"
        )

    def _step(self, nodes_df: DataFrame, graph_df: DataFrame) -> DataFrame:
        """Run the local join, comparing each node and its forward and reverse neighbours pairwise."""
        endpoints = explode(array("own", "other"))
        members_df = (
            graph_df.withColumnRenamed("node", "own")
            .withColumn("group", endpoints)
            .withColumn("node", endpoints)
            .groupBy("group", "node")
            .agg(bool_or("fresh").alias("fresh"))
        )
        cutoffs_df = graph_df.where("rank = 1").select("node", "bar")
        node_attrs_df = nodes_df.select("node", "family", "sketch").join(
            cutoffs_df, "node", "left"
        )
        partitioned_df = _partition_active_groups(members_df, self.group_size)
        return self._compare(
            join_summary(
                partitioned_df, node_attrs_df.fillna(_NO_THRESHOLD, "bar"), ["node"]
            ),
            "node",
        )

    def _compare(self, members_df: DataFrame, *sort_cols: str) -> DataFrame:
        generate_candidates = partial(
            vector_kernels.propose,
            window=self.group_size,
            link=self.threshold - SKETCH_ERROR,
            shortest=self.shortest_list,
            longest=self.longest_list,
        )
        schema = "node long, other long, cosine double"
        return vector_kernels.map_group_batches(
            members_df, ["group", "part"], schema, generate_candidates, sort_cols
        )

    def _merge(
        self,
        materializer: IterationMaterializer,
        graph_df: DataFrame | None,
        candidates_df: DataFrame,
    ) -> tuple[DataFrame, int, int]:
        """Keep each node's nearest neighbours. Count unsaturated nodes with a new match and with any match."""
        edges_df = candidates_df.withColumn("new", lit(True))
        if graph_df is not None:
            edges_df = edges_df.union(
                graph_df.select("node", "other", "cosine", lit(False))
            )
        cosine = col("cosine")
        match_count = col("links")
        match_threshold = self.threshold - SKETCH_ERROR
        rank_window = Window.partitionBy("node").orderBy(cosine.desc(), "other")
        node_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            "rank": row_number().over(rank_window),
            "links": count_if(cosine >= match_threshold).over(node_window),
            "gained": bool_or(col("new") & (cosine >= match_threshold)).over(
                node_window
            ),
            "last": nth_value(cosine, self.shortest_list).over(node_window),
        }
        doublings = greatest(lit(0), ceil(log2((match_count + 1) / self.shortest_list)))
        capacity = least(
            self.shortest_list * F.pow(2, doublings), lit(self.longest_list)
        )
        is_saturated = match_count >= self.longest_list
        # A candidate must exceed the cutoff to enter a list. Matches always do unless it is saturated.
        cutoff = least(
            coalesce("last", lit(_NO_THRESHOLD)), lit(match_threshold - SKETCH_ERROR)
        )
        state_columns = {
            "saturated": is_saturated,
            "fresh": col("new") & ~is_saturated,
            "bar": when(is_saturated, float("inf")).otherwise(cutoff),
        }
        merged_df = (
            edges_df.repartition("node")
            .groupBy("node", "other")
            .agg(F.max(cosine).alias("cosine"), bool_and("new").alias("new"))
            .withColumns(window_columns)
            .where(col("rank") <= capacity)
            .withColumns(state_columns)
            .drop("last")
        )
        is_unsaturated_head = (col("rank") == 1) & ~is_saturated
        metrics = count_if(is_unsaturated_head & col("gained")), count_if(
            is_unsaturated_head & (match_count > 0)
        )
        return materializer.advance(merged_df, *metrics)


def _partition_active_groups(members_df: DataFrame, target_size: int) -> DataFrame:
    """Keep groups that have a ``fresh`` member and hash-partition the oversized ones."""
    num_parts = when(bool_or("fresh"), ceil(F.count("*") / target_size)).alias("parts")
    active_df = with_group_totals(members_df, ["group"], num_parts).where(
        isnotnull("parts")
    )
    return active_df.withColumn("part", pmod(xxhash64("group", "node"), "parts")).drop(
        "parts"
    )
