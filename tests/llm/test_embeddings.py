"""Tests for near-duplicate detection on embeddings. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from reelmart.llm import dense_components, embeddings, vector_joins, vector_kernels
from reelmart.llm.nn_descent import NNDescent
from reelmart.llm.queries import near_duplicate_embeddings
from reelmart.sources.scratch import materialize
from tests.llm.support import brute_force_components
from tests.support import logged_shuffles, sample_dir, values

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_clusters(*sizes_and_spreads: tuple[int, float]) -> np.ndarray:
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=32) + rng.normal(0, spread, (size, 32))
        for size, spread in sizes_and_spreads
    ]
    return rng.permutation(np.vstack(clusters)).astype(np.float32)


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(np.float64)
    normalized = vectors_f64 / np.linalg.norm(vectors_f64, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(normalized), dtype=bool)


def table(spark, vectors: np.ndarray):
    rows = list(enumerate(vectors.tolist()))
    schema = "vec_id long, embedding array<float>"
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def build_nodes(spark, vectors: np.ndarray):
    nodes = table(spark, vectors).toDF("node", "vector").withColumn("copies", lit(1))
    return materialize(embeddings.prepare_nodes(nodes))


def test_tight_loose_and_duplicate_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_joins, "_BLOCK_SIZE", 64)
    vectors = make_clusters(
        (300, 0.03), (150, 0.17), (120, 0.3), *[(5, 0.3)] * 30, *[(1, 0)] * 300
    )
    vectors = np.vstack([vectors, vectors[:40], *[vectors[:1]] * 50, 4 * vectors[:9]])
    adjacency = build_adjacency_matrix(vectors)

    result = embeddings.near_duplicates(table(spark, vectors), NNDescent(group_size=64))

    roots = brute_force_components(
        {n: n for n in range(len(vectors))}, lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, adjacency[n].sum(), root, n == root, 1) for n, root in enumerate(roots)
    ]
    assert values(result) == expected


def make_arc_clusters(*angles_and_sizes: tuple[float, int]) -> np.ndarray:
    """Generate clusters of near-duplicate vectors at the given angles on a great circle."""
    angles = np.repeat(*zip(*angles_and_sizes))
    vectors = np.random.default_rng(0).normal(0, 1e-4, (len(angles), 32))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    return vectors.astype(np.float32)


def test_clusters_linked_by_intermediate_similarity_edges_match_brute_force(spark):
    vectors = make_arc_clusters(
        *((angle, 30) for angle in np.arccos([1, 0.91, 0.95, 0.91]).cumsum())
    )

    result = embeddings.near_duplicates(table(spark, vectors))

    degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert values(result) == [
        (n, degree, 0, n == 0, 1) for n, degree in enumerate(degrees)
    ]


def run_graph_completion(
    spark, vectors: np.ndarray, components: list[range], extra_edges=()
):
    """Run the dense component merge on a graph of the given saturated components and extra edges."""
    members = [
        (node, component[0], 1) for component in components for node in component
    ]
    edges = [(*edge, True) for edge in members] + [
        (*edge, 1, False) for edge in extra_edges
    ]
    graph = spark.createDataFrame(
        edges, "node long, other long, rank int, saturated boolean"
    )
    components_df = spark.createDataFrame(
        members, "node long, component long, links long"
    )
    graph = materialize(graph.coalesce(2))
    components_df = materialize(components_df.coalesce(2))
    return dense_components.merge_dense_components(
        components_df, build_nodes(spark, vectors), graph, NNDescent()
    )


def test_dense_component_merges_chain_missing_from_neighbour_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_joins, "_BLOCK_SIZE", 2)
    vectors = make_arc_clusters((0, 4), (0.2, 1), (0.6, 1), (1.0, 1), (-0.6, 1), (3, 1))

    merged_df = run_graph_completion(
        spark, vectors, [range(5)], [(node, 0) for node in range(5, 9)]
    )

    degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert values(merged_df, "node", "component", "links") == [
        (n, 0, degrees[n]) for n in range(7)
    ]


def test_merges_elongated_dense_components_linked_only_at_endpoints(spark):
    angles = [*np.linspace(0, 1.2, 60), *np.linspace(2.85, 1.65, 60)]
    vectors = make_arc_clusters(*((angle, 1) for angle in angles))
    assert build_adjacency_matrix(vectors)[:60, 60:].sum() == 1

    merged_df = run_graph_completion(spark, vectors, [range(60), range(60, 120)])

    degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert values(merged_df, "node", "component", "links") == [
        (n, 0, degrees[n]) for n in range(120)
    ]


def test_nn_descent_improves_recall_and_grows_full_neighbour_lists(spark):
    vectors = make_clusters(*[(20, 0.2)] * 30, *[(2, 0.25)] * 200)
    nodes = build_nodes(spark, vectors)
    descent = NNDescent(shortest_list=8, group_size=32, seeds=2)

    graph = descent.search(nodes, len(vectors), range(descent.seeds))

    found_edges = set(values(graph, "node", "other"))
    seed_edges = set(
        values(descent.seed(nodes, len(vectors), range(descent.seeds)), "node", "other")
    )
    true_edges = set(map(tuple, np.argwhere(build_adjacency_matrix(vectors)).tolist()))
    assert len(seed_edges & true_edges) < 0.75 * len(true_edges)
    assert len(found_edges & true_edges) > 0.98 * len(true_edges)
    assert (
        graph.groupBy("node").count().agg(F.max("count")).first()[0]
        > 2 * descent.shortest_list
    )


def test_shuffled_rows_scale_linearly_with_dense_cluster_count(spark, tmp_path):
    shuffle_row_counts = []
    for num_clusters in (150, 300):
        vectors = table(spark, make_clusters(*[(20, 0.05)] * num_clusters))
        with logged_shuffles(spark, tmp_path) as shuffles:
            result = embeddings.near_duplicates(
                vectors, NNDescent(shortest_list=4, longest_list=8)
            )
        assert values(result.groupBy("n_links").agg(count_if("kept"))) == [
            (19, num_clusters)
        ]
        shuffle_row_counts.append(shuffles.rows())

    assert shuffle_row_counts[1] < 2.4 * shuffle_row_counts[0]


def test_failed_recall_audit_expands_search(spark):
    vectors = make_clusters(*[(2, 0.28)] * 150)
    low_recall_descent = NNDescent(shortest_list=1, group_size=16)

    result = embeddings.near_duplicates(
        table(spark, vectors), low_recall_descent, 1, audit_every=1
    )

    assert values(result, "vec_id", "n_links") == list(
        enumerate(build_adjacency_matrix(vectors).sum(axis=1))
    )


def test_borderline_cosines_are_verified_in_double_precision(spark):
    cosines = [0.9 + 1e-12, 0.9 - 1e-12]
    pairs = [[(1.0, 0.0), (cosine, (1 - cosine**2) ** 0.5)] for cosine in cosines]
    vectors = [
        [0.0] * 2 * n + [*point] + [0.0] * 2 * (1 - n)
        for n in (0, 1)
        for point in pairs[n]
    ]
    df = spark.createDataFrame(
        enumerate(vectors, 1), "vec_id long, embedding array<double>"
    )

    result = embeddings.near_duplicates(df.coalesce(1))

    assert values(result, "vec_id", "n_links") == [(1, 1), (2, 1), (3, 0), (4, 0)]


@pytest.mark.parametrize("dimension", [1, 3, 64, 4096])
def test_sketch_cosines_stay_within_error_bound(dimension):
    vectors = np.random.default_rng(0).standard_cauchy((60, dimension)) + 1
    sketches = vector_kernels.compute_sketches(pa.array(vectors.tolist()))

    decoded = np.array(
        [np.frombuffer(sketch, "<f2") for sketch in sketches], np.float32
    )

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.abs(decoded @ decoded.T - normalized @ normalized.T).max()
        < vector_kernels.SKETCH_ERROR / 2
    )


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2
    valid = [
        [1.0, 1.0],
        [1e300, 1.1e300],
        [1e-320, 1e-320],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(valid + invalid), (1, valid[1]), (None, valid[0])]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)

    result = embeddings.near_duplicates(vectors.withColumn("n_links", lit("own")))

    assert values(result, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        (0, 3, 0, True),
        *[(1, 3, 0, False)] * 2,
        (2, 3, 0, False),
        *((n, 0, n, True) for n in range(3, 17)),
    ]
    assert embeddings.near_duplicates(vectors.limit(0)).collect() == []


def test_sample_embeddings_match_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    degrees = build_adjacency_matrix(np.array([row.embedding for row in rows])).sum(
        axis=1
    )

    actual = values(
        near_duplicate_embeddings(spark, data_dir),
        "vec_id",
        "n_links",
        "audited_recall",
    )

    assert actual == [(row.vec_id, degree, None) for row, degree in zip(rows, degrees)]
