from collections import defaultdict

import numpy as np
import pytest

from reelmart.definitions import load_definition
from reelmart.models import queries, tastes
from reelmart.sources.tables import read_stored
from tests.builders import rows
from tests.support import connect_duckdb, sample_dir, values

CANDIDATES_SQL = f"""
    WITH rented AS (
        SELECT customer_id, customers.store_id, film_id, rental_date < '2006-07-01' AS in_history
        FROM ({load_definition("film_rentals")}) JOIN customers USING (customer_id)
    ), history AS (SELECT * FROM rented WHERE in_history)
    SELECT customer_id, store_id, film_id,
           (customer_id, film_id) IN (SELECT (customer_id, film_id) FROM rented) AS rented_later
    FROM (SELECT DISTINCT customer_id, store_id FROM history)
    JOIN (SELECT DISTINCT store_id, film_id FROM inventory SEMI JOIN history USING (film_id))
        USING (store_id)
    ANTI JOIN history USING (customer_id, film_id)
"""


def count_profiles(source_dir):
    counts = connect_duckdb(source_dir).sql(
        f"""SELECT customer_id, histogram(list_max(categories))
            FROM ({load_definition("film_rentals")}) JOIN films USING (film_id)
            JOIN customers USING (customer_id)
            GROUP BY ALL HAVING count(list_max(categories)) >= 4 ORDER BY customer_id"""
    )
    return dict(counts.fetchall())


def test_recommendations_match_brute_force_scoring(spark, source_dir, tmp_path):
    recommendations_df = queries.film_recommendations(spark, source_dir, str(tmp_path))

    appeal_rows, affinity_rows = (
        read_stored(spark, f"{tmp_path}/recommendations/model/{name}").collect()
        for name in ("appeal", "liking")
    )
    films = {(row.store_id, row.film_id): row for row in appeal_rows}
    affinities = {(row.customer_id, row.category): row.liking for row in affinity_rows}
    scored_candidates = defaultdict(list)
    for customer, store, film, _ in (
        connect_duckdb(source_dir).sql(CANDIDATES_SQL).fetchall()
    ):
        film_row = films[store, film]
        score = film_row.appeal * affinities.get((customer, film_row.category), 1)
        scored_candidates[customer].append((-score, film))
    assert values(recommendations_df) == sorted(
        (customer, rank, film, -score)
        for customer, candidates in scored_candidates.items()
        for rank, (score, film) in enumerate(sorted(candidates)[:10], 1)
    )


def test_recommendations_beat_random_baseline(spark, tmp_path):
    recommendations_df = queries.film_recommendations(
        spark, sample_dir("sf0.1"), str(tmp_path)
    )

    connection = connect_duckdb(sample_dir("sf0.1"))
    connection.register("picks", recommendations_df.toArrow())
    hits, baseline_hits = connection.execute(f"""SELECT sum(hits), sum(by_chance) FROM (
                SELECT count(pos) FILTER (rented_later) AS hits,
                       count(pos) * avg(rented_later::INT) AS by_chance
                FROM ({CANDIDATES_SQL}) LEFT JOIN picks USING (customer_id, film_id)
                GROUP BY customer_id)""").fetchone()
    assert hits >= 1.25 * baseline_hits
    assert (
        read_stored(spark, f"{tmp_path}/recommendations/quality").first().hits == hits
    )


def test_every_frequent_customer_gets_a_cluster(spark, source_dir):
    assignments = values(queries.customer_taste_clusters(spark, source_dir))

    assert [row[:2] for row in assignments] == [
        (customer, sum(counts.values()))
        for customer, counts in count_profiles(source_dir).items()
    ]
    assert {row[2] for row in assignments} <= set(range(8))


def test_clusters_are_compact_and_converged(spark, tmp_path):
    assignments = values(
        queries.customer_taste_clusters(spark, sample_dir("sf0.1"), str(tmp_path))
    )

    category_counts = count_profiles(sample_dir("sf0.1")).values()
    categories = sorted({category for counts in category_counts for category in counts})
    points = np.array(
        [[counts.get(name, 0) for name in categories] for counts in category_counts],
        float,
    )
    points /= points.sum(axis=1, keepdims=True)
    cluster_ids = np.array([row[2] for row in assignments])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    for row in read_stored(spark, f"{tmp_path}/tastes/clusters").collect():
        assert row.size == (cluster_ids == row.cluster_id).sum()
        profile = [row.mean_profile.get(name, 0) for name in categories]
        assert profile == pytest.approx(centroids[row.cluster_id])


@pytest.mark.parametrize("customers", [1, 3])
def test_identical_category_distributions_share_cluster_with_few_customers(
    make_source, tmp_path, customers
):
    inventory_by_customer = {1: [1, 1, 1, 2], 2: [1, 1, 1, 2] * 3, 3: [2, 2, 2, 2, 404]}
    rental_events = [
        (customer, inventory_id)
        for customer, rented_ids in inventory_by_customer.items()
        for inventory_id in rented_ids
    ]
    source = make_source(
        customers=rows("customer_id", (1,), (2,), (3,))[:customers],
        films=rows("film_id categories", (1, ["Noir"]), (2, [None, "Misc. Shorts"])),
        inventory=rows("inventory_id film_id", (1, 1), (2, 2)),
        rentals=rows(
            "rental_id customer_id inventory_id",
            *((n, *event) for n, event in enumerate(rental_events)),
        ),
    )

    cluster_ids = [
        row[2] for row in values(tastes.cluster_customers(source, str(tmp_path)))
    ]

    assert [cluster_id == cluster_ids[0] for cluster_id in cluster_ids] == [
        True,
        True,
        False,
    ][:customers]


def test_clustering_handles_high_cardinality_categories(make_source, tmp_path):
    ids = range(10_500)
    source = make_source(
        customers=rows("customer_id", (0,), (1,), (2,)),
        films=rows("film_id categories", *((n, [f"Category {n}"]) for n in ids)),
        inventory=rows("inventory_id film_id", *((n, n) for n in ids)),
        rentals=rows(
            "rental_id customer_id inventory_id", *((n, n % 3, n) for n in ids)
        ),
    )

    assignments = values(
        tastes.cluster_customers(source, str(tmp_path)), "cluster_id", "rental_count"
    )

    assert assignments == [(0, 3500), (1, 3500), (2, 3500)]
