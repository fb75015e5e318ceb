"""Compare graph queries with brute-force results on messy, empty and sample extracts."""

import re
from collections import Counter, defaultdict

import pytest

from reelmart.definitions import load_definition
from reelmart.insights import casts, queries
from reelmart.insights.visits import build_visit_films
from tests import brute_force
from tests.builders import make_minimal_tables, rows
from tests.support import connect_duckdb, logged_shuffles, values


def test_households(spark, source_dir):
    accounts = connect_duckdb(source_dir).sql(
        "SELECT customer_id, address_id, email, phone"
        " FROM customers LEFT JOIN addresses USING (address_id)"
    )
    customers_by_key = defaultdict(list)
    for customer, address, email, phone in accounts.fetchall():
        digits = re.sub("[^0-9]", "", phone or "")
        match_keys = (str(address), (email or "").strip(" ").lower(), digits)
        for key_type, key in enumerate(match_keys):
            if key:
                customers_by_key[key_type, key].append(customer)
    roots = brute_force.find_connected_components(customers_by_key.values())
    sizes = Counter(roots.values())

    assert values(queries.customer_households(spark, source_dir)) == sorted(
        (customer, root, sizes[root]) for customer, root in roots.items()
    )


def test_actor_separation(spark, source_dir):
    connection = connect_duckdb(source_dir)
    actors = sorted(
        actor for (actor,) in connection.sql("SELECT actor_id FROM actors").fetchall()
    )
    film_casts = connection.sql(
        "SELECT list(actor_id) FROM film_actors JOIN actors USING (actor_id)"
        " JOIN films USING (film_id) GROUP BY film_id"
    ).fetchall()
    credit_counts = Counter(actor for (cast,) in film_casts for actor in cast)
    centre = max(actors, key=credit_counts.__getitem__, default=None)
    distances = brute_force.compute_shortest_distances(
        centre, [cast for (cast,) in film_casts]
    )

    assert values(queries.actor_separation(spark, source_dir)) == [
        (actor, centre, distances.get(actor)) for actor in actors
    ]


def test_centre_is_lowest_actor_id_without_credits(make_source):
    source = make_source(actors=rows("actor_id", (5,), (3,)))

    assert values(casts.compute_degrees_of_separation(source)) == [
        (3, 3, 0),
        (5, 3, None),
    ]


def test_film_follow_on_rank(spark, source_dir):
    visits = connect_duckdb(source_dir).sql(f"""SELECT list(DISTINCT film_id) AS films,
                   coalesce(lead(films) OVER (PARTITION BY customer_id, store_id ORDER BY day), [])
            FROM (SELECT *, rental_date::DATE AS day FROM ({load_definition("film_rentals")}))
            GROUP BY customer_id, store_id, day""").fetchall()
    expected = brute_force.pagerank(
        {film for films, _ in visits for film in films}, visits
    )

    scores = dict(values(queries.film_follow_on_rank(spark, source_dir)))

    assert scores == pytest.approx(expected, rel=0.01)
    assert sum(scores.values()) == pytest.approx(sum(expected.values()), abs=1e-9)


@pytest.mark.parametrize("customers, most_shuffles", [(300, 1.1), (1, 5)])
def test_visits_need_multiple_shuffles_only_for_skewed_customers(
    spark, make_source, tmp_path, customers, most_shuffles
):
    visits = [(n % customers, f"{2000 + n // customers}-06-01") for n in range(600)]
    rentals = [
        (2 * n + copy, copy, *visit)
        for n, visit in enumerate(visits)
        for copy in (0, 1)
    ]
    tables = make_minimal_tables(
        rentals=rows(
            "rental_id inventory_id customer_id rental_date", *rentals, rentals[0]
        ),
        inventory=rows("inventory_id film_id", (0, 0), (1, 1)),
        films=rows("film_id", (0,), (1,)),
    )

    with logged_shuffles(spark, tmp_path) as shuffles:
        visit_films_df = build_visit_films(make_source(**tables))

    assert values(
        visit_films_df, "visit_id", "film_id", "size", "previous_visit_id"
    ) == [
        (2 * n, film, 2, 2 * (n - customers) if n >= customers else None)
        for n in range(600)
        for film in (0, 1)
    ]
    assert shuffles.rows() < most_shuffles * len(rentals)
