from decimal import Decimal
from math import log10

import pytest

from reelmart.catalogue import feed, listings, mirror, search
from tests.builders import rows
from tests.support import values


def test_listings_keep_duplicate_names_and_sort_by_code_point(make_source):
    source = make_source(
        actors=rows(
            "actor_id first_name", (1, "ZOE"), (2, "ZOE"), (3, "amy"), (4, "IDLE")
        ),
        films=rows(
            "film_id title categories", (1, "B", ["Noir", "Noir 2"]), (2, "B", ["Noir"])
        ),
        film_actors=rows(
            "actor_id film_id", (1, 1), (2, 1), (3, 1), (1, 2), (404, 2), (4, 404)
        ),
    )

    def get_actors(recase):
        return (
            listings.list_films_with_cast(source, recase)
            .where("fid = 1")
            .first()
            .actors
        )

    assert get_actors(recase=False) == "ZOE LEE, ZOE LEE, amy LEE"
    assert get_actors(recase=True) == "Amy Lee, Zoe Lee, Zoe Lee"
    filmographies = dict(
        values(listings.build_filmographies(source), "actor_id", "film_info")
    )
    assert (filmographies[1], filmographies[4]) == ("Noir: B, B; Noir 2: B", None)


def test_mirror_applies_latest_change_per_id_and_is_idempotent(
    spark, make_source, tmp_path
):
    source = make_source(
        films=rows("film_id description", (1, "a"), (2, "b"), (3, "c"), (4, "d")),
        film_changes=rows(
            "seq op film_id old_film_id title",
            (3, "insert", 1, None, "BACK"),
            (2, "delete", 1, None, None),
            (4, "update", 9, 2, "MOVED"),
            (5, "delete", 3, 4, None),
            (6, "DELETE", 4, None, None),
        ),
    )

    for _ in range(2):
        table = mirror.open_mirror(spark, str(tmp_path), source.films)
        mirror.apply_changes(table, source.film_changes)
        assert values(table.read()) == [
            (1, "BACK", None),
            (4, "ALPHA", "d"),
            (9, "MOVED", None),
        ]


def test_search_scans_full_text_and_matches_whole_words(make_source):
    films = make_source(
        films=rows(
            "film_id title description",
            (1, "HARBOR", "filler " * 20_000 + "the Émigré's harbor"),
            (2, "Harbor", None),
            (3, "harborside", "emigre"),
            (4, "har", "bor"),
        )
    ).films
    terms = ["HARBOR", "harbor", "ÉMIGRÉ"]

    assert values(search.matches(films, terms), "film_id", "matched_terms") == [
        (1, 2),
        (2, 1),
    ]
    assert dict(
        values(search.score_relevance(films, terms), "film_id", "score")
    ) == pytest.approx({1: 2 * log10(2) ** 2 + log10(4) ** 2, 2: log10(2) ** 2})
    assert search.matches(films, []).count() == 0


def test_conform_applies_defaults_or_reports_first_reject_reason(make_source):
    # Synthetic payloads, most of them intentionally invalid.
    expected_reasons = {
        '{"rating": null, "rental_rate": "2.995", "special_features": "Trailers,Trailers"}': None,
        '{"rating": "G"': "json",
        '{"rating": "G"}] trailing': "json",
        "{'rating': 'G'}": "json",
        '[{"rating": "G"}]': "json",
        '{"rating": "X", "release_year": 1900}': "release_year",
        '{"rental_duration": 1e30}': "rental_duration",
        '{"rental_rate": null}': "rental_rate",
        '{"replacement_cost": "NaN"}': "replacement_cost",
        '{"rating": "g"}': "rating",
        '{"special_features": "Trailers, Commentaries"}': "special_features",
    }
    changes = make_source(
        film_changes=rows("seq other_fields", *enumerate(expected_reasons))
    ).film_changes

    conformed = feed.conform(changes)

    assert dict(values(conformed, "other_fields", "reject_reason")) == expected_reasons
    assert values(conformed.select(*feed.ATTRIBUTE_FIELDS).distinct()) == [
        (None,) * 6,
        (None, 3, Decimal("3.00"), Decimal("19.99"), None, ("Trailers",)),
    ]
