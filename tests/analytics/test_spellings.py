"""Tests for collation of spelling variants. Names are synthetic and intentionally misspelled."""

from decimal import Decimal

import pytest

from reelmart.analytics.queries import country_category, revenue_by_country
from reelmart.operators.collation import (
    CASE_ACCENT_INSENSITIVE,
    label_spelling_variants,
)
from reelmart.quality.checks import validate_unique_keys
from reelmart.sources.extracts import read_extracts
from tests.builders import make_minimal_tables, rows, write_extracts
from tests.support import LARGE_SCALE_CONF, settings, values


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    countries = ["Éire", "eire ", "EIRE", "Ei re"]
    tables = make_minimal_tables(
        addresses=rows("address_id country", *enumerate(countries, 1)),
        customers=rows(
            "customer_id address_id", (1, 1), (2, 2), (3, 3), (4, 4), (5, 1)
        ),
        films=rows("film_id categories", (1, ["noir"]), (2, ["Noir"])),
        inventory=rows("inventory_id film_id", (1, 1), (2, 2)),
        rentals=rows(
            "rental_id customer_id inventory_id", (1, 2, 1), (2, 3, 2), (3, 4, 1)
        ),
        payments=rows("payment_id rental_id", (1, 1), (2, 2), (3, 3)),
        actors=rows(
            "actor_id last_name", (1, "Weiß"), (1, "WEISS "), (2, "weiss"), (3, "Weis")
        ),
    )
    return write_extracts(tmp_path_factory.mktemp("spellings"), **tables)


@pytest.mark.parametrize("overrides", [{}, LARGE_SCALE_CONF])
def test_label_is_most_frequent_spelling_with_ties_broken_by_sort_order(
    spark, overrides
):
    variants_by_label = {
        "straße": ["STRASSE", "Strasse  ", "straße", "straße"],
        "Café": ["café", "Café", "Café"],
        "": ["", "  "],
        **{text: [text] for text in (" cafe", "ca-fe", "cafe\t", "cafe\xa0", "霧")},
    }
    texts = [
        None,
        *(text for variants in variants_by_label.values() for text in variants),
    ]

    with settings(spark, overrides):
        labelled = label_spelling_variants(
            spark.createDataFrame(zip(texts), "spelling string")
        )

        expected = {
            (text, label)
            for label, variants in variants_by_label.items()
            for text in variants
        }
        assert values(labelled, "spelling", "label") == sorted(expected)


def test_country_reports_merge_spellings_only_with_collation(spark, extracts):
    one_rental_revenue = Decimal("2.99")
    two_rental_revenue = Decimal("5.98")

    assert revenue_by_country(spark, extracts).count() == 3
    assert values(revenue_by_country(spark, extracts, CASE_ACCENT_INSENSITIVE)) == [
        ("Ei re", one_rental_revenue, 1, 1),
        ("Éire", two_rental_revenue, 2, 2),
    ]
    assert values(country_category(spark, extracts, CASE_ACCENT_INSENSITIVE)) == [
        ("Ei re", "Noir", 1, one_rental_revenue),
        ("Éire", "Noir", 2, two_rental_revenue),
    ]


def test_unique_key_check_compares_keys_and_rows_using_collation(spark, extracts):
    source = read_extracts(spark, extracts)
    unique_keys = {"actors": [("actor_id",), ("last_name",)]}

    exact, collated = (
        validate_unique_keys(source, collation, unique_keys)
        for collation in (None, CASE_ACCENT_INSENSITIVE)
    )

    assert values(exact) == [
        ("actors", "actor_id", 1, 1),
        ("actors", "last_name", 0, 0),
    ]
    assert values(collated) == [
        ("actors", "actor_id", 1, 0),
        ("actors", "last_name", 2, 1),
    ]
