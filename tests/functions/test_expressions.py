from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from reelmart.functions import dates, money, rentals, text


@pytest.fixture
def evaluate(spark):
    def apply(function, *arguments):
        return spark.range(1).select(function(*map(lit, arguments))).first()[0]

    return apply


@pytest.mark.parametrize(
    ("count", "segment"),
    [
        (0, "Occasionnel"),
        (3, "Occasionnel"),
        (4, "Régulier"),
        (9, "Régulier"),
        (10, "Fidèle"),
    ],
)
def test_segment_boundaries(evaluate, count, segment):
    assert evaluate(rentals.segment, count) == segment


@pytest.mark.parametrize(
    ("days", "fee"), [(-2, 0), (3, 0), (4, 1), (1000, 997), (None, 0)]
)
def test_late_fee_starts_after_allowed_days(evaluate, days, fee):
    assert evaluate(rentals.late_fee, days, 3) == fee


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 16, "6.3"),
        (1, 2000, "0.1"),
        (2, 3, "66.7"),
        (0, 0, "0"),
        (2**62, 2**62, "100"),
    ],
)
def test_percent_rounds_half_up(evaluate, part, whole, expected):
    assert evaluate(money.percent, part, whole) == Decimal(expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    [("ÉLO VARIN", "Élo varin"), ("o'HARA-LI", "O'hara-li"), ("", "")],
)
def test_capitalised_uppercases_only_first_character(evaluate, name, expected):
    assert evaluate(text.capitalised, name) == expected


def test_words_splits_on_non_alphanumeric_characters(evaluate):
    assert evaluate(text.words, "L'Émigré's 2nd_霧") == [
        "l",
        "émigré",
        "s",
        "2nd",
        "霧",
    ]


def test_converts_between_dates_and_date_keys(evaluate):
    assert evaluate(dates.date_key, date(2004, 2, 29)) == 20040229
    assert evaluate(dates.key_date, 20061231) == date(2006, 12, 31)
