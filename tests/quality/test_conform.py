from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit, posexplode

from reelmart.catalogue import feed
from reelmart.quality.conform import conform_to_schema
from reelmart.sources.schemas import SOURCE_DEFAULTS, SOURCE_SCHEMAS
from tests.builders import rows
from tests.support import values


def test_conform_to_schema_applies_table_types_and_defaults(spark):
    records = [
        '{"customer_id": 9007199254740993, "create_date": "2005-04-03 02:30:00", "email": "a: 1,"}',
        '{"customer_id": "2", "active": false}',
        '{"customer_id": "three", "active": null}',
        '{"customer_id": 04}',
    ]
    lines_df = spark.range(1).select(posexplode(lit(records)).alias("line", "text"))

    conformed_df = conform_to_schema(
        lines_df,
        col("text"),
        SOURCE_SCHEMAS["customers"],
        SOURCE_DEFAULTS["customers"],
        ["active"],
    )

    assert values(
        conformed_df, "line", "customer_id", "active", "create_date", "email", "invalid"
    ) == [
        (0, 2**53 + 1, True, datetime(2005, 4, 3, 2, 30), "a: 1,", ()),
        (1, 2, False, None, None, ()),
        (2, None, None, None, None, ("customer_id", "active")),
        (3, None, True, None, None, ("json",)),
    ]


def test_quoted_and_unquoted_numbers_avoid_double_rounding(make_source):
    numbers = [
        "2.99499999999999999999",
        '"2.99499999999999999999"',
        "2.995",
        "299.5e-2",
    ]
    changes = [
        (seq, f'{{"rental_rate": {number}}}') for seq, number in enumerate(numbers)
    ]

    source = make_source(film_changes=rows("seq other_fields", *changes))
    conformed_df = feed.conform(source.film_changes)

    rates = [rate for _, rate in values(conformed_df, "seq", "rental_rate")]
    assert rates == [Decimal("2.99"), Decimal("2.99"), 3, 3]
