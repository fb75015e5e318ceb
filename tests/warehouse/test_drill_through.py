import pytest
from pyspark.sql.functions import col

from reelmart.warehouse.drill_through import (
    LOOKUP_COLUMNS,
    FactIndex,
    get_representative_ids,
)
from reelmart.warehouse.schemas import FACT_RENTAL
from reelmart.warehouse.star import StarSchema
from tests.support import values

FACT_COUNT = 120_000


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema with independent lookup IDs and a third of the facts on one customer."""
    facts_df = spark.range(FACT_COUNT, numPartitions=3).selectExpr(
        "id AS rental_key",
        "if(id % 3 = 0, 4611686018427387904, pmod(hash(id, 1), 9000) * 2) AS customer_id",
        "pmod(hash(id, 2), 3000) * 2 AS film_id",
        "pmod(hash(id, 3), 400) * 2 AS store_id",
    )
    films_df = spark.range(6000).selectExpr("id AS film_key", "'FILM ' || id AS title")
    keyed_df = facts_df.withColumn("film_key", facts_df.film_id)
    return StarSchema(None, films_df, None, None, keyed_df.to(FACT_RENTAL))


@pytest.fixture(scope="module")
def finder(spark, star, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("arranged"))
    FactIndex(spark, path).arrange(star, rows_per_group=400)
    return FactIndex(spark, path)


@pytest.mark.parametrize("lookup_by", LOOKUP_COLUMNS)
def test_lookup_matches_full_scan_and_skips_most_rows(star, finder, lookup_by):
    hit = finder.find(lookup_by, 246)
    miss = finder.find(lookup_by, 247)

    expected_df = star.fact_rental.where(col(lookup_by) == 246).join(
        star.dim_film, "film_key"
    )
    assert values(hit.facts) == values(expected_df, *hit.facts.columns) != []
    assert hit.facts.count() <= hit.rows_read < hit.rows_stored / 4 == FACT_COUNT / 4
    assert miss.facts.isEmpty() and miss.rows_read < FACT_COUNT / 100


def test_hot_key_lookup_returns_all_matching_rows(star, finder):
    hot_id = get_representative_ids(star.fact_rental, "customer_id")[0]

    assert finder.find("customer_id", hot_id).facts.count() == FACT_COUNT / 3


def test_unsupported_lookup_column_or_missing_index_raises(spark, finder, tmp_path):
    with pytest.raises(ValueError, match="not by amount"):
        finder.find("amount", 1)
    with pytest.raises(FileNotFoundError):
        FactIndex(spark, str(tmp_path)).find("film_id", 1)
