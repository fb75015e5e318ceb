import random
from itertools import count

import pytest

from reelmart.quality.purge import purge
from reelmart.quality.rules import SET_NULL
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.extracts import extract_path
from reelmart.sources.literals import literal_rows
from tests.builders import rows
from tests.quality.related_tables import (
    ALL_REFERENCES,
    TABLE_NAMES,
    build_tables,
    listed,
    get_foreign_keys,
)
from tests.support import LARGE_SCALE_CONF, logged_shuffles, settings, values

REQUESTS_SCHEMA = "struct<table_name:string,row_id:bigint>"


def reference_purge(
    rows_by_key: dict[tuple, list], requested_keys: set[tuple]
) -> list[tuple]:
    """Purge ``rows_by_key`` (each row's foreign key values) in place and return the outcomes."""

    def count_blocking_rows(row_key):
        return sum(
            any(
                (fk.parent, value) == row_key and fk.on_delete != SET_NULL
                for fk, value in zip(get_foreign_keys(table), fk_values)
            )
            for (table, _), fk_values in rows_by_key.items()
        )

    outcomes = {}
    for wave in count(1):
        deletable_keys = [
            key
            for key in requested_keys
            if key in rows_by_key and not count_blocking_rows(key)
        ]
        if not deletable_keys:
            break
        for row_key in deletable_keys:
            del rows_by_key[row_key]
            outcomes[row_key] = ("deleted", wave, 0)
    deleted_keys = set(outcomes)
    for row_key, fk_values in rows_by_key.items():
        for index, fk in enumerate(get_foreign_keys(row_key[0])):
            if (fk.parent, fk_values[index]) in deleted_keys:
                fk_values[index], outcomes[row_key] = None, ("unlinked", None, 0)
        if row_key in requested_keys:
            outcomes[row_key] = ("refused", None, count_blocking_rows(row_key))
    return sorted((*row_key, *outcome) for row_key, outcome in outcomes.items())


def test_batch_purge_matches_row_by_row_deletion_for_all_foreign_keys(spark, tmp_path):
    rng = random.Random(8)
    rows_by_key = {
        (table, row_id): [
            rng.choice([None, None, *range(9)]) for _ in get_foreign_keys(table)
        ]
        for table in TABLE_NAMES
        for row_id in range(8)
    }
    requested_keys = {row_key for row_key in rows_by_key if rng.random() < 0.8} | {
        ("films", 404)
    }
    tables = build_tables(spark, rows_by_key)
    requests_df = literal_rows(
        spark, [*requested_keys, ("films", 404)], REQUESTS_SCHEMA
    )

    outcomes = values(purge(tables, requests_df, str(tmp_path), ALL_REFERENCES))

    assert len(ALL_REFERENCES) == 22
    assert outcomes == reference_purge(rows_by_key, requested_keys)
    assert {"deleted", "refused", "unlinked", 3} <= {
        value for row in outcomes for value in row[2:4]
    }
    output_dir = VersionedOutput(spark, str(tmp_path)).current()
    for table in TABLE_NAMES:
        assert values(spark.read.parquet(extract_path(output_dir, table))) == listed(
            rows_by_key, table
        )


def test_circular_reference_between_store_and_manager_blocks_deletion(
    spark, make_source, tmp_path
):
    source = make_source(
        stores=rows("store_id manager_staff_id", (1, 1), (2, 2)),
        staff=rows("staff_id store_id", (1, 1), (2, 1), (3, 2)),
    )
    tables = {"stores": source.stores, "staff": source.staff}
    requests_df = literal_rows(
        spark, [(table, n) for table in tables for n in (1, 2, 3)], REQUESTS_SCHEMA
    )

    outcomes_df = purge(tables, requests_df, str(tmp_path))

    assert values(
        outcomes_df.where("outcome = 'deleted'"), "wave", "table_name", "row_id"
    ) == [
        (1, "staff", 3),
        (2, "stores", 2),
        (3, "staff", 2),
    ]
    refusals_path = extract_path(
        VersionedOutput(spark, str(tmp_path)).current(), "refusals"
    )
    assert values(spark.read.parquet(refusals_path)) == [
        ("staff", 1, "stores", ("manager_staff_id",), 1),
        ("stores", 1, "staff", ("store_id",), 1),
    ]
    with pytest.raises(ValueError, match="cannot delete from staff"):
        purge({"stores": source.stores}, requests_df, str(tmp_path))


def test_joining_purge_requests_does_not_shuffle_table_rows(spark, tmp_path):
    payments_df = spark.range(0, 10_000, 1, 2).selectExpr("id", "id % 50 AS rental_id")
    tables = {"rentals": spark.range(50), "payments": payments_df}
    requests_df = literal_rows(
        spark, [("rentals", 1), ("payments", 2)], REQUESTS_SCHEMA
    )
    foreign_keys = [fk for fk in ALL_REFERENCES if fk.on_delete == SET_NULL]

    with settings(spark, LARGE_SCALE_CONF), logged_shuffles(
        spark, tmp_path
    ) as shuffles:
        outcomes_df = purge(tables, requests_df, str(tmp_path / "purged"), foreign_keys)

    assert values(outcomes_df.groupBy("outcome").count()) == [
        ("deleted", 2),
        ("unlinked", 200),
    ]
    assert shuffles.rows() < 25_000
