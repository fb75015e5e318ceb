import random
from collections import Counter

import pytest

from reelmart.quality.checks import validate_foreign_keys
from reelmart.quality.queries import source_renumber
from reelmart.quality.renumber import renumber
from reelmart.reports.queries import sales_by_store
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.extracts import extract_path, read_extracts
from reelmart.sources.literals import literal_rows
from tests.quality.related_tables import (
    ALL_REFERENCES,
    TABLE_NAMES,
    build_tables,
    listed,
    get_foreign_keys,
)
from tests.support import values

REQUESTS_SCHEMA = "struct<table_name:string,row_id:bigint,new_id:bigint>"


def reference_renumber(
    existing_rows: dict[tuple, list], requests: set[tuple]
) -> tuple[list, dict]:
    """Return the expected request outcomes and each row's foreign keys after renumbering."""
    reference_counts = Counter(
        (foreign_key.parent, value)
        for (table, _), fk_values in existing_rows.items()
        for foreign_key, value in zip(get_foreign_keys(table), fk_values)
    )
    old_id_counts = Counter(request[:2] for request in requests)
    new_id_counts = Counter(
        (table, new_id)
        for table, old_id, new_id in requests
        if (table, old_id) in existing_rows
    )

    def get_outcome(table, old_id, new_id, visited=()):
        rejection_reasons = {
            "unknown": (table, old_id) not in existing_rows,
            "ambiguous": old_id_counts[table, old_id] > 1,
            "contested": new_id_counts[table, new_id] > 1,
            "taken": (table, new_id) in existing_rows
            and not old_id_counts[table, new_id],
            "orphans": (table, new_id) not in existing_rows
            and reference_counts[table, new_id],
        }
        if any(rejection_reasons.values()):
            return next(filter(rejection_reasons.get, rejection_reasons))
        dependencies = [
            req
            for req in requests
            if req[:2] == (table, new_id) and req[:2] in existing_rows
        ]
        if new_id in visited or all(
            get_outcome(*req, (*visited, old_id)) == "renumbered"
            for req in dependencies
        ):
            return "renumbered"
        return "held"

    outcomes = {request: get_outcome(*request) for request in requests}
    id_mapping = {
        request[:2]: request[2]
        for request in requests
        if outcomes[request] == "renumbered"
    }
    renumbered_rows = {
        (row_key[0], id_mapping.get(row_key, row_key[1])): [
            id_mapping.get((foreign_key.parent, value), value)
            for foreign_key, value in zip(get_foreign_keys(row_key[0]), fk_values)
        ]
        for row_key, fk_values in existing_rows.items()
    }
    outcome_rows = [
        (*req, outcomes[req], reference_counts[req[:2]] * (req[:2] in id_mapping))
        for req in requests
    ]
    return sorted(outcome_rows), renumbered_rows


def test_renumber_matches_reference_implementation_for_all_foreign_keys(
    spark, tmp_path
):
    rng = random.Random(3)
    existing_rows = {
        (table, row_id): [
            rng.choice([None, *range(13)]) for _ in get_foreign_keys(table)
        ]
        for table in TABLE_NAMES
        for row_id in range(12)
    }
    cycle_table, blocked_table, unblocked_table, *other_tables = [
        "staff",
        "stores",
        "rentals",
        "films",
        "city",
        "film",
    ]
    requests = {(cycle_table, n, (n + 1) % 12) for n in range(12)}
    requests |= {(blocked_table, n, n + 1) for n in range(11)}
    requests |= {(unblocked_table, n, n - 1) for n in range(12)}
    requests |= {
        (table, *rng.sample(range(15), 2)) for table in other_tables for _ in range(9)
    }
    requests |= {("customers", 3, 12), ("customers", 4, 2**62)}
    ignored_requests = [
        ("actors", 1, 1),
        ("actors", None, 2),
        ("actors", 3, None),
        min(requests),
    ]
    requests_df = literal_rows(spark, [*requests, *ignored_requests], REQUESTS_SCHEMA)

    outcomes = values(
        renumber(
            build_tables(spark, existing_rows),
            requests_df,
            str(tmp_path),
            ALL_REFERENCES,
        )
    )

    expected_outcomes, expected_rows = reference_renumber(existing_rows, requests)
    assert outcomes == expected_outcomes
    assert len({outcome for _, _, _, outcome, _ in outcomes}) == 7
    output_dir = VersionedOutput(spark, str(tmp_path)).current()
    for table in TABLE_NAMES:
        assert values(spark.read.parquet(extract_path(output_dir, table))) == listed(
            expected_rows, table
        )


def test_renumber_preserves_reports_and_foreign_key_violations(
    spark, messy_dir, tmp_path
):
    source_renumber(spark, messy_dir, str(tmp_path))

    source_dirs = messy_dir, VersionedOutput(spark, f"{tmp_path}/renumbered").current()

    before, after = (read_extracts(spark, source_dir) for source_dir in source_dirs)
    assert values(after.stores) != values(before.stores)
    assert values(validate_foreign_keys(after)) == values(validate_foreign_keys(before))
    assert values(sales_by_store(spark, source_dirs[1]).drop("store_id")) == values(
        sales_by_store(spark, source_dirs[0]).drop("store_id")
    )


@pytest.mark.parametrize("table", ["film_actors", "tickets"])
def test_renumber_rejects_table_without_own_id_column(
    spark, make_source, tmp_path, table
):
    requests_df = literal_rows(spark, [(table, 1, 2)], REQUESTS_SCHEMA)

    with pytest.raises(ValueError, match=f"cannot renumber {table}"):
        renumber({"film_actors": make_source().film_actors}, requests_df, str(tmp_path))
