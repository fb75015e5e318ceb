import json
import random
from datetime import datetime, timedelta

from reelmart.catalogue.edits import Catalogue
from reelmart.catalogue.feed import ATTRIBUTE_FIELDS
from reelmart.catalogue.queries import catalogue_edit_apply
from reelmart.definitions import load_definition
from tests.builders import rows, write_extracts
from tests.support import connect_duckdb, values

CHANGE_COLUMNS = "seq op film_id old_film_id other_fields changed_at"


def replay_changes(source_dir: str) -> list[tuple]:
    """Compute the expected catalogue by applying the changes sequentially."""
    execute = connect_duckdb(source_dir).execute
    referenced_ids = execute(
        "SELECT film_id FROM inventory UNION SELECT film_id FROM film_actors"
    ).fetchall()
    referenced_ids, films = {film_id for (film_id,) in referenced_ids}, {}
    for film_id, *row, features, updated_at in execute(
        f"SELECT film_id, title, description, {', '.join(ATTRIBUTE_FIELDS)}, last_update FROM films"
    ).fetchall():
        parsed_features = (
            None
            if features is None
            else tuple(sorted(set(features and features.split(","))))
        )
        films[film_id] = (film_id, *row, parsed_features), updated_at
    changes = execute(
        f"""SELECT DISTINCT seq, op, c.film_id, old_film_id, other_fields, changed_at, title,
                   description, {', '.join(ATTRIBUTE_FIELDS)}
            FROM film_changes c LEFT JOIN ({load_definition('film_feed_conform')}) USING (seq)
            WHERE op IN ('insert', 'update', 'delete') AND reject_reason IS NULL ORDER BY seq"""
    )
    for (
        _,
        op,
        film_id,
        old_id,
        payload,
        updated_at,
        title,
        description,
        *attributes,
    ) in changes.fetchall():
        if op == "delete":
            if film_id not in referenced_ids:
                films.pop(film_id, None)
            continue
        attributes[-1] = None if attributes[-1] is None else tuple(attributes[-1])
        previous_row, previous_updated_at = films.pop(
            film_id if old_id is None else old_id, (None, None)
        )
        if op == "update" and previous_row:
            provided_fields = json.loads(payload or "{}")
            attributes = [
                new if field in provided_fields else old
                for field, new, old in zip(
                    ATTRIBUTE_FIELDS, attributes, previous_row[3:]
                )
            ]
        row = (film_id, title, description, *attributes)
        films[film_id] = row, (
            previous_updated_at
            if op == "update" and row == previous_row
            else updated_at
        )
        if old_id in referenced_ids:
            referenced_ids = referenced_ids - {old_id} | {film_id}
    return [(*films[film_id][0], films[film_id][1]) for film_id in sorted(films)]


def test_catalogue_matches_sequential_replay(spark, source_dir):
    assert values(catalogue_edit_apply(spark, source_dir)) == replay_changes(source_dir)


def test_fields_carry_forward_through_long_key_change_chains(spark, tmp_path):
    rng = random.Random(6)
    start = datetime(2007, 2, 1)
    payloads = [
        *[None] * 40,
        '{"rating": null}',
        '{"rental_rate": 2.99}',
        '{"release_year": 1999}',
    ]
    changes, current_ids = [], list(range(0, 60, 10))
    for seq in range(400):
        film_index = rng.randrange(len(current_ids))
        old_id, current_ids[film_index] = current_ids[
            film_index
        ], 10 * film_index + rng.choice([0, 0, 0, 1, 2])
        op = rng.choices(["update", "insert", "delete"], [100, 1, 1])[0]
        changed_at = start + timedelta(seq)
        changes.append(
            (seq, op, current_ids[film_index], old_id, rng.choice(payloads), changed_at)
        )
    folder = write_extracts(
        tmp_path,
        films=rows(
            "film_id rental_duration special_features",
            *((n, n, "b,a,b") for n in range(60)),
        ),
        inventory=rows("film_id", (10,)),
        film_changes=rows(CHANGE_COLUMNS, *changes),
    )

    assert values(catalogue_edit_apply(spark, folder)) == replay_changes(folder)


def test_apply_is_idempotent_and_records_reject_reasons(spark, make_source, tmp_path):
    changes = rows(
        CHANGE_COLUMNS,
        (1, "update", 3, None, '{"rental_duration": 9}', "2007-02-01"),
        (2, "update", 5, 1, None, "2007-02-02"),
        (3, "delete", 5, None, None, "2007-02-03"),
        (4, "update", 2, None, '{"rating": "X"}', "2007-02-04"),
        (5, "merge", 2, None, None, "2007-02-05"),
        (6, "update", 2, None, '{"rental_duration": "7"}', "2007-02-06"),
    )
    films = rows("film_id rental_duration", (1, 7), (2, 7), (3, 7))
    source = make_source(films=films, inventory=[{}], film_changes=changes)

    for batch in (
        source.film_changes.where("seq > 1"),
        source.film_changes,
        source.film_changes,
    ):
        catalogue = Catalogue(spark, str(tmp_path))
        catalogue.start_from(source.films)
        catalogue.apply(batch, {"inventory": source.inventory})

    assert values(
        catalogue.films.read(), "film_id", "rental_duration", "last_update"
    ) == [
        (2, 7, datetime(2004, 1, 1)),
        (3, 7, datetime(2004, 1, 1)),
        (5, 7, datetime(2007, 2, 2)),
    ]
    expected_reasons = ["late", None, "referenced", "rating", "op", None]
    assert values(catalogue.outcomes.read(), "seq", "reason") == list(
        enumerate(expected_reasons, 1)
    )
