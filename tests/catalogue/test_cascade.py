import random

from reelmart.catalogue.cascade import cascade_changes
from tests.builders import rows
from tests.support import values


def test_long_and_cyclic_key_change_chains_match_sequential_replay(make_source):
    rng = random.Random(4)
    edits = [("update", 101 + step, 100 + step) for step in range(70)]
    for _ in range(120):
        op = rng.choice(["insert", "update", "delete", "delete", "DELETE"])
        edit = (op, rng.randrange(15), rng.choice([None, *range(15)]))
        edits.insert(rng.randrange(len(edits)), edit)
    changes = [(seq, *edit) for seq, edit in enumerate(edits, -5)]
    inventory = list(enumerate([*range(10), 3, 100, 140, 999]))
    source = make_source(
        inventory=rows("inventory_id film_id", *inventory),
        film_changes=rows("seq op film_id old_film_id", *changes[::-1], *changes[::3]),
    )

    tables, rejected_deletes = cascade_changes(
        source.film_changes, {"inventory": source.inventory}
    )

    expected_inventory = []
    expected_rejections = set()
    for inventory_id, original_film_id in inventory:
        current_film_id = original_film_id
        key_change_count = 0
        blocked_deletes = set()
        for seq, op, film_id, old_film_id in changes:
            if op in ("insert", "update") and current_film_id == old_film_id != film_id:
                current_film_id = film_id
                key_change_count = key_change_count + 1
            elif op == "delete" and current_film_id == film_id:
                blocked_deletes.add((seq, film_id))
        expected_inventory.append(
            (
                inventory_id,
                current_film_id,
                original_film_id,
                key_change_count,
                len(blocked_deletes),
            )
        )
        expected_rejections |= blocked_deletes
    assert (
        values(tables["inventory"].drop("store_id", "last_update"))
        == expected_inventory
    )
    assert values(rejected_deletes) == sorted(expected_rejections)
