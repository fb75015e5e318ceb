import pytest

from reelmart.operators import hash_tree
from reelmart.plans import capture
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.extracts import extract_path
from reelmart.sources.scratch import materialize
from tests.support import logged_shuffles, values, make_wide_rows

NOTES_SCHEMA = "id long, b string, a string, tags array<string>"
OLD = {
    n: (n, "text", None, ["x", None])
    for n in [-(2**63), *range(5120), 2**40, 2**63 - 1]
}
CHANGED_ROWS = {
    -(2**63): None,
    3: (3, None, "text", ["x", None]),
    4: (4, "Text ", None, ["x", None]),
    3000: (3000, "text", "", [None, "x"]),
    2**41: (2**41, None, None, None),
    2**63 - 1: (2**63 - 1, "téxt", None, ["x", None]),
}


def notes(spark, rows_by_id):
    return materialize(
        spark.createDataFrame(list(filter(None, rows_by_id.values())), NOTES_SCHEMA)
    )


def test_change_feed_matches_full_diff_and_rebuilds_new_extract(spark, tmp_path):
    old_df = notes(spark, OLD)
    new_df = notes(spark, OLD | CHANGED_ROWS)
    paths = [str(tmp_path / name) for name in ("old", "new", "feed")]
    capture.write_snapshot(spark, {"notes": old_df, "same": old_df}, paths[0])
    capture.write_snapshot(
        spark, {"notes": new_df.union(new_df), "same": old_df.repartition(5)}, paths[1]
    )

    range_counts_df = capture.capture_changes(spark, *paths)

    feeds = capture.read_feeds(spark, paths[2])
    assert values(range_counts_df) == [("notes", 19, 5), ("same", 23, 0)]
    assert values(capture.summarise_feeds(feeds)) == [
        ("notes", -(2**63), "delete", ()),
        ("notes", 3, "update", ("a", "b")),
        ("notes", 4, "update", ("b",)),
        ("notes", 3000, "update", ("a", "tags")),
        ("notes", 2**41, "insert", ()),
        ("notes", 2**63 - 1, "update", ("b",)),
    ]
    assert values(feeds["notes"]) == values(capture.diff_rows(old_df, new_df))
    assert values(capture.apply_feed(old_df, feeds["notes"])) == values(new_df)


def test_only_rows_in_differing_ranges_are_compared(spark):
    old_df = notes(spark, OLD)
    new_df = notes(spark, OLD | {3000: None})

    leaves, *counts = hash_tree.find_differing_leaves(
        *map(hash_tree.summarise, (old_df, new_df))
    )

    assert counts == [1, 1]
    assert [
        df.count() for df in hash_tree.filter_by_nodes(leaves, [old_df, new_df], "id")
    ] == [256, 255]


def test_snapshot_rejects_conflicting_rows_with_same_id(spark, tmp_path):
    conflicting_df = notes(spark, {1: OLD[3], 2: CHANGED_ROWS[3]})

    with pytest.raises(Exception, match="id 3 does not identify one row of notes"):
        capture.write_snapshot(spark, {"notes": conflicting_df}, str(tmp_path))


def test_snapshot_rejects_null_id(spark, tmp_path):
    null_id_df = notes(spark, {1: OLD[3], 2: (None, "text", None, None)})

    with pytest.raises(Exception, match="does not identify one row of notes"):
        capture.write_snapshot(spark, {"notes": null_id_df}, str(tmp_path))


def test_snapshot_shuffles_payload_only_for_duplicate_rows(spark, tmp_path):
    df = make_wide_rows(spark, 10_000)
    path = str(tmp_path / "snapshot")

    with logged_shuffles(spark, tmp_path) as shuffles:
        capture.write_snapshot(
            spark, {"notes": df.union(make_wide_rows(spark, 100))}, path
        )

    snapshot_df = spark.read.parquet(
        extract_path(VersionedOutput(spark, path).current(), "notes")
    )
    assert values(snapshot_df) == values(df)
    assert shuffles.bytes < 10_000 * 32
