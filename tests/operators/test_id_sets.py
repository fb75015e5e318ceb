import pytest

from reelmart.operators import id_sets
from tests.support import LARGE_SCALE_CONF, get_final_plan, settings, values

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**32, 2**63 - 1]


@pytest.mark.parametrize("most_broadcast, shuffles", [(1000, False), (0, True)])
def test_membership_is_exact_for_boundary_ids(
    spark, monkeypatch, most_broadcast, shuffles
):
    monkeypatch.setattr(id_sets, "MOST_BROADCAST_RANGES", most_broadcast)
    member_ids = [*BOUNDARY_IDS, *range(1000, 3000, 3), 7_000_000]
    probe_ids = [
        None,
        *BOUNDARY_IDS,
        1 - 2**63,
        2**63 - 2,
        *range(-70, 3100),
        *[1003] * 500,
    ]
    members_df, probe_df = (
        spark.createDataFrame(zip(ids), "id long")
        for ids in ([*member_ids, None], probe_ids)
    )
    bitmaps_df = id_sets.build_bitmap(members_df, "id").union(
        id_sets.build_bitmap(members_df.limit(50), "id")
    )

    with settings(spark, LARGE_SCALE_CONF):
        flagged_df = id_sets.Membership.asked_by(probe_df, "id", bitmaps_df).mark(
            probe_df, "is_member"
        )

        assert ("Exchange hashpartitioning" in get_final_plan(flagged_df)) == shuffles
    assert values(flagged_df) == [
        (None, False),
        *sorted((n, n in member_ids) for n in probe_ids[1:]),
    ]


def test_intersect_and_subtract_matches_python_sets(spark):
    python_sets = [{*BOUNDARY_IDS, *range(0, 900, step)} for step in (2, 3)] + [
        {-64, *range(0, 500, 4)}
    ]
    dfs = [
        spark.createDataFrame(zip([*ids, None]), "id long").coalesce(2)
        for ids in python_sets
    ]
    *required, excluded = (id_sets.build_singleton_bitmaps(df, "id") for df in dfs)

    remaining = id_sets.Membership(
        id_sets.intersect_and_subtract(required, excluded), "id"
    )

    assert values(remaining.members(dfs[0])) == sorted(
        zip(python_sets[0] & python_sets[1] - python_sets[2])
    )
    assert remaining and not id_sets.Membership(
        id_sets.intersect_and_subtract(required, required[0]), "id"
    )


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_membership_is_evaluated_per_group(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(id_sets, "MOST_BROADCAST_RANGES", most_broadcast)
    df = spark.range(-70, 70).selectExpr("explode(array(2, 3, 500)) AS step", "id")
    multiples_bitmap = id_sets.build_bitmap(
        df.where("step < 500 AND id % step = 0"), "id", "step"
    )

    flagged_df = id_sets.Membership(multiples_bitmap, "id").mark(df, "is_member")

    assert values(flagged_df) == [
        (step, n, step < 500 and n % step == 0) for step, n in values(df)
    ]
