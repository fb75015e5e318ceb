from reelmart.sources.schemas import ID, TEXT, columns
from reelmart.sources.tables import Table
from tests.support import (
    LARGE_SCALE_CONF,
    logged_shuffles,
    settings,
    values,
    make_wide_rows,
)


def test_merge_excludes_unchanged_rows_from_join(spark, tmp_path):
    table = Table(spark, str(tmp_path / "notes"), columns(id=ID, text=TEXT), "id")
    table.append(make_wide_rows(spark, 5000))
    updates_df = spark.range(7, 8).selectExpr("int(id) AS id", "'new' AS text")

    with settings(spark, LARGE_SCALE_CONF), logged_shuffles(
        spark, tmp_path
    ) as shuffle_metrics:
        table.merge(updates_df, "id")

    assert values(table.read()) == values(
        make_wide_rows(spark, 5000).where("id != 7").union(updates_df)
    )
    assert shuffle_metrics.rows() < 5500
