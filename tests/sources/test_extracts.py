import pytest
from pyspark.sql.functions import lit

from reelmart.sources.extracts import ExtractError, land_extract, read_verified_extracts


@pytest.fixture
def actors(make_source):
    return make_source(actors=[{}]).actors


def test_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(ExtractError, match="table actors is missing"):
        read_verified_extracts(spark, str(tmp_path), ["actors"])


def test_error_reports_missing_columns_and_type_mismatches(spark, actors, tmp_path):
    invalid_df = actors.drop("last_name").withColumn("actor_id", lit("1"))
    land_extract(invalid_df, str(tmp_path), "actors")

    with pytest.raises(
        ExtractError, match="actor_id is string, not bigint; column last_name is"
    ):
        read_verified_extracts(spark, str(tmp_path), ["actors"])


def test_extra_columns_are_dropped(spark, actors, tmp_path):
    land_extract(actors.withColumn("agent", lit("none")), str(tmp_path), "actors")

    assert (
        read_verified_extracts(spark, str(tmp_path), ["actors"]).actors.columns
        == actors.columns
    )


def test_land_extract_does_not_overwrite(actors, tmp_path):
    land_extract(actors, str(tmp_path), "actors")

    with pytest.raises(Exception, match="already exists"):
        land_extract(actors, str(tmp_path), "actors")
