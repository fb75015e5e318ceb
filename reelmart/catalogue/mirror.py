"""Keep a searchable copy of film titles and descriptions in sync with catalogue edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from reelmart.functions.arrays import distinct_non_null
from reelmart.sources.schemas import ID, TEXT, columns
from reelmart.sources.scratch import materialize, temporary_folder
from reelmart.sources.tables import Table

FILM_TEXT_SCHEMA = columns(film_id=ID, title=TEXT, description=TEXT)


def open_mirror(spark: SparkSession, path: str, films: DataFrame) -> Table:
    """Open the mirror table, initialising it from ``films`` if it does not exist yet."""
    mirror = Table(spark, path, FILM_TEXT_SCHEMA, order_by=["film_id"])
    if not mirror.exists():
        mirror.replace(films)
    return mirror


def apply_changes(mirror: Table, changes: DataFrame) -> None:
    """Merge a batch of edits into the mirror in one commit. The merge is idempotent."""
    with temporary_folder(mirror.spark) as temp_dir:
        latest_changes = materialize(latest(to_upserts_and_deletes(changes)), temp_dir)
        mirror.merge(
            latest_changes.where(~col("removed")),
            "film_id",
            removed=latest_changes.where("removed"),
        )


def to_upserts_and_deletes(changes: DataFrame) -> DataFrame:
    """Convert each edit to an upsert or a tombstone (``removed``) for each affected film id.

    An edit that renumbers a film deletes the old id and upserts the new one. Operations other than
    insert, update and delete are ignored.
    """
    is_upsert = col("op").isin("insert", "update")
    ids = distinct_non_null(array("film_id", when(is_upsert, col("old_film_id"))))
    is_upsert_target = is_upsert & (col("touched_id") == col("film_id"))
    return (
        changes.where(is_upsert | (col("op") == "delete"))
        .withColumn("touched_id", explode(ids))
        .select(
            col("touched_id").alias("film_id"),
            when(is_upsert_target, col("title")).alias("title"),
            when(is_upsert_target, col("description")).alias("description"),
            "seq",
            (~is_upsert_target).alias("removed"),
        )
    )


def latest(versions: DataFrame) -> DataFrame:
    """Return the version with the highest ``seq`` for each film id. A null ``seq`` sorts lowest."""
    latest_version = F.max(struct("seq", "removed", "title", "description")).alias(
        "last"
    )
    return versions.groupBy("film_id").agg(latest_version).select("film_id", "last.*")
