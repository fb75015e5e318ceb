"""Keep the searchable film text in sync with the catalogue change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.catalogue import mirror
from reelmart.sources.schemas import BOOLEAN, ID, TEXT, columns
from reelmart.sources.tables import Table
from reelmart.streaming.jobs import StreamJob
from reelmart.streaming.running import IncrementalAggregate

VERSIONED_TEXT_SCHEMA = columns(
    film_id=ID, title=TEXT, description=TEXT, seq=ID, removed=BOOLEAN
)


def film_text_sync(
    changes_df: DataFrame, films_df: DataFrame, output_dir: str
) -> StreamJob:
    """Seed the table from ``films_df`` and build a job that merges changes in any arrival order.

    Each row stores the sequence number of its latest change, and deleted films remain as
    tombstones, so a stale change cannot overwrite a newer one or restore a deleted film.
    """
    versions = _open_versions_table(films_df.sparkSession, output_dir)
    if not versions.table.exists():
        versions.table.replace(
            films_df.withColumns({"seq": lit(None), "removed": lit(False)})
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions.add(mirror.to_upserts_and_deletes(batch_df), batch_id)

    return StreamJob(
        changes_df.drop("other_fields"), process_batch, read_film_text, output_dir
    )


def read_film_text(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current titles and descriptions written by ``film_text_sync``."""
    versions_df = _open_versions_table(spark, output_dir).read()
    return versions_df.where(~col("removed")).select(mirror.FILM_TEXT_SCHEMA.names)


def _open_versions_table(spark: SparkSession, output_dir: str) -> IncrementalAggregate:
    table = Table(spark, output_dir, VERSIONED_TEXT_SCHEMA, order_by=["film_id"])
    return IncrementalAggregate(table, mirror.latest)
