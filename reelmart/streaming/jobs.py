"""Read an inbox directory as a stream and run checkpointed, resumable jobs on it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.session import STREAM_SETTINGS, unless_set
from reelmart.sources.schemas import FEED_SCHEMAS
from reelmart.sources.scratch import temporary_folder


def read_inbox(
    spark: SparkSession, inbox_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``<inbox_dir>/<table>``, with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{inbox_dir}/{table}"
    )


def deduplicate_stream(
    stream_df: DataFrame, id_column: str, *columns: str
) -> DataFrame:
    """Select the ID and given columns, and deduplicate by ID. The state store holds only IDs."""
    return stream_df.select(id_column, *columns).dropDuplicates([id_column])


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a reader for its output.

    Spark replays an interrupted micro-batch with the same batch ID, so ``apply`` must be
    idempotent. The checkpoint is stored in ``output_dir`` so it cannot be lost or moved separately
    from the output.
    """

    rows: DataFrame
    apply: Callable[[DataFrame, int], object]
    read: Callable[[SparkSession, str], DataFrame]
    output_dir: str

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Resume from the checkpoint and keep running at the given trigger interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._start(availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Read the job's current output."""
        return self.read(self.rows.sparkSession, self.output_dir)

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.rows.writeStream.option(
            "checkpointLocation", f"{self.output_dir}/_progress"
        )
        with unless_set(self.rows.sparkSession, STREAM_SETTINGS):
            return writer.foreachBatch(self._take_batch).trigger(**trigger).start()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch so its stateful operators run exactly once. The handler then
        # runs as a regular batch job with size statistics and AQE, which stateful streams disable.
        spark = self.rows.sparkSession
        with temporary_folder(spark) as temp_dir:
            batch_df.write.parquet(f"{temp_dir}/batch")
            self.apply(
                spark.read.schema(batch_df.schema).parquet(f"{temp_dir}/batch"),
                batch_id,
            )
