from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmart.sources import tables
from reelmart.sources.schemas import COUNT, ID, columns
from reelmart.streaming import running
from reelmart.streaming.running import IncrementalAggregate
from tests.support import LARGE_SCALE_CONF, logged_shuffles, settings, values


def test_batch_merge_rewrites_only_affected_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 10)
    table = tables.Table(
        spark, str(tmp_path), columns(id=ID, seen=COUNT), order_by=["id"]
    )
    aggregate = IncrementalAggregate(
        table, lambda df: df.groupBy("id").agg(F.sum("seen").alias("seen"))
    )
    aggregate.add(spark.range(100).withColumn("seen", lit(1)), 0)
    files_before = set(table.read().inputFiles())

    for batch_id in (1, 1, 2):
        aggregate.add(spark.range(99, 101).withColumn("seen", lit(1)), batch_id)

    assert values(table.read()) == [*((n, 1) for n in range(99)), (99, 3), (100, 2)]
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_merge_parallelism_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 1000)
    table = tables.Table(
        spark, str(tmp_path / "seen"), columns(id=ID, seen=COUNT), order_by=["id"]
    )
    aggregate = IncrementalAggregate(
        table, lambda df: df.groupBy("id").agg(F.sum("seen").alias("seen"))
    )
    batch_df = spark.range(5000).withColumn("seen", lit(1))
    table.append(batch_df)

    with logged_shuffles(spark, tmp_path) as shuffle_metrics:
        aggregate.add(batch_df, 0)

    assert values(table.read()) == [(n, 2) for n in range(5000)]
    assert shuffle_metrics.largest_share(at_least=10_000) < 0.12


def test_rewrite_finds_affected_files_without_shuffling_every_key(spark, tmp_path):
    table = tables.Table(spark, str(tmp_path / "ids"), columns(id=ID))
    for first_id in (0, 1):
        table.append(spark.range(first_id, 10_000, 2, 1))

    with settings(spark, LARGE_SCALE_CONF), logged_shuffles(
        spark, tmp_path
    ) as shuffle_metrics:
        table.rewrite(
            spark.range(0, 10_000, 2, 1), lambda existing_df: existing_df.limit(0)
        )

    assert values(table.read()) == list(zip(range(1, 10_000, 2)))
    assert shuffle_metrics.rows() < 2000
