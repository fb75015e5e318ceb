import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, floor, lit, raise_error, when

from reelmart.sources import tables
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.pruning import build_id_range_filter
from reelmart.sources.schemas import ID, TEXT, columns
from reelmart.sources.tables import Table, read_stored, store
from tests.support import values

SCHEMA = columns(id=ID, part=ID, note=TEXT)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        spark, str(tmp_path / "a table"), SCHEMA, "id", partition_by=["part"]
    )


@pytest.fixture
def batch(spark):
    def build_batch(first_id, last_id, note="old"):
        partition_col = floor(col("id") / 10)
        return spark.range(first_id, last_id + 1).withColumns(
            {"part": partition_col, "note": lit(note)}
        )

    return build_batch


def test_create_initializes_empty_table_with_schema(open_table):
    assert not open_table().exists()

    open_table().create()

    assert open_table().exists()
    assert open_table().read().schema.simpleString() == SCHEMA.simpleString()
    assert open_table().read().count() == 0


def test_append_adds_rows_without_changing_earlier_snapshots(open_table, batch):
    table = open_table()
    table.append(batch(1, 5))
    snapshot_df = table.read()

    assert table.append(batch(6, 12), batch=4) == 7

    assert snapshot_df.count() == 5
    assert values(open_table().read()) == values(batch(1, 12))
    assert open_table().state()[1:] == (12, 4)


def test_replace_accepts_rows_read_from_same_table(open_table, batch):
    table = open_table()
    table.append(batch(1, 12))

    table.replace(table.read().where("id < 3"))

    assert values(open_table().read()) == values(batch(1, 2))
    assert open_table().state().highest_key == 12


def test_merge_rewrites_only_affected_files(open_table, batch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 2)
    table = open_table()
    table.append(batch(8, 21).coalesce(1))
    files_before = set(table.read().inputFiles())

    table.merge(batch(21, 22, "new"), "id", removed=batch(12, 12))
    table.merge(batch(15, 15, "new"), "id")

    unchanged_df = batch(8, 20).where("id NOT IN (12, 15)")
    upserted_df = batch(21, 22, "new").union(batch(15, 15, "new"))
    assert values(open_table().read()) == values(unchanged_df.union(upserted_df))
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        7,
        4,
    )


def test_purge_deletes_only_superseded_files_from_current_run(
    open_table, batch, tmp_path
):
    open_table().append(batch(1, 1, "earlier run"))
    table = open_table()
    table.merge(batch(1, 1, "superseded"), "id")
    table.merge(batch(1, 1, "live"), "id")

    [unpurged_path] = table.purge()

    parquet_paths = map(str, tmp_path.rglob("*.parquet"))
    notes_by_path = {
        path: pq.ParquetFile(path).read()["note"].to_pylist() for path in parquet_paths
    }
    assert notes_by_path.pop(unpurged_path) == ["earlier run"]
    assert list(notes_by_path.values()) == [["live"]]


def test_id_range_filter_uses_separate_range_for_outlier(spark):
    ids = [-(2**63), 5, *range(900_000, 900_100), 2**63 - 1, None]
    batch_df = spark.range(1).select(explode(lit(ids)).alias("id"))

    condition = build_id_range_filter(batch_df, "id")

    assert batch_df.where(condition).count() == len(ids) - 1
    assert spark.range(10**6).where(condition).count() == 101
    assert (
        spark.range(9).where(build_id_range_filter(batch_df.limit(0), "id")).count()
        == 0
    )


def test_compaction_preserves_rows(open_table, batch):
    table = open_table()
    for batch_id in range(3):
        table.append(batch(batch_id, batch_id), batch_id)

    table.compact(limit=2)

    assert len(table.state().parts) == 1
    assert table.state().last_batch == 2
    assert values(open_table().read()) == values(batch(0, 2))


def test_failed_write_leaves_table_unchanged(open_table, batch):
    open_table().append(batch(1, 2))
    failing_df = batch(3, 50).withColumn(
        "note", when(col("id") == 50, raise_error("broken"))
    )

    with pytest.raises(Exception, match="broken"):
        open_table().append(failing_df)

    assert values(open_table().read()) == values(batch(1, 2))


def test_deferred_commits_are_atomic(open_table, batch):
    table = open_table()
    with pytest.raises(ZeroDivisionError), table.log.held():
        table.append(batch(1, 2))
        raise ZeroDivisionError
    with table.log.held():
        table.append(batch(3, 4))
        table.append(batch(5, 6))
        assert open_table().read().count() == 0

    assert values(open_table().read()) == values(batch(3, 6))


def test_stale_writer_cannot_commit(open_table, batch):
    stale_writer = open_table()
    stale_writer.read()
    open_table().append(batch(1, 2))

    with pytest.raises(FileExistsError):
        stale_writer.append(batch(1, 2))

    assert open_table().read().count() == 2


def test_read_rejects_schema_mismatch(spark, open_table):
    open_table().create()

    with pytest.raises(ValueError, match="holds struct<id:bigint,part"):
        Table(spark, open_table().path, columns(id=ID)).read()


def test_only_fully_published_versions_become_current(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_stored(spark, path)
    store(spark.range(1), path)
    store(spark.range(2).toDF("other"), path)

    with pytest.raises(ZeroDivisionError), VersionedOutput(
        spark, path
    ).publish() as version_dir:
        spark.range(3).write.parquet(version_dir)
        raise ZeroDivisionError

    assert values(read_stored(spark, path), "other") == [(0,), (1,)]
