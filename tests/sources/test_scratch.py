from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmart.sources import files
from reelmart.sources.scratch import (
    IterationMaterializer,
    materialize,
    releasing_steps,
    get_scratch_root,
    temporary_folder,
)


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_root_uses_configured_checkpoint_dir():
    assert get_scratch_root(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session("yarn", None))


def test_temporary_folder_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))

    with temporary_folder(spark) as temp_dir:
        assert materialize(spark.range(2), temp_dir).count() == 2

    assert files.list_names(spark, temp_dir) == []
    assert retained_df.count() == 3


def test_releasing_steps_deletes_intermediate_files_and_keeps_result(spark):
    steps = []

    @releasing_steps
    def double_ids(df, iterations):
        steps.append(materialize(df.selectExpr("2 * id AS id")))
        return steps[-1] if iterations == 1 else double_ids(steps[-1], iterations - 1)

    result_df = double_ids(spark.range(1, 3), 2)

    assert sorted(row.id for row in result_df.collect()) == [4, 8]
    step_files = [
        Path(urlparse(uri).path) for step_df in steps for uri in step_df.inputFiles()
    ]
    assert step_files and not any(map(Path.exists, step_files))


def test_iteration_materializer_keeps_only_latest_state(spark):
    materializer = IterationMaterializer()
    first_df, _ = materializer.advance(spark.range(3), count("*"))

    second_df, total = materializer.advance(
        first_df.selectExpr("id + 1 AS id"), F.sum("id")
    )

    assert (second_df.count(), total) == (3, 6)
    assert not any(Path(urlparse(uri).path).exists() for uri in first_df.inputFiles())
