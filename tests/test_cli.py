from pathlib import Path

import pytest

from reelmart.cli import main
from tests import small_chain
from tests.builders import write_extracts, write_table
from tests.support import values


@pytest.fixture
def extracts(spark, tmp_path):
    return write_extracts(tmp_path / "extracts", **small_chain.TABLES)


def run(*args):
    return main([str(arg) for arg in args])


def test_commands_run_end_to_end(spark, extracts, tmp_path):
    def collect_output(*args, column):
        output_dir = tmp_path / f"{args[0]}-result"
        assert run("--output", output_dir, *args) == 0
        return [
            value for (value,) in values(spark.read.parquet(str(output_dir)), column)
        ]

    warehouse, fact_index, text_index, snapshot = (
        tmp_path / name for name in ("w", "a", "i", "o")
    )

    assert (
        run("deliver", 1, extracts, warehouse)
        == run("arrange", warehouse, fact_index)
        == 0
    )
    assert (
        run("index", extracts, text_index) == run("snapshot", extracts, snapshot) == 0
    )

    assert max(collect_output("refresh", warehouse, column="nb_rentals")) == 5
    assert collect_output("find", "film_id", 2, fact_index, column="payment_id") == [
        2,
        3,
        4,
    ]
    assert collect_output("search", text_index, "beta", "Gamma", column="film_id") == [
        2,
        3,
    ]
    assert set(
        collect_output(
            "capture", snapshot, snapshot, tmp_path / "feed", column="differing_ranges"
        )
    ) == {0}
    assert collect_output(
        "rank", text_index, "*", "--exclude", "beta", column="film_id"
    ) == [1, 3, 4]
    assert set(
        collect_output("follow", snapshot, tmp_path / "feed", warehouse, column="facts")
    ) == {0}
    assert "unpaid" in collect_output(
        "settle", tmp_path / "m", "--extracts", extracts, column="status"
    )


@pytest.mark.parametrize(
    "command, outcome", [("purge", "deleted"), ("renumber", "renumbered")]
)
def test_requests_are_read_from_parquet(
    spark, extracts, tmp_path, capsys, command, outcome
):
    requests_df = spark.sql(
        "SELECT 'customers' AS table_name, 3L AS row_id, 9L AS new_id"
    )
    requests_df.write.parquet(str(tmp_path / "requests"))

    assert run(command, extracts, tmp_path / "requests", tmp_path / "copy") == 0

    assert outcome in capsys.readouterr().out


def test_erase_fails_until_stale_files_are_removed(extracts, tmp_path, caplog):
    deletions = [{"customer_id": 3, "op": "delete", "replaced_at": "2006-01-01"}]
    overrides = {
        "customers": small_chain.TABLES["customers"][:2],
        "customer_history": deletions,
    }
    updated_extracts = write_extracts(
        tmp_path / "later", **small_chain.TABLES | overrides
    )
    assert run("load", extracts, tmp_path / "warehouse") == 0

    assert run("erase", updated_extracts, tmp_path / "warehouse") == 1

    for message in caplog.messages:
        if message.startswith(f"remove {tmp_path}"):
            Path(message.removeprefix("remove ")).unlink()
    assert run("erase", updated_extracts, tmp_path / "warehouse") == 0


def test_query_parameters_are_parsed_to_expected_types(spark, extracts, tmp_path):
    parameters = (
        "--set",
        "as_of=2005-07-15",
        "--set",
        "min_purchases=1",
        "--set",
        "min_amount=5",
    )

    assert (
        run(
            "--output",
            tmp_path / "out",
            "query",
            "rewards_report",
            extracts,
            *parameters,
        )
        == 0
    )

    assert values(spark.read.parquet(str(tmp_path / "out")), "customer_id") == [(2,)]


def test_stream_processes_available_data_and_stops(extracts, tmp_path, capsys):
    (tmp_path / "rentals").mkdir()
    write_table(
        tmp_path / "rentals" / "first.parquet", "rentals", small_chain.TABLES["rentals"]
    )

    assert run("stream", "segments", extracts, tmp_path, tmp_path / "segments") == 0

    assert "Occasionnel" in capsys.readouterr().out


def test_failures_return_exit_code_one(extracts, tmp_path, caplog):
    assert run("load", tmp_path / "nowhere", tmp_path / "warehouse") == 1
    assert run("publish", tmp_path / "warehouse", tmp_path / "answers") == 1
    assert run("query", "kpis", extracts, "--set", "colour=red") == 1

    for message in ("rentals is missing", "no warehouse at", "no parameter colour"):
        assert message in caplog.text
