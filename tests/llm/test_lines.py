"""Tests for line-level deduplication. All notices and texts are synthetic."""

import random
from collections import defaultdict

import duckdb

from reelmart.definitions import load_definition
from reelmart.llm import lines
from reelmart.llm.queries import documents_without_repeated_lines
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_final_plan,
    sample_dir,
    settings,
    values,
)

NOTICE = "All rights reserved."


def reference_clean_lines(texts: list[str | None]) -> list[tuple]:
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    cleaned_rows = []
    for doc_id, text in enumerate(texts):
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        cleaned_rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return cleaned_rows


def test_matches_brute_force_with_hot_key_and_very_long_text(spark):
    rng = random.Random(2)
    line_pool = [
        *(
            NOTICE,
            f" \t{NOTICE.upper()}\x0b\x0c\r",
            NOTICE[:-1],
            f"\xa0{NOTICE}",
            f"\x1f{NOTICE}",
        ),
        *(
            "",
            "  ",
            "É" * 20,
            "é" * 20,
            "\U0001f600" * 19,
            "\U0001f600" * 20,
            "İ" + "K" * 19,
        ),
        *(prose(8, seed) for seed in range(150)),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "\n".join([NOTICE, "short"] * 60_000),
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 6))) for _ in range(150)),
        *("\n".join(rng.choices(line_pool[:12], k=3)) for _ in range(150)),
    ]

    with settings(spark, LARGE_SCALE_CONF):
        cleaned_df = lines.drop_repeated_lines(documents(spark, texts))

        assert values(cleaned_df) == reference_clean_lines(texts)
        assert "Python" not in get_final_plan(cleaned_df)


def test_handles_duplicate_and_null_ids_and_column_name_collisions(spark):
    rare_line = "Only two documents hold this line"
    rows = [
        (None, NOTICE),
        (None, f"{NOTICE}\n{rare_line}"),
        (1, f"{rare_line}\n{rare_line}\n{NOTICE}\n"),
    ]
    rows += [(2, f"first\n{NOTICE}"), (2, NOTICE), rows[2], (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'old' AS n_lines", "'own' AS position", "'own' AS `row.variant`"
    )

    cleaned_df = lines.drop_repeated_lines(docs)

    assert cleaned_df.columns == [*docs.columns, "n_dropped"]
    assert values(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (None, rare_line, 2, 1),
        *[(1, f"{rare_line}\n{rare_line}\n", 4, 1)] * 2,
        (2, NOTICE, 1, 0),
        (2, f"first\n{NOTICE}", 2, 0),
        (3, None, 1, 0),
    ]
    assert lines.drop_repeated_lines(docs.limit(0)).collect() == []


def test_sample_corpus_matches_sql_definition(spark):
    data_dir = sample_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")

    cleaned_df = documents_without_repeated_lines(spark, data_dir)

    assert assert_same_rows(
        cleaned_df, connection, load_definition("documents_without_repeated_lines")
    )
    assert not cleaned_df.where("n_dropped > 0").isEmpty()
