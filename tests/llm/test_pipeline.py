import random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from reelmart.llm.corpus import read_table
from reelmart.sources.scratch import materialize
from tests.llm.support import replace_random_words, prose
from tests.support import values

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(texts, labels):
        rows = [
            (doc_id, text, lang, None, len(text or ""), "own")
            for doc_id, text, lang in texts
        ]
        tables = {
            "documents": (rows, DOCUMENTS_SCHEMA),
            "labels": (labels, "doc_id long, quality int"),
        }
        for name, table in tables.items():
            spark.createDataFrame(*table).coalesce(2).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    clean = [(n, prose(120, n), "en") for n in range(30)]
    # The low-quality documents and the password are synthetic test data.
    low_quality = [
        (100 + n, prose(120, n).upper().replace(" ", "!! "), "en") for n in range(10)
    ]
    without_letters = [(200, None, "en"), (201, "", None), (202, "1 2 3 " * 50, "en")]
    duplicates = [
        (300, clean[0][1], "en"),
        (301, replace_random_words(clean[1][1], 1, 1), "en"),
        clean[2],
    ]
    edge_cases = [
        (400, f"{prose(200, 50)} password=madeup123 {prose(200, 51)}", "en"),
        (401, prose(20_000, 52), None),
        (None, prose(120, 53), "en"),
    ]
    labels = [
        (row[0], int(row not in low_quality))
        for row in clean + low_quality + without_letters
    ]
    source_dir = write_corpus(
        clean + low_quality + without_letters + duplicates + edge_cases, labels
    )

    results = [read_table(spark, source_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], source_dir)))

    def sorted_ids(*groups):
        return sorted((doc_id for group in groups for doc_id, *_ in group), key=str)

    (
        source_df,
        high_quality_df,
        known_language_df,
        deduplicated_df,
        redacted_df,
        packed_df,
    ) = results
    assert all(result.schema == source_df.schema for result in results[:-1])
    assert sorted_ids(values(high_quality_df)) == sorted_ids(
        clean, without_letters, duplicates, edge_cases
    )
    assert sorted_ids(values(known_language_df)) == sorted_ids(
        clean, duplicates, edge_cases
    )
    assert (
        sorted_ids(values(deduplicated_df))
        == sorted_ids(values(packed_df.where("piece = 0")))
        == sorted_ids(clean, edge_cases)
    )
    expected = {
        doc_id: text.replace("madeup123", "[REDACTED]")
        for doc_id, text, _ in clean + edge_cases
    }
    assert set(values(redacted_df)) == {
        (doc_id, text, "en", None, len(text), "own")
        for doc_id, text in expected.items()
    }


def test_language_filter_drops_unknown_latin_script_text_and_keeps_clean_documents(
    spark, write_corpus
):
    clean = [(n, prose(120, n), "en" if n < 20 else None) for n in range(30)]
    # The unknown language and the mislabelled random letters are synthetic test data.
    rng = random.Random(1)
    random_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(250)
    )
    unknown_language = [
        (100, prose(250, 1, "sy vel pau gri zan tuk"), None),
        (101, random_text, "en"),
    ]
    source_dir = write_corpus(clean + unknown_language, [])
    docs_df = read_table(spark, source_dir, "documents")

    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, source_dir)

    assert values(filtered_df, "doc_id", "lang") == [
        (doc_id, "en") for doc_id, *_ in clean
    ]


def test_preserves_texts_when_labels_languages_and_lengths_are_missing(
    spark, write_corpus, caplog
):
    texts = [(n, prose(60, n), None) for n in range(4)]
    source_dir = write_corpus([*texts, (9, None, None)], [])
    conflicting_columns = "document label language lang_pred kept rows node spans doc piece length ids".split()
    docs_df = read_table(spark, source_dir, "documents").drop("n_chars")
    docs_df = result_df = docs_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in conflicting_columns)
    )

    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, result_df, source_dir))

    assert values(result_df) == values(docs_df.where("text IS NOT NULL"))
    assert "no text has a lang" in caplog.text
    assert corpus_pipeline.pack_sequences(spark, result_df, source_dir).count() == len(
        texts
    )


def test_empty_corpus_produces_no_sequences(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [])).collect() == []
