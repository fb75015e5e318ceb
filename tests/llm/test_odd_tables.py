"""Test column-adding operators on edge-case rows, column name collisions and empty tables."""

from functools import partial

import numpy as np
import pytest

from reelmart.llm import (
    credentials,
    language,
    licenses,
    quality,
    sentence_pieces,
    spot_signatures,
)
from reelmart.llm.byte_network import ByteNetwork
from reelmart.llm.corpus import PIECE_MODEL, resolve_tokenizer_path
from reelmart.llm.tasks import SLICE_SIZE
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose

UNTRAINED_NETWORK = ByteNetwork.untrained(np.random.default_rng(0))

# Each entry is (operator, output column, expected value for null or empty text).
OPERATORS = {
    "pieces": (
        partial(sentence_pieces.encode, model_path=resolve_tokenizer_path(PIECE_MODEL)),
        "ids",
        [],
    ),
    "licenses": (licenses.scan, "licenses", []),
    "language": (
        lambda docs: language.identify_language(docs, language.train(docs)),
        "lang_pred",
        "und",
    ),
    "quality": (partial(quality.score, network=UNTRAINED_NETWORK), "score", 0.5),
    "fingerprints": (spot_signatures.fingerprint, "fingerprint", ""),
    "credentials": (credentials.scan, "spans", []),
}


@pytest.fixture(params=OPERATORS.values(), ids=OPERATORS)
def case(request):
    return request.param


def test_preserves_all_rows_and_columns(spark, case):
    operator, column, empty_text_value = case
    long_text = (prose(500, 1) + "\n") * (SLICE_SIZE // 2500)
    rows = [
        (index, text, "en", "old", "own") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (50, long_text, "en", None, None),
        (None, None, None, None, None),
        *[rows[5]] * 3,
    ]
    schema = (
        f"doc_id long, text string, lang string, {column} string, `row.count` string"
    )
    docs = spark.createDataFrame(rows, schema).coalesce(2)

    result = operator(docs)
    result_rows = result.collect()

    assert result.columns[:5] == docs.columns
    assert len(set(result.columns)) == len(result.columns)
    assert sorted(repr((*row[:3], row[4])) for row in result_rows) == sorted(
        repr((*row[:3], row[4])) for row in rows
    )
    assert all(row[column] == empty_text_value for row in result_rows if not row.text)
    assert len({repr(row[column]) for row in result_rows if row.doc_id == 5}) == 1
    assert operator(docs.limit(0)).collect() == []


def test_filter_on_output_column_does_not_evaluate_udf_twice(spark):
    scored_df = quality.score(documents(spark, ["text"]), UNTRAINED_NETWORK).where(
        "score > 0.3"
    )

    assert (
        scored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
