import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reelmart.llm.ring import with_next_text
from reelmart.llm.spot_signatures import (
    SpotSignatureConfig,
    compare_fingerprints,
    fingerprint,
    jaccard_similarity,
    find_near_duplicates,
    with_duplicate_clusters,
)
from tests.llm.support import (
    alike,
    collect_ordered_by_id,
    documents,
    replace_random_words,
    prose,
    brute_force_components,
)
from tests.support import values

WORDS = st.lists(
    st.sampled_from(["the", "of", "ship", "sail", "sea", "wind"]), max_size=25
)


def plain_signatures(
    text: str, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple[str, ...]]:
    words, signatures = text.split(), set()
    for index, word in enumerate(words):
        preceding_words = words[max(0, index - spots.longest_gap) : index]
        if word in spots.anchors or not any(
            token in spots.anchors for token in preceding_words
        ):
            content_words = [
                token for token in words[index + 1 :] if token not in spots.anchors
            ]
            signatures.add(
                (
                    word,
                    *content_words[spots.distance - 1 :: spots.distance][
                        : spots.chain_length
                    ],
                )
            )
    return signatures


@settings(deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 3), st.integers(1, 2))
def test_signatures_match_reference_implementation(
    first_words, second_words, chain_length, distance
):
    config = SpotSignatureConfig(
        chain_length=chain_length, distance=distance, longest_gap=3
    )
    texts = [" ".join(first_words), " ".join(second_words)]

    a, b = map(set, config.signatures(pa.array(texts)).to_pylist())

    expected_a, expected_b = (plain_signatures(text, config) for text in texts)
    assert (len(a), len(b), len(a & b)) == (
        len(expected_a),
        len(expected_b),
        len(expected_a & expected_b),
    )


def test_similarity_matches_jaccard_index_of_signatures(spark):
    text = prose(400, 1)
    others = [replace_random_words(text, 30, 1), text[:700], prose(400, 2), ""]
    reformatted = text.upper().replace(" ", ",\n")
    pairs = [
        *((n, text, other) for n, other in enumerate([*others, reformatted])),
        (9, "", None),
    ]
    pairs_df = spark.createDataFrame(pairs, "id int, a string, b string")
    fingerprints_df = fingerprint(pairs_df.coalesce(1), a="a", b="b")

    def collect_similarities(threshold_percent):
        return collect_ordered_by_id(
            fingerprints_df.withColumn(
                "like", jaccard_similarity(col("a"), col("b"), threshold_percent)
            ),
            "like",
        )

    signatures = plain_signatures(text)
    expected = [
        len(signatures & other) / len(signatures | other)
        for other in map(plain_signatures, others)
    ]
    assert collect_similarities(0) == pytest.approx([*expected, 1, 1])
    assert expected[0] > 0.5 > expected[1] > 0.1 > expected[2]
    assert collect_similarities(50) == pytest.approx(
        [expected[0], 0, expected[2], 0, 1, 1]
    )


def test_duplicate_clusters_match_brute_force(spark):
    originals = [prose(word_count, word_count) for word_count in (30, 120, 300)]
    texts = [
        replace_random_words(text, seed % 14, seed)
        for text in originals
        for seed in range(40)
    ]
    texts += ["", " ", *(originals[2][:end] for end in range(100, 1500, 60))]
    null_id_df = spark.createDataFrame(
        [(None, originals[0])], "doc_id long, text string"
    )
    docs_df = (
        documents(spark, texts)
        .union(null_id_df.coalesce(1))
        .withColumn("size", lit("own"))
    )

    result_df = find_near_duplicates(docs_df)

    signatures_by_id = dict(enumerate(map(plain_signatures, texts)))
    roots = brute_force_components(signatures_by_id, alike(80))
    assert values(result_df) == [
        (None, len(signatures_by_id[0]), None, True),
        *(
            (n, len(signatures_by_id[n]), root, n == root)
            for n, root in enumerate(roots)
        ),
    ]


def test_empty_table_has_no_duplicate_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_candidate_filtering_keeps_pairs_exactly_at_threshold(spark):
    texts = [" ".join(f"w{n}x{index}" for index in range(5 * n)) for n in range(1, 30)]
    texts += [" ".join(text.split()[len(text.split()) // 5 :]) for text in texts]
    rows = [
        *enumerate(texts),
        (29, "another text with the same id"),
        (None, texts[0]),
        (90, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "kept", lit("own")
    )

    result_df = with_duplicate_clusters(docs_df.coalesce(2))

    expected = [(n, text, n < 29, n % 29) for n, text in enumerate(texts)]
    expected += [(*row, True, row[0]) for row in rows[len(texts) :]]
    assert sorted(values(result_df), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("count", [0, 1, 8])
def test_compares_each_text_to_next_with_wraparound(spark, count):
    ids = [None, -(2**63), 5, 5, 7, 2**62 + 1, 2**62 + 3, 2**63 - 1][:count]
    texts = [
        "the sea is wide",
        "the sea is",
        "a",
        "a tale",
        None,
        "",
        "é" * 9999,
        "sea",
    ][:count]
    docs_df = spark.createDataFrame(
        zip(ids, texts), "doc_id long, text string"
    ).coalesce(2)

    result_df = compare_fingerprints(
        with_next_text(docs_df.withColumn("range", lit("own"))), next="next_text"
    )

    next_texts = [text or "" for text in texts[1:] + texts[:1]]
    assert values(result_df, "doc_id", "text", "next_text") == list(
        zip(ids, texts, next_texts)
    )
    for row in result_df.collect():
        a = plain_signatures(row.text or "")
        b = plain_signatures(row.next_text)
        assert row.near_next == pytest.approx(1 if a == b else len(a & b) / len(a | b))
        assert row.range == "own"
