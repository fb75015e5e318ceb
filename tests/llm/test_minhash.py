import random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import minhash, set_links
from reelmart.llm.corpus import read_table
from reelmart.llm.queries import near_duplicate_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alike,
    collect_ordered_by_id,
    documents,
    replace_random_words,
    prose,
    shingles,
    brute_force_components,
)
from tests.support import sample_dir, values


def assert_equals_brute_force(result, texts, threshold_percent):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    components = brute_force_components(shingle_sets, alike(threshold_percent))
    expected = [
        (n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(components)
    ]
    assert values(result) == expected


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, (200, size))
    subsets = [row[: size * 4 // 5] for row in hashes]

    full_signatures = minhash.signatures(pa.array(list(hashes)), 180)
    subset_signatures = minhash.signatures(pa.array(subsets), 180)

    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.8, abs=0.015
    )
    assert np.isin(full_signatures[0].view(np.int64), hashes[0]).all()


def test_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    original = prose(200, 1)
    omitted_original = prose(150, 2)
    passage = prose(120, 3)
    long_text = prose(9000, 4)
    numbers = [str(number) for number in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(original, 1 + seed % 7, seed) for seed in range(120)),
        *[original, original.upper().replace(" ", "\t\n")] * 40,
        *(
            replace_random_words(omitted_original, 1 + seed % 4, seed)
            for seed in range(60)
        ),
        *(f"{passage} {prose(5 + seed, seed)}" for seed in range(40)),
        *(" ".join(numbers[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(numbers[-count:]) for count in (24, 20, 16)),
        *(
            "É a b",
            "é a b",
            long_text,
            replace_random_words(long_text, 150, 1),
            replace_random_words(long_text, 400, 2),
        ),
    ]
    random.Random(0).shuffle(texts)

    assert_equals_brute_force(
        minhash.near_duplicates(documents(spark, texts)), texts, 80
    )


def test_exact_similarity_join_alone_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_links, "_BLOCK_SIZE", 8)
    rng = random.Random(3)
    universe = [rng.getrandbits(64) - 2**63 for _ in range(19)]
    token_sets = {
        node: set(rng.sample(universe, rng.randint(1, 15))) for node in range(300)
    }
    sets_df = spark.createDataFrame(
        [(node, len(tokens), list(tokens)) for node, tokens in token_sets.items()],
        "node long, size long, tokens array<long>",
    ).coalesce(2)

    merged_df = set_links.connect_rest(
        sets_df.selectExpr("node", "node AS component"), sets_df, 70
    )

    expected = brute_force_components(token_sets, alike(70))
    assert 50 < len(set(expected)) < 290
    assert (
        collect_ordered_by_id(merged_df.select("node", "component"), "component")
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text, other_text = prose(100, 1), prose(100, 2)
    rows = [
        *[(1, text, "x", "y")] * 3,
        (2, replace_random_words(text, 1, 1), "x", "y"),
        (None, text, None, None),
        (3, None, "x", "y"),
        (4, "", "x", "y"),
        (2**63 - 1, other_text, "x", "y"),
        (-(2**63), other_text, "x", "y"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, kept string, node string"
    )

    deduplicated_df = minhash.drop_near_duplicates(docs.coalesce(2))

    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df) == [rows[4], rows[8], rows[0], rows[5], rows[6]]


def test_empty_input_returns_no_rows(spark):
    assert minhash.near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    texts = collect_ordered_by_id(read_table(spark, data_dir, "documents"), "text")

    assert_equals_brute_force(near_duplicate_documents(spark, data_dir), texts, 85)
