import zlib

import numpy as np
import pytest

from reelmart.llm import quality
from reelmart.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    STRIDE,
    ByteNetwork,
    split_into_chunks,
)
from reelmart.llm.corpus import read_table
from reelmart.llm.queries import quality_scores
from tests.llm.support import collect_ordered_by_id, documents, prose
from tests.support import sample_dir


def junk(words: int, seed: int) -> str:
    """Generate low-quality text by uppercasing prose and inserting exclamation marks."""
    return prose(words, seed).upper().replace(" ", "!! ")


@pytest.mark.parametrize(
    "size", [5, CHUNK_BYTES, CHUNK_BYTES + 1, CHUNK_BYTES + STRIDE, 5000]
)
def test_chunks_cover_every_byte_ngram(size):
    def extract_ngrams(data):
        return {
            data[start : start + FILTER_WIDTH]
            for start in range(len(data) - FILTER_WIDTH + 1)
        }

    text = np.random.default_rng(size).bytes(size)

    assert extract_ngrams(text) <= set().union(
        *(extract_ngrams(chunk.tobytes()) for chunk in split_into_chunks(text))
    )


def test_scores_match_reference_implementation(spark):
    rng = np.random.default_rng(1)
    shapes = (weights.shape for weights in ByteNetwork.untrained(rng))
    network = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = [None, "", "é", prose(36, 1), prose(200, 2), junk(90, 3)]

    def compute_chunk_logit(chunk):
        ngrams = (chunk[start : start + FILTER_WIDTH] for start in range(STRIDE))
        windows = [
            np.concatenate([network.embedding[byte] for byte in ngram])
            for ngram in ngrams
        ]
        pooled = [
            max(window @ weights for window in windows) for weights in network.filters.T
        ]
        units = zip(network.hidden.T, network.hidden_bias, network.output)
        return sum(
            max(pooled @ weights + bias, 0) * output for weights, bias, output in units
        )

    def compute_reference_score(text):
        data = (text or "").encode().ljust(CHUNK_BYTES, b"\xff")
        starts = [*range(0, len(data) - CHUNK_BYTES, STRIDE), len(data) - CHUNK_BYTES]
        logit = np.mean(
            [compute_chunk_logit(data[start : start + CHUNK_BYTES]) for start in starts]
        )
        return 1 / (1 + np.exp(-logit - network.output_bias[0]))

    scores = collect_ordered_by_id(
        quality.score(documents(spark, texts), network), "score"
    )

    assert scores == pytest.approx(list(map(compute_reference_score, texts)))


def test_training_can_sample_every_chunk_of_long_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda texts, *_: texts)
    text = prose(30_000, 1)
    labels_df = spark.createDataFrame([(0, 1)], "doc_id long, quality int")

    (training_chunks,) = quality.train(documents(spark, [text]), labels_df)

    assert np.array_equal(training_chunks, split_into_chunks(text.encode()))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weights.shape for weights in ByteNetwork.untrained(rng))
    network = ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = [
        split_into_chunks(prose(word_count, word_count).encode())
        for word_count in (0, 20, 90)
    ]
    labels = np.array([0.0, 1.0, 0.5])

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        probabilities = perturbed.probabilities(texts)
        return -np.mean(
            labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
        )

    for name, gradient in network.gradients(texts, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        ), name


def test_training_ignores_invalid_labels_and_partitioning_and_scoring_uses_full_text(
    spark,
):
    texts = [(junk, prose)[seed % 2](60, seed) for seed in range(40)]
    clean_labels = [(seed, seed % 2) for seed in range(40)]
    dirty_labels = [
        *clean_labels,
        *clean_labels[:9],
        (None, 1),
        (3, None),
        (4, 7),
        (404, 0),
    ]
    docs_df = documents(spark, texts)

    def train_network(df, labels):
        labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
        return quality.train(df, labels_df, max_documents=30, steps=60)

    network = train_network(docs_df, clean_labels)
    retrained = train_network(docs_df.union(docs_df).repartition(3), dirty_labels)

    assert all(map(np.array_equal, network, retrained))
    unseen = [prose(80, 99), junk(80, 99), f"{prose(900, 1)} {junk(30_000, 1)}"]
    clean_score, junk_score, junk_suffix_score = collect_ordered_by_id(
        quality.score(documents(spark, unseen), network), "score"
    )
    assert clean_score > 0.9 and junk_score < 0.1 and junk_suffix_score < 0.1
    assert collect_ordered_by_id(
        quality.score(docs_df.limit(2), train_network(docs_df, [])), "score"
    ) == [0.5, 0.5]


def test_held_out_accuracy_on_sample_corpus(spark):
    source_dir = sample_dir("sf0.1")

    labels_df = read_table(spark, source_dir, "labels")
    rows = quality_scores(spark, source_dir).join(labels_df, "doc_id").collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.93), (1, 0.99)):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
