import zlib
from collections import Counter
from math import log

import pyarrow as pa
import pytest

from reelmart.llm import language
from reelmart.llm.corpus import read_table
from reelmart.llm.queries import predicted_languages
from reelmart.llm.words import hash_words
from tests.llm.support import EDGE_CASE_TEXTS, collect_ordered_by_id, documents, prose
from tests.support import get_final_plan, sample_dir, values

# Synthetic languages with overlapping syllable sets.
SYLLABLES = {
    "aa": "ka lo mi ner ust ob",
    "bb": "ka zé qui ner wa ob",
    "cc": "ñu lo ft zé yy ust",
}


@pytest.fixture(scope="module")
def labelled():
    return [
        (prose(150, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(4)
    ]


@pytest.fixture(scope="module")
def training(spark, labelled):
    ignored_rows = [("zzz zzz", None), (None, "dd"), ("123", "ee")]
    return spark.createDataFrame(
        labelled + ignored_rows, "text string, lang string"
    ).coalesce(2)


def features(word: str, order: int) -> list[str]:
    padded = word if order == 1 else f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def test_predictions_match_reference_backoff_model(training, labelled):
    frequencies = {order: {} for order in (0, 5, 4, 3, 2, 1)}
    for order, table in frequencies.items():
        for lang in SYLLABLES:
            words = [
                word
                for text, label in labelled
                if label == lang
                for word in text.split()
            ]
            counts = Counter(
                feature for word in words for feature in features(word, order)
            )
            for feature, count in counts.items():
                table.setdefault(feature, {})[lang] = count / counts.total()
    unseen_freq = {
        order: min(min(entry.values()) for entry in table.values()) / 2
        for order, table in frequencies.items()
    }

    def score_word(word, lang):
        for order, table in frequencies.items():
            if known := [
                table[feature] for feature in features(word, order) if feature in table
            ]:
                return sum(
                    log(entry.get(lang, unseen_freq[order])) for entry in known
                ) / len(known)
        return 0

    texts = [
        prose(3, seed, " ".join(SYLLABLES.values()) + " xq") for seed in range(300)
    ]
    predictions, scores = language.train(training).predict(pa.array(texts))

    for text, lang, score in zip(texts, predictions, scores, strict=True):
        totals = {
            label: sum(score_word(word, label) for word in text.split())
            for label in SYLLABLES
        }
        assert totals[lang] == pytest.approx(max(totals.values()), abs=1e-4)
        assert 0 <= score <= 1


def test_handles_unseen_words_long_texts_and_unknown_scripts(spark, training):
    mixed_text = prose(200, 1, SYLLABLES["aa"]) + " " + prose(5000, 1, SYLLABLES["cc"])
    docs = documents(spark, ["Quiwaquiwaquiwaqui!", mixed_text, "霧の灯", "42 ... ́"])

    predictions_df = language.identify_language(docs, language.train(training))

    assert collect_ordered_by_id(predictions_df, "lang_pred") == [
        "bb",
        "cc",
        "aa",
        "und",
    ]
    assert collect_ordered_by_id(predictions_df, "score")[1:] == [
        pytest.approx(1),
        0,
        0,
    ]


def test_identifies_unseen_phrases_in_script_without_spaces(spark):
    # These phrases are synthetic test data.
    docs = spark.createDataFrame(
        [("霧の灯が見える。港の灯が消える。", "ja")], "text string, lang string"
    )

    predictions, scores = language.train(docs.coalesce(1)).predict(
        pa.array(["山の灯は遠い"])
    )

    assert (predictions, scores.tolist()) == (["ja"], [1])


@pytest.mark.parametrize("bound", [{"max_documents": 8}, {"max_bytes": 8800}])
def test_training_limits_sample_whole_documents_per_language(training, labelled, bound):
    model = language.train(training, **bound)

    word_features = model.features[0]
    for lang_index, lang in enumerate(SYLLABLES):
        vocabulary = set(
            word_features.keys[word_features.languages == lang_index].view("uint64")
        )
        hashes_by_doc = [
            set(hash_words(text.split())) for text, label in labelled if label == lang
        ]
        sampled_docs = [hashes for hashes in hashes_by_doc if hashes <= vocabulary]
        assert 0 < len(sampled_docs) <= 2 and vocabulary == set().union(*sampled_docs)
    texts = pa.array([prose(60, 99, syllables) for syllables in SYLLABLES.values()])
    assert model.predict(texts)[0] == list(SYLLABLES)


def test_scoring_is_shuffle_free_and_independent_of_duplicates_and_partitioning(
    spark, training
):
    mixed_texts = [
        prose(9, seed, " ".join(SYLLABLES.values()) + " xq") for seed in range(50)
    ]
    docs = documents(spark, [*mixed_texts, *mixed_texts, *EDGE_CASE_TEXTS])
    duplicated_df = training.union(training.where("lang = 'aa'")).repartition(5)

    model, retrained_model = (
        language.train(df, max_documents=8) for df in (training, duplicated_df)
    )

    assert values(language.identify_language(docs, model)) == values(
        language.identify_language(docs, retrained_model)
    )
    assert "Exchange" not in get_final_plan(language.identify_language(docs, model))


def test_language_is_undetermined_without_training_data(spark, training):
    predictions_df = language.identify_language(
        documents(spark, ["words"]), language.train(training.limit(0))
    )

    assert collect_ordered_by_id(predictions_df, "lang_pred") == ["und"]


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = sample_dir("sf0.01")
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")

    rows = predicted_languages(spark, data_dir).join(labels_df, "doc_id").collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
