"""Tests for the full-text index. All titles and descriptions are synthetic."""

import random
import re
from collections import Counter
from fnmatch import fnmatchcase
from math import log10

import pytest

from reelmart.catalogue import search
from reelmart.catalogue.queries import SEARCH_TERMS
from reelmart.catalogue.text_index import TextIndex
from reelmart.sources.extracts import read_extracts
from tests.builders import rows
from tests.support import values

PHRASES = ["a a", "A, b-a", "é", "e", "b a b é", "missing word", "...", "a a"]
CHANGE_COLUMNS = "seq op film_id old_film_id title description"


def brute_force_search(documents: dict) -> list[tuple]:
    def count_matches(phrase, text):
        terms, tokens = (
            re.findall(r"\w+", (value or "").lower()) for value in (phrase, text)
        )
        return sum(
            tokens[i : i + len(terms)] == terms for i in range(len(tokens)) if terms
        )

    match_counts = [
        (
            phrase,
            film_id,
            title,
            count_matches(phrase, title),
            count_matches(phrase, description),
        )
        for phrase in sorted(set(PHRASES))
        for film_id, (title, description) in sorted(documents.items())
    ]
    return [row for row in match_counts if any(row[3:])]


def assert_ranking_matches_scan(
    index, documents: dict, optional=(), required=(), excluded=()
):
    tokens_by_film = {
        film_id: re.findall(r"\w+", " ".join(filter(None, text_fields)).lower())
        for film_id, text_fields in sorted(documents.items())
    }
    document_frequency = Counter(
        token for tokens in tokens_by_film.values() for token in set(tokens)
    )
    expected = []
    for film_id, tokens in tokens_by_film.items():
        terms = {term.lower() for term in (*optional, *required, *excluded)}
        matched_terms = {
            term for term in terms if any(fnmatchcase(token, term) for token in tokens)
        }
        matched_tokens = [
            token
            for token in tokens
            if any(fnmatchcase(token, term) for term in matched_terms)
        ]
        score = pytest.approx(
            sum(
                log10(len(documents) / document_frequency[token]) ** 2
                for token in matched_tokens
            )
        )
        if (
            matched_terms
            and matched_terms.issuperset(required)
            and matched_terms.isdisjoint(excluded)
        ):
            expected.append((film_id, documents[film_id][0], len(matched_terms), score))
    assert values(index.rank(optional, required, excluded)) == expected != []


def test_search_matches_full_scan_after_late_and_duplicate_batches(
    spark, make_source, tmp_path
):
    rng = random.Random(5)

    def make_text():
        words = rng.choices(["a ", "A-", "b, ", "É\n"], k=rng.choice([0, 1, 3, 12]))
        return rng.choice([None, *["".join(words)] * 5])

    def make_film_id():
        return rng.randrange(50)

    documents = {film_id: (make_text(), make_text()) for film_id in range(40)}
    operations = ["insert", "update", "update", "delete", "DELETE"]
    changes = [
        (
            seq,
            rng.choice(operations),
            make_film_id(),
            rng.choice([None, None, make_film_id()]),
            make_text(),
            make_text(),
        )
        for seq in range(45)
    ]
    films = rows(
        "film_id title description",
        *((key, *text_fields) for key, text_fields in documents.items()),
    )
    source = make_source(
        films=films, film_changes=rows(CHANGE_COLUMNS, *changes, *changes[:5])
    )
    TextIndex(spark, str(tmp_path)).build(source.films, shards=4)
    index = TextIndex(spark, str(tmp_path))
    assert values(index.search(PHRASES)) == brute_force_search(documents)

    assert index.update(source.film_changes.where("seq >= 20"))
    assert index.update(source.film_changes.where("seq < 25"))

    for _, op, film_id, old_film_id, *text_fields in changes:
        if op != "DELETE":
            documents.pop(film_id if op == "delete" else old_film_id, None)
        if op in ("insert", "update"):
            documents[film_id] = text_fields
    assert values(index.search(PHRASES)) == brute_force_search(documents)
    assert_ranking_matches_scan(index, documents, ["A", "a", "missing"], ["*"], ["é"])
    index.fold()
    assert index.update(source.film_changes) == 0
    assert values(
        TextIndex(spark, str(tmp_path)).search(PHRASES)
    ) == brute_force_search(documents)
    assert_ranking_matches_scan(index, documents, ["É"], ["a", "b*"])


def test_indexed_keyword_search_matches_full_scan(spark, messy_dir, tmp_path):
    films = read_extracts(spark, messy_dir).films
    index = TextIndex(spark, str(tmp_path))
    index.build(films)

    ranked = index.rank(SEARCH_TERMS)

    assert values(ranked.drop("score")) == values(search.matches(films, SEARCH_TERMS))
    expected_scores = values(
        search.score_relevance(films, SEARCH_TERMS), "film_id", "score"
    )
    assert dict(values(ranked, "film_id", "score")) == pytest.approx(
        dict(expected_scores)
    )


def test_search_prunes_partitions_by_query_term(spark, tmp_path):
    films = spark.range(300).selectExpr(
        "id film_id", "'word' || id title", "'' description"
    )
    index = TextIndex(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        index.search(["word7"])
    index.build(films)

    ((term_shard,),) = values(index.postings_of(["word7"]), "shard")
    for path in tmp_path.glob("*/postings.parquet/*/*.parquet"):
        if path.parent.name != f"shard={term_shard}":
            path.write_bytes(b"spoiled on purpose")

    assert values(index.search(["Word7"])) == [("Word7", 7, "word7", 1, 0)]
    assert values(index.rank(["Word7"])) == [
        (7, "word7", 1, pytest.approx(log10(300) ** 2))
    ]
    assert index.search([]).collect() == index.rank([]).collect() == []
