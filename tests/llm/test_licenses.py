import random
import textwrap

import pytest

from reelmart.llm import licenses
from reelmart.llm.corpus import read_table
from reelmart.llm.license_templates import TEMPLATES, Template, read_templates
from reelmart.llm.licenses import scan
from reelmart.llm.queries import license_findings
from tests.llm.support import (
    collect_ordered_by_id,
    documents,
    replace_random_words,
    prose,
)
from tests.support import sample_dir

MIT = TEMPLATES[0].wording


def test_distinguishes_similar_templates_embedded_in_prose(spark):
    texts = [
        f"{prose(300, seed)} {template.wording}. {prose(300, -seed)}"
        for seed, template in enumerate(TEMPLATES * 4)
    ]

    actual = collect_ordered_by_id(scan(documents(spark, texts)), "licenses")

    assert actual == [[template.license] for template in TEMPLATES * 4]


def test_finds_all_occurrences_with_code_point_offsets(spark):
    notice = "All Rights Reserved"
    text = (
        f"\U0001f600 {notice}. {prose(30_000, 1)} under the MIT licence."
        + f" {notice}." * 300
    )

    [findings] = collect_ordered_by_id(scan(documents(spark, [text])), "findings")

    matched_texts = [text[finding.start : finding.end] for finding in findings]
    assert matched_texts == [notice, "under the MIT licence", *[notice] * 300]
    assert all(finding.saved_bytes > 0 for finding in findings)


def test_reports_harmless_differences_from_template(spark):
    edited_text = MIT.replace("THE AUTHORS", "ACME LIMITED")
    comment_block = textwrap.fill(
        edited_text, 60, initial_indent=" * ", subsequent_indent=" * "
    )

    [[finding]] = collect_ordered_by_id(
        scan(documents(spark, [comment_block])), "findings"
    )

    assert finding.license == "MIT"
    assert (finding.missing_words, finding.added_words) == (
        ["the", "authors"],
        ["acme", "limited"],
    )
    assert 0.9 < finding.similarity < 1


def test_rejects_similar_text_with_different_meaning(spark):
    texts = [
        MIT.replace("is hereby granted", "is not hereby granted"),
        "Licensed under the Apache License, Version 1.1.",
        "The inn lost its license, and the rights to the name were sold with no warranty.",
        MIT[:400],
    ]

    assert collect_ordered_by_id(scan(documents(spark, texts)), "licenses") == [
        []
    ] * len(texts)


def test_negated_notices_are_flagged_and_excluded_from_licenses(spark):
    cases = {
        "This work is not released under the MIT License.": ([True], []),
        "It isn't\n * offered under the ISC License or under the MIT License": (
            [True, True],
            [],
        ),
        "Never under the ISC License, but under the MIT License.": (
            [True, False],
            ["MIT"],
        ),
        "Do not use this file except under the MIT License.": ([False], ["MIT"]),
        "This is not a toy. Released under the MIT License.": ([False], ["MIT"]),
        "No refunds\nReleased under the MIT License": ([False], ["MIT"]),
    }

    result = (
        scan(documents(spark, cases))
        .orderBy("doc_id")
        .select("findings.negated", "licenses")
    )

    assert dict(zip(cases, map(tuple, result.collect()))) == cases


def test_padded_and_edited_texts_match_brute_force_alignment(spark):
    rng = random.Random(4)

    def make_multi_license_text(seed):
        template_texts = [
            template.wording for template in (TEMPLATES[0], *rng.sample(TEMPLATES, 3))
        ]
        edited_texts = (
            replace_random_words(text, len(text) // rng.choice([60, 400]), seed)
            for text in template_texts
        )
        joined = " ".join(
            f"{prose(rng.randrange(90), seed)}. {text}." for text in edited_texts
        )
        return f"\n{' ' * 130 * (seed % 3)}* ".join(textwrap.wrap(joined, 25))

    def align_all_templates(text):
        words = list(licenses._WORD_PATTERN.finditer(text))
        scanner = licenses._TemplateScanner(TEMPLATES, 0.9)
        matches = [
            match
            for template in scanner._wordings
            for match in scanner._confirm(template, words, 0)
        ]
        return [finding[:3] for finding in licenses._select_best_matches(text, matches)]

    texts = list(map(make_multi_license_text, range(24)))

    actual = collect_ordered_by_id(scan(documents(spark, texts)), "findings")

    assert [[finding[:3] for finding in findings] for findings in actual] == list(
        map(align_all_templates, texts)
    )
    assert sum(findings[0].license == "MIT" for findings in actual[2::3]) >= 2


def test_uses_custom_templates_and_breaks_ties_by_order(spark):
    template_text = "shared under the harbour licence for sailors"
    templates = [Template("First", template_text), Template("Second", template_text)]
    docs = documents(spark, [template_text.upper(), MIT])

    assert collect_ordered_by_id(scan(docs, templates=templates), "licenses") == [
        ["First"],
        [],
    ]
    with pytest.raises(ValueError, match="no legal word"):
        scan(docs, templates=[Template("Free", "do what you want")])


def test_distinguishes_similar_long_licenses_loaded_from_directory(spark, tmp_path):
    # These two synthetic licenses share three quarters of their clauses.
    clauses = [f"The licensor {prose(100, seed)}.\n" for seed in range(25)]
    for name, license_clauses in {
        "Harbour-1.0": clauses[:20],
        "Harbour-2.0": clauses[5:],
    }.items():
        (tmp_path / f"{name}.txt").write_text("".join(license_clauses))
    texts = [
        replace_random_words("".join(clauses[5:]), 20, 1) + MIT,
        "".join(clauses[8:16]),
    ]

    result = scan(
        documents(spark, texts), templates=TEMPLATES + read_templates(str(tmp_path))
    )

    assert collect_ordered_by_id(result, "licenses") == [["Harbour-2.0", "MIT"], []]


def test_sample_corpus_notices_match_substring_search(spark):
    notices = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0-only": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    data_dir = sample_dir("sf0.1")
    texts = map(
        str.lower,
        collect_ordered_by_id(read_table(spark, data_dir, "documents"), "text"),
    )

    expected = [
        [name for name, notice in notices.items() if notice in text] for text in texts
    ]
    assert any(expected)
    assert (
        collect_ordered_by_id(license_findings(spark, data_dir), "licenses") == expected
    )
