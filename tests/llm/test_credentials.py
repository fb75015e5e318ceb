import random
import re
from hashlib import sha256

from pyspark.sql.functions import lit

from reelmart.llm.credentials import redact, scan
from reelmart.llm.queries import secret_findings
from tests.llm.support import EDGE_CASE_TEXTS, collect_ordered_by_id, documents
from tests.support import values

# These keys, and all passwords and hosts below, are fake test values.
ACCESS_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "Made/Up+Key" + "Z" * 29

REFERENCE_PATTERNS = (
    (
        "assign",
        r"(?ai)(passw(?:or)?d|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def reference_spans(text: str) -> list[str]:
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in matches]


def test_standalone_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n\n",
        "abcdef012345",
        "ab",
        "AKIA",
        "ABCD1234",
        "\U0001f600",
        "é",
        "token=token: ",
        "user=ann ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
    ]
    texts.append("é token=abcdef012345abcdef012345 " * 3000)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()

    for text, row in zip(texts, rows, strict=True):
        spans = reference_spans(text or "")
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        for kind, *_ in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    assert all(
        sum(row[f"n_{kind}"] for row in rows[:-1]) for kind, *_ in REFERENCE_PATTERNS
    )


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        f"{ACCESS_ID}\n{SECRET_KEY}": [("access", True), ("key", True)],
        f"{ACCESS_ID}{' ' * 256}{SECRET_KEY}": [("access", True), ("key", True)],
        f"{ACCESS_ID}{' ' * 257}{SECRET_KEY}": [("access", True), ("key", True)],
        f"{ACCESS_ID}\n \r\n{SECRET_KEY}": [("access", False)],
        f"{ACCESS_ID}\n[other]\n{SECRET_KEY}": [("access", False)],
        f"{SECRET_KEY} pwd=abc": [],
        "user=ann host=db.example.org https://example.org/": [],
        "host=db:5432 user=ann pwd=a!c": [
            ("host", True),
            ("user", True),
            ("passcode", True),
        ],
        "user=ann password=longenough": [("user", True), ("assign", True)],
        "postgres://ann:s3cr3t@db.example.org/shop": [
            ("url_password", True),
            ("url", True),
        ],
        f"https://{'ab12' * 8}.example.org": [("hex", False)],
        "user: ann took the bypass: north": [],
    }

    actual = collect_ordered_by_id(scan(documents(spark, cases)), "spans")

    assert (
        dict(zip(cases, ([(s.kind, s.linked) for s in spans] for spans in actual)))
        == cases
    )


def test_redacts_distant_credential_parts_in_same_scope(spark):
    comments = "; a remark\n" * 2000
    cases = {
        f"{ACCESS_ID}\n{comments}{SECRET_KEY}": f"#\n{comments}#",
        f"pwd=a!c\n{comments}user=ann": f"pwd=#\n{comments}user=#",
        f"{ACCESS_ID}\n{comments}\n{SECRET_KEY}": f"#\n{comments}\n{SECRET_KEY}",
    }

    redacted_df = redact(documents(spark, cases), placeholder="#")

    assert collect_ordered_by_id(redacted_df, "text") == list(cases.values())


def test_redaction_replaces_only_credential_values(spark):
    cases = {
        f'﻿\U0001f600 token = "{"ab12" * 8}"﻿ é': '﻿\U0001f600 token = "#"﻿ é',
        f"{ACCESS_ID} {SECRET_KEY}": "# #",
        f"{ACCESS_ID}{'ab' * 12}.": "#.",
        f"secret=x-{'ab' * 12}-y-{'cd' * 12}-z, done": "secret=#, done",
        "see postgres://ann:s3cr3t@db.example.org/shop": "see postgres://ann:#@db.example.org/shop",
        f"https://{'u' * 600}:{'Zq9-' * 1250}@example.org/": f"https://{'u' * 600}:#@example.org/",
        f"redis://:s3cr3t@cache {'://x:y' * 5000}": f"redis://:#@cache {'://x:y' * 5000}",
        f"user=ann\n[{'section ' * 99}]\npwd=a!c": f"user=ann\n[{'section ' * 99}]\npwd=a!c",
        **{text: text for text in EDGE_CASE_TEXTS},
        "a" * 3001: "#",
    }
    docs = documents(spark, cases).withColumn("spans", lit("own"))

    redacted_df = redact(docs.union(docs), placeholder="#")

    expected = [
        (n, text, "own") for n, text in enumerate(cases.values()) for _ in range(2)
    ]
    assert values(redacted_df) == expected
    assert redact(docs.limit(0)).collect() == []
