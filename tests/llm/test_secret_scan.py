"""All credentials, accounts and hosts in this module are synthetic test data."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlens.llm.queries import document_secrets
from fleetlens.llm.secret_scan import Span, link_secret_parts, redact_text, scan_secrets
from tests.llm.support import make_documents_df, generate_text
from tests.support import sort_rows, collect_sorted

ACCESS_ID = "AKIA" + "MADEUP23" * 2
RANDOM_KEY = "notReal7/Qx9+Zk2Lm4Vb8Nc1Rt5Yw3Hj6Pd0FgS"
BASE_COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
BASE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def expected_base_summary(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASE_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in BASE_SECRET_PATTERNS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def detect_secret_kinds(spark, texts):
    scanned_df = scan_secrets(make_documents_df(spark, enumerate(texts)))
    return [[span.kind for span in row.spans] for row in sorted(scanned_df.collect())]


def test_corpus_spans_match_reference_patterns(spark, corpus, corpus_texts):
    expected = sort_rows(expected_base_summary(*row) for row in corpus_texts)
    assert collect_sorted(document_secrets(spark, corpus), *BASE_COLUMNS) == expected
    assert any(row[1] for row in expected)


def test_edge_case_rows_match_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"Token ſecret API_Key passwd = é😀 AKIA ABC123 0123456789abcdef".split(),
        ": ",
        '"',
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    long_texts = [
        generate_text(1, 100_000) + " token=12345678",
        "a" * 10**6,
        "user=ab pwd=1234 " * 20_000,
    ]
    rows = [
        *enumerate(
            [None, "", "token=secret=x", "token=secret: 12345678", *texts, *long_texts]
        ),
        *[(None, ACCESS_ID)] * 2,
    ]
    pq.write_table(
        pa.table(dict(zip(["doc_id", "text"], zip(*rows)))),
        tmp_path / "documents.parquet",
    )
    assert collect_sorted(
        document_secrets(spark, tmp_path), *BASE_COLUMNS
    ) == sort_rows(expected_base_summary(*row) for row in rows)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        RANDOM_KEY: [],
        "pwd=hunter2": [],
        "user=ada at https://db.example.org": [],
        f"pwd=hunter2 {RANDOM_KEY}": [],
        f"{ACCESS_ID} {RANDOM_KEY}": ["access", "random"],
        f"{ACCESS_ID} internationalisationisms": ["access"],
        "host: db.example.org\nuser: ada\npwd: hunter2": [
            "host",
            "account",
            "password",
        ],
        "password=hunter2222 for https://db.example.org": ["assign", "url"],
        "user: ada\r\n\r\npwd: hunter2": [],
        "user=ada\n[staging]\npwd=hunter2": [],
        f"user=ada{' ' * 200}pwd=hunter2": ["account", "password"],
        f"user=ada{' ' * 201}pwd=hunter2": [],
    }
    assert dict(zip(cases, detect_secret_kinds(spark, cases))) == cases


def test_redaction_masks_values_and_rescan_finds_no_secrets(spark):
    secret_texts = [
        f'é token = "{"0a" * 20}".',
        f"{ACCESS_ID} {RANDOM_KEY}",
        "user=ada pwd=hunter2",
    ]
    texts = [None, "", "user=ada alone", *secret_texts]
    redacted_texts = [
        row[1]
        for row in collect_sorted(
            make_documents_df(spark, enumerate(texts)).select(
                "doc_id", redact_text("text")
            )
        )
    ]
    assert redacted_texts == [
        *texts[:3],
        'é token = "[REDACTED]".',
        "[REDACTED] [REDACTED]",
        "user=[REDACTED] pwd=[REDACTED]",
    ]
    assert not any(detect_secret_kinds(spark, redacted_texts))


def test_handles_empty_table(spark):
    assert detect_secret_kinds(spark, []) == []


def test_redacts_connection_string_components_and_preserves_benign_urls(spark):
    expected_redactions = {
        "postgres://admin:Tr0ub4dor@db.example.org:5432/app": "postgres://*:*@*/app",
        "redis://:p@ss@cache.example.org": "redis://:*@*",
        "mysql -h db.example.org -u ada -phunter2 shop": "mysql -h * -u * -p* shop",
    }
    benign_texts = [
        "See https://example.org/Reports/Annual2023/Summary and https://example.net/about",
        "https://example.org/d/1BxiMVs0XRA5nFMdKvBdBZjgmUUqptl74O and https://example.net:8080/a@b",
        "Reports/Annual2023/Summary_Final is on ssh://git@example.org/repo",
        "find . -print | sort -u list && curl https://example.org",
    ]
    docs_df = make_documents_df(spark, enumerate([*expected_redactions, *benign_texts]))
    assert [
        row[1]
        for row in collect_sorted(docs_df.select("doc_id", redact_text("text", "*")))
    ] == [*expected_redactions.values(), *benign_texts]
    spans = [
        (span.kind, span.start, span.end, span.linked)
        for span in min(scan_secrets(docs_df).collect()).spans
    ]
    assert spans == [
        ("account", 11, 16, True),
        ("password", 17, 26, True),
        ("url", 27, 46, True),
    ]


def test_link_secret_parts_matches_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        text = "\n\n".join("x" * 38 for _ in range(3))
        starts = [40 * rng.randrange(3) + rng.randrange(32) for _ in range(8)]
        parts = rng.choices(["secret", "identifier", "endpoint"], k=len(starts))
        spans = [
            Span("any", part, False, start, start, start + rng.randint(1, 6))
            for part, start in zip(parts, starts)
        ]
        expected = [
            span._replace(linked=True)
            for span in spans
            if any(
                (span.part == "secret") != (other.part == "secret")
                and span.start // 40 == other.start // 40
                and 0 <= max(other.start - span.end, span.start - other.end) <= 7
                for other in spans
            )
        ]
        assert sorted(link_secret_parts(text, spans, 7)) == sorted(expected)
