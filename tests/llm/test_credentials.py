"""Tests for secret scanning. All keys, passwords, accounts and hosts are fake."""

import random
import re
from hashlib import sha256

from loadwright.llm import jobs
from loadwright.llm.credentials import scan_secrets
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    generate_prose,
    load_sample_texts,
)
from tests.support import assert_same_multiset

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
ACCESS = "AKIA" + "TEST" * 4
KEY = "MadeUp/Key0" * 4

LINKED_CREDENTIAL_CASES = {
    "pwd=tulip": [],
    "user=kim host=db.test": [],
    f"{KEY} alone": [],
    "😀 user=kim\npwd=tulip\nhost=db.test:5432": [
        ("account", "kim"),
        ("password", "tulip"),
        ("host", "db.test:5432"),
    ],
    f"{ACCESS} and {KEY}": [("access", ACCESS), ("key", KEY)],
    "https://api.test/v1 token=made.up.token": [
        ("url", "https://api.test/v1"),
        ("assign", "made.up.token"),
    ],
    "postgres://kim:tulip99@db.test:5432/app": [
        ("account", "kim"),
        ("password", "tulip99"),
        ("host", "db.test:5432"),
    ],
    "redis://:tulip@db.test": [("password", "tulip"), ("host", "db.test")],
    "ssh://kim@db.test:22 or postgres://kim:${PASS}@db.test": [],
    "Login: click here. Password: required": [],
    "user=kim Password: ask your admin": [],
    "user: kim password: tulip": [("account", "kim"), ("password", "tulip")],
    "user=kim\n \npwd=tulip": [],
    "[one]\nuser=kim\n[two]\npwd=tulip": [],
    f"user=kim{' ' * 256}pwd=tulip": [("account", "kim"), ("password", "tulip")],
    f"user=kim{' ' * 257}pwd=tulip": [],
}


def find_strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_weak_matches_require_nearby_counterpart_in_same_scope():
    rows = scan_secrets(documents(list(enumerate(LINKED_CREDENTIAL_CASES)))).collect()
    assert {
        row.text: [
            (span.kind, row.text[span.value_start : span.end]) for span in row.secrets
        ]
        for row in rows
    } == LINKED_CREDENTIAL_CASES
    account, password, host = next(
        row.secrets for row in rows if row.text.startswith("😀")
    )
    assert (password.identifier_at, password.endpoint_at, host.secret_at) == (
        account.start,
        host.start,
        password.start,
    )


def test_links_match_brute_force_and_ties_resolve_to_earliest_span():
    rng = random.Random(5)
    roles = {"pwd=tulip": "secret", "uid=kim12": "identifier", "host=db.t": "endpoint"}
    gaps = [" ", " ", " " * 9, " " * 20, " " * 21, "\n\n"]
    texts = [
        "".join(rng.choice(list(roles)) + rng.choice(gaps) for _ in range(12))
        for _ in range(60)
    ]

    def brute_force_links(text):
        spans = [
            (*match.span(), roles[match[0]])
            for match in re.finditer("|".join(roles), text)
        ]
        for start, end, role in spans:
            gap_by_span = {
                other: text[min(end, other[1]) : max(start, other[0])]
                for other in spans
            }
            neighbors = sorted(
                (len(gap), other)
                for other, gap in gap_by_span.items()
                if len(gap) <= 20 and "\n" not in gap
            )
            counterparts = [
                other
                for _, other in neighbors
                if (role == "secret") != (other[2] == "secret")
            ]
            if counterparts:
                yield start, *(
                    next(
                        (
                            pos
                            for pos, _, other_role in counterparts
                            if other_role == kind
                        ),
                        None,
                    )
                    for kind in roles.values()
                )

    rows = scan_secrets(documents(list(enumerate(texts))), reach=20).collect()
    assert all(
        [(span.start, *span[-3:]) for span in row.secrets]
        == list(brute_force_links(row.text))
        for row in rows
    )


def test_detects_strong_matches_in_edge_case_and_random_texts():
    rng = random.Random(3)
    fragments = [
        "Token",
        "api_KEY",
        "secret",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
        "AKIA",
        "0123456",
        "abcdef01",
        "Z9" * 4,
    ]
    texts = [(index, "".join(rng.choices(fragments, k=40))) for index in range(400)]
    texts += [
        (500, "token=secret: abcdefghijklmnop"),
        (501, f"{generate_prose(1, 20_000)} {f'{ACCESS} pwd=tulip ' * 3000}"),
    ]
    texts += edge_case_texts() + [(None, ACCESS)] * 2
    rows = scan_secrets(documents(texts)).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.secrets if span.kind in STRONG_PATTERNS])
        for row in rows
    ]
    assert_same_multiset(
        actual, [(doc_id, find_strong_spans(text)) for doc_id, text in texts]
    )


def test_empty_input():
    assert scan_secrets(documents([])).collect() == []


def test_job_on_sample_corpus(spark, sample_corpus):
    def build_expected_row(doc_id, text):
        spans = find_strong_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert_same_multiset(
        jobs.secret_spans(spark, sample_corpus).collect(),
        [build_expected_row(*row) for row in load_sample_texts(sample_corpus)],
    )
