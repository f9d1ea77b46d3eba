"""Tests for credential linking. All keys, passwords, users and hosts are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit, size

from cellweave.llm import credentials
from tests.llm.texts import DOCUMENT_SCHEMA

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_STRING = "Made/Up0" * 5
BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
# Each case is (input text, expected finding kinds, expected redacted text or None if unchanged).
CASES = [
    (f"checksum {RANDOM_STRING}", [], None),
    (
        f"é {ACCESS_KEY} and {RANDOM_STRING}.",
        ["access", "random_string"],
        "é [REDACTED] and [REDACTED].",
    ),
    (
        f"{ACCESS_KEY}\n \n{RANDOM_STRING}",
        ["access"],
        f"[REDACTED]\n \n{RANDOM_STRING}",
    ),
    (
        f"pwd=hunter2{' ' * 295}user=kim",
        ["password", "user"],
        f"pwd=[REDACTED]{' ' * 295}user=[REDACTED]",
    ),
    (f"pwd=hunter2{' ' * 296}user=kim", [], None),
    ("[one]\nuser = kim\n[two]\npassword = hunter2", [], None),
    ("user: kim, host: db.example.org", [], None),
    (
        "Server=db.example.org;Pwd=hunter2;",
        ["host", "password"],
        "Server=[REDACTED];Pwd=[REDACTED];",
    ),
    (
        "mysql://kim:hunter2@db.example.org/x",
        ["service_url", "url_password"],
        "mysql://kim:[REDACTED]@[REDACTED]/x",
    ),
    (f"client_id={RANDOM_STRING}", [], None),
    (
        "ka " * 400_000 + f'token = "{"0a" * 20}"',
        ["assign", "hex"],
        "ka " * 400_000 + 'token = "[REDACTED]"',
    ),
    ("", [], None),
    (None, [], None),
]


def test_reports_weak_matches_only_when_linked_within_scope(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)] * 2
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "findings", lit("mine")
    )

    findings = (
        credentials.find_credentials(documents)
        .select("doc_id", "findings.kind")
        .collect()
    )
    redacted = credentials.redact_credentials(documents)

    assert (
        findings == [(doc_id, kinds) for doc_id, (_, kinds, _) in enumerate(CASES)] * 2
    )
    assert (
        redacted.collect()
        == [
            (doc_id, expected or text, "mine")
            for doc_id, (text, _, expected) in enumerate(CASES)
        ]
        * 2
    )
    assert credentials.find_credentials(redacted).filter(size("findings") > 0).isEmpty()


def test_links_matches_across_entire_config_section(spark):
    # Synthetic file templates with placeholders for the host, user and password.
    options = "".join(f"option_{i} = on\n" for i in range(500))
    linked = [
        f"[db]\nhost = %s\nuser = %s\n{options}password = %s",
        "export HOST=%s\nexport USER=%s\n"
        + "# a remark\n" * 500
        + "export PASSWORD=%s",
        "db:\r\n  host: %s\r\n  user: %s\r\n"
        + "  option: on\r\n" * 500
        + "  password: %s",
        '{"host": "%s", "user": "%s", ' + '"option": 1, ' * 500 + '"password": "%s"}',
        "Server=%s;User Id=%s;" + "Option=on;" * 500 + "Pwd=%s",
    ]
    unlinked = [
        f"[db]\nhost = %s\nuser = %s\n{options}[other]\n{options}password = %s",
        f"{options}\nWe tried host=%s and user=%s. "
        + "Then it rained.\n" * 500
        + "Some pick pwd=%s",
    ]
    texts = [
        template % ("db.example.org", "kim", "hunter2")
        for template in linked + unlinked
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)

    kinds = [
        row.kind
        for row in credentials.find_credentials(documents)
        .select("findings.kind")
        .collect()
    ]
    redacted = [row.text for row in credentials.redact_credentials(documents).collect()]

    assert kinds == [["host", "user", "password"]] * len(linked) + [[]] * len(unlinked)
    assert (
        redacted
        == [template % (("[REDACTED]",) * 3) for template in linked]
        + texts[len(linked) :]
    )


def test_fully_redacts_secrets_and_preserves_numbers_and_checksums(spark):
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    checksum = "0a1b" * 10
    # Each case is (text template, secret to redact).
    secret_cases = [
        (f'key = "{begin}%s"', f"\\n{RANDOM_STRING}\\n{RANDOM_STRING}\\n{end}"),
        (f"{begin}%s\nDone.", f"\n{headers}{RANDOM_STRING}\n{end}"),
        (f"{begin}%s...", f"\n{headers}{RANDOM_STRING}"),
        ("password = %s and so on", "madeupmadeup!Tail#99"),
        ("f(token=%s), next", "madeupmadeup(x)y"),
        ('{"secret": "%s", "size": 1}', 'madeupmadeup, with \\" and; more'),
        ("the signing key is %s.", checksum),
    ]
    clean_texts = [
        "pi is 3.14159265358979323846",
        f"fixed in commit {checksum} by a monkey",
        f"a monkey {checksum}",
    ]
    section_template = "[db]\nhost = %s\nuser = %s\n\n\n# rotated monthly\n\npassword = %s\n\nThen pwd=other failed."
    texts = [
        *(template % secret for template, secret in secret_cases),
        *clean_texts,
        section_template % ("db.example.org", "kim", "hunter2"),
    ]

    redacted = credentials.redact_credentials(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    )

    expected = [
        *(template % "[REDACTED]" for template, _ in secret_cases),
        *clean_texts,
        section_template % (("[REDACTED]",) * 3),
    ]
    assert [row.text for row in redacted.collect()] == expected
    assert credentials.redact_credentials(redacted.limit(0)).collect() == []


def test_interval_join_matches_pairwise_comparison():
    rng = random.Random(11)
    fragments = [
        "user=kim",
        "pwd=hunter2",
        "host=example.org",
        ACCESS_KEY,
        RANDOM_STRING,
        "\n\n",
        "filler " * 3,
    ]
    for _ in range(200):
        text = " ".join(rng.choices(fragments, k=8))
        matches = credentials._find_candidate_matches(
            text, list(range(len(credentials.RULES)))
        )
        spans = [
            (
                match.value_start,
                match.value_end,
                credentials.RULES[match.rule].role == "secret",
            )
            for match in matches
        ]

        expected = [
            any(
                is_secret != other_is_secret
                and 0 <= max(start, other_start) - min(end, other_end) <= 30
                for other_start, other_end, other_is_secret in spans
                if "\n\n" not in text[min(end, other_end) : max(start, other_start)]
            )
            for start, end, is_secret in spans
        ]
        assert credentials._link_matches(text, matches, reach=30) == expected


@pytest.mark.parametrize("n_texts", [0, 300])
def test_report_includes_all_base_pattern_matches(spark, tmp_path, n_texts):
    rng = random.Random(12)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        " : ",
        "AKIA",
        "MADEUP00",
        "0123abcd",
        "user=x1",
        *'="f😀 \n',
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) or None
        for _ in range(n_texts)
    ]
    spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    report = sorted(credentials.credential_report(spark, str(tmp_path)).collect())

    for text, row in zip(texts, report, strict=True):
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                BASE_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, _, span in matches]
        assert list(row[1:4]) == [
            sum(pattern_index == i for _, pattern_index, _ in matches) for i in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
