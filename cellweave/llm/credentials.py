"""Detect and redact credentials in text by linking their components.

A usable credential has several components: an *identifier* names the account, a *secret* authenticates it, and an
*endpoint* locates the service. Strong patterns are specific enough to always be reported. Others, such as a short
password, a username or a random-looking string, would cause too many false positives. These weak candidates are
reported only when an interval join finds a complementary component: a secret for an identifier or endpoint, and
either of those for a secret. Matches link only within one scope, which is a paragraph or a section of a
configuration file. In configuration they link at any distance, and in prose only within a maximum distance.

Scopes never span documents, so the join runs inside the scan and needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
REDACTED = "[REDACTED]"


class Rule(NamedTuple):
    """A detection rule. Its value (the capture group, or else the full match) must be at least ``min_length`` long."""

    kind: str
    role: str
    is_strong: bool
    min_length: int
    pattern: str


class RuleMatch(NamedTuple):
    """The offsets of a ``RULES[rule]`` match and of its value, in code points."""

    start: int
    rule: int
    end: int
    value_start: int
    value_end: int


_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_WEAK_SECRET_NAME = rf"(?:{_SECRET_NAME}|(?i:\bpwd|\bpass|passphrase|(?:secret|access|account|private)_?key))"
_USER_NAME = r"(?i:user(?:_?name| ?id)?|login|\buid|(?:client|app|tenant|key)_?id|account_?(?:name|sid))"
_SERVICE = r"(?i:jdbc:[a-z0-9]{2,16}|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|ldaps?|s?ftp|ssh|smtps?|s3)"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{1,252}(?::[0-9]{2,5})?"
_VALUE_CHAR = r"""[^\s"';,<>\[\]{}()]"""
_KEY_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Match through the END line or, if the key is truncated, any headers, Base64 and literal or escaped newlines.
_KEY_BODY = rf"(?:-{{0,4}}[^-])+-----END {_KEY_LABEL}|(?:-?[A-Za-z0-9+/=:,\\\r\n ])+"

# Patterns must be valid in both Python's re and RE2, which prefilters the texts that each rule runs on.
RULES = (
    Rule(
        "assign",
        SECRET,
        True,
        12,
        _SECRET_NAME + _ASSIGNMENT_OPERATOR + r"([A-Za-z0-9+/_.=-]+)",
    ),
    Rule("access", IDENTIFIER, True, 18, r"AKIA[A-Z0-9]+"),
    Rule("hex", SECRET, True, 16, r"[0-9a-f]{16,}"),
    Rule("session_access", IDENTIFIER, True, 20, r"\bASIA[A-Z0-9]{16}\b"),
    Rule(
        "service_token",
        SECRET,
        True,
        24,
        r"\b(?:gh[pousr]_|glpat-|xox[abps]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("private_key", SECRET, True, 32, f"-----BEGIN {_KEY_LABEL}({_KEY_BODY})"),
    Rule(
        "password",
        SECRET,
        False,
        4,
        _WEAK_SECRET_NAME + _ASSIGNMENT_OPERATOR + f"({_VALUE_CHAR}+)",
    ),
    Rule("url_password", SECRET, False, 3, r"://[^\s:/@]{1,128}:([^\s/@\[\]]{1,256})@"),
    Rule("bearer", SECRET, False, 12, r"\b(?:Bearer|Basic) ([A-Za-z0-9+/_.=-]{12,})"),
    Rule("random_string", SECRET, False, 24, r"[A-Za-z0-9+/_-]{24,}={0,2}"),
    Rule(
        "user",
        IDENTIFIER,
        False,
        2,
        _USER_NAME + _ASSIGNMENT_OPERATOR + f"({_VALUE_CHAR}+)",
    ),
    Rule(
        "host",
        ENDPOINT,
        False,
        3,
        r"(?i:host(?:name)?|server|endpoint)"
        + _ASSIGNMENT_OPERATOR
        + f"(?:https?://)?({_HOST})",
    ),
    Rule(
        "service_url",
        ENDPOINT,
        False,
        3,
        rf"\b{_SERVICE}://(?:[^\s/@]{{1,384}}@)?({_HOST})",
    ),
    Rule("login_url", ENDPOINT, False, 3, rf"\bhttps?://[^\s/@]{{1,384}}@({_HOST})"),
    Rule(
        "api_url",
        ENDPOINT,
        False,
        3,
        rf"\bhttps?://((?:api|auth|login|vault|s3|sts)[.-]{_HOST})",
    ),
)
BASE_KINDS = ("assign", "access", "hex")

_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in RULES if rule.is_strong or rule.role == SECRET
)
_MIXED_CHARACTERS = re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])")
# A blank line, a YAML document separator, or a section header.
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|---[ \t\r]*\n|\[[\w .-]{1,80}\][ \t\r]*\n)")
# A section header, a key-value line, a JSON object member, or a connection string field.
_SETTING = re.compile(
    r"^\[[\w .-]{1,80}\][ \t\r]*$"
    r"""|^[ \t]*(?:- +|(?i:export|set|env) +)?["']?[\w.-]+["']?[ \t]*[:=]"""
    r"""|[{,] *["'][\w.-]+["'] *:"""
    r"|; ?[\w.-]+(?: \w+)?=",
    re.MULTILINE,
)
# A comment or key-value line, after any blank lines.
_CONFIG_CONTINUATION = re.compile(
    r"""\s*+(?:[#;]|(?:- +|(?i:export|set|env) +)?["']?[\w.-]+["']?[ \t]*[:=])"""
)
# Keywords that, within CONTEXT_CHARACTERS before a hex string, mark it as a secret rather than a number or checksum.
_SECRET_CONTEXT = re.compile(
    rf"{_SECRET_NAME}|(?i:(?<![a-z])(?:key|pwd|auth|bearer|credential)s?(?![a-z]))"
)
CONTEXT_CHARACTERS = 40
_REST_OF_VALUE = {
    '"': re.compile(r'(?:[^"\\\r\n]|\\.){0,1024}+(?=")'),
    "'": re.compile(r"(?:[^'\\\r\n]|\\.){0,1024}+(?=')"),
}
_REST_OF_WORD = re.compile(r"""(?:[^\s"';,<>]*[^\s"';,<>)\]}])?""")
# Minimum settings for a scope to count as configuration. A line of prose can easily look like a single setting.
MIN_SETTINGS = 2
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "role": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked": pa.bool_(),
        }
    )
)


def _find_candidate_matches(text: str, rule_indices: list[int]) -> list[RuleMatch]:
    """Return each rule's leftmost non-overlapping matches with valid values, sorted by start offset and then rule."""
    matches = []
    for rule_index in rule_indices:
        rule = RULES[rule_index]
        pattern = _PATTERNS[rule_index]
        for match in pattern.finditer(text):
            value = match[pattern.groups]
            if len(value) >= rule.min_length and (
                rule.kind != "random_string" or _MIXED_CHARACTERS.match(value)
            ):
                matches.append(
                    RuleMatch(
                        match.start(),
                        rule_index,
                        match.end(),
                        *match.span(pattern.groups),
                    )
                )
    return sorted(matches)


def _split_scopes(text: str) -> tuple[list[int], list[bool]]:
    """Return the scope boundaries and whether each scope is configuration, which may span blank lines."""
    boundaries = []
    n_settings = [0]
    start = 0
    config_end = 0
    for end in [*(match.start() for match in _SCOPE_BREAK.finditer(text)), len(text)]:
        n_settings[-1] += len(
            list(islice(_SETTING.finditer(text, start, end), MIN_SETTINGS))
        )
        start = end
        if (
            end >= config_end
            and n_settings[-1] >= MIN_SETTINGS
            and (next_line := _CONFIG_CONTINUATION.match(text, end))
        ):
            config_end = next_line.end()
        if config_end <= end < len(text):
            boundaries.append(end)
            n_settings.append(0)
    return boundaries, [count >= MIN_SETTINGS for count in n_settings]


def _link_matches(text: str, matches: list[RuleMatch], reach: int) -> list[bool]:
    """Return whether each matched value has a complementary value in its scope (within ``reach`` characters in prose).

    The values must not overlap, so a string that matches two roles cannot link to itself. Only the
    nearest complementary value on either side matters, and it is found by binary search.
    """
    boundaries, is_config = _split_scopes(text)
    secret_flags = [RULES[match.rule].role == SECRET for match in matches]
    starts, ends = {}, {}
    for side in (True, False):
        starts[side] = sorted(
            match.value_start
            for match, is_secret in zip(matches, secret_flags)
            if is_secret == side
        )
        ends[side] = sorted(
            match.value_end
            for match, is_secret in zip(matches, secret_flags)
            if is_secret == side
        )

    def can_link(left_end: int, right_start: int) -> bool:
        scope = bisect_left(boundaries, left_end)
        return scope == bisect_left(boundaries, right_start) and (
            right_start - left_end <= reach or is_config[scope]
        )

    link_flags = []
    for match, is_secret in zip(matches, secret_flags):
        candidate_starts = starts[not is_secret]
        candidate_ends = ends[not is_secret]
        next_index = bisect_left(candidate_starts, match.value_end)
        prev_index = bisect_right(candidate_ends, match.value_start) - 1
        link_flags.append(
            (
                next_index < len(candidate_starts)
                and can_link(match.value_end, candidate_starts[next_index])
            )
            or (
                prev_index >= 0
                and can_link(candidate_ends[prev_index], match.value_start)
            )
        )
    return link_flags


def _find_reportable_matches(
    texts: pa.Array, reach: int
) -> dict[int, list[tuple[RuleMatch, bool]]]:
    """Return strong matches and linked weak matches as ``(match, linked)`` pairs, keyed by row index."""
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    texts = texts.take(candidate_indices)
    rule_masks = np.column_stack(
        [pc.match_substring_regex(texts, rule.pattern) for rule in RULES]
    )
    matches_by_row = {}
    for row_index, text, rule_mask in zip(
        candidate_indices.to_pylist(), texts.to_pylist(), rule_masks
    ):
        matches = _find_candidate_matches(text, np.flatnonzero(rule_mask).tolist())
        link_flags = (
            _link_matches(text, matches, reach)
            if len(matches) > 1
            else [False] * len(matches)
        )
        if reportable := [
            (m, linked)
            for m, linked in zip(matches, link_flags)
            if linked or RULES[m.rule].is_strong
        ]:
            matches_by_row[row_index] = reportable
    return matches_by_row


def _iter_redaction_spans(
    text: str, matches: list[tuple[RuleMatch, bool]]
) -> Iterator[tuple[int, int]]:
    """Yield the spans to redact, covering each matched value in full and skipping benign hex strings."""
    for match, is_linked in matches:
        kind = RULES[match.rule].kind
        start = match.value_start
        end = match.value_end
        if kind in ("assign", "password"):
            remainder = _REST_OF_VALUE.get(text[start - 1], _REST_OF_WORD).match(
                text, end
            )
            end = (remainder or _REST_OF_WORD.match(text, end)).end()
        is_bare_hex = kind == "hex" and not _SECRET_CONTEXT.search(
            text, max(start - CONTEXT_CHARACTERS, 0), start
        )
        if not is_bare_hex or (is_linked and not text[start:end].isdigit()):
            yield start, end


def find_credentials(documents: DataFrame, reach: int = 300) -> DataFrame:
    """Add a ``findings`` column of reportable matches in ``text``, sorted by start offset and then ``RULES`` order.

    A finding has ``kind``, ``role``, ``start`` and ``end`` of the full match (code points, end exclusive), and
    ``linked``: whether its scope contains a complementary match. In prose, which is a scope with fewer than
    ``MIN_SETTINGS`` settings, that match must also be within ``reach`` characters. Findings of different kinds may
    overlap.

    Text of any length is scanned in full; null or empty text has no findings. All rows, including duplicates, and all
    columns are preserved, except that an existing ``findings`` column is replaced. Empty input produces no rows.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row_index, matches in _find_reportable_matches(texts, reach).items():
            findings[row_index] = [
                (RULES[m.rule].kind, RULES[m.rule].role, m.start, m.end, linked)
                for m, linked in matches
            ]
        return pa.array(findings, _FINDINGS_TYPE)

    return documents.withColumn("findings", scan(make_valid_utf8("text")))


def redact_credentials(documents: DataFrame, reach: int = 300) -> DataFrame:
    """Replace each reportable value in ``text`` with ``[REDACTED]``, merging overlapping values into one placeholder.

    A password is redacted up to its closing quote or the end of its word, whatever characters it contains. Hex strings
    are often numbers or checksums, so they are redacted only when linked or preceded by a keyword such as 'key'.

    Text of any length is scanned in full. All rows, including duplicates, and all columns are preserved. Text without
    findings, including null or empty text, is returned unchanged. Empty input produces no rows.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_index, matches in _find_reportable_matches(texts, reach).items():
            text = texts[row_index].as_py()
            segments = []
            cursor = 0
            for start, end in sorted(_iter_redaction_spans(text, matches)):
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted_texts[row_index] = REDACTED.join([*segments, text[cursor:]])
        return pa.array(redacted_texts, pa.string())

    return documents.withColumn(
        "text", coalesce(redact(make_valid_utf8("text")), "text")
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the counts of assignments, access keys and hex
    strings; ``base_sha256``, the hash of the ``kind:start:end`` list for those three kinds; and ``spans``, that list
    for all kinds.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    return find_credentials(documents).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
