"""All credentials in this module are synthetic test data and grant no access."""

import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from starhouse.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows

CODE_TEMPLATE = """
def connect(warehouse_settings, retry_policy):
    session = open_session(warehouse_settings.endpoint, timeout=retry_policy.timeout)
    auth_key = "%s"
    return session.authorize(auth_key)
"""
CONTEXT_TEMPLATES = [
    CODE_TEMPLATE,
    "Authorization: Bearer %s",
    "postgres://admin:%s@db/main",
    f"{prose(0, 200)} my pwd is %s today",
]


def find_novel_secrets(
    texts: list[str], scanner: SecretScanner = SecretScanner()
) -> list[str]:
    scan_results = zip(texts, scanner.spans(pa.array(texts)))
    return [
        text[span.start : span.end]
        for text, spans in scan_results
        for span in spans
        if span.kind == "novel"
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "TOKEN",
                "to\u212aen",
                "api_key",
                "=",
                " ",
                '"',
                "AKIA",
                "0123456",
                "abcdef1",
                "𝔘",
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_pattern_spans_are_leftmost_matches_meeting_min_length(parts):
    text = "".join(parts * 3)
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    (spans,) = SecretScanner().spans(pa.array([text]))
    assert [span[:3] for span in spans if span.score is None] == sorted(
        expected, key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    "place", CONTEXT_TEMPLATES, ids=["code", "header", "url", "prose"]
)
def test_detects_random_strings_but_not_identifiers_or_placeholders(place):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    secrets = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(16, 48)))
        for _ in range(300)
    ]
    assert len(
        set(find_novel_secrets([place % secret for secret in secrets])) & set(secrets)
    ) >= 0.95 * len(secrets)

    non_secrets = "your_access_token_here self.config.password DEFAULT_SESSION_SECRET xxxxxxxxxxxxxxxxxxxx 01234567890123"
    assert find_novel_secrets([place % value for value in non_secrets.split()]) == []
    assert find_novel_secrets([f"The checksum of the release is {secrets[0]}."]) == []


def test_ignores_call_expressions_unless_quoted():
    calls = ["hashlib.sha256(data)", "kdf.pbkdf2_hmac(salt)", "jwk.RSA256Keys[kid]"]
    assert find_novel_secrets([f"key = {call}" for call in calls]) == []
    dotted = "u8Zq3LxW.vKt2RbN7mYc"
    plain = "u8Zq3LxW9vKt2RbN7mYc"
    assert find_novel_secrets(
        [f'key = "{dotted}(4"', f"key = {dotted}", f"key = {plain}(4"]
    ) == [dotted, dotted, plain]


def test_ignores_identifiers_seen_in_surrounding_code_or_corpus(spark):
    identifier = "Zwyqvox_Kjubzhaq"
    secret = "qzvjwkxhgfybqpzxvjkw"
    assert find_novel_secrets([CODE_TEMPLATE % identifier]) == [identifier]
    assert (
        find_novel_secrets(
            [f"from Zwyqvox_ import Kjubzhaq\n{CODE_TEMPLATE % identifier}"]
        )
        == []
    )
    corpus = documents(
        spark,
        [
            (n, f"import Zwyqvox, Kjubzhaq\n{CODE_TEMPLATE % secret} {secret}")
            for n in range(100)
        ],
    )
    assert (
        find_novel_secrets(
            [CODE_TEMPLATE % identifier, CODE_TEMPLATE % secret * 2],
            SecretScanner.fit(corpus),
        )
        == [secret] * 2
    )


def test_redaction_changes_only_secrets_and_char_count(spark):
    long_text = prose(0, 200_000)
    raw_text = f"{long_text} é token='{'0a' * 8}' or AKIA{'X' * 16}, Bearer u8Zq3LxW9vKt2RbN7mYc"
    redacted_text = f"{long_text} é [REDACTED]' or [REDACTED], Bearer [REDACTED]"

    def create_corpus(text: str):
        rows = [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
        return documents(spark, rows).withColumn("n_chars", length("text"))

    assert_same_rows(
        redact_secrets(create_corpus(raw_text)), create_corpus(redacted_text)
    )
    kinds_df = find_secrets(create_corpus(raw_text)).select("doc_id", "spans.kind")
    expected = [(None, ["assign", "hex", "access", "novel"])] * 2 + [
        (n, []) for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert_same_rows(kinds_df, expected)
