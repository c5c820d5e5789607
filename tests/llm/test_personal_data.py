"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm.gazetteers import FAMILY_NAMES, GIVEN_NAMES
from starhouse.llm.labelers import find_pattern_spans
from starhouse.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_model,
    redact_personal_data,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows

PII_TEMPLATES = [
    ("phone", "call me on ", "(4##) 555-####"),
    ("phone", "", "2##-555-####"),
    ("email", "write to ", "{word} [at] {word} [dot] com"),
    ("national_id", "SSN ", "1##-4#-7###"),
    ("iban", "account ", "DE89 3704 0044 0532 0130 00"),
    ("card", "visa ", "4111.1111.1111.1111"),
    ("name", "", "{given} {family}"),
    ("name", "Dr. ", "{Word} {family}"),
    ("name", "Dear ", "{given} {Word}"),
    ("address", "lives at ", "1## {Word} Street"),
]
NON_PII_TEMPLATES = [
    "order 2##-555-####",
    "on 2021-0#-1#",
    "ISBN 978-#-###-#####-#",
    "1#########",
    "{given} {family} University",
]
NON_PII_TEMPLATES += [
    "{Word} {Word}",
    "logo@2x.png",
    "total 1#####.##",
    "General Public License",
]


def planted(seed: int) -> tuple[str, tuple]:
    """Return a text containing one PII value and one non-PII lookalike, along with the PII span."""
    rng = random.Random(seed)

    def fill_template(template: str) -> str:
        given_name, family_name = (
            rng.choice(sorted(names)).title() for names in (GIVEN_NAMES, FAMILY_NAMES)
        )
        word = prose(rng.random(), 1)
        text = template.format(
            given=given_name, family=family_name, word=word, Word=word.title()
        )
        return re.sub("#", lambda _: str(rng.randint(1, 9)), text)

    kind, context, template = rng.choice(PII_TEMPLATES)
    prefix = f"{prose(seed, 9)} {fill_template(rng.choice(NON_PII_TEMPLATES))} {prose(rng.random(), 9)} {context}"
    value = fill_template(template)
    return f"{prefix}{value} {prose(rng.random(), 9)}", (
        seed,
        kind,
        len(prefix),
        len(prefix) + len(value),
    )


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


@given(
    st.lists(
        st.sampled_from(
            [
                *"@.-+( _a𝔘1",
                "a@b.c",
                "255.",
                "256",
                "000.",
                "4111111111111111",
                "+12345",
                "٣",
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_pattern_spans_are_valid_leftmost_matches(parts):
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    text = "".join(parts * 4)
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span[:3] for _, span in find_pattern_spans(pa.array([text]))] == expected


def test_estimates_reliabilities_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55, 0.9])
    is_correct = rng.random((50_000, 5)) < true_reliabilities
    has_vote = rng.random((50_000, 5)) < 0.6
    votes = rng.choice([-1, 1], (50_000, 1)) * np.where(is_correct, 1, -1) * has_vote
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_model_detects_pii_missed_by_patterns_in_held_out_texts(spark):
    model = fit_model(
        documents(spark, [(seed, planted(seed)[0]) for seed in range(1000, 3000)]),
        most_examples=2000,
    )
    texts, spans = zip(*map(planted, range(500)))
    detected = find_personal_data(documents(spark, enumerate(texts)), model).selectExpr(
        "doc_id", "inline(spans)"
    )
    detected = set(
        map(tuple, detected.filter("score IS NOT NULL").drop("score").collect())
    )
    assert len(detected & set(spans)) >= 0.95 * max(len(detected), len(spans))


def test_redaction_changes_only_pii(spark):
    long_text = f"{prose(0, 200_000)} {'9' * 100_000}.1.1.1 {'x' * 100_000}"

    def create_corpus(text: str):
        return documents(
            spark, [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
        )

    redacted_df = redact_personal_data(
        create_corpus(f"{long_text} 𝔘 10.0.0.1@example.com, +1 (555) 555-0100.")
    )
    assert_same_rows(redacted_df, create_corpus(f"{long_text} 𝔘 [EMAIL], [PHONE]."))


def test_model_adds_no_false_positives_on_sample_documents(medium):
    spans = (
        find_personal_data(medium.read_as_stored("documents"))
        .selectExpr("inline(spans)")
        .collect()
    )
    assert spans and all(span.score is None for span in spans)
