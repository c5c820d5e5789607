"""Detect personal data (PII) with weak supervision, without labelled examples.

Regex, gazetteer and context labeling functions vote on every candidate in the corpus. Expectation-maximisation
uses their agreement to estimate each function's reliability and each candidate's posterior probability
(Dawid and Skene, 1979). A classifier trained on these soft labels makes the final prediction, using the
candidate's shape and surrounding words as additional features.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, min_by, pmod, xxhash64

from starhouse.llm.labelers import (
    LABELING_FUNCTIONS,
    Candidate,
    find_candidates,
    find_pattern_spans,
)
from starhouse.llm.spans import SPANS_SCHEMA, Span, combined, redact_spans
from starhouse.llm.text import map_texts
from starhouse.sources.scratch import materialize, scratch_scope

_NUM_HASHED_FEATURES = 2**16
# Prior pseudo-counts: each labeling function starts with 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20


@dataclass(frozen=True)
class PersonalDataModel:
    """Estimated labeling function ``reliabilities`` and a logistic regression over hashed features."""

    reliabilities: Mapping[str, float]
    weights: np.ndarray
    least_probability: float

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        pattern_spans = [[] for _ in range(len(texts))]
        predicted_spans = [[] for _ in range(len(texts))]
        for row, span in find_pattern_spans(texts):
            pattern_spans[row].append(span)
        for row, candidate in find_candidates(texts):
            probability = float(
                _sigmoid(
                    self.weights[
                        _hash_features(candidate, _apply_labeling_functions(candidate))
                    ].sum()
                )
            )
            if probability >= self.least_probability:
                end = candidate.start + len(candidate.value)
                predicted_spans[row].append(
                    Span(candidate.kind, candidate.start, end, probability)
                )
        return list(map(combined, pattern_spans, predicted_spans))


def fit_model(
    documents: DataFrame, most_examples: int = 20_000, min_probability: float = 0.7
) -> PersonalDataModel:
    """Estimate reliabilities from all votes and train the classifier on at most ``most_examples`` candidates.

    Examples are sampled by hash and stratified evenly by kind and vote combination, with at least one per
    stratum. The number of strata is bounded regardless of corpus size.
    """
    candidate_features = map_texts(
        "text",
        _describe,
        "array<struct<kind: string, votes: array<int>, features: array<int>>>",
    )
    with scratch_scope():
        candidates_df = materialize(documents.select(inline(candidate_features)))
        vote_counts = sorted(candidates_df.groupBy("kind", "votes").count().collect())
        examples_per_stratum = max(most_examples // max(len(vote_counts), 1), 1)
        sample_hash = xxhash64("features")
        sample_buckets = candidates_df.groupBy(
            "kind", "votes", pmod(sample_hash, lit(examples_per_stratum))
        )
        examples = sorted(
            sample_buckets.agg(
                min_by("features", sample_hash).alias("features")
            ).collect()
        )

    reliabilities = estimate_reliabilities(
        _build_vote_matrix(vote_counts), np.array([row["count"] for row in vote_counts])
    )
    weights = _train_logistic_regression(
        np.array([row.features for row in examples]),
        compute_posteriors(_build_vote_matrix(examples), reliabilities),
    )
    reliability_by_name = {
        labeler.__name__: float(reliability)
        for labeler, reliability in zip(LABELING_FUNCTIONS, reliabilities)
    }
    return PersonalDataModel(reliability_by_name, weights, min_probability)


def find_personal_data(
    documents: DataFrame, model: PersonalDataModel | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of personal data in its ``text``. Fit a model if none is given.

    Valid matches of the fixed patterns for emails, IP addresses, cards and phones are always reported, in that
    order when they share a start offset. The model adds non-overlapping spans, which may be of other kinds.
    The output has one row per input row, regardless of id. Null or empty text has no spans.
    """
    model = model or fit_model(documents)
    return documents.select(
        "doc_id", map_texts("text", model.spans, SPANS_SCHEMA).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    model: PersonalDataModel | None = None,
    replacement: str = "[{kind}]",
) -> DataFrame:
    """Replace the spans found by :func:`find_personal_data` with ``replacement``, leaving other rows unchanged."""
    return redact_spans(documents, (model or fit_model(documents)).spans, replacement)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, from vote rows (1, 0 or -1) and their counts."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(iterations):
        posteriors = compute_posteriors(votes, reliabilities)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        # Clip so that no labeling function is rated worse than chance or high enough to override all the others.
        reliabilities = np.clip(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
            0.98,
        )
    return reliabilities


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability of personal data for each vote row, assuming labeling functions err independently."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _train_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    iterations: int = 300,
    l2_penalty: float = 0.5,
) -> np.ndarray:
    """Train a logistic regression on soft labels with AdaGrad."""
    weights = np.zeros(_NUM_HASHED_FEATURES)
    squared_gradient_sum = np.ones(_NUM_HASHED_FEATURES)
    for _ in range(iterations if len(labels) else 0):
        errors = np.repeat(
            _sigmoid(weights[features].sum(axis=1)) - labels, features.shape[1]
        )
        gradient = (
            np.bincount(features.ravel(), errors, _NUM_HASHED_FEATURES)
            + l2_penalty * weights
        )
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _describe(texts: pa.Array) -> list[list[tuple]]:
    candidate_features = [[] for _ in range(len(texts))]
    for row, candidate in find_candidates(texts):
        votes = _apply_labeling_functions(candidate)
        candidate_features[row].append(
            (candidate.kind, votes, _hash_features(candidate, votes))
        )
    return candidate_features


def _apply_labeling_functions(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELING_FUNCTIONS]


def _hash_features(candidate: Candidate, votes: Sequence[int]) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", candidate.value))
    candidate_words = candidate.words
    preceding_words = candidate.before
    word_features = (
        candidate_words[:1],
        candidate_words[-1:],
        preceding_words[-2:-1],
        preceding_words[-1:],
        candidate.after[:1],
    )
    features = [
        *votes,
        *[(candidate.kind, feature) for feature in (None, shape, *word_features)],
    ]
    return [
        zlib.crc32(repr(indexed_feature).encode()) % _NUM_HASHED_FEATURES
        for indexed_feature in enumerate(features)
    ]


def _build_vote_matrix(rows: Sequence) -> np.ndarray:
    return np.array([row.votes for row in rows]).reshape(-1, len(LABELING_FUNCTIONS))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
