"""Detect credentials in text and code using fixed patterns and compressibility.

A string in a sensitive context, such as after ``key =``, is often just an identifier or placeholder. These
resemble the surrounding code or common identifiers, so zstandard compresses them to a few bytes once primed
with both. A real secret matches neither and compresses as poorly as a random string.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode

from starhouse.llm.spans import SPANS_SCHEMA, Span, combined, redact_spans
from starhouse.llm.text import map_texts, filter_by_pattern

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")
_MIN_SECRET_LENGTH = 12

# Sensitive contexts: assignment to a credential-like name, an HTTP credential, a URL password or a known key prefix.
_SENSITIVE_CONTEXT_PATTERN = (
    r"""(?:pass|pwd|secret|token|key|credential|auth|signature|salt|session|cookie)\w{0,24}["'\]]{0,2}"""
    r"""(?:[ \t]{0,40}(?::=|=>|[:=])[ \t]{0,40}| is )["'`]?"""
    r"|\b(?:bearer|basic) |://[^\s:/@]{1,64}:|\b(?:gh[opsu]_|glpat-|xox[abps]-|[sr]k_live_|sk-)"
)
_CANDIDATE_PATTERN = re.compile(
    rf"(?:{_SENSITIVE_CONTEXT_PATTERN})([\w+/.=!#$%*^~-]{{{_MIN_SECRET_LENGTH},}})",
    re.ASCII | re.IGNORECASE,
)
_PREFILTER_PATTERN = rf"(?i:{_SENSITIVE_CONTEXT_PATTERN}|{_ASSIGNMENT_PATTERN.pattern})|{_ACCESS_KEY_PATTERN.pattern}|{_HEX_PATTERN.pattern}"
# Code that computes or fetches a value, such as hashlib.sha256(data). Quoted text is a literal, so it is excluded.
_CALL_PATTERN = re.compile(
    r"""(?<!["'`])[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+[(\[]""", re.ASCII
)
_IDENTIFIER_PART_PATTERN = re.compile(r"(?<![0-9a-z])[A-Z]?[a-z]{4,24}(?![0-9a-z])")
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/_.=!#$%*^~-",
)
_ALPHABET_BY_CHAR = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}

# Words commonly used in credential names and placeholders.
_COMMON_IDENTIFIERS = """
    access account admin application args authentication authorization bearer cache change changeme client config
    configuration connection context cookie create credential current data database default development dummy
    encrypted encryption environ environment example fake file from generate goes handler header here input insert
    instance local manager name options params password path placeholder private production provider public read
    redacted refresh replace request required response sample secret self server service session settings signature
    signing staging storage store string system test this token user username value variable with your
""".split()
_PLACEHOLDERS = (
    "x" * 16,
    "X" * 16,
    string.digits * 2,
    string.ascii_lowercase,
    string.ascii_uppercase,
)
# Prepended to every context so the compressor sees typical letter frequencies even when the context is short.
# The words are reversed to avoid substring matches.
_LETTER_SAMPLE = "_".join(_COMMON_IDENTIFIERS)[::-1]


@dataclass(frozen=True)
class SecretScanner:
    """Scanner for fixed-pattern matches and ``novel`` strings in sensitive contexts.

    A string's novelty is the number of bytes it adds to its compressed context (``context_chars`` on each side),
    divided by the mean number added by random strings of the same shape.
    """

    identifiers: Sequence[str] = ()
    least_novelty: float = 0.8
    context_chars: int = 512

    @classmethod
    def fit(
        cls, documents: DataFrame, vocab_size: int = 2000, **settings
    ) -> "SecretScanner":
        """Build a scanner whose dictionary holds the words around candidates with the highest document frequency.

        The candidates themselves are excluded so that a frequently copied secret does not enter the dictionary.
        """
        context_words = map_texts(
            "text", cls(**settings)._nearby_words, "array<string>"
        )
        word_counts_df = (
            documents.select(explode(context_words).alias("word"))
            .groupBy("word")
            .count()
        )
        return cls(
            [
                row.word
                for row in word_counts_df.orderBy(desc("count"), "word").take(
                    vocab_size
                )
            ],
            **settings,
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = [[]] * len(texts)
        compressor = self._compressor()
        for row, text in filter_by_pattern(texts, _PREFILTER_PATTERN):
            scored_spans = [
                Span("novel", *offsets, self._novelty(compressor, text, *offsets))
                for offsets in _find_candidates(text)
            ]
            spans_by_row[row] = combined(
                _find_pattern_spans(text),
                [span for span in scored_spans if span.score >= self.least_novelty],
            )
        return spans_by_row

    def _novelty(
        self, compressor: zstandard.ZstdCompressor, text: str, start: int, end: int
    ) -> float:
        value = text[start:end]
        # Remove other occurrences of the value so that repetition does not lower its score.
        context = (
            "".join([_LETTER_SAMPLE, *self._surroundings(text, start, end)])
            .replace(value, "")
            .encode()
        )
        baseline_size = len(compressor.compress(context))
        candidate_size, *random_sizes = (
            len(compressor.compress(context + s.encode()))
            for s in [value, *_generate_random_like(value)]
        )
        return (candidate_size - baseline_size) / max(
            fmean(random_sizes) - baseline_size, 1
        )

    def _compressor(self) -> zstandard.ZstdCompressor:
        case_styles = (
            ("_", str.upper),
            ("", str.title),
            (".", str.lower),
            ("_", str.lower),
        )
        case_variants = [
            separator.join(map(convert_case, _COMMON_IDENTIFIERS))
            for separator, convert_case in case_styles
        ]
        # Put the most common words last because shorter match offsets compress better.
        content = "_".join(
            [*reversed(self.identifiers), *_PLACEHOLDERS, *case_variants, ""]
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        )

    def _nearby_words(self, texts: pa.Array) -> list[list[str]]:
        words_by_row = [[]] * len(texts)
        for row, text in filter_by_pattern(texts, f"(?i){_SENSITIVE_CONTEXT_PATTERN}"):
            context_words, candidate_words = set(), set()
            for start, end in _find_candidates(text):
                context_words.update(
                    _IDENTIFIER_PART_PATTERN.findall(
                        " ".join(self._surroundings(text, start, end))
                    )
                )
                candidate_words.update(
                    _IDENTIFIER_PART_PATTERN.findall(text[start:end])
                )
            words_by_row[row] = list(context_words - candidate_words)
        return words_by_row

    def _surroundings(self, text: str, start: int, end: int) -> tuple[str, str]:
        """Return the right context, then the left, so an appended candidate follows its original prefix."""
        return (
            text[end : end + self.context_chars],
            text[max(start - self.context_chars, 0) : start],
        )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of secrets in its ``text``. Fit a scanner if none is given.

    The output has one row per input row, regardless of id. Null or empty text has no spans. Spans are sorted by
    start offset, then in ``PATTERN_KINDS`` order. Matches of different patterns may overlap; novel spans never do.
    """
    scanner = scanner or SecretScanner.fit(documents)
    return documents.select(
        "doc_id", map_texts("text", scanner.spans, SPANS_SCHEMA).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner | None = None,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans found by :func:`find_secrets` with ``replacement``, leaving other rows unchanged."""
    return redact_spans(
        documents, (scanner or SecretScanner.fit(documents)).spans, replacement
    )


def _find_pattern_spans(text: str) -> list[Span]:
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_SECRET_LENGTH
    )
    matches_by_kind = (
        assignments,
        _ACCESS_KEY_PATTERN.finditer(text),
        _HEX_PATTERN.finditer(text),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for match in matches
    ]


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        if len(
            value := match[1].rstrip(".")
        ) >= _MIN_SECRET_LENGTH and not _CALL_PATTERN.match(text, match.start(1)):
            yield match.start(1), match.start(1) + len(value)


def _generate_random_like(value: str, count: int = 3) -> list[str]:
    """Generate random strings with the same character class as ``value`` at each position."""
    rng = random.Random(0)
    return [
        "".join(rng.choice(_ALPHABET_BY_CHAR[char]) for char in value)
        for _ in range(count)
    ]
