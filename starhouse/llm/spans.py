"""Text spans detected by a scan, as half-open ranges of code points."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from starhouse.llm.text import map_texts

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


class Span(NamedTuple):
    """A detected span. ``score`` is set for scored candidates and is None for fixed-pattern matches."""

    kind: str
    start: int
    end: int
    score: float | None = None


def combined(certain: Sequence[Span], judged: Sequence[Span]) -> list[Span]:
    """Return all ``certain`` spans plus the top-scoring non-overlapping ``judged`` spans, stably sorted by start."""
    is_covered = bytearray(max((span.end for span in [*certain, *judged]), default=0))
    selected = []
    for span in [*certain, *sorted(judged, key=lambda span: -span.score)]:
        if span.score is None or not any(is_covered[span.start : span.end]):
            is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: span.start)


def redact_spans(
    documents: DataFrame,
    find_spans: Callable[[pa.Array], list[list[Span]]],
    placeholder: str,
) -> DataFrame:
    """Replace spans in ``text`` with ``placeholder``, filling in {kind}. Overlapping spans share one placeholder.

    If present, ``n_chars`` is recomputed for redacted rows. All other values are unchanged.
    """

    def redact(texts: pa.Array) -> list[str | None]:
        return [
            _mask_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, find_spans(texts))
        ]

    redacted = documents.select(
        struct("*").alias("old"), map_texts("text", redact, "string").alias("new")
    )
    original = col("old")
    updates = {"text": col("new"), "n_chars": length("new")}
    return redacted.select(
        [
            (
                coalesce(updates[name].cast(dtype), original[name])
                if name in updates
                else original[name]
            ).alias(name)
            for name, dtype in documents.dtypes
        ]
    )


def _mask_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                placeholder.format(kind=span.kind.upper()),
            ]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
