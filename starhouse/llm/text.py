"""Whitespace tokenization helpers for Spark columns and for Arrow arrays inside tasks.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BATCH_BYTES = 2**20


def sanitize_text(text: Column | str) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to a single space and trim. The pattern skips runs that are already a single space."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array | Sequence],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of about 1 MB of whole texts. Null is treated as empty."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(batch), arrow_type) for batch in _iter_batches(texts)]
        )

    # Unless the UDF is marked nondeterministic, Spark evaluates it once for a filter and again for the output.
    return arrow_udf(apply, data_type).asNondeterministic()(sanitize_text(text))


@dataclass(frozen=True)
class Words:
    """A flattened array of words from multiple texts. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word), offsets(is_word)[tokens.offsets.to_numpy()]
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        text_idx, positions = segment_indices(np.maximum(self.counts - length + 1, 0))
        return text_idx, self.bounds[text_idx] + positions

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(offsets(word_values)[self.bounds])


def word_start_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.append(np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return segment_idx, np.arange(len(segment_idx)) - offsets(sizes)[segment_idx]


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def filter_by_pattern(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for each text containing an RE2 pattern match, as a prefilter for slower searches."""
    for position in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield position, texts[position].as_py()


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    batch_starts, _ = runs(
        offsets(pc.binary_length(texts).to_numpy())[1:] // _BATCH_BYTES
    )
    for start, stop in pairwise([0, *batch_starts[1:], len(texts)]):
        yield texts[start:stop]
