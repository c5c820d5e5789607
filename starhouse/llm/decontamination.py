"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25 and queried with every passage of every document. Items that meet a
score threshold are then verified by n-gram overlap with their question and answer. The index is shipped to
the executors to avoid shuffling the documents. Matching ignores case, punctuation and whitespace.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starhouse.llm.bm25 import Bm25Index
from starhouse.llm.text import Words, map_texts, offsets, segment_indices, sanitize_text
from starhouse.operators.frames import union_all
from starhouse.sources.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Items are indexed in chunks of at most ``piece_words`` words, and passages overlap so that every chunk fits
    in one passage. A passage must reach a normalized BM25 score of ``least_score`` for a chunk. N-grams of
    ``phrase_words`` words found around that passage must then cover ``least_overlap`` of the question or the
    answer, and at least ``fewest_words`` words in total (or all of a shorter item). Items shorter than one
    n-gram never match. If the question and answer each have at least ``fewest_words`` words, they are chunked
    separately so that either can be detected on its own.
    """

    least_score: float = 0.5
    least_overlap: float = 0.6
    fewest_words: int = 10
    phrase_words: int = 4
    piece_words: int = 64
    passage_words: int = 256


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split (item_id, text) rows. The answer follows the last "Answer:", falling back to the last line or sentence."""
    text = regexp_replace(sanitize_text("text"), r"(?<=\S)\s+\z", "")
    patterns = (
        r"(?is)\A(.*)\banswer:(.*)",
        r"(?s)\A(.*)\n(.*)",
        r"(?s)\A(.*[.?!])\s(.*)",
        r"(?s)\A(.*)()",
    )

    def extract_group(group: int) -> Column:
        return coalesce(
            *[
                when(text.rlike(regex), regexp_extract(text, regex, group))
                for regex in patterns
            ]
        )

    return items.select(
        "item_id", extract_group(1).alias("question"), extract_group(2).alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = 2**22,
) -> DataFrame:
    """Return one row per benchmark item (item_id, question, answer) found in each document (doc_id, text).

    The output has doc_id, item_id, the BM25 ``score``, ``question_overlap`` and ``answer_overlap``; an overlap is
    null if that part has no words. Null texts, questions and answers are treated as empty. Duplicate documents
    are each reported, while items are deduplicated. Benchmarks larger than ``index_bytes`` are sharded across
    several indexes, which are searched separately.
    """
    return union_all(
        documents.select("doc_id", inline(leaks))
        for leaks in _build_search_columns(items, criteria, index_bytes)
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = 2**22,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks` and return the remaining rows unchanged."""
    for shard, leaks in enumerate(_build_search_columns(items, criteria, index_bytes)):
        # Materialize between shards so that a task never holds more than one index in memory.
        remaining = materialize(documents) if shard else documents
        with_leaks = remaining.select(struct("*").alias("row"), leaks.alias("leaks"))
        documents = with_leaks.filter(size("leaks") == 0).select("row.*")
    return documents


def _build_search_columns(
    items: DataFrame, criteria: LeakCriteria, index_bytes: int
) -> Iterator[Column]:
    """Hash the items into index-sized shards and yield, for each shard, a column of the leaks found in ``text``."""
    text_columns = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("bigint"), *text_columns)
    num_bytes = items.agg(
        zeroifnull(F.sum(octet_length("question") + octet_length("answer") + 16))
    ).first()[0]
    num_shards = max(math.ceil(num_bytes / index_bytes), 1)
    for shard in range(num_shards):
        shard_items = (
            items.filter(pmod(xxhash64(*items.columns), lit(num_shards)) == shard)
            .distinct()
            .toArrow()
        )
        yield map_texts(
            "text", _BenchmarkIndex(shard_items, criteria).leaks, _LEAKS_SCHEMA
        )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        self._rule = criteria
        self._ids = items["item_id"].to_pylist()
        words = _terms(
            pc.binary_join_element_wise(
                items["question"], items["answer"], " "
            ).combine_chunks()
        )
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._terms = encoded.indices.to_numpy()
        self._bounds = words.bounds
        self._question_words = _terms(items["question"].combine_chunks()).counts

        item_idx, starts, ends = _chunk_items(
            self._question_words, words.counts, criteria
        )
        # Chunks of similar length have similar weights, so sorting by length keeps the block-max bounds tight.
        order = np.argsort(ends - starts, kind="stable")
        chunk_idx, positions = segment_indices((ends - starts)[order])
        self._item_of_piece = item_idx[order]
        self._index = (
            Bm25Index(
                self._terms[starts[order][chunk_idx] + positions],
                (ends - starts)[order],
            )
            if len(item_idx)
            else None
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the highest-scoring verified match per item for each text."""
        if self._index is None:
            return [[]] * len(texts)
        words, criteria = _terms(texts), self._rule
        terms = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        stride = criteria.passage_words - criteria.piece_words
        text_idx, ordinals = segment_indices(
            np.maximum(-((criteria.piece_words - words.counts) // stride), 1)
        )
        starts = words.bounds[text_idx] + ordinals * stride
        passage_idx, positions = segment_indices(
            np.minimum(criteria.passage_words, words.bounds[text_idx + 1] - starts)
        )
        query_terms = terms[starts[passage_idx] + positions]

        matches = [{} for _ in range(len(texts))]
        hits = self._index.search(
            passage_idx[query_terms >= 0],
            query_terms[query_terms >= 0],
            criteria.least_score,
        )
        for passage, chunk, score in sorted(hits, key=lambda hit: (-hit[2], hit[0])):
            row = text_idx[passage]
            item = self._item_of_piece[chunk]
            if item not in matches[row]:
                item_length = self._bounds[item + 1] - self._bounds[item]
                context_start = max(starts[passage] - item_length, words.bounds[row])
                context_end = min(
                    starts[passage] + criteria.passage_words + item_length,
                    words.bounds[row + 1],
                )
                if overlaps := self._verified_overlaps(
                    item, terms[context_start:context_end].tolist()
                ):
                    matches[row][item] = (self._ids[item], score, *overlaps)
        return [list(leaks.values()) for leaks in matches]

    def _verified_overlaps(
        self, item: int, context_terms: list[int]
    ) -> list[float | None] | None:
        terms = self._terms[self._bounds[item] : self._bounds[item + 1]].tolist()
        criteria = self._rule
        context_ngrams = set(_ngrams(context_terms, criteria.phrase_words))
        is_covered = np.zeros(len(terms), bool)
        for start, ngram in enumerate(_ngrams(terms, criteria.phrase_words)):
            if ngram in context_ngrams:
                is_covered[start : start + criteria.phrase_words] = True
        if is_covered.sum() < min(criteria.fewest_words, len(terms)):
            return None
        overlaps = [
            part.mean() if len(part) else None
            for part in np.split(is_covered, [self._question_words[item]])
        ]
        return (
            overlaps
            if max(overlap or 0 for overlap in overlaps) >= criteria.least_overlap
            else None
        )


def _chunk_items(
    question_words: np.ndarray, item_words: np.ndarray, criteria: LeakCriteria
) -> tuple[np.ndarray, ...]:
    """Return each chunk's item index and its start and end offsets in the flattened word array."""
    should_split = (
        np.minimum(question_words, item_words - question_words) >= criteria.fewest_words
    )
    first_part_sizes = np.where(should_split, question_words, item_words)
    sizes = np.column_stack([first_part_sizes, item_words - first_part_sizes]).ravel()
    num_chunks = -(-sizes // criteria.piece_words)
    part_idx, ordinals = segment_indices(num_chunks)
    starts, ends = (
        offsets(sizes)[part_idx]
        + sizes[part_idx] * (ordinals + i) // num_chunks[part_idx]
        for i in (0, 1)
    )
    return part_idx // 2, starts, ends


def _terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric terms. In scripts written without spaces, each character is a term."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " "
    )
    return Words.of(
        pc.replace_substring_regex(
            normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        )
    )


def _ngrams(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)))
