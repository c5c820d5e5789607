import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import substrings
from starhouse.llm.fm_index import FmIndex, WaveletTree
from starhouse.llm.substrings import remove_duplicate_substrings
from starhouse.llm.text import Words
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import assert_same_rows

owner_texts_strategy = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", max_size=120)), min_size=1, max_size=8
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple[str, ...]]:
        return list(zip(*(split_words(text)[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed, words = {
            start + offset for start in starts for offset in range(window)
        }, split_words(text)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for pos, w in enumerate(words) if pos not in removed],
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    deduplicated = remove_duplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    assert_same_rows(
        [(*row[:3], split_words(row.text)) for row in deduplicated],
        brute_force(rows, window),
    )
    assert 0 < sum(row.n_removed for row in deduplicated)


@given(st.lists(st.integers(0, 30), min_size=1, max_size=200), st.randoms())
@settings(deadline=None, database=None)
def test_wavelet_tree_answers_rank_and_range_minimum_queries(symbols, rng):
    ranges = [sorted(rng.sample(range(len(symbols) + 1), 2)) for _ in symbols]
    tree = WaveletTree(np.array(symbols))
    ranks = [
        [symbols[:end].count(symbol) for end in bounds]
        for symbol, bounds in zip(symbols, ranges)
    ]
    assert tree.rank(np.array(symbols), np.array(ranges).T).T.tolist() == ranks
    assert tree.minimum(np.array(ranges).T).tolist() == [
        min(symbols[start:end]) for start, end in ranges
    ]


@given(owner_texts_strategy, owner_texts_strategy, st.sampled_from([1, 3, 13, 200]))
@settings(deadline=None, database=None)
def test_matching_statistics_equal_brute_force_search(
    indexed_texts, query_texts, max_length
):
    def tokenize(texts: list[tuple[int, str]]) -> tuple[Words, np.ndarray]:
        return Words.of(pa.array([" ".join(text) for _, text in texts])), np.array(
            [owner for owner, _ in texts]
        )

    def compute_match_length(owner: int, suffix: str) -> int:
        earlier_text = " ".join(
            text for other_owner, text in indexed_texts if other_owner < owner
        )
        return sum(
            suffix[: length + 1] in earlier_text
            for length in range(min(len(suffix), max_length))
        )

    query_texts = query_texts + [
        (owner + 1, text[1:] + "d" + text) for owner, text in indexed_texts
    ]
    statistics = FmIndex(*tokenize(indexed_texts), max_length).matching_statistics(
        *tokenize(query_texts)
    )
    assert list(statistics) == [
        compute_match_length(owner, text[pos:])
        for owner, text in query_texts
        for pos in range(len(text))
    ]


@pytest.mark.parametrize("window, anchor_words", [(7, 2), (5, 5)])
def test_deduplicates_small_vocabulary_texts_across_shards(
    spark, like_a_cluster, window, anchor_words
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("abc", k=rng.randrange(80))))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, rows, window, anchor_words=anchor_words, shard_words=500
    )


def test_handles_duplicates_boilerplate_and_edge_case_rows(spark):
    boilerplate = prose(0, 60)
    long_text = prose(1, 50_000)
    rows = [
        (100 + seed, f"{prose(seed, 30)} {boilerplate} {prose(-seed, seed % 20)}")
        for seed in range(2, 200)
    ]
    rows += [
        (7, long_text),
        (8, long_text.replace("\n", " edit ", 50)),
        (8, long_text),
        (None, long_text),
        *[(1, "la " * 500)] * 2,
    ]
    assert_matches_brute_force(
        spark, rows + list(enumerate(EDGE_CASE_TEXTS, 20)), 13, shard_words=3000
    )


def test_anchor_hash_collisions_do_not_affect_results(spark):
    rows = [
        (1, "a b z"),
        (2, "c d z"),
        (3, "e f z"),
        (4, "e f z"),
        (5, "c d z"),
        (6, "g h z"),
    ]
    # With a zero multiplier, an n-gram's hash equals the hash of its last word.
    with mock.patch.object(substrings, "_ODD_MULTIPLIER", np.uint64(0)):
        assert_matches_brute_force(spark, rows, 3)


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, [(1, "b c d"), (2, " Title\n\na b\nc d e\tf\n")]), window=3
    )
    assert_same_rows(
        deduplicated_df, [(1, 3, 0, "b c d"), (2, 7, 3, " Title\n\na e\tf\n")]
    )
