import math
import random
from collections import Counter

import numpy as np
import pytest

from starhouse.llm.bm25 import Bm25Index
from starhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, create_df

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def brute_force_scores(
    entries: list[list[int]], queries: list[list[int]]
) -> dict[tuple[int, int], float]:
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    scores = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        for query_id, terms in enumerate(queries):
            scores[query_id, entry_id] = sum(
                weights.get(term, 0) for term in set(terms)
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize("threshold", [0.11, 0.43, 0.77, 1.0])
@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_wand_matches_brute_force(threshold, block_size):
    rng = random.Random(0)

    def sample_terms(max_terms: int) -> list[int]:
        return rng.choices(
            range(300),
            [1 / rank for rank in range(1, 301)],
            k=rng.randint(1, max_terms),
        )

    entries = [[299], *(sample_terms(25) for _ in range(200))]
    queries = [[], *entries[:20], *(sample_terms(150) for _ in range(60))]
    index = Bm25Index(
        np.concatenate(entries),
        np.array(list(map(len, entries))),
        block_size=block_size,
    )

    hits = index.search(
        *np.array([(i, term) for i, query in enumerate(queries) for term in query]).T,
        threshold,
    )

    scores = brute_force_scores(entries, queries)
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-13
    }
    assert len(hits) == len(expected) >= 20
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


def test_finds_item_at_any_offset_in_long_document(spark):
    items_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(1, prose(1, 50), prose(2, 14)), (2, prose(3, 700), prose(4, 100))],
    )
    rows = [
        (
            offset,
            f"{prose(5, offset)} {prose(1, 50)} {prose(2, 14)} {prose(6, offset % 3)}",
        )
        for offset in range(0, 600, 7)
    ]
    long_doc = (-1, f"{prose(7, 200_000)} {prose(3, 700)} {prose(4, 100)}")
    leaks_df = find_leaks(documents(spark, [*rows, long_doc]), items_df)
    assert_same_rows(
        leaks_df,
        [(-1, 2, 1.0, 1.0, 1.0), *[(offset, 1, 1.0, 1.0, 1.0) for offset, _ in rows]],
    )


@pytest.mark.parametrize("index_bytes", [2**22, 200])
def test_drops_fuzzy_matches_and_keeps_incidental_word_overlap(spark, index_bytes):
    question, answer = prose(1, 40), prose(2, 10)
    items = [(1, question, answer)] * 2 + [
        (None, "天地玄黄宇宙洪荒日月盈昃", None),
        (3, None, None),
        (4, "yes", ""),
    ]
    words = f"{question} {answer}".split()
    leaked = [
        (1, ",".join(words).upper()),
        (2, " ".join(word for i, word in enumerate(words) if i % 12)),
        (3, f"{prose(3, 100)} {question}"),
        *[(None, "云天地玄黄，宇宙洪荒。日月盈昃云")] * 2,
    ]
    clean = [
        (1, " ".join(sorted(words))),
        (None, " ".join(words[:9])),
        (6, "yes"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    corpus_df = documents(spark, leaked + clean)
    items = create_df(spark, ITEM_SCHEMA, items)

    assert_same_rows(
        drop_contaminated(corpus_df, items, index_bytes=index_bytes),
        documents(spark, clean),
    )
    leaks_df = find_leaks(corpus_df, items, index_bytes=index_bytes).drop("score")
    assert_same_rows(
        leaks_df,
        [
            (1, 1, 1.0, 1.0),
            (2, 1, 0.9, 0.8),
            (3, 1, 1.0, 0.0),
            *[(None, None, 1.0, None)] * 2,
        ],
    )


def test_finds_short_question_or_answer_in_isolation(spark):
    items_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(1, prose(1, 15), prose(2, 45)), (2, prose(3, 300), prose(4, 10))],
    )
    parts = [prose(1, 15), prose(4, 10), prose(4, 9)]
    rows = [
        (doc_id, f"{prose(5, 250)} {part} {prose(6, 30)}")
        for doc_id, part in enumerate(parts)
    ]
    assert_same_rows(
        find_leaks(documents(spark, rows), items_df),
        [(0, 1, 1.0, 1.0, 0.0), (1, 2, 1.0, 0.0, 1.0)],
    )


def test_splits_items_at_answer_marker_or_last_line_or_sentence(spark):
    texts = [
        "Why?\nANSWER: So.\nYes.",
        "One. Two\nThree. Four\n",
        "Why? So.",
        "Whole",
        None,
    ]
    split_df = split_questions_and_answers(
        create_df(spark, "item_id bigint, text string", enumerate(texts))
    ).drop("item_id")
    expected = [
        ("Why?\n", " So.\nYes."),
        ("One. Two", "Three. Four"),
        ("Why?", "So."),
        ("Whole", ""),
        ("", ""),
    ]
    assert split_df.collect() == expected


def test_keeps_all_documents_when_benchmark_is_empty(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), create_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
