import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starhouse.llm.mixing import assign_weights_round_robin, mix_sources, permute_index
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
    without_python_tasks,
)
from tests.support import assert_same_rows, create_df, physical_plan, settings

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["big", "tiny", None], [20, 1, 8], k=600)
    return [
        (n, prose(n, rng.randrange(120)), "en", source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix_of(spark):
    weights = create_df(
        spark, WEIGHT_SCHEMA, [("big", 1.0), ("tiny", 5.0), (None, 2.0)]
    )
    return lambda corpus, seed=0: mix_sources(
        corpus, weights, block_words=8, shard_blocks=25, seed=seed
    )


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_permute_index_is_bijective_and_key_dependent(spark, count):
    indices = (
        spark.range(count)
        .select(*[permute_index(col("id"), lit(count), lit(key)) for key in (1, 2)])
        .collect()
    )
    first, second = zip(*indices)
    assert sorted(first) == sorted(second) == list(range(count))
    assert (
        count < 1000
        or np.abs(np.corrcoef([first, second, range(count)]) - np.eye(3)).max() < 0.1
    )


def test_blocks_match_target_word_counts(spark, rows, mix_of, like_a_cluster):
    with without_python_tasks() as plans:
        mix = mix_of(documents(spark, rows))
        plans += map(physical_plan, (mix.blocks, mix.documents))
    blocks = mix.blocks.collect()
    words = {n: split_words(text) for n, text, *_ in rows}

    sizes = Counter()
    sampled_by_doc = Counter()
    sampled_by_source = Counter()
    for n, _, _, source in rows:
        sizes[source] += len(words[n])
    for block in blocks:
        expected_words = [
            word
            for piece in block.pieces
            for word in words[piece.doc_id][piece.first_word :][: piece.n_words]
        ]
        assert (
            block.text.split(" ") == expected_words
            and len(expected_words) == block.n_words
        )
        sampled_by_source[block.source] += block.n_words
        sampled_by_doc.update({piece.doc_id: piece.n_words for piece in block.pieces})
    remaining_words = sizes.total() - 3 * sizes["tiny"]
    targets = {
        "tiny": 3.0 * sizes["tiny"],
        "big": remaining_words / 3,
        None: 2 * remaining_words / 3,
    }
    assert sampled_by_source == {
        source: round(target) for source, target in targets.items()
    }
    assert_same_rows(
        mix.documents,
        [
            (n, len(words[n]), sizes[s], targets[s], sampled_by_doc[n], s)
            for n, _, _, s in rows
        ],
    )
    assert all(
        targets[s] // sizes[s] * len(words[n]) <= sampled_by_doc[n] <= 3 * len(words[n])
        for n, _, _, s in rows
    )
    assert sorted(block.shard * 25 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block.n_words != 8 for block in blocks) <= len(
        {(block.source, block.epoch) for block in blocks}
    )

    counts = np.bincount([block.shard for block in blocks if block.source == "big"])[
        :-1
    ]
    fraction = targets["big"] / sizes.total()
    assert counts.var() == pytest.approx(25 * fraction * (1 - fraction), rel=0.3)


def test_mix_depends_on_seed_but_not_partitioning(spark, rows, mix_of):
    baseline = sorted(mix_of(documents(spark, rows)).blocks.collect())
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(mix_of(documents(spark, rows[::-1]).repartition(5)).blocks.collect())
            == baseline
        )
    assert sorted(mix_of(documents(spark, rows), seed=1).blocks.collect()) != baseline


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    rows = [
        (None, text, None, "a") for text in [*EDGE_CASE_TEXTS, "one", prose(0, 100_000)]
    ]
    rows += [
        (1, None, None, "wordless"),
        (1, "no weight", None, "b"),
        (1, "bad weight", None, "c"),
    ]
    weights = create_df(
        spark,
        WEIGHT_SCHEMA,
        [("a", 1.0), ("a", None), ("wordless", 1.0), ("c", -1.0), ("absent", 9.0)],
    )
    mix = mix_sources(documents(spark, rows), weights, share=10)
    expected = [
        (n, len(split_words(text)), 3 * len(split_words(text)) * (s == "a"))
        for n, text, _, s in rows
    ]
    assert_same_rows(mix.documents.select("doc_id", "size", "taken"), expected)


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    corpus = documents(
        spark, [(1, "", "en", source) for source in [None, "é", "s2", "s10", "Z", "Z"]]
    )
    assert dict(assign_weights_round_robin(corpus, (5, 2, 1)).collect()) == {
        "Z": 5,
        "s10": 2,
        "s2": 1,
        "é": 5,
        None: 2,
    }
