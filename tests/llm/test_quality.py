import random

import numpy as np
import pytest

from starhouse.llm import sketches
from starhouse.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, create_df


def with_symbols(text: str) -> str:
    return text.replace(" ", "# ")


def test_quality_metrics_match_hand_computed_counts(spark):
    texts = [
        None,
        " \n \n",
        "a b c a b c d",
        "é<| b\n\né<| b\né<| b\r\n \n",
        "x x x x",
        "a\u00a0b",
    ]
    expected = [
        (0,) * 6,
        (0,) * 6,
        (7, 7, 0, 0, 6, 1),
        (6, 12, 6, 1, 6, 3),
        (4, 4, 0, 0, 4, 1),
        (1, 3, 0, 0, 0, 1),
    ]
    assert (
        compute_quality_metrics(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
        .collect()
        == expected
    )


def test_merged_sketches_match_global_sketch_and_preserve_error_bound(spark):
    rng = random.Random(0)
    values = [
        rng.choice([-1, 0, 1, 1, 1]) * rng.lognormvariate(0, 4) for _ in range(5000)
    ]
    df = create_df(
        spark,
        "kind int, part int, value double",
        [(0, rng.randrange(7), v) for v in [*values, None]],
    )
    merged_df = sketches.merge(
        sketches.build_quantile_sketch(df, ["kind", "part"], "value"), ["kind"]
    )
    assert_same_rows(merged_df, sketches.build_quantile_sketch(df, ["kind"], "value"))
    probabilities = {"low": 0.01, "zero": 0.3, "middle": 0.5, "high": 0.99, "top": 1.0}
    _, count, *quantiles = sketches.estimate_quantiles(
        merged_df, ["kind"], probabilities
    ).first()
    assert count == 5000
    assert quantiles == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=0.01,
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark, like_a_cluster):
    rows = [(None, prose(seed, 100), "en", "web") for seed in range(300)]
    rows += [(None, with_symbols(prose(seed, 100)), "sh", None) for seed in range(60)]
    symbol_text = with_symbols(prose(999, 100))
    rows += [
        (1, symbol_text, "en", "web"),
        (2, symbol_text, "sh", None),
        (3, symbol_text, "sh", "rare"),
        (4, symbol_text, None, None),
    ]
    rows += [
        (5, prose(5, 100).replace(" ", "aaaaa "), "en", "web"),
        (6, prose(6, 100) + "\nmenu" * 30, "en", "web"),
    ]

    evaluated_df = evaluate_quality(documents(spark, rows))

    assert evaluated_df.count() == len(rows)
    assert dict(
        evaluated_df.filter("NOT kept").select("doc_id", "broken_rules").collect()
    ) == {
        1: ["symbols"],
        4: ["symbols"],
        5: ["word_length"],
        6: ["repeated_lines"],
    }


def test_drop_low_quality_leaves_valid_rows_unchanged(spark):
    valid_rows = [
        (1, prose(1, 50)),
        (1, prose(1, 50)),
        (None, prose(2, 200_000), None, None),
    ]
    low_quality_rows = [
        (2, prose(3, 49)),
        (3, "buy it now " * 40),
        *[(4, text) for text in EDGE_CASE_TEXTS],
    ]
    filtered_df = drop_low_quality(documents(spark, valid_rows + low_quality_rows))
    assert filtered_df.dtypes == documents(spark, valid_rows).dtypes
    assert_same_rows(filtered_df, documents(spark, valid_rows))


def test_quality_verdicts_match_held_out_labels(medium):
    evaluated_df = evaluate_quality(medium.read_as_stored("documents")).join(
        medium.read_as_stored("labels"), "doc_id"
    )
    rows = evaluated_df.filter("NOT base_failed").select("kept", "quality").collect()
    assert {row.quality for row in rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in rows]) > 0.99
