"""Quality rules with adaptive thresholds per language and source.

An outlier in one source can be normal in another: code has symbols, and German has long words. Each rule
therefore uses interquartile range (IQR) fences for the document's language and source. Unlike a fixed
percentile cutoff, these reject nothing from an entirely clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from starhouse.llm import sketches
from starhouse.llm.text import Words, map_texts
from starhouse.operators.skew import Probe, lookup
from starhouse.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A rule on the ratio of two counts. ``least_spread`` is the minimum IQR, used for low-variance groups."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


QUALITY_RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.5, has_lower_limit=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.15),
)


def compute_quality_metrics(
    documents: DataFrame, passthrough_col: Column | str = "doc_id"
) -> DataFrame:
    """Return each row's ``passthrough_col``, ``lang``, ``source`` and ``COUNT_COLUMNS`` (0 for null or empty text).

    The counts are: words; code points in words; characters in ``#*$%&|<>``; non-blank lines that duplicate an
    earlier line; words in trigrams that occur more than once in the text; and non-blank lines.
    """
    counts = map_texts(
        "text",
        _compute_text_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    return (
        documents.select(passthrough_col, "lang", "source", counts.alias("counts"))
        .select("*", "counts.*")
        .drop("counts")
    )


def build_rule_sketches(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``. Sketches from separate batches can be unioned."""
    values = array(
        *[
            struct(lit(rule.name).alias("rule"), rule.value().alias("value"))
            for rule in rules
        ]
    )
    return sketches.build_quantile_sketch(
        metrics_df.select("lang", "source", inline(values)),
        ["lang", "source", "rule"],
        "value",
    )


def fit_thresholds(
    sketches_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return a ``limits`` map from rule to ``low`` and ``high`` thresholds for each ``lang`` and ``source``.

    Thresholds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_documents``
    falls back to the merged sketches for its language, then to those for all documents.
    """
    sketches_df = materialize(sketches_df)
    scopes = posexplode(array(_key("lang", "source"), _key("lang"), lit("all"))).alias(
        "width", "scope"
    )
    merged_df = sketches.merge(sketches_df.select("*", scopes), ["scope", "rule"])
    quartiles_df = sketches.estimate_quantiles(
        merged_df, ["scope", "rule"], {"lower": 0.25, "upper": 0.75}
    )

    def compute_iqr_bounds(rule: QualityRule) -> Column:
        margin = iqr_multiplier * greatest(
            col("upper") - col("lower"), lit(rule.least_spread)
        )
        low = col("lower") - margin if rule.has_lower_limit else lit(0.0)
        return when(
            col("rule") == rule.name,
            struct(low.alias("low"), (col("upper") + margin).alias("high")),
        )

    scope_thresholds_df = quartiles_df.groupBy("scope").agg(
        map_from_entries(
            collect_list(struct("rule", coalesce(*map(compute_iqr_bounds, rules))))
        ).alias("limits"),
        F.max("count").alias("documents"),
    )
    return materialize(
        lookup(
            sketches_df.select("lang", "source").distinct().select("*", scopes),
            materialize(scope_thresholds_df),
            "scope",
        )
        .filter((col("documents") >= min_documents) | (col("scope") == "all"))
        .groupBy("lang", "source")
        .agg(min_by("limits", "width").alias("limits"))
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken_rules`` (the names of violated rules) to the quality metrics.

    In any source, a text fails the base check if it has under 50 words or over half of them repeat. It is kept if
    it passes that check and violates no rule. Thresholds are inclusive, and a group without any violates no rule.
    Optionally pass ``groups``, a cheaper DataFrame with the rows' lang and source, for skew sampling.
    """
    group_key = _key("lang", "source").alias("group")
    skew_sampler = Probe((metrics_df if groups is None else groups).select(group_key))
    joined_df = lookup(
        metrics_df.select("*", group_key),
        thresholds_df.select(group_key, "limits"),
        "group",
        probe=skew_sampler,
    )

    def get_name_if_violated(rule: QualityRule) -> Column:
        bounds = col("limits")[rule.name]
        return when(~rule.value().between(bounds["low"], bounds["high"]), rule.name)

    violations = array_compact(array(*map(get_name_if_violated, rules)))
    base_failed = expr(_BASE_FAILURE_CONDITION)
    return joined_df.select(
        *metrics_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
    )


def evaluate_quality(documents: DataFrame) -> DataFrame:
    """Compute metrics for (doc_id, text, lang, source) rows, fit thresholds on all of them and apply the rules.

    Every input row, including duplicates, yields one output row and contributes to the sketches. A null
    language or source forms its own group, and null or empty text fails the base check.
    """
    metrics_df = materialize(compute_quality_metrics(documents))
    return apply_quality_rules(
        metrics_df, fit_thresholds(build_rule_sketches(metrics_df))
    )


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged. Text is read twice rather than materialized."""
    thresholds_df = fit_thresholds(
        build_rule_sketches(compute_quality_metrics(documents))
    )
    evaluated_df = apply_quality_rules(
        compute_quality_metrics(documents, struct("*").alias("row")),
        thresholds_df,
        groups=documents,
    )
    return evaluated_df.filter("kept").select("row.*")


def _key(*columns: str) -> Column:
    """Build a null-safe join key that distinguishes null from every other value."""
    return to_json(struct(*columns))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    symbol_counts, line_counts, distinct_line_counts = np.zeros(
        (3, len(texts)), np.int64
    )
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts[row], distinct_line_counts[row] = len(non_blank_lines), len(
            set(non_blank_lines)
        )
        symbol_counts[row] = len(text) - len(text.translate(None, _SYMBOLS))
    char_counts = words.totals(pc.utf8_length(words.values).to_numpy())
    repeated_word_counts = words.totals(_is_in_repeated_window(words))
    return pa.StructArray.from_arrays(
        [
            words.counts,
            char_counts,
            symbol_counts,
            line_counts - distinct_line_counts,
            repeated_word_counts,
            line_counts,
        ],
        COUNT_COLUMNS,
    )


def _is_in_repeated_window(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Flag words in repeated n-grams, grouping by successively longer prefixes and pruning unique ones."""
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    group_ids, starts = words.windows(ngram_size)
    for offset in range(ngram_size):
        group_ids = (
            pa.array(group_ids * len(word_ids) + word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        has_duplicate = np.bincount(group_ids)[group_ids] > 1
        group_ids = group_ids[has_duplicate].astype(np.int64)
        starts = starts[has_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(ngram_size)] = True
    return is_repeated
