"""Fuzzy matching of strings at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)


def find_pairs_one_edit_apart(
    df: DataFrame, blocking_cols: Sequence[str], text_col: str, key: str
) -> DataFrame:
    """Return key pairs ``a`` < ``b`` within a block whose strings differ by one inserted or substituted code point.

    Strings must be distinct within a block. Each is hashed in full and once per single-character deletion.
    Two strings are one edit apart if and only if a deletion variant of one equals the other, or both match
    after deleting the same position. The cost scales with string length and match count rather than block
    size, and a final comparison rules out hash collisions.
    """
    deleted_pos = col("left_out")
    variant = when(deleted_pos == 0, col(text_col)).otherwise(
        overlay(text_col, lit(""), deleted_pos, 1)
    )
    variants = df.withColumn(
        "left_out", explode(sequence(lit(0), length(text_col)))
    ).select(
        xxhash64(*blocking_cols, variant).alias("variant"),
        deleted_pos,
        col(key).alias("key"),
    )
    candidates = (
        variants.alias("x")
        .join(variants.alias("y").hint("merge"), "variant")
        .filter(
            "(x.left_out = y.left_out AND x.key < y.key) OR (x.left_out = 0 AND y.left_out > 0)"
        )
        .select(
            least("x.key", "y.key").alias("a"), greatest("x.key", "y.key").alias("b")
        )
        .distinct()
    )
    for side in ("a", "b"):
        comparison_cols = [
            struct(*blocking_cols).alias(f"block_{side}"),
            col(text_col).alias(f"text_{side}"),
        ]
        candidates = candidates.join(
            df.select(col(key).alias(side), *comparison_cols), side
        )
    is_match = (col("block_a") == col("block_b")) & (
        levenshtein("text_a", "text_b", threshold=1) == 1
    )
    return candidates.filter(is_match).select("a", "b")
