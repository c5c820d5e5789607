"""Record boundary detection for CSV files that are read line by line in parallel.

A record ends at a line feed outside quotes. Whether a line starts inside quotes depends on all preceding
lines, so each block (file split) is evaluated for both initial states, and only the block summaries are
sorted across the file. Two-element arrays are indexed by quote state: 0 is outside quotes and 1 is inside.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    isnotnull,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    named_struct,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)

from starhouse.functions.columns import empty_as_null
from starhouse.operators.skew import lookup
from starhouse.sources.lines import read_lines
from starhouse.sources.scratch import materialize

_BLOCK_KEY = ["file_path", "block"]
_QUOTE_STATES = (0, 1)

# A quote opens a quoted value only at the start of a field. Elsewhere, as in 5" nail, it is a literal character.
_OPENING_QUOTE = '(?<![^,])"'


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Return each data ``record`` with its sort keys: ``file_path``, ``block`` and ``row``.

    Headers must match ``columns``. A record's trailing carriage return is stripped, and empty lines between
    records are skipped.
    """
    lines = read_lines(spark, path).withColumnRenamed("file_block_start", "block")
    lines = lines.withColumn("row", monotonically_increasing_id())
    text = col("line_text")
    is_header = text.rlike(
        r"(?i)\A" + ",".join(f'"?{re.escape(name)}"?' for name in columns) + r"\r?\z"
    )
    first_block_row = when(col("block") == 0, col("row"))
    file_checks = lines.groupBy("file_path").agg(
        F.min(first_block_row)
        .eqNullSafe(F.min(when(is_header, first_block_row)))
        .alias("has_header"),
        ((count_if(is_header) > 1) | bool_or(_ends_inside_quotes(text))).alias(
            "order_matters"
        ),
    )
    invalid_file, needs_ordering = file_checks.selectExpr(
        "min(IF(has_header, NULL, file_path))", "bool_or(order_matters)"
    ).first()
    if invalid_file:
        raise ValueError(
            f"Malformed CSV: {invalid_file} does not begin with the header {','.join(columns)}"
        )
    if needs_ordering:
        lines = _merge_multiline_records(lines)
        is_header = (col("block") == 0) & (col("row") == 1)

    # Null out headers and empty lines: with only a filter, Spark may parse a line before dropping it.
    record = (
        when(is_header, "")
        .when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
    )
    return lines.select(
        *_BLOCK_KEY, "row", empty_as_null(record).alias("record")
    ).filter(isnotnull("record"))


def _ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field.

    Escaped (doubled) quotes don't affect the state. After removing them and all closed quoted values,
    any quote that starts a field is unterminated.
    """
    remainder = regexp_replace(replace(line, lit('""')), f'{_OPENING_QUOTE}[^"]*"', "_")
    return line.contains('"') & remainder.rlike(_OPENING_QUOTE)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record's lines into one row at its first line's position. Row numbers start at 1 in each block."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("row")
    file_window = Window.partitionBy("file_path").orderBy("block")
    state_before = col("before")
    transition = col("effect")
    record_start = col("start")
    end_states = array(
        *[
            _ends_inside_quotes(concat(lit('"' * state), "line_text")).cast("int")
            for state in _QUOTE_STATES
        ]
    )
    position = named_struct(
        lit("block"), "block", lit("row"), row_number().over(block_window)
    )
    lines = lines.withColumns({"effect": end_states, "place": position})
    start_positions = array(
        *[
            F.max(when(state_before[state] == 0, col("place"))).over(block_window)
            for state in _QUOTE_STATES
        ]
    )
    line_states = materialize(
        _with_state_before(lines, block_window).withColumn("start", start_positions)
    )

    block_summaries = line_states.groupBy(*_BLOCK_KEY).agg(
        array(
            *[max_by(transition[state_before[state]], "row") for state in _QUOTE_STATES]
        ).alias("effect"),
        array(*[F.max(record_start[state]) for state in _QUOTE_STATES]).alias("start"),
    )
    is_unterminated = lead("block").over(file_window).isNull() & (
        transition[state_before[0]] == 1
    )
    unterminated_error = raise_error(
        format_string("A quoted value in %s never ends.", "file_path")
    )
    block_states = _with_state_before(block_summaries, file_window).select(
        *_BLOCK_KEY,
        when(is_unterminated, unterminated_error)
        .otherwise(state_before[0])
        .alias("entered_in"),
        F.max(record_start[state_before[0]])
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_start"),
    )
    sorted_lines = sort_array(collect_list(struct("place", "line_text")))
    return (
        lookup(line_states, materialize(block_states), _BLOCK_KEY)
        .groupBy(
            "file_path",
            coalesce(record_start[col("entered_in")], "earlier_start").alias(
                "first_line"
            ),
        )
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .select("file_path", "first_line.*", "line_text")
    )


def _with_state_before(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a ``before`` column with the quote state before each transition, for both initial states.

    Each transition (``effect``) preserves, flips or resets the state, so the current state is the
    last reset value plus the number of flips since, modulo 2.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside, from_inside = (col("effect")[state] for state in _QUOTE_STATES)
    flip_count = col("flips")
    last_reset = last(
        when(from_outside == from_inside, from_outside + flip_count), ignorenulls=True
    ).over(preceding_window)
    state_before = array(
        *[
            (coalesce(last_reset, lit(state)) + flip_count) % 2
            for state in _QUOTE_STATES
        ]
    ).cast("array<int>")
    return transitions.withColumn(
        "flips", count_if(from_outside > from_inside).over(preceding_window)
    ).withColumn("before", state_before)
