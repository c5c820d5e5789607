"""Parse landed CSV files line by line, so a malformed line or file does not affect the others.

The functions take rows of ``file_name``, ``line_no`` and ``line_text``; see :mod:`starhouse.sources.lines`
for reading them from a directory. A file's top-level directory identifies its entity, and line 1 is its
header. Quoting is validated strictly, because Spark's CSV reader tolerates stray quotes and
shifts values into the wrong columns.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    substr,
    trim,
    when,
    zeroifnull,
)

from starhouse.functions.columns import empty_as_null
from starhouse.functions.parsing import Kind, is_full_match, parse_whole_number
from starhouse.model import CUSTOMERS, SALES, Entity
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize

# Any 18-digit number fits in a bigint, so a landed ID can be validated by its format alone.
_LANDED_ID = Kind("bigint", partial(parse_whole_number, max_digits=18))
LANDED_SALES = replace(SALES, columns={**SALES.columns, "sale_id": _LANDED_ID})
LANDED_ENTITIES = (CUSTOMERS, LANDED_SALES)

MISSING_MARKERS = ("", "NA", "NaN")

# A field is either fully quoted with inner quotes doubled, or has no commas or quotes.
# Possessive quantifiers prevent backtracking.
_CSV_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def validate_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return the lines of an entity's files with their ``fields``, and a ``rejection`` reason if invalid.

    If a header does not exactly match the entity's columns, the whole file is rejected as ``bad_header``.
    Otherwise, lines are rejected individually for ``bad_quoting`` or ``wrong_field_count``. Empty lines are skipped.
    """
    entity_lines = _split(lines.filter(_is_entity_file(entity)))
    valid_headers = materialize(
        entity_lines.filter(_is_header_of(entity)).select(
            "file_name", lit(True).alias("header_ok")
        )
    )
    rejection_reason = (
        when(isnull("header_ok"), "bad_header")
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") != len(entity.columns), "wrong_field_count")
    )
    with_header_status = lookup(
        entity_lines.filter(_is_header() | _is_data()), valid_headers, "file_name"
    )
    return with_header_status.select(
        "file_name",
        "line_no",
        "line_text",
        "fields",
        rejection_reason.alias("rejection"),
    )


def parse_valid_records(validated_lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse lines accepted by :func:`validate_lines`, without trimming text. Empty or unparseable values become null."""
    raw_cols = [
        _unquote(get("fields", position)).alias(name)
        for position, name in enumerate(entity.columns)
    ]
    records = validated_lines.filter(isnull("rejection") & ~_is_header()).select(
        "file_name", "line_no", *raw_cols
    )
    return records.withColumns(
        {
            name: column_type.parse(col(name))
            for name, column_type in entity.columns.items()
        }
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`validate_lines`, with their original text."""
    return validated_lines.filter(isnotnull("rejection")).drop("fields")


def build_manifest(
    lines: DataFrame, entities: Sequence[Entity] = LANDED_ENTITIES
) -> DataFrame:
    """Report each file's header validity and accepted and rejected line counts, in one aggregation with no join."""
    expected_field_count = coalesce(
        *[when(_is_entity_file(entity), len(entity.columns)) for entity in entities]
    )
    is_valid_header = coalesce(
        *[when(_is_entity_file(entity), _is_header_of(entity)) for entity in entities]
    )
    is_well_formed = array_size("fields").eqNullSafe(expected_field_count)
    header_ok = count_if(is_valid_header) > 0
    data_line_count = count_if(_is_data())
    accepted_count = when(header_ok, count_if(_is_data() & is_well_formed)).otherwise(0)

    def min_line_no(condition: Column) -> Column:
        return F.min(when(condition, col("line_no")))

    first_rejected = when(
        header_ok, min_line_no(_is_data() & ~is_well_formed)
    ).otherwise(min_line_no(_is_data()))
    return (
        _split(lines)
        .groupBy("file_name")
        .agg(
            bool_or(_has_bom()).alias("has_bom"),
            header_ok.alias("header_ok"),
            data_line_count.alias("data_lines"),
            accepted_count.alias("accepted_lines"),
            (data_line_count - accepted_count).alias("rejected_lines"),
            first_rejected.alias("first_rejected_line"),
        )
    )


def infer_types(
    lines: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Infer the narrowest type for each column of each file: empty, bigint, double or string.

    Every well-formed line with the same field count as its header is scanned, so a single value can widen the type.
    """
    column_key = ["file_name", "width", "position"]
    cells = (
        _split(lines)
        .filter(col("content") != "")
        .withColumn("width", size("fields"))
        .select(
            "file_name",
            "line_no",
            "width",
            posexplode("fields").alias("position", "field"),
        )
        .withColumn("field", _unquote(col("field")))
    )
    value, rank = col("value"), col("rank")
    type_checks = {
        "empty": value.isNull() | value.isin(*missing_markers),
        "bigint": is_full_match(value, "[+-]?[0-9]{1,18}"),
        "double": is_full_match(value, r"[+-]?[0-9]+(?:\.[0-9]+)?"),
        "string": lit(True),
    }
    narrowest_type_rank = coalesce(
        *[
            when(condition, index)
            for index, condition in enumerate(type_checks.values())
        ]
    )
    column_stats = (
        cells.filter(~_is_header())
        .withColumn("value", trim("field"))
        .withColumn("rank", narrowest_type_rank)
        .groupBy(*column_key)
        .agg(
            count_if(rank > 0).alias("values"),
            count_if(rank == 0).alias("gaps"),
            F.max(rank).alias("widest"),
        )
    )
    return (
        cells.filter(_is_header())
        .join(column_stats, column_key, "left")
        .select(
            "file_name",
            (col("position") + 1).cast("bigint").alias("column_no"),
            col("field").alias("column_name"),
            get(lit(list(type_checks)), zeroifnull("widest")).alias("inferred_type"),
            zeroifnull("values").alias("value_count"),
            zeroifnull("gaps").alias("missing_count"),
        )
    )


def _split(lines: DataFrame) -> DataFrame:
    """Adds the ``content`` without byte order mark or carriage return, and its ``fields`` if well formed."""
    text = col("line_text")
    content = col("content")
    without_bom = when(_has_bom(), substr(text, lit(2))).otherwise(text)
    stripped = when(
        text.endswith("\r"), left(without_bom, length(without_bom) - 1)
    ).otherwise(without_bom)
    comma_terminated = concat(content, lit(","))
    fields = when(~content.contains('"'), split(content, ",")).when(
        is_full_match(comma_terminated, f"(?:(?:{_CSV_FIELD_PATTERN}),)++"),
        regexp_extract_all(comma_terminated, lit(f"({_CSV_FIELD_PATTERN}),")),
    )
    return lines.withColumn("content", stripped).withColumn("fields", fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return empty_as_null(when(field.startswith('"'), unquoted).otherwise(field))


def _is_entity_file(entity: Entity) -> Column:
    return col("file_name").startswith(f"{entity.name}/")


def _is_header() -> Column:
    return col("line_no") == 1


def _has_bom() -> Column:
    return _is_header() & col("line_text").startswith("\ufeff")


def _is_header_of(entity: Entity) -> Column:
    return _is_header() & (col("content") == ",".join(entity.columns))


def _is_data() -> Column:
    return ~_is_header() & (col("content") != "")
