"""Strict parsers for date and numeric strings.

Spark's casts are lenient: they accept ``2026-1-5``, ``1e3``, ``NaN`` and tabs around a value. These
parsers accept only the declared formats, ignore leading and trailing spaces, and return null for
anything else, whether or not the session runs in ANSI mode.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, substring, trim, when

ISO_DATE = "yyyy-MM-dd"
DATE_FORMATS = (ISO_DATE, "dd-MM-yyyy")

_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format. Formats consist of yyyy, MM, dd and separators."""
    text = trim(text)
    return coalesce(
        *[
            _to_iso_date_string(text, date_format).try_cast("date")
            for date_format in formats
        ]
    )


def _to_iso_date_string(text: Column, date_format: str) -> Column:
    pattern = re.sub(
        "|".join(_DATE_PART_PATTERNS),
        lambda match: _DATE_PART_PATTERNS[match[0]],
        re.escape(date_format),
    )
    if date_format == ISO_DATE:
        return when(is_full_match(text, pattern), text)
    parts = [
        substring(text, date_format.index(part) + 1, len(part))
        for part in _DATE_PART_PATTERNS
    ]
    return when(is_full_match(text, pattern), concat_ws("-", *parts))


def parse_whole_number(text: Column, max_digits: int = 9) -> Column:
    """Parse an optionally signed integer of up to ``max_digits`` digits as a bigint."""
    text = trim(text)
    return when(
        is_full_match(text, f"[+-]?[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def parse_decimal(text: Column) -> Column:
    """Parse an optionally signed number with up to nine integer digits and six decimal places as a double."""
    text = trim(text)
    return when(
        is_full_match(text, r"[+-]?[0-9]{1,9}(?:\.[0-9]{1,6})?"),
        text.try_cast("double"),
    )


@dataclass(frozen=True)
class Kind:
    """A logical column type: a Spark data type and the parser that converts strings to it."""

    data_type: str
    parse: Callable[[Column], Column]

    def is_unreadable(self, text: Column) -> Column:
        """Return true where the string is non-empty after trimming spaces but fails to parse."""
        return text.isNotNull() & (trim(text) != "") & self.parse(text).isNull()


TEXT = Kind("string", lambda text: text)
DATE = Kind("date", parse_date)
QUANTITY = Kind("bigint", parse_whole_number)
SERIAL = Kind("bigint", partial(parse_whole_number, max_digits=19))
PRICE = Kind("double", parse_decimal)
