"""Lossless reading and writing of CSV files with headers.

Spark's defaults would alter data: the writer trims values and uses scientific notation, quotes are escaped
with a backslash, a quoted line break ends the record, and a value of the wrong type silently becomes null.
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    greatest,
    initcap,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    struct,
    substring_index,
    when,
)

from starhouse.model import to_ddl
from starhouse.sources.csv_records import read_records
from starhouse.sources.folders import Folder
from starhouse.sources.outputs import NamedOutput
from starhouse.sources.scratch import create_scratch_folder

_DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_ROWS_PER_PART = 2_000_000
_WRITER_MARKER = "_written_by_starhouse"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    null_markers: Sequence[str] = (),
    keep_empty_text: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory, failing on any header, record or value that does not match ``types``.

    Large files are split across tasks regardless of content. Without ``types``, the schema is inferred, which
    takes extra passes. Empty fields and strings in ``null_markers`` become null; with ``keep_empty_text``, a
    quoted empty field is read as an empty string. ``position`` names an optional sort key column that
    gives the original row order in the files.
    """
    columns = list(types or spark.read.csv(path, header=True, escape='"').columns)
    records = read_records(spark, path, columns)
    schema = to_ddl(types) if types else _infer_schema(records, columns)
    parsed = records.withColumn(
        "fields", from_csv("record", lit(schema), _read_options(keep_empty_text))
    )
    df = parsed.select("fields.*", *_position(position, "file_path", "block", "row"))
    return df.replace(list(null_markers), None) if null_markers else df


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new CSV directory with ISO dates, plain decimals, True/False booleans and empty strings as ``""``."""
    formatters = {"boolean": initcap, "double": _expand_scientific_notation}
    formatted = {
        name: formatters[dtype](col(name).cast("string"))
        for name, dtype in df.dtypes
        if dtype in formatters
    }
    writer = df.withColumns(formatted).write.options(
        **_DIALECT, maxRecordsPerFile=_ROWS_PER_PART
    )
    writer = writer.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, header=True, compression=compression)


class CsvTable:
    """A table at ``folder/name.csv``: a single file or a directory of part files, written externally or by this class."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        types: Mapping[str, str],
        keep_empty_text: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.types = types
        self._keep_empty_text = keep_empty_text
        self._output = NamedOutput(spark, folder, f"{name}.csv")
        self.path = self._output.path

    def read(self, position: str | None = None) -> DataFrame:
        """Read the table like :func:`read_csv`. Consume the result before :meth:`replace`, or as its input."""
        path = self._output.current_path()
        if not Folder(self.spark, path).has(_WRITER_MARKER):
            return read_csv(
                self.spark,
                path,
                self.types,
                keep_empty_text=self._keep_empty_text,
                position=position,
            )
        # Part files written by this class are well-formed and fit in one task each, so a single pass is enough.
        reader = self.spark.read.schema(to_ddl(self.types)).options(
            **_read_options(self._keep_empty_text)
        )
        df = reader.csv(path, header=True, multiLine=True, enforceSchema=False)
        return df.select(
            "*",
            *_position(position, "_metadata.file_name", monotonically_increasing_id()),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and archive the previous version."""

        def write(path: str) -> None:
            write_csv(df.select(*self.types), path)
            Folder(self.spark, path).create_text(_WRITER_MARKER, "")

        self._output.replace(write)


def _read_options(keep_empty_text: bool) -> dict[str, str]:
    # Spark reads "" as null only because it is the default nullValue. A random sentinel won't match any data.
    return {
        **_DIALECT,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex if keep_empty_text else "",
    }


def _position(
    name: str | None, file_col: str, *order_cols: Column | str
) -> list[Column]:
    """Build the optional sort key. Shorter file names sort first so that ``part-99999`` precedes ``part-100000``."""
    return [struct(length(file_col), file_col, *order_cols).alias(name)] if name else []


def _infer_schema(records: DataFrame, columns: Sequence[str]) -> str:
    temp_path = f"{create_scratch_folder(records.sparkSession, 'records')}/parts"
    records.select("record").write.text(temp_path)
    inferred = records.sparkSession.read.options(**_DIALECT).csv(
        temp_path, multiLine=True, inferSchema=True
    )
    dtypes = [dtype for _, dtype in inferred.dtypes] or ["string"] * len(columns)
    return to_ddl(
        {
            f"`{name.replace('`', '``')}`": dtype
            for name, dtype in zip(columns, dtypes, strict=True)
        }
    )


def _expand_scientific_notation(number: Column) -> Column:
    """Convert a string like 1.2E7 or 5.0E-4 to plain notation by shifting the decimal point, preserving its digits."""
    sign = regexp_extract(number, "^-?", 0)
    digits = regexp_replace(number, r"^-|\.|0?E.*", "")
    exponent = substring_index(number, "E", -1).try_cast("int")
    small = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    large = overlay(
        rpad(digits, greatest(length(digits), exponent + 2), "0"),
        lit("."),
        exponent + 2,
        0,
    )
    return when(
        number.contains("E"), concat(sign, when(exponent < 0, small).otherwise(large))
    ).otherwise(number)
