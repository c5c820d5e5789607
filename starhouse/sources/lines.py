"""Read a directory of text files as rows of ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    parse_url,
    replace,
    substr,
    url_decode,
)

from starhouse.operators.skew import lookup
from starhouse.sources.folders import Folder
from starhouse.sources.inputs import file_stream
from starhouse.sources.scratch import materialize

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_BLOCK_KEY = ["file_path", "file_block_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory tree, with source file metadata. Spark strips any byte order mark."""
    return _with_file_metadata(spark.read.text(path, **_TEXT_OPTIONS))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files as they arrive under ``folder``. Pass each micro-batch to :func:`number_lines`."""
    return _with_file_metadata(
        file_stream(spark, files_per_batch).text(folder, **_TEXT_OPTIONS)
    )


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Assign 1-based line numbers per file, and set ``file_name`` to the path relative to ``folder``.

    ``lines`` must come directly from the reader. Large files are read in parallel blocks. Lines are counted
    per block and only the counts are sorted, so no file has to pass through a single task.
    """
    indexed_lines = materialize(
        lines.withColumn("position", monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    decoded_path = url_decode(
        replace(parse_url("file_path", lit("PATH")), lit("+"), lit("%2B"))
    )
    root = Folder(lines.sparkSession, folder).absolute_path().rstrip("/") + "/"
    relative_path = substr(decoded_path, lit(len(root) + 1))
    block_offsets = (
        indexed_lines.groupBy(*_BLOCK_KEY)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *_BLOCK_KEY,
            relative_path.alias("file_name"),
            (cumulative_lines - col("last_position")).alias("shift"),
        )
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    return lookup(indexed_lines, materialize(block_offsets), _BLOCK_KEY).select(
        "file_name", line_no, "line_text"
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        *[f"_metadata.{name}" for name in _BLOCK_KEY], col("value").alias("line_text")
    )
