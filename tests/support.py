"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.model import to_ddl
from starhouse.plain_sql import inline_dependencies
from starhouse.sources.folders import Folder
from starhouse.sources.inputs import Inputs


def create_df(
    spark: SparkSession, schema: str | Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, with a floating-point tolerance far below one cent."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            (value is None, value if isinstance(value, float) else 0) for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-10)
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def run_in_duckdb(inputs: Inputs, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(inputs.folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_reference_query(inputs: Inputs, query: str) -> list[tuple]:
    """Return the rows of a SELECT, which may reference any of the library's plain SQL queries."""
    return run_in_duckdb(inputs, inline_dependencies(query))[1]


def get_reference_rows(inputs: Inputs, query_name: str) -> list[tuple]:
    return run_reference_query(inputs, f"SELECT * FROM {query_name}")


def largest_partition_share(rows: DataFrame) -> float:
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


class ShuffleStats(NamedTuple):
    columns: list[str]
    rows: int
    tasks: int


def collect_shuffle_stats(rows: DataFrame) -> list[ShuffleStats]:
    """Execute the DataFrame and return the metrics of each shuffle, last shuffle first."""

    def walk_plan(node) -> Iterator[ShuffleStats]:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif node_type == "ShuffleExchangeExec":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleStats(
                list(node.schema().fieldNames()),
                row_count,
                node.outputPartitioning().numPartitions(),
            )
        for index in range(children.size()):
            yield from walk_plan(children.apply(index))

    plan = rows.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(walk_plan(plan))


@contextmanager
def shuffles_of_writes() -> Iterator[list[ShuffleStats]]:
    """Collect shuffle metrics for every DataFrame written within the context."""
    shuffles = []
    original_init = DataFrameWriter.__init__

    def record_shuffles(writer, rows):
        shuffles.extend(collect_shuffle_stats(rows))
        original_init(writer, rows)

    with mock.patch.object(DataFrameWriter, "__init__", record_shuffles):
        yield shuffles


def count_shuffled_rows_with_column(
    column: str, shuffles: Iterable[ShuffleStats]
) -> int:
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stopped_before_publishing(table_name: str) -> AbstractContextManager:
    """Expect a write to the table and inject a failure after the files are written but before the commit."""
    return _fail_at_publish(table_name, is_published=False)


def stopped_after_publishing(table_name: str) -> AbstractContextManager:
    """Expect a write to the table and inject a failure immediately after the commit."""
    return _fail_at_publish(table_name, is_published=True)


@contextmanager
def _fail_at_publish(table_name: str, is_published: bool) -> Iterator[None]:
    publish = Folder.create_text

    def failing_publish(folder: Folder, name: str, text: str) -> None:
        is_target = folder.url().endswith(f"/{table_name}")
        if is_published or not is_target:
            publish(folder, name, text)
        if is_target:
            raise InterruptedError("stopped on purpose")

    with mock.patch.object(Folder, "create_text", failing_publish), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
