"""Test named queries against their reference SQL on sample, edge-case and empty tables."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql.functions import col, row_number

import starhouse
from starhouse.named_queries import discover_queries
from starhouse.operators.frames import run_concurrently
from starhouse.plain_sql import load_sql
from starhouse.sources.inputs import Inputs
from tests.support import assert_same_rows, physical_plan, collect_rows, run_in_duckdb

QUERIES = discover_queries()
SQL_FILES = {path.stem for path in Path(starhouse.__file__).parent.glob("*/sql/*.sql")}
SQL_NAMES = {name: name for name in QUERIES if name in SQL_FILES} | {
    "stream_fact_updates": "fact_merge_updates"
}
SORTED_QUERIES = {"kpi_sales_by_category", "kpi_sales_by_state", "kpi_top_customers"}

# Matches Python UDFs, joins without an equi-join key, and single-partition windows or sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"EvalPython|InPandas|CartesianProduct|NestedLoopJoin|Sort \[.*\n.*Exchange SinglePartition"
)


@pytest.fixture
def plans():
    """Capture the physical plan of every write and check all plans for unscalable operators on teardown."""
    captured_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        captured_plans.append(physical_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield captured_plans
    assert [
        plan for plan in captured_plans if UNSCALABLE_PLAN_PATTERN.search(plan)
    ] == []


def test_plan_check_detects_unscalable_operators(spark):
    df = spark.range(100)
    assert UNSCALABLE_PLAN_PATTERN.search(
        physical_plan(df.select(row_number().over(Window.orderBy("id"))))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        physical_plan(df.join(df.toDF("other"), col("id") < col("other")))
    )


@pytest.mark.parametrize("name", SQL_NAMES)
def test_query_matches_reference_sql(name, spark, small, awkward, empty, plans):
    def assert_matches_sql(inputs: Inputs) -> None:
        result_df = QUERIES[name](spark, inputs.folder)
        plans.append(physical_plan(result_df))
        columns, expected = run_in_duckdb(inputs, load_sql(SQL_NAMES[name]))
        actual = collect_rows(result_df)
        assert result_df.columns == columns
        assert_same_rows(actual, expected)
        if name in SORTED_QUERIES:
            assert [row[0] for row in actual] == [row[0] for row in expected]
        assert actual or inputs is empty

    run_concurrently(spark, assert_matches_sql, [small, awkward, empty])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_NAMES.keys()))
def test_query_without_reference_sql_handles_edge_case_and_empty_tables(
    name, spark, awkward, empty, plans
):
    def run_query(inputs: Inputs) -> tuple:
        result_df = QUERIES[name](spark, inputs.folder)
        plans.append(physical_plan(result_df))
        return result_df.dtypes, collect_rows(result_df)

    (dtypes, rows), (empty_dtypes, empty_rows) = run_concurrently(
        spark, run_query, [awkward, empty]
    )
    assert rows and not empty_rows
    assert dtypes == empty_dtypes
