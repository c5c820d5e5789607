"""Test that streaming jobs match the full batch result despite out-of-order input and mid-batch failures."""

import os
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starhouse.files.landing import LANDED_SALES
from starhouse.model import DIM_CUSTOMER, PRODUCTS, STORES
from starhouse.plans.gold import load_gold
from starhouse.plans.silver import clean_input
from starhouse.plans.trial import (
    build_temp_dimension_warehouse,
    build_temp_gold_warehouse,
)
from starhouse.sources.inputs import Inputs
from starhouse.streaming import landing, monitors, queries, sales
from starhouse.streaming.batches import run_available_now
from starhouse.streaming.moves import maintain_customer_history
from tests.awkward_inputs import write_table
from tests.support import (
    run_reference_query,
    assert_same_rows,
    collect_rows,
    settings,
    get_reference_rows,
    stopped_after_publishing,
    stopped_before_publishing,
)


@pytest.fixture
def deliver(spark, tmp_path, awkward_tables):
    """Return a function that streams a table in three micro-batches.

    The second batch is interrupted before each table in `interrupted_tables` is published,
    and once more after the last one is published.
    """

    def run(
        name: str,
        build_writer: Callable[[DataFrame], DataStreamWriter],
        *interrupted_tables: str,
        after_first=lambda: None,
    ):
        folder = tmp_path / f"{name}.parquet"
        rows = awkward_tables[name]
        folder.mkdir()

        def run_stream():
            run_available_now(
                build_writer(
                    Inputs(spark, str(tmp_path)).stream(name, files_per_batch=1)
                )
            )

        write_table(folder / "first.parquet", name, rows[0::3])
        run_stream()
        after_first()
        write_table(folder / "second.parquet", name, rows[1::3])
        for table_name in interrupted_tables:
            with stopped_before_publishing(table_name):
                run_stream()
        with stopped_after_publishing(interrupted_tables[-1]):
            run_stream()
        write_table(folder / "backdated.parquet", name, rows[2::3])
        os.utime(folder / "backdated.parquet", (10**9, 10**9))
        run_stream()

    return run


def test_silver_sales_and_daily_kpis_match_batch_results(awkward, warehouse, deliver):
    master_dfs = clean_input(awkward, PRODUCTS), clean_input(awkward, STORES)
    deliver(
        "raw_sales",
        lambda df: sales.maintain_daily_kpis(warehouse, df, *master_dfs),
        "live_sales",
        "daily_kpis",
    )
    assert_same_rows(
        sales.live_sales(warehouse).read(),
        get_reference_rows(awkward, "stream_silver_sales"),
    )
    assert_same_rows(
        sales.daily_kpis(warehouse).read(),
        get_reference_rows(awkward, "stream_daily_kpis"),
    )


def test_fact_updates_match_batch_merge(awkward, deliver):
    warehouse = build_temp_gold_warehouse(awkward)
    deliver(
        "sales_updates",
        lambda df: sales.maintain_fact(warehouse, df),
        "applied_sales_updates",
        "fact_sales",
    )
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(awkward, "fact_merge_updates")
    )


def test_customer_surrogate_keys_are_stable_across_replays(awkward, deliver):
    warehouse = build_temp_dimension_warehouse(awkward, DIM_CUSTOMER)
    table = warehouse.dimension(DIM_CUSTOMER)
    seen_keys = set()

    def record_keys():
        versions_df = table.read()
        assert (
            versions_df.filter("is_current").count()
            == versions_df.select("customer_id").distinct().count()
        )
        seen_keys.update(
            collect_rows(
                versions_df.select("customer_sk", "customer_id", "effective_date")
            )
        )

    def build_writer(moves_df):
        return maintain_customer_history(warehouse, moves_df)

    record_keys()
    initial_keys = set(seen_keys)
    deliver(
        "customer_moves",
        build_writer,
        "customer_move_log",
        "dim_customer",
        after_first=record_keys,
    )
    record_keys()
    assert_same_rows(
        table.read().drop("customer_sk"),
        [row[1:] for row in get_reference_rows(awkward, "scd2_replay_moves")],
    )
    assert len({key for key, *_ in seen_keys}) == len(seen_keys)
    assert len(
        {(customer, day) for _, customer, day in seen_keys - initial_keys}
    ) == len(seen_keys - initial_keys)


def test_micro_batch_rewrites_only_files_with_superseded_rows(spark, small, tmp_path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        warehouse = build_temp_gold_warehouse(small)
    sale_id = warehouse.fact.read().first().sale_id
    customer_id = warehouse.dimension(DIM_CUSTOMER).read().first().customer_id

    def count_rewritten_files(build_writer, table, name: str, row: tuple) -> int:
        files_before = set(table.read().inputFiles())
        version = table.version()
        (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
        write_table(tmp_path / f"{name}.parquet" / f"{version}.parquet", name, [row])
        run_available_now(
            build_writer(warehouse, Inputs(spark, str(tmp_path)).stream(name))
        )
        assert table.version() == version + 1
        return len(files_before - set(table.read().inputFiles()))

    sale = ("2026-01-05", "CU2", "PR2", "ST2", "77", "1")
    assert (
        count_rewritten_files(
            sales.maintain_fact, warehouse.fact, "sales_updates", (1, -1, *sale, False)
        )
        == 0
    )
    assert (
        count_rewritten_files(
            sales.maintain_fact,
            warehouse.fact,
            "sales_updates",
            (2, sale_id, *sale, False),
        )
        == 1
    )
    move = (1, customer_id, "Elsewhere", "North", date(2030, 1, 1))
    assert (
        count_rewritten_files(
            maintain_customer_history,
            warehouse.dimension(DIM_CUSTOMER),
            "customer_moves",
            move,
        )
        == 1
    )


def test_streams_replay_input_after_rebuild(small, warehouse):
    def rebuild_and_run_streams() -> list[list[tuple]]:
        load_gold(warehouse, partial(clean_input, small))
        run_available_now(sales.maintain_fact(warehouse, small.stream("sales_updates")))
        run_available_now(
            maintain_customer_history(warehouse, small.stream("customer_moves"))
        )
        tables = (
            warehouse.fact,
            warehouse.dimension(DIM_CUSTOMER),
            warehouse.table("silver", "customer_move_log"),
        )
        return [collect_rows(table.read()) for table in tables]

    for first_run_rows, second_run_rows in zip(
        rebuild_and_run_streams(), rebuild_and_run_streams()
    ):
        assert_same_rows(first_run_rows, second_run_rows)
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(small, "fact_merge_updates")
    )


def test_stream_fails_if_target_table_was_rebuilt(small):
    warehouse = build_temp_gold_warehouse(small)
    writer = sales.maintain_fact(warehouse, small.stream("sales_updates"))
    warehouse.fact.rebuild(warehouse.fact.read())
    with pytest.raises(Exception, match="was rebuilt"):
        run_available_now(writer)


def test_streamed_scd2_versions_are_numbered_in_history_order(spark, awkward):
    expected = run_reference_query(
        awkward,
        "SELECT * EXCLUDE (customer_sk), row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk)"
        " FROM scd2_replay_moves",
    )
    assert_same_rows(
        queries.stream_scd2_moves(spark, awkward.folder).drop("customer_sk"), expected
    )


@pytest.mark.parametrize(
    ("monitor", "result"),
    [
        (monitors.monitor_lateness, "stream_late_arrivals"),
        (monitors.monitor_uptime, "stream_store_uptime"),
    ],
)
def test_monitors_match_batch_results(awkward, warehouse, deliver, monitor, result):
    table = warehouse.table("gold", "monitor")
    deliver("raw_sales", lambda df: monitor(df, table), "monitor")
    assert_same_rows(table.read(), get_reference_rows(awkward, result))


def test_landing_files_are_ingested_exactly_once(small, warehouse, tmp_path):
    file_contents = defaultdict(str)
    for name, _, line in sorted(
        collect_rows(small.read("landing_lines").filter("file_name LIKE 'sales/%'"))
    ):
        file_contents[name] += f"{line}\n"
    (tmp_path / "landing" / "sales").mkdir(parents=True)

    def run_stream():
        run_available_now(
            landing.load_landing_folder(
                warehouse, f"{tmp_path}/landing", LANDED_SALES, files_per_batch=2
            )
        )

    run_stream()
    for name, content in file_contents.items():
        (tmp_path / "landing" / name).write_bytes(content.encode())
    for inject_failure in (stopped_before_publishing, stopped_after_publishing):
        with inject_failure("landed_sales"):
            run_stream()
    for _ in range(2):
        run_stream()

    assert_same_rows(
        landing.landed_table(warehouse, LANDED_SALES).read(),
        get_reference_rows(small, "csv_read_sales"),
    )
    expected_rejects = run_reference_query(
        small,
        "SELECT file_name, line_no FROM landed_records"
        " WHERE file_name LIKE 'sales/%' AND (is_data AND NOT is_accepted OR line_no = 1 AND folder IS NULL)",
    )
    rejects_df = landing.rejects_table(warehouse, LANDED_SALES).read()
    assert_same_rows(rejects_df.select("file_name", "line_no"), expected_rejects)
