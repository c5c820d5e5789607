"""End-to-end tests for the CSV jobs and the CLI, starting from raw files. The file contents are synthetic."""

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starhouse.cli import main
from starhouse.model import OPEN_END_DATE
from starhouse.plans.silver import clean
from starhouse.plans.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows, get_reference_rows

RAW_FILES = {
    "customers": (
        "\ufeffcustomer_id,customer_name,email,city,state,signup_date\n"
        'K2,"Lo, ""Ana""\nsecond line",ana@mail.test,Alder,North,05-02-2025\n'
        "K10, Bo ,NA,Birch,South,2025-03-01\n"
        "K1,Cy,,Alder,North,\n"
        "K10, Bo ,NA,Birch,South,2025-03-01\n"
        ",Nobody,,,,never\n"
    ),
    "products": "product_id,product_name,category,price\nP1,Lamp,Light,10\nP2,Boot,Shoes,2.5\nP1,Lamp,Light,12\n",
    "stores": "store_id,store_name,city,state\r\nS1,Corner,Alder,North",
    "sales": (
        "sale_id,sale_date,customer_id,product_id,store_id,quantity,unit_price\n"
        "1,2026-01-05,K1,P2,S1,3,2.5\n"
        "2,06-01-2026,K2,P1,S9,1,10\n"
        "3,2026-01-07,K1,P2,,1,2.5\n"
    ),
    "moves": "move_id,customer_id,city,state,moved_on\n1,K1,Cedar,North,2026-09-01\n",
    "updates": (
        "update_id,sale_id,sale_date,customer_id,product_id,store_id,quantity,unit_price,is_void\n"
        "1,2,2026-01-06,K2,P1,S1,4,10,False\n"
    ),
}


@pytest.fixture
def raw(tmp_path) -> str:
    (tmp_path / "raw").mkdir()
    for name, content in RAW_FILES.items():
        (tmp_path / "raw" / f"{name}.csv").write_bytes(content.encode())
    return f"{tmp_path}/raw"


def test_file_commands_convert_raw_csv_to_typed_parquet(spark, raw, tmp_path):
    processed, gold, out = (
        f"{tmp_path}/{name}" for name in ("processed", "gold", "parquet")
    )
    main(["clean-files", raw, processed])
    main(["build-files", processed, gold])
    for _ in range(2):
        main(
            [
                "record-moves-in-file",
                gold,
                f"{raw}/moves.csv",
                "--run-date",
                "2026-09-19",
            ]
        )
        main(["export-gold", gold, out])
    main(["export-processed", processed, out])

    assert len(list(Path(gold).glob("_previous/dim_customer.csv/*"))) == 1
    assert (
        spark.read.csv(
            f"{gold}/dim_customer.csv", header=True, multiLine=True, escape='"'
        ).count()
        == 4
    )
    assert (
        spark.read.csv(f"{gold}/move_outcomes.csv", header=True).first().outcome
        == "unchanged"
    )
    assert pq.read_table(f"{out}/dim_customer.parquet").num_rows == 4
    assert sorted(collect_rows(spark.read.parquet(f"{out}/dim_customer.parquet"))) == [
        (
            1,
            "K2",
            'Lo, "Ana"\nsecond line',
            "ana@mail.test",
            "Alder",
            "North",
            date(2025, 2, 5),
            OPEN_END_DATE,
            True,
        ),
        (
            2,
            "K10",
            " Bo ",
            "NA",
            "Birch",
            "South",
            date(2025, 3, 1),
            OPEN_END_DATE,
            True,
        ),
        (3, "K1", "Cy", None, "Alder", "North", None, date(2026, 9, 19), False),
        (4, "K1", "Cy", None, "Cedar", "North", date(2026, 9, 19), OPEN_END_DATE, True),
    ]
    assert sorted(collect_rows(spark.read.parquet(f"{out}/fact_sales.parquet"))) == [
        (1, date(2026, 1, 5), 3, 2, 1, 3, 2.5, 7.5),
        (2, date(2026, 1, 6), 1, 1, None, 1, 10.0, 10.0),
        (2, date(2026, 1, 6), 1, 3, None, 1, 10.0, 10.0),
    ]
    (part_file,) = Path(out).glob("sales_clean.parquet/*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"


def test_warehouse_commands_load_update_and_report(spark, raw, tmp_path, capsys):
    location = f"{tmp_path}/warehouse"
    main(["load", raw, location, "--source-format", "csv"])
    main(["record-moves", location, f"{raw}/moves.csv", "--run-date", "2026-09-19"])
    main(["merge-sales", location, f"{raw}/updates.csv"])
    capsys.readouterr()
    main(["report", location, "sales_by_state"])
    main(["history", location, "K1"])
    main(["counts", location])
    main(["report", location, "sales_by_state", "--period", "2025-12-01", "2026-01-05"])
    main(["folders", f"{location}/gold/dim_store"])
    stdout = capsys.readouterr().out
    assert (
        "North,47.5" in stdout
        and "4,K1,Cy,,Cedar,North," in stdout
        and "gold,dim_customer,4" in stdout
    )
    assert (
        "North,7.5" in stdout and pq.read_table(stdout.splitlines()[-1]).num_rows == 1
    )
    assert spark.table("gold.dim_customer").count() == 4
    assert collect_rows(
        spark.sql("SELECT customer_city FROM gold.v_sales_summary WHERE sale_id = 1")
    ) == [("Alder",)]

    Warehouse.open(spark, location, "delivered_")
    main(
        [
            "load",
            "delivered_silver",
            f"{tmp_path}/copy",
            "--source-format",
            "catalog",
            "--strict",
        ]
    )
    assert_same_rows(spark.table("silver.sales"), spark.table("delivered_silver.sales"))


def test_long_reports_do_not_truncate_categories_or_outcomes(
    spark, raw, tmp_path, capsys
):
    city = "Long" * 30
    location = f"{tmp_path}/warehouse"
    templates = {
        "customers": "M#,,,,,",
        "products": "Q#,,Kind #,1",
        "sales": "10#,,M#,Q#,S1,1,1",
        "moves": f"#,M#,{city},,",
    }
    for name, template in templates.items():
        lines = [
            RAW_FILES[name].splitlines()[0],
            *(template.replace("#", str(i)) for i in range(60)),
        ]
        Path(raw, f"{name}.csv").write_text("\n".join(lines))
    main(["load", raw, location, "--source-format", "csv"])
    main(["record-moves", location, f"{raw}/moves.csv"])
    assert capsys.readouterr().out.count(city) == 60
    assert spark.table("gold.move_outcomes").filter("outcome = 'changed'").count() == 60
    assert spark.table("gold.kpi_sales_by_category").count() == 60


def test_load_landed_command_ingests_each_file_once(spark, tmp_path):
    (tmp_path / "landing" / "sales").mkdir(parents=True)
    (tmp_path / "landing" / "sales" / "monday.csv").write_text(
        RAW_FILES["sales"] + '4,"cut short\n'
    )
    for _ in range(2):
        main(["load-landed", f"{tmp_path}/landing", f"{tmp_path}/warehouse"])
    assert_same_rows(
        spark.table("bronze.landed_sales").select("line_no", "sale_id"),
        [(2, 1), (3, 2), (4, 3)],
    )
    assert collect_rows(spark.table("bronze.rejected_sales")) == [
        ("sales/monday.csv", 5, '4,"cut short', "bad_quoting")
    ]


def test_query_command_runs_named_query_and_saves_result(spark, small, tmp_path):
    main(["query", "kpi_overall", small.folder, "--output", f"{tmp_path}/result"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        get_reference_rows(small, "kpi_overall"),
    )
    with pytest.raises(SystemExit, match="kpi_overall"):
        main(["query", "unknown", small.folder])
