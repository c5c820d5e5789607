"""Tests for string parsing and monetary aggregation. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starhouse.functions.columns import date_literal
from starhouse.functions.money import average_money, exact_amount, to_money
from starhouse.functions.parsing import DATE, PRICE, QUANTITY, SERIAL, parse_date
from tests.support import create_df, settings

PARSING_CASES = {
    DATE: {
        "2021-04-03": date(2021, 4, 3),
        " 03-04-2021 ": date(2021, 4, 3),
        "29-02-2024": date(2024, 2, 29),
        "01-01-0001": date.min,
        "9999-12-31": date.max,
        **dict.fromkeys(
            [
                None,
                "",
                "31-02-2021",
                "12-25-2025",
                "0000-01-01",
                "2021-4-3",
                "2021-04-03\n",
                "2021",
            ]
        ),
    },
    QUANTITY: {
        "+5": 5,
        " -007": -7,
        "999999999": 999999999,
        **dict.fromkeys(["1000000000", "2.0", "3 pcs", "\t1"]),
    },
    SERIAL: {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    PRICE: {
        "3": 3.0,
        "-0.000001": -1e-6,
        **dict.fromkeys(["0.0000001", "1.", ".5", "1e3", "NaN", "1,299.00", "1d"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSING_CASES, ids=lambda kind: kind.data_type)
def test_parses_only_declared_formats(spark, kind, ansi):
    df = create_df(spark, "text string", [(text,) for text in PARSING_CASES[kind]])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(df.select("text", kind.parse(col("text"))).collect())
            == PARSING_CASES[kind]
        )


def test_date_formats_are_tried_in_order(spark):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy"]
    parsed = spark.range(1).select(
        *[parse_date(lit(text), formats) for text in ("03/04/2021", "13/04/2021")]
    )
    assert tuple(parsed.first()) == (date(2021, 3, 4), date(2021, 4, 13))


def test_missing_values_are_not_flagged_as_malformed(spark):
    df = create_df(
        spark, "text string", [(None,), ("",), ("  ",), ("1",), ("NA",), ("\t",)]
    )
    assert {
        row.text for row in df.filter(PRICE.is_unreadable(col("text"))).collect()
    } == {"NA", "\t"}


@pytest.mark.parametrize(
    ("sales", "total"),
    [
        ([(1, 1.005)], 1.01),
        ([(-1, 1.005)], -1.01),
        (
            [(999999999, 999999999.999999), (1, 0.01), (-999999999, 999999999.999999)],
            0.01,
        ),
        ([(None, 1.0), (2, None)], None),
    ],
)
def test_money_sum_is_exact_and_rounds_half_away_from_zero(spark, sales, total):
    assert (
        create_df(spark, "quantity long, unit_price double", sales)
        .agg(to_money(F.sum(exact_amount())))
        .first()[0]
        == total
    )


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.015", 3, 0.01),
        ("0.014999", 3, 0.0),
        ("-0.015", 3, -0.01),
        ("-0.014999", 3, 0.0),
        ("1", 0, None),
    ],
)
def test_average_is_rounded_only_once(spark, total, count, mean):
    df = create_df(spark, "total decimal(38,6), count long", [(Decimal(total), count)])
    assert df.select(average_money(col("total"), col("count"))).first()[0] == mean


@pytest.mark.parametrize("day", [date.min, date(1582, 10, 10), date.max, None])
def test_date_literal_round_trips_edge_case_dates(spark, day):
    assert spark.range(1).select(date_literal(day)).first()[0] == day
