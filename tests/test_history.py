"""Type 2 history. The people and addresses are made up for these tests."""

from datetime import date

import pytest

from starhouse.history import audit, queries
from starhouse.model import DIM_CUSTOMER, OPEN_END_DATE
from starhouse.operators.frames import run_concurrently
from starhouse.operators.skew import Probe
from starhouse.plans.silver import clean
from starhouse.sources.inputs import INPUT_TYPES, Inputs
from starhouse.sources.scratch import materialize
from tests.awkward_inputs import EdgeCaseInputGenerator, write_inputs
from tests.support import assert_same_rows, create_df, get_reference_rows

SIGNUP = date(2025, 1, 14)
LATER = date(2026, 10, 1)


def version(
    key,
    customer,
    city="Alder",
    state="North",
    start=SIGNUP,
    end=OPEN_END_DATE,
    name="Ana",
):
    return (
        key,
        customer,
        name,
        "ana@mail.test",
        city,
        state,
        start,
        end,
        end == OPEN_END_DATE,
    )


def moves(spark, *addresses):
    return create_df(
        spark,
        INPUT_TYPES["customer_moves"],
        [(number, *row, None) for number, row in enumerate(addresses)],
    )


@pytest.fixture
def dimension(spark, warehouse):
    table = warehouse.dimension(DIM_CUSTOMER)
    rows = [
        version(1, "A"),
        version(2, "B", city=None),
        version(3, "C", city=None),
        version(4, "D", start=LATER),
        version(9, "E", end=date(2026, 1, 1)),
    ]
    table.replace(create_df(spark, DIM_CUSTOMER.types, rows))
    return table


def test_a_repair_leaves_no_fault_but_unknown_starts_and_is_needed_only_once(awkward):
    repaired = materialize(
        audit.repair_versions(awkward.read("customer_versions"), DIM_CUSTOMER).drop(
            "repaired"
        )
    )
    assert (
        audit.find_scd_violations(repaired, DIM_CUSTOMER)
        .filter("fault NOT IN ('missing_start', 'flag_mismatch')")
        .isEmpty()
    )
    assert audit.find_scd_violations(
        repaired.dropna(subset="effective_date"), DIM_CUSTOMER
    ).isEmpty()
    assert audit.repair_versions(repaired, DIM_CUSTOMER).filter("repaired").isEmpty()


def test_histories_are_right_when_one_customer_has_a_third_of_all_versions(
    spark, tmp_path, like_a_cluster
):
    maker = EdgeCaseInputGenerator(seed=4, size=9000)
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, {"customer_versions": maker.master(maker.version, 12_000)}
        ),
    )
    assert Probe(inputs.read("customer_versions")).hot_keys(["customer_id"])

    def compare(query):
        assert_same_rows(
            query(spark, inputs.folder), get_reference_rows(inputs, query.__name__)
        )

    checked = [
        queries.scd2_integrity_audit,
        queries.scd2_repair,
        queries.state_migration_flows,
        queries.customers_at_month_end,
    ]
    run_concurrently(spark, compare, checked)
