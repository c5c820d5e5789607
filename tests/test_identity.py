"""Tests for customer identity resolution. All names, addresses and emails are synthetic."""

from datetime import date

import pytest

from starhouse.identity import golden, queries
from starhouse.model import CUSTOMERS, SALES
from tests.support import run_reference_query, create_df, collect_rows


def account(customer_id, name, email=None, city="Alder", signup=date(2025, 1, 1)):
    return customer_id, name, email, city, "North", signup


@pytest.fixture(scope="module")
def accounts(spark):
    master = [
        account("A1", "Ana Lopez", "ana@mail.test", signup=date(2024, 5, 5)),
        account("A2", "Ana Lopes", "ANA@mail.test", city="Birch"),
        account("A3", "Anabel Lopez", "ana@mail.test"),
        account("A4", "ana lopez", "none"),
        account("A5", "Ana Lopez", None),
        account("B1", "Bo Lopez", "ana@mail.test"),
        account("C1", "Cy Young", "cy1@mail.test"),
        account("C2", "Cy Young", "cy2@mail.test"),
        account("C3", "Cy Young", "none"),
        account("D1", "Di Moss", "old@mail.test"),
        account("CU1", "Ana Lopez", "ana@mail.test"),
    ]
    extract = [
        account("D1", "Di Moss", "new@mail.test", city=""),
        account("D2", "Di Moss", "old@mail.test", "Cedar"),
    ]
    visits = [
        *((key, "S1") for key in ("A1", "A1", "A4", "C1", "C2", "C3")),
        ("A5", "S2"),
        ("A2", "S3"),
    ]
    sales = [
        (day, date(2026, 1, day), key, "P", store, 2, 1.25)
        for day, (key, store) in enumerate(visits, 1)
    ]
    tables = [(CUSTOMERS, master), (CUSTOMERS, extract), (SALES, sales)]
    return golden.resolve_accounts(
        *[create_df(spark, entity.types, rows) for entity, rows in tables]
    )


@pytest.mark.parametrize(
    ("key", "golden_id"),
    [
        pytest.param("A2", "A1", id="same email and a misspelt name"),
        pytest.param("A3", "A1", id="same email, initial and last name"),
        pytest.param("A4", "A1", id="no email but same name, place and store"),
        pytest.param("A5", "A5", id="no email and another store"),
        pytest.param("B1", "B1", id="a relative who shares the email"),
        pytest.param("C2", "C2", id="a namesake with another email"),
        pytest.param("C3", "C3", id="no email and two people who fit"),
        pytest.param("D2", "D1", id="an email that was changed since"),
        pytest.param("CU1", "CU1", id="the anonymous account"),
    ],
)
def test_accounts_merge_only_when_multiple_attributes_match(accounts, key, golden_id):
    assert dict(golden.build_crosswalk(accounts).collect())[key] == golden_id


def test_golden_records_apply_survivorship_rules(accounts):
    records = {
        row[0]: row[1:] for row in collect_rows(golden.build_golden_records(accounts))
    }
    expected_a1 = (
        "Ana Lopez",
        "ana@mail.test",
        "Birch",
        "North",
        date(2024, 5, 5),
        4,
        4,
        10.0,
        date(2026, 1, 8),
    )
    assert records["A1"] == expected_a1
    assert records["D1"] == (
        "Di Moss",
        "new@mail.test",
        "Alder",
        "North",
        date(2025, 1, 1),
        2,
        0,
        0.0,
        None,
    )


def test_golden_records_preserve_account_and_sale_counts(spark, medium):
    records = queries.customer_golden_records(spark, medium.folder).toPandas()
    expected_totals = run_reference_query(
        medium,
        "SELECT count(DISTINCT customer_id), count(sale_id)"
        " FROM (SELECT customer_id FROM silver_customers UNION SELECT customer_id FROM silver_extract)"
        " LEFT JOIN silver_sales USING (customer_id)",
    )
    assert [(records.accounts.sum(), records.transactions.sum())] == expected_totals
    assert records.golden_id.is_unique and 1 < records.accounts.max() < 5
