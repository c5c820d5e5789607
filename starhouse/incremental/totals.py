"""Sales aggregates that are maintained incrementally as sales are corrected.

Amounts are stored as exact decimals, so adding inserted sales and subtracting deleted ones gives
exactly the same result as a full recompute, after any number of batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from starhouse.functions.money import exact_amount, to_money_or_zero
from starhouse.incremental.facts import compute_fact_changes, get_latest_updates
from starhouse.operators.merge import SIGN, apply_changes_by_file
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.tables import Table

_MEASURES = ("transactions", "units_sold", "amount")


@dataclass(frozen=True)
class AggregateTable:
    """Transactions, units and revenue from the ``sales`` table, grouped by the ``groups`` columns.

    ``describe`` enriches the sales with any grouping columns they lack.
    """

    table: Table
    sales: Table
    groups: Sequence[str]
    describe: Callable[[DataFrame], DataFrame] = lambda df: df

    def catch_up(self) -> None:
        """Fully recompute the totals unless they reflect the current version of the sales table.

        This is needed on the first run, after a failure between the two writes in :meth:`apply`, and when
        another job has modified the sales table.
        """
        if self.table.last_batch() != self._sales_version():
            self._store(self._terms(self.sales.read().withColumn(SIGN, lit(1))))

    def apply(self, changes: DataFrame, batch_id: str | None = None) -> None:
        """Apply signed changes to the sales table and update the totals incrementally."""
        self.catch_up()
        if apply_changes_by_file(self.sales, changes, "sale_id", batch_id):
            self._store(self._terms(changes).unionByName(self.table.read()))

    def read(self) -> DataFrame:
        """Return one row per group that has sales, with revenue rounded to cents and null sums replaced by 0."""
        return self.table.read().select(
            *self.groups,
            "transactions",
            zeroifnull("units_sold").alias("units_sold"),
            to_money_or_zero("amount").alias("total_sales"),
        )

    def _terms(self, changes: DataFrame) -> DataFrame:
        values = (lit(1), col("quantity"), exact_amount())
        signed_measures = [
            (value * col(SIGN)).alias(name) for name, value in zip(_MEASURES, values)
        ]
        return self.describe(changes).select(*self.groups, *signed_measures)

    def _store(self, partial_totals: DataFrame) -> None:
        totals = partial_totals.groupBy(*self.groups).agg(
            *[F.sum(name).alias(name) for name in _MEASURES]
        )
        self.table.replace(
            totals.filter(col("transactions") != 0), self._sales_version()
        )

    def _sales_version(self) -> str:
        return f"sales-{self.sales.version()}"


def daily_store_totals(warehouse: Warehouse) -> AggregateTable:
    """Return the aggregate table of sales totals per day and store."""
    return AggregateTable(
        warehouse.table("gold", "daily_store_totals"),
        warehouse.fact,
        ("sale_date", "store_sk"),
    )


def merge_and_refresh(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge a batch of updates into the fact table and incrementally refresh the daily store totals.

    An already applied batch yields no changes, so it is not double-counted.
    """
    daily_store_totals(warehouse).apply(
        compute_fact_changes(warehouse, get_latest_updates(feed))
    )
