"""Time-based train/test splits that hold out the most recent period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from starhouse.functions.columns import date_literal


def get_holdout_cutoff(sales: DataFrame, held_out_days: int) -> Column:
    """Return the latest ``sale_date`` minus ``held_out_days`` as a constant column, null if there are no sales."""
    return date_sub(
        date_literal(sales.agg(F.max("sale_date")).first()[0]), held_out_days
    )
