"""Query entry points that run the customer master data jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.identity import golden, matching
from starhouse.identity.snapshots import diff_snapshots
from starhouse.model import CUSTOMERS, DIM_CUSTOMER, SALES
from starhouse.operators.frames import union_all
from starhouse.plans.silver import clean, clean_input
from starhouse.sources.inputs import Inputs


def customer_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between the master and the later extract."""
    inputs = Inputs(spark, source_dir)
    return diff_snapshots(
        clean_input(inputs, CUSTOMERS), _load_customer_extract(inputs), DIM_CUSTOMER
    )


def customer_name_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate accounts: customers in the same city and state with names within edit distance 1."""
    return matching.find_fuzzy_name_matches(
        clean_input(Inputs(spark, source_dir), CUSTOMERS)
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses."""
    inputs = Inputs(spark, source_dir)
    snapshots = (
        inputs.read(name).select("customer_id", "email")
        for name in (CUSTOMERS.source, "customer_extract")
    )
    return matching.find_email_clusters(union_all(snapshots))


def customer_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one golden record per person, matching on a combination of names, emails, addresses and purchases."""
    return golden.build_golden_records(
        _load_resolved_accounts(Inputs(spark, source_dir))
    )


def customer_golden_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each account to the golden record it was merged into."""
    return golden.build_crosswalk(_load_resolved_accounts(Inputs(spark, source_dir)))


def _load_customer_extract(inputs: Inputs) -> DataFrame:
    return clean(inputs.read("customer_extract"), CUSTOMERS)


def _load_resolved_accounts(inputs: Inputs) -> DataFrame:
    return golden.resolve_accounts(
        clean_input(inputs, CUSTOMERS),
        _load_customer_extract(inputs),
        clean_input(inputs, SALES),
    )
