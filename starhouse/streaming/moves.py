"""SCD Type 2 customer history, maintained from address changes that arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starhouse.history.replay import build_address_history, get_latest_daily_moves
from starhouse.model import DIM_CUSTOMER
from starhouse.operators.dedup import first_per_key
from starhouse.operators.merge import (
    get_matching_rows,
    compute_net_changes,
    apply_changes_by_file,
)
from starhouse.operators.ordering import add_row_number
from starhouse.plans.gold import get_max_surrogate_key
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.scratch import materialize
from starhouse.streaming.batches import build_idempotent_writer, init_journal

_VERSION_KEY = ["customer_id", "moved_on"]
_LOG_TYPES = {
    "customer_id": "string",
    "moved_on": "date",
    "move_id": "bigint",
    "city": "string",
    "state": "string",
    "customer_sk": "bigint",
}


def maintain_customer_history(
    warehouse: Warehouse, moves: DataFrame
) -> DataStreamWriter:
    """Merge each batch of moves into the customer dimension's history. This stream must be its only writer.

    A backdated move can turn a later no-op move into a new version, and vice versa. All moves are therefore
    logged, and the history of each customer in a batch is replayed from their first version.
    Each (customer, day) pair is assigned a surrogate key when it is first logged, so keys are stable
    across replays and never reused for another version.
    """
    dimension = warehouse.dimension(DIM_CUSTOMER)
    move_log = warehouse.table("silver", "customer_move_log")
    init_journal(move_log, _LOG_TYPES, dimension)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        incoming_df = materialize(get_latest_daily_moves(batch_df))
        customer_ids_df = incoming_df.select("customer_id").distinct()
        versions_df, logged_df = (
            materialize(get_matching_rows(table.read(), customer_ids_df, "customer_id"))
            for table in (dimension, move_log)
        )
        if move_log.last_batch() != batch_key:
            max_sk = max(
                get_max_surrogate_key(table.read(), DIM_CUSTOMER)
                for table in (dimension, move_log)
            )
            keyed_df = materialize(
                _assign_surrogate_keys(incoming_df, logged_df, max_sk)
            )
            move_log.append(keyed_df, batch_key)
            logged_df = logged_df.unionByName(keyed_df)
        replayed_df = build_address_history(
            first_per_key(versions_df, ["customer_id"], ["customer_sk"]),
            get_latest_daily_moves(logged_df),
        )
        apply_changes_by_file(
            dimension,
            compute_net_changes(versions_df, replayed_df),
            "customer_sk",
            batch_key,
        )

    return build_idempotent_writer(moves, dimension, process_batch)


def _assign_surrogate_keys(
    incoming_df: DataFrame, logged_df: DataFrame, max_sk: int
) -> DataFrame:
    """Assign each move the surrogate key logged for its customer and day, or a new key if none exists."""
    matched_df = incoming_df.join(
        logged_df.select(*_VERSION_KEY, "customer_sk"), _VERSION_KEY
    ).distinct()
    return matched_df.unionByName(
        add_row_number(
            incoming_df.join(logged_df, _VERSION_KEY, "anti"),
            _VERSION_KEY,
            "customer_sk",
            max_sk,
        )
    )
