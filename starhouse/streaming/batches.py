"""Helpers for writing streaming micro-batches to tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starhouse.operators.frames import create_empty_df
from starhouse.sources.scratch import scratch_scope
from starhouse.sources.tables import Table


def build_idempotent_writer(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(batch_df, batch_key)`` for each micro-batch of a stateless stream.

    Spark may replay the last batch after a restart. ``process_batch`` must write ``table`` last and pass it the
    batch key, so that committed batches can be detected and skipped. Rebuilding the table discards the stream's
    output, so a running stream then fails, and the next run replays its input from the beginning.
    """
    stream_name = _stream_name(table)

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if _stream_name(table) != stream_name:
            raise RuntimeError(
                f"{table.path} was rebuilt. Start the stream again to replay its input."
            )
        batch_key = f"{stream_name}-{batch_id}"
        if table.last_batch() != batch_key:
            with scratch_scope():
                process_batch(batch_df, batch_key)

    return _build_checkpointed_writer(stream_df, table).foreachBatch(
        process_if_uncommitted
    )


def init_journal(journal: Table, column_types: Mapping[str, str], table: Table) -> None:
    """Create the journal table for the stream that writes to ``table``, or truncate the journal after a rebuild."""
    if not (journal.last_batch() or "").startswith(f"{_stream_name(table)}-"):
        journal.replace(create_empty_df(journal.spark, column_types))


def build_overwrite_writer(
    agg_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that overwrites ``table`` after each batch with ``transform`` applied to the complete aggregation.

    Replayed batches must not be skipped, because Spark only commits a batch's state when it is computed.
    """
    return (
        _build_checkpointed_writer(agg_df, table)
        .outputMode("complete")
        .foreachBatch(lambda df, _: table.replace(transform(df)))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_checkpointed_writer(stream_df: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that checkpoints inside the table's folder, so both are copied or deleted together."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{table.path}/_{_stream_name(table)}"
    )


def _stream_name(table: Table) -> str:
    return f"stream{table.rebuilds() or ''}"
