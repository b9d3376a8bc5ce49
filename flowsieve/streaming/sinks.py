"""Idempotent streaming sinks that are safe to use when a micro-batch is replayed after a failure."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.operators.joins import prefilter_by_batch_keys
from flowsieve.sources.tables import ParquetTable, Table


def build_foreach_batch_writer(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch at least once, in order."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    return writer.foreachBatch(process_batch)


def deduplicate_against_stored(
    batch_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate the batch by ``key`` and drop keys that already exist in ``stored_df``.

    Checking against the stored table catches duplicates however late they arrive, without
    accumulating state on the executors. Duplicates within the batch are dropped map-side before
    the shuffle.
    """
    stored_keys = prefilter_by_batch_keys(stored_df.select(key), batch_df, key)
    return batch_df.dropDuplicates([key]).join(stored_keys, key, "left_anti")


def stream_running_summary(
    stream_df: DataFrame,
    state_dir: str,
    target: Table,
    contribution: Callable[[DataFrame], DataFrame],
    condense: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that maintains a running aggregate in ``target``.

    Each batch's ``contribution`` is unioned with the previous summary and aggregated by
    ``condense``. Even and odd batches write separate snapshots, so a replayed batch still reads
    the summary it started from and produces the same result.
    """

    def get_snapshot(batch_id: int) -> ParquetTable:
        return ParquetTable(target.spark, f"{state_dir}/summary-{batch_id % 2}")

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = contribution(batch_df)
        if batch_id > 0:
            partials_df = (
                get_snapshot(batch_id - 1)
                .read_as(partials_df.schema)
                .unionByName(partials_df)
            )
        get_snapshot(batch_id).replace(condense(partials_df).hint("rebalance"))
        target.replace(get_snapshot(batch_id).read_as(partials_df.schema))

    return build_foreach_batch_writer(stream_df, state_dir, update_summary)
