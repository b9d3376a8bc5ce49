"""Ingest flow meter exports as they land in a drop folder."""

from pyspark.sql.streaming import DataStreamWriter

from flowsieve.plans.loading import load_pending_files
from flowsieve.sources.tables import FlowsByFile, ParquetTable
from flowsieve.streaming.sinks import build_foreach_batch_writer


def watch_folder(
    directory: str, checkpoint_dir: str, target: FlowsByFile, ledger: ParquetTable
) -> DataStreamWriter:
    """Load each file once and in full, recording failures in the ledger without stopping.

    Files must appear atomically, for example by being renamed into the directory. Spark's file
    source would miss empty files, names starting with ``_`` or ``.``, and files corrected in place.
    A rate source is used as a timer instead: each trigger (once a minute by default) compares the
    directory listing with the ledger.
    """
    rate_stream = (
        target.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = build_foreach_batch_writer(
        rate_stream,
        checkpoint_dir,
        lambda *_: load_pending_files(directory, target, ledger),
    )
    return writer.trigger(processingTime="1 minute")
