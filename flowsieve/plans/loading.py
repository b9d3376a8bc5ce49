"""Jobs that ingest flow meter CSV exports from a landing directory.

Each job reads the top-level ``.csv`` files, maps fields to the target's columns using each file's
header, and processes the directory in batches small enough to fit on the executors once parsed.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, some, when
from pyspark.sql.types import StructType

from flowsieve.operators.audits import load_measures
from flowsieve.operators.cleaning import union_by_name
from flowsieve.operators.series import count_by_period
from flowsieve.runtime import (
    cached,
    materialize,
    create_local_dataframe,
    get_parallelism,
)
from flowsieve.sources import csv_flows
from flowsieve.sources.csv_delivery import list_csv_files, read_delivery
from flowsieve.sources.csv_flows import ValidatedDelivery
from flowsieve.sources.folders import FileEntry
from flowsieve.sources.tables import FlowsByFile, ParquetTable, Table

FILES_PER_BATCH = 10_000
BATCH_BYTES_PER_TASK = 512 * 2**20

_FILE_ENTRY_SCHEMA = "file_path string, size bigint, modified bigint"
_FILE_COUNTS_SCHEMA = (
    "source_file string, period timestamp_ntz, flows bigint, attacks bigint"
)


def _batch_files(
    spark: SparkSession,
    entries: Sequence[FileEntry],
    files_per_step: int = FILES_PER_BATCH,
) -> Iterator[list[FileEntry]]:
    """Batch consecutive files by count and total size. Empty input yields one empty batch."""
    max_bytes = BATCH_BYTES_PER_TASK * get_parallelism(spark)
    batch = []
    batch_bytes = 0
    for entry in entries:
        if batch and (
            len(batch) == files_per_step or batch_bytes + entry.size > max_bytes
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(entry)
        batch_bytes += entry.size
    yield batch


def get_load_schema(target: Table) -> StructType:
    """Return the target's schema without ``row_id``, which the storage layer assigns."""
    return target.read().drop("row_id").schema


def _filter_loaded_files(report: DataFrame) -> DataFrame:
    return report.filter(col("status") == "loaded")


def _replace_files(target: FlowsByFile, checked: ValidatedDelivery) -> None:
    header_only = _filter_loaded_files(checked.report).filter(col("data_lines") == 0)
    target.replace_files(
        checked.flows, emptied=[row.file_path for row in header_only.collect()]
    )


def _store_valid_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    write_batch: Callable[[ValidatedDelivery], None],
) -> DataFrame:
    """Validate files in batches, call ``write_batch`` on each batch and return per-file status."""
    reports = []
    for batch in _batch_files(spark, list_csv_files(spark, folder)):
        with csv_flows.checked(read_delivery(spark, folder, batch), schema) as checked:
            write_batch(checked)
            reports.append(checked.report)
    return union_by_name(reports)


def load_folder(folder: str, target: Table) -> DataFrame:
    """Append every valid file to the target and return each file's status and reason.

    A file with any invalid line is rejected entirely. Not idempotent: a rerun appends duplicates.
    """
    schema = get_load_schema(target)
    return _store_valid_files(
        target.spark, folder, schema, lambda batch: target.append(batch.flows)
    )


def load_pending_files(
    folder: str,
    target: FlowsByFile,
    checkpoint: ParquetTable,
    files_per_step: int = FILES_PER_BATCH,
) -> None:
    """Incrementally load the files that are not yet recorded in the ``checkpoint`` table.

    The checkpoint stores each file's status and reason, and is written after the file's rows. If a
    run fails between the two writes, the next run overwrites those rows without duplicating them.
    A file modified since it was processed, for example to fix an error, is processed again.
    """
    spark = target.spark
    schema = get_load_schema(target)
    files_df = create_local_dataframe(
        spark, list_csv_files(spark, folder), _FILE_ENTRY_SCHEMA
    )
    pending_df = files_df.join(
        checkpoint.read_as(files_df.schema), files_df.columns, "left_anti"
    )
    pending_files = sorted(FileEntry(*row) for row in pending_df.collect())
    for batch in filter(None, _batch_files(spark, pending_files, files_per_step)):
        with csv_flows.checked(read_delivery(spark, folder, batch), schema) as checked:
            _replace_files(target, checked)
            processed_df = checked.report.join(
                create_local_dataframe(spark, batch, _FILE_ENTRY_SCHEMA), "file_path"
            )
            checkpoint.append(processed_df.coalesce(1))


def reload_files(folder: str, target: FlowsByFile) -> DataFrame:
    """Overwrite the stored rows of every valid file and return each file's status.

    A file that fails validation keeps its existing rows. No other file's rows are read or rewritten.
    """
    schema = get_load_schema(target)
    return _store_valid_files(
        target.spark, folder, schema, partial(_replace_files, target)
    )


def reload_and_reconcile(
    folder: str, target: FlowsByFile, status_table: Table | None = None
) -> DataFrame:
    """Run ``reload_files`` and report whether each stored file was replaced, added or kept.

    Logs failed files and overwrites ``status_table``, if given, with every input file's status.
    """
    existing_files = materialize(target.read().select("source_file").distinct())
    report = reload_files(folder, target)
    if status_table is not None:
        status_table.replace(report)
    loaded_files = _filter_loaded_files(report).select(
        col("file_path").alias("source_file")
    )
    measures = ("flows", "dated_flows", "fwd_packets")
    file_stats = union_by_name(
        [
            target.read().groupBy("source_file").agg(*load_measures(*measures)),
            existing_files.withColumn("stored_before", lit(True)),
            loaded_files.withColumn("loaded_now", lit(True)),
        ]
    )
    outcome = (
        when(some("loaded_now") & some("stored_before"), "replaced")
        .when(some("loaded_now"), "added")
        .otherwise("kept")
    )
    return (
        file_stats.groupBy("source_file")
        .agg(outcome.alias("outcome"), *(F.max(name).alias(name) for name in measures))
        .filter(col("flows") > 0)
    )


def load_with_quarantine(folder: str, target: Table, quarantine: Table) -> None:
    """Append valid lines to the target and invalid lines, unchanged, to the quarantine table."""
    spark = target.spark
    schema = get_load_schema(target)
    is_valid = col("outcome") == "loaded"
    for batch in _batch_files(spark, list_csv_files(spark, folder)):
        with cached(
            csv_flows.parse_lines(read_delivery(spark, folder, batch), schema)
        ) as parsed:
            target.append(csv_flows.to_table_rows(parsed.filter(is_valid), schema))
            rejected = parsed.filter(~is_valid)
            quarantine.append(
                rejected.select("file_path", "outcome", "bad_column", "line_text")
            )


def count_line_outcomes(target: Table, quarantine: Table) -> DataFrame:
    """Count the loaded and quarantined lines of each file, broken down by rejection reason."""
    loaded = target.read().select(
        col("source_file").alias("file_path"), lit("loaded").alias("outcome")
    )
    lines = union_by_name([loaded, quarantine.read()])
    return lines.groupBy("file_path", "outcome", "bad_column").agg(
        count("*").alias("line_count")
    )


class HourlyCounts:
    """An incrementally maintained table of hourly flow and attack counts.

    Per-file counts are stored alongside ``totals``. Merging a file overwrites its counts, so a
    repeated or interrupted merge never double-counts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.totals = ParquetTable(spark, f"{path}/totals")
        self._contributions = FlowsByFile(spark, f"{path}/contributions")

    def start_from(self, flows: DataFrame) -> None:
        """Initialize the counts from existing flows, discarding all previous merges."""
        null_source_file = lit(None).cast("string")
        self._contributions.replace(
            count_by_period(flows).withColumn("source_file", null_source_file)
        )
        self._add_up()

    def merge_folder(self, folder: str, schema: StructType) -> DataFrame:
        """Merge the valid files in ``folder``, read with ``schema``, and return per-file status."""
        report = _store_valid_files(
            self.totals.spark, folder, schema, self._replace_contributions
        )
        self._add_up()
        return report

    def _replace_contributions(self, checked: ValidatedDelivery) -> None:
        counts = materialize(count_by_period(checked.flows, keys=["source_file"]))
        loaded_files = _filter_loaded_files(checked.report).select("file_path")
        files_without_timestamps = loaded_files.subtract(
            counts.select("source_file")
        ).collect()
        self._contributions.replace_files(
            counts, [name for (name,) in files_without_timestamps]
        )

    def _add_up(self) -> None:
        added_flows = when(isnull("source_file"), 0).otherwise(col("flows"))
        self.totals.replace(
            self._contributions.read_as(StructType.fromDDL(_FILE_COUNTS_SCHEMA))
            .groupBy(col("period").alias("hour_start"))
            .agg(
                F.sum("flows").alias("flows"),
                F.sum("attacks").alias("attacks"),
                F.sum(added_flows).alias("added_flows"),
            )
        )
