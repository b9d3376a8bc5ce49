"""The command line: ``python -m flowsieve COMMAND``.

A TABLE is a Parquet folder or ``<jdbc url>#<table name>``. The database user and password are read
from the environment variables FLOWSIEVE_DB_USER and FLOWSIEVE_DB_PASSWORD.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.plans import (
    analysis,
    deliveries,
    detectors,
    forecasts,
    loading,
    models,
    preparation,
    samples,
    storage,
    traffic,
    trends,
)
from flowsieve.session import build_session
from flowsieve.sources import csv_flows
from flowsieve.sources.csv_delivery import read_folder
from flowsieve.sources.database import DatabaseTable
from flowsieve.sources.folders import exists
from flowsieve.sources.meter import meter_schema
from flowsieve.sources.sensors import read_sensor_stream
from flowsieve.sources.tables import (
    FlowsByFile,
    ParquetTable,
    Table,
    open_parquet_table,
)
from flowsieve.streaming import drop_folder, flows, sensors
from flowsieve.streaming.detectors import stream_confusion_totals

CREDENTIAL_VARIABLES = {
    "user": "FLOWSIEVE_DB_USER",
    "password": "FLOWSIEVE_DB_PASSWORD",
}

_REPORT_MODULES = (
    traffic,
    trends,
    samples,
    preparation,
    models,
    detectors,
    forecasts,
    deliveries,
    storage,
    analysis,
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Every function of a session and a data folder in ``plans``, by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _open_table(spark: SparkSession, location: str, args: argparse.Namespace) -> Table:
    if not location.startswith("jdbc:"):
        return open_parquet_table(spark, location)
    url, _, name = location.rpartition("#")
    if not url:
        raise ValueError("Write a database table as <jdbc url>#<table name>")
    credentials = {
        option: os.environ[variable]
        for option, variable in CREDENTIAL_VARIABLES.items()
        if variable in os.environ
    }
    return DatabaseTable(spark, url, name, credentials, args.split_by, args.connections)


def _open_flows_by_file(spark: SparkSession, location: str) -> FlowsByFile:
    table = open_parquet_table(spark, location)
    if not isinstance(table, FlowsByFile):
        raise ValueError(
            f"{location} has no folder per source file; see create-table --by-file"
        )
    return table


def _resolve_settings(preset: analysis.AnalysisSettings, args: argparse.Namespace):
    changes = (
        json.loads(args.settings.read_text(encoding="utf-8")) if args.settings else {}
    )
    return preset.updated(changes | ({"sample_rows": None} if args.all_rows else {}))


def _run_stream(writer: DataStreamWriter, args: argparse.Namespace) -> None:
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    writer.trigger(**trigger).start().awaitTermination()


def _read_parquet_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet files that land in a folder. Those already there say what columns to expect."""
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)


def report(spark, args):
    """Run a report on a data folder."""
    function = discover_reports()[args.name]
    writes_files = "out_dir" in inspect.signature(function).parameters
    return function(
        spark, args.data_dir, **({"out_dir": args.out_dir} if writes_files else {})
    )


def create_table(spark, args):
    """Start an empty Parquet flow table with the 85 columns of the flow meter."""
    kind = FlowsByFile if args.by_file else ParquetTable
    kind(spark, args.path).create(meter_schema())


def check(spark, args):
    """Say which files of a drop folder would load into a table, without loading them."""
    delivery = read_folder(spark, args.folder)
    schema = loading.get_load_schema(_open_table(spark, args.table, args))
    return csv_flows.compute_file_status(
        delivery, csv_flows.parse_lines(delivery, schema)
    ).drop("file_id")


def load(spark, args):
    """Append the sound files of a drop folder to a table, or with --quarantine its good lines."""
    target = _open_table(spark, args.table, args)
    if args.quarantine is None:
        return loading.load_folder(args.folder, target)
    quarantine = _open_table(spark, args.quarantine, args)
    loading.load_with_quarantine(args.folder, target, quarantine)
    return quarantine.read().groupBy("file_path", "outcome", "bad_column").count()


def resume(spark, args):
    """Load the files of a drop folder that a ledger does not list as finished."""
    ledger = ParquetTable(spark, args.ledger)
    loading.load_pending_files(
        args.folder, _open_flows_by_file(spark, args.table), ledger
    )


def reload(spark, args):
    """Replace the stored rows of re-sent files."""
    return loading.reload_files(args.folder, _open_flows_by_file(spark, args.table))


def merge_hours(spark, args):
    """Add a drop folder to stored hourly counts, which on first use start from a flow table."""
    table = _open_table(spark, args.table, args)
    counts = loading.HourlyCounts(spark, args.path)
    if not exists(spark, counts.totals.path):
        counts.start_from(table.read())
    return counts.merge_folder(args.folder, loading.get_load_schema(table))


def append_sensors(spark, args):
    """Append sensor records to a flow table, under its columns and types."""
    records = _open_table(spark, args.source, args).read()
    storage.append_sensor_records(records, _open_table(spark, args.target, args))


def label(spark, args):
    """Replace a table by the dated flows of another, labelled benign or attack."""
    source = _open_table(spark, args.source, args).read_with_row_ids()
    storage.store_labelled(source, _open_table(spark, args.target, args))


def watch(spark, args):
    """Load files as they land in a drop folder."""
    target = _open_flows_by_file(spark, args.table)
    ledger = ParquetTable(spark, args.ledger)
    _run_stream(
        drop_folder.watch_folder(args.folder, args.progress_dir, target, ledger), args
    )


def ingest_sensors(spark, args):
    """Store each record of the sensor feed once."""
    feed = read_sensor_stream(spark, args.feed)
    target = ParquetTable(spark, args.path)
    _run_stream(sensors.ingest(feed, args.progress_dir, target), args)


def track_ports(spark, args):
    """Keep each day's most attacked ports current from the sensor feed."""
    feed = read_sensor_stream(spark, args.feed)
    _run_stream(
        sensors.stream_top_attacked_ports(feed, args.progress_dir, args.path), args
    )


def track_hours(spark, args):
    """Keep hourly counts current while flows land in a folder."""
    feed = _read_parquet_stream(spark, args.feed)
    target = _open_table(spark, args.target, args)
    _run_stream(flows.stream_hourly_counts(feed, args.progress_dir, target), args)


def track_sample(spark, args):
    """Keep a sample of each class current while flows land in a folder."""
    feed = _read_parquet_stream(spark, args.feed)
    target = _open_table(spark, args.target, args)
    _run_stream(flows.stream_class_sample(feed, args.progress_dir, target), args)


def track_detectors(spark, args):
    """Keep each detector's hits and misses current while its scores land in a folder."""
    feed = _read_parquet_stream(spark, args.feed)
    target = _open_table(spark, args.target, args)
    stored = _open_table(spark, args.table, args).read()
    _run_stream(stream_confusion_totals(feed, stored, args.progress_dir, target), args)


def train_sensor_model(spark, args):
    """Train and save a model that needs only the measures that sensors send."""
    sensors.train_sensor_model(
        _open_table(spark, args.source, args).read_with_row_ids(), args.model
    )


def alert(spark, args):
    """Score the sensor feed with a saved model."""
    feed = read_sensor_stream(spark, args.feed)
    target = ParquetTable(spark, args.path)
    _run_stream(
        sensors.stream_alerts(feed, args.model, args.progress_dir, target), args
    )


def copy(spark, args):
    """Replace one table by the rows of another."""
    _open_table(spark, args.target, args).replace(
        _open_table(spark, args.source, args).read_with_row_ids()
    )


def basic(spark, args):
    """Run the basic analysis of a table, and replace another by its labelled sample."""
    source = _open_table(spark, args.source, args)
    target = _open_table(spark, args.target, args)
    settings = _resolve_settings(analysis.BASIC, args)
    if isinstance(source, DatabaseTable) and isinstance(target, DatabaseTable):
        return analysis.analyse_database(source, args.out_dir, target, settings)
    return analysis.run_basic_analysis(
        source.read_with_row_ids(), args.out_dir, target, settings
    )


def load_and_analyse(spark, args):
    """Append a drop folder to a table, then run the basic analysis of old and new flows."""
    table = _open_table(spark, args.table, args)
    target = _open_table(spark, args.target, args)
    settings = _resolve_settings(analysis.BASIC, args)
    return analysis.load_and_analyse(args.folder, table, args.out_dir, target, settings)


def full(spark, args):
    """Run the full analysis of a table."""
    source = _open_table(spark, args.source, args).read_with_row_ids()
    return analysis.run_full_analysis(
        source, args.out_dir, _resolve_settings(analysis.FULL, args)
    )


def screen(spark, args):
    """Score the files of a drop folder with a saved model."""
    model = PipelineModel.load(args.model)
    delivery = read_folder(spark, args.folder)
    target = _open_table(spark, args.target, args)
    return models.score_delivery(model, delivery, meter_schema(), target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowsieve", description=__doc__.split("\n\n")[1]
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="TABLE", help="replace this table by the whole result"
    )
    parser.add_argument("--split-by", help="integer column to read a database by")
    parser.add_argument(
        "--connections", type=int, default=8, help="database connections at once"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    named = command(report)
    named.add_argument(
        "name", choices=sorted(discover_reports()), metavar="name", help="%(choices)s"
    )
    named.add_argument("data_dir")
    named.add_argument("--out-dir", help="where the report's own files go")

    command(create_table, "path").add_argument(
        "--by-file", action="store_true", help="as needed by resume, reload and watch"
    )
    command(check, "folder", "table")
    command(load, "folder", "table").add_argument("--quarantine", metavar="TABLE")
    command(resume, "folder", "table", "ledger")
    command(reload, "folder", "table")
    command(merge_hours, "folder", "table", "path")
    command(append_sensors, "source", "target")
    command(copy, "source", "target")
    command(label, "source", "target")
    command(train_sensor_model, "source", "model")
    command(screen, "model", "folder", "target")

    for study in (
        command(basic, "source", "out_dir", "target"),
        command(load_and_analyse, "folder", "table", "out_dir", "target"),
        command(full, "source", "out_dir"),
    ):
        study.add_argument(
            "--settings", type=Path, help="JSON file of settings to change"
        )
        study.add_argument(
            "--all-rows", action="store_true", help="switch sampling off"
        )

    for stream in (
        command(watch, "folder", "table", "ledger", "progress_dir"),
        command(ingest_sensors, "feed", "path", "progress_dir"),
        command(alert, "model", "feed", "path", "progress_dir"),
        command(track_ports, "feed", "path", "progress_dir"),
        command(track_hours, "feed", "target", "progress_dir"),
        command(track_sample, "feed", "target", "progress_dir"),
        command(track_detectors, "feed", "table", "target", "progress_dir"),
    ):
        stream.add_argument(
            "--every", default="1 minute", help="how often to look for new files"
        )
        stream.add_argument("--once", action="store_true", help="catch up, then stop")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = args.run(spark, args)
    if result is None:
        return
    if args.save:
        _open_table(spark, args.save, args).replace(result)
    else:
        result.show(args.show, truncate=60)
