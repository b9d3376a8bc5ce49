"""Streaming tests that restart the query after each micro-batch and replay an uncommitted batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowsieve.functions.labels import is_attack
from flowsieve.operators import classifiers, metrics
from flowsieve.operators.cleaning import with_class_labels
from flowsieve.operators.sampling import capped_sample
from flowsieve.plans.trends_sql import ATTACKS_PER_HOUR
from flowsieve.sources import catalog
from flowsieve.sources.tables import FlowsByFile, ParquetTable
from flowsieve.streaming import detectors, drop_folder, flows, sensors
from tests import test_loading
from tests.awkward_data import CSV_FILES
from tests.helpers import pairwise_auc, rows, sql_rows, write_files


@pytest.fixture
def run(monkeypatch):
    """Run a stream until idle. Batch 1 fails once, after writing its output but before committing."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("crash before the commit")

        return original_foreach_batch(writer, process_and_fail_once)

    def run_until_idle(make_writer):
        try:
            make_writer().trigger(availableNow=True).start().awaitTermination()
        except StreamingQueryException as error:
            assert "crash before the commit" in str(error)
            run_until_idle(make_writer)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    yield run_until_idle
    assert failed_batch_ids


@pytest.fixture
def replay(spark, tmp_path, run):
    def replay_in_batches(source_df, make_writer):
        input_dir = str(tmp_path / "feed")
        for batch_index in range(3):
            batch_df = source_df.filter(col("_metadata.row_index") % 3 == batch_index)
            batch_df.write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(source_df.schema).parquet(input_dir)
            run(lambda: make_writer(stream_df, str(tmp_path / "progress")))

    return replay_in_batches


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "target"))


def test_hourly_counts_include_late_flows(spark, awkward_dir, replay, target):
    flows_df = catalog.network_flows(spark, awkward_dir)
    replay(
        flows_df,
        lambda df, checkpoint: flows.stream_hourly_counts(df, checkpoint, target),
    )
    expected = [row for row in sql_rows(ATTACKS_PER_HOUR, awkward_dir) if row[1]]
    assert (
        rows(target.read().filter("attacks > 0"), "hour_start", "attacks") == expected
    )
    assert rows(target.read().agg(F.sum("flows"))) == rows(
        flows_df.agg(count("timestamp"))
    )


def test_streaming_sample_matches_batch_sample(spark, awkward_dir, replay, target):
    flows_df = catalog.network_flows(spark, awkward_dir)
    replay(
        flows_df,
        lambda df, checkpoint: flows.stream_class_sample(
            df, checkpoint, target, size=30
        ),
    )
    expected_df = capped_sample(with_class_labels(flows_df), col("label"), 30)
    assert rows(target.read(), "row_id", "label") == rows(
        expected_df, "row_id", "label"
    )
    assert target.read().count() == 60 and target.read().columns == flows_df.columns


def test_confusion_totals_count_every_score_once(spark, awkward_dir, replay, target):
    scores_df = catalog.detector_scores(spark, awkward_dir)
    flows_df = catalog.network_flows(spark, awkward_dir)
    replay(
        scores_df,
        lambda df, checkpoint: detectors.stream_confusion_totals(
            df, flows_df, checkpoint, target
        ),
    )
    expected_df = metrics.count_outcomes(
        metrics.join_ground_truth(scores_df, flows_df), ["detector_id"]
    )
    assert rows(target.read().drop("last_scored")) == rows(expected_df)


def test_ingest_deduplicates_sensor_records(spark, awkward_dir, replay, target):
    sensor_df = catalog.sensor_flows(spark, awkward_dir)
    replay(sensor_df, lambda df, checkpoint: sensors.ingest(df, checkpoint, target))
    assert rows(
        target.read(), "record_id", "raw_timestamp", "raw_label", "dst_port"
    ) == rows(
        sensor_df.select(
            "record_id", "timestamp", "label", "destination_port"
        ).distinct()
    )
    assert set(rows(target.read(), "label")) == {("ATTACK",), ("BENIGN",)}


def test_daily_top_ports_ignore_duplicate_records(spark, awkward_dir, replay, target):
    sensor_df = catalog.sensor_flows(spark, awkward_dir)
    replay(
        sensor_df,
        lambda df, checkpoint: sensors.stream_top_attacked_ports(
            df, checkpoint, target.path
        ),
    )
    counts_df = (
        sensor_df.filter(is_attack() & col("destination_port").isNotNull())
        .groupBy(to_date("sent_at").alias("day"), "destination_port")
        .agg(count_distinct("record_id").alias("attacks"))
    )
    ranked_ports_by_day = {}
    for day, port, attacks in sorted(
        rows(counts_df), key=lambda row: (row[0], -row[2], row[1])
    ):
        ranked_ports_by_day.setdefault(day, []).append((port, attacks))
    assert rows(target.read(), "sent_date", "place", "destination_port", "attacks") == [
        (day, rank, *entry)
        for day in ranked_ports_by_day
        for rank, entry in enumerate(ranked_ports_by_day[day][:15], start=1)
    ]


def test_streaming_alerts_match_saved_model_predictions(
    spark, data_dir, tmp_path, replay, target
):
    sensor_df = catalog.sensor_flows(spark, data_dir)
    model_path = str(tmp_path / "model")
    sensors.train_sensor_model(catalog.network_flows(spark, data_dir), model_path)
    replay(
        sensor_df,
        lambda df, checkpoint: sensors.stream_alerts(
            df, model_path, checkpoint, target
        ),
    )
    expected_df = classifiers.score(
        PipelineModel.load(model_path), sensor_df.drop("label")
    )
    assert rows(target.read(), "record_id", "probability", "alert") == rows(
        expected_df.select("record_id", "probability", "flagged").distinct()
    )
    labels, probabilities = zip(
        *rows(target.read(), col("actual") == "ATTACK", "probability")
    )
    assert pairwise_auc(labels, probabilities) >= 0.85


def test_watch_folder_matches_batch_load(spark, tmp_path, run):
    table = FlowsByFile(spark, str(tmp_path / "flows"))
    table.create(StructType.fromDDL(test_loading.FLOWS_SCHEMA))
    audit_table = ParquetTable(spark, str(tmp_path / "ledger"))
    file_names = list(CSV_FILES)
    for batch_index in range(3):
        batch_files = {name: CSV_FILES[name] for name in file_names[batch_index::3]}
        input_dir = write_files(tmp_path / "drop [1]", batch_files)
        run(
            lambda: drop_folder.watch_folder(
                input_dir, str(tmp_path / "progress"), table, audit_table
            )
        )
    assert rows(table.read()) == test_loading.sorted_rows(
        spark, test_loading.EXPECTED_LOADED_ROWS
    )
    assert (
        rows(audit_table.read(), *test_loading.REPORT_COLUMNS)
        == test_loading.EXPECTED_FILE_REPORT
    )


def test_watch_folder_handles_special_file_names_and_skips_subdirectories(
    spark, tmp_path
):
    table = test_loading.create_table(spark, FlowsByFile, tmp_path / "flows")
    audit_table = ParquetTable(spark, str(tmp_path / "ledger"))
    file_names = [*test_loading.UNSCANNED_FILE_NAMES, "plain.csv"]
    file_contents = dict.fromkeys(
        [*file_names, "day=1/nested.csv"], CSV_FILES["plain.csv"]
    )
    input_dir = write_files(tmp_path / "drop", file_contents)
    writer = drop_folder.watch_folder(
        input_dir, str(tmp_path / "progress"), table, audit_table
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert rows(table.read().groupBy("source_file").count()) == [
        (name, 6) for name in file_names
    ]


def test_watch_folder_loads_hidden_or_corrected_file_in_single_file_batch(
    spark, tmp_path, run
):
    table = test_loading.create_table(spark, FlowsByFile, tmp_path / "flows")
    audit_table = ParquetTable(spark, str(tmp_path / "ledger"))
    batches = [("a.csv", "many", []), ("a.csv", "1", [1]), ("_late.csv", "2", [1, 2])]
    for name, port, expected_ports in batches:
        input_dir = write_files(tmp_path / "drop", {name: f"Dst Port\n{port}\n"})
        run(
            lambda: drop_folder.watch_folder(
                input_dir, str(tmp_path / "progress"), table, audit_table
            )
        )
        assert [port for (port,) in rows(table.read(), "dst_port")] == expected_ports
