import json
import shutil

import pytest

from flowsieve.cli import main
from flowsieve.sources.catalog import sensor_flows
from tests.awkward_data import CSV_FILES
from tests.helpers import read_exported_text, rows, write_files


def test_report_is_printed_or_saved(spark, tiny_dir, tmp_path, capsys):
    main(["report", "class_balance", tiny_dir])
    assert "BENIGN" in capsys.readouterr().out
    main(["--save", str(tmp_path / "hours"), "report", "attacks_per_hour", tiny_dir])
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 504


def test_end_to_end_ingestion_and_analysis(spark, tiny_dir, tmp_path, capsys):
    table_path = str(tmp_path / "flows")
    input_dir = write_files(tmp_path / "drop", CSV_FILES)
    main(["create-table", table_path, "--by-file"])
    sensor_flows(spark, tiny_dir).filter("timestamp not like '%1970%'").write.parquet(
        f"{table_path}-in"
    )
    main(["append-sensors", f"{table_path}-in", table_path])
    appended_count = spark.read.parquet(table_path).count()
    main(["check", input_dir, table_path])
    assert "no_header" in capsys.readouterr().out
    main(
        [
            "watch",
            input_dir,
            table_path,
            str(tmp_path / "ledger"),
            str(tmp_path / "progress"),
            "--once",
        ]
    )
    main(["resume", input_dir, table_path, str(tmp_path / "ledger")])
    assert spark.read.parquet(table_path).count() == appended_count + 13

    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"trees": 2, "max_depth": 3, "outlook": {"steps": 5}})
    )
    output_dir = tmp_path / "out"
    main(
        [
            "basic",
            table_path,
            str(output_dir),
            str(tmp_path / "sample"),
            "--settings",
            str(settings_path),
        ]
    )
    assert len(read_exported_text(output_dir / "forecast").splitlines()) == 6
    main(
        [
            "screen",
            str(output_dir / "random_forest_model"),
            input_dir,
            str(tmp_path / "scored"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "scored")).count() == 13


def test_reload_requires_table_partitioned_by_file(spark, tmp_path):
    main(["create-table", str(tmp_path / "flows")])
    with pytest.raises(ValueError, match="--by-file"):
        main(["reload", str(tmp_path), str(tmp_path / "flows")])


def test_label_append_and_merge_produce_hourly_totals(spark, tiny_dir, tmp_path):
    table_path = str(tmp_path / "labelled")
    hourly_path = str(tmp_path / "hours")
    main(["label", f"{tiny_dir}/network_flows.parquet", table_path])
    main(["append-sensors", f"{tiny_dir}/sensor_flows.parquet", table_path])
    main(
        [
            "merge-hours",
            write_files(tmp_path / "drop", CSV_FILES),
            table_path,
            hourly_path,
        ]
    )
    timestamped_count = (
        spark.read.parquet(table_path).filter("timestamp is not null").count()
    )
    totals_df = (
        spark.read.parquet(f"{hourly_path}/totals")
        .groupBy()
        .sum("flows", "added_flows")
    )
    assert rows(totals_df) == [(timestamped_count + 5, 5)]


@pytest.mark.parametrize(
    ("command", "feed", "lookups"),
    [
        ("track-hours", "network_flows", []),
        ("track-sample", "network_flows", []),
        ("track-ports", "sensor_flows", []),
        ("track-detectors", "detector_scores", ["network_flows"]),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, tiny_dir, tmp_path, command, feed, lookups
):
    input_dir = tmp_path / "feed"
    output_path = str(tmp_path / "target")
    input_dir.mkdir()
    shutil.copy(f"{tiny_dir}/{feed}.parquet", input_dir)
    lookup_paths = [f"{tiny_dir}/{name}.parquet" for name in lookups]
    main(
        [
            command,
            str(input_dir),
            *lookup_paths,
            output_path,
            str(tmp_path / "progress"),
            "--once",
        ]
    )
    assert spark.read.parquet(output_path).count() > 0
