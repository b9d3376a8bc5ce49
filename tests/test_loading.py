"""Tests for loading CSV folders from disk, using synthetic valid and malformed files."""

import math
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from flowsieve.plans import loading
from flowsieve.runtime import create_local_dataframe
from flowsieve.sources.csv_delivery import read_folder
from flowsieve.sources.tables import FlowsByFile, ParquetTable
from tests.awkward_data import CSV_FILES, HEADER
from tests.helpers import parse_timestamp, rows, write_files

FLOWS_SCHEMA = """dst_port bigint, protocol bigint, timestamp timestamp_ntz, tot_fwd_pkts bigint,
    flow_byts_s double, label string, source_file string"""
SPECIAL_CHARS_FILE_NAME = "day+2 [copy] 100%25 {a,b}.csv"
UNSCANNED_FILE_NAMES = [".dot.csv", "_underscore.csv", "flows 12:00.csv"]

EXPECTED_LOADED_ROWS = [
    (80, 6, parse_timestamp("2024-03-10 02:30"), 3, 1.5, "Benign", "plain.csv"),
    (80, 6, parse_timestamp("2024-03-10 02:30"), 3, 1.5, "Benign", "plain.csv"),
    (
        443,
        6,
        parse_timestamp("2024-03-04 08:05"),
        15_250,
        math.inf,
        " Flood ",
        "plain.csv",
    ),
    (
        -(2**63),
        17,
        parse_timestamp("2024-03-09 23:59:59"),
        None,
        -math.inf,
        None,
        "plain.csv",
    ),
    (2**53 + 1, None, None, None, None, None, "plain.csv"),
    (22, 6, None, None, None, None, "plain.csv"),
    (53, None, None, None, None, 'Web, "stored"', SPECIAL_CHARS_FILE_NAME),
    (
        7,
        None,
        parse_timestamp("2024-03-09 01:02:03"),
        None,
        None,
        "normal",
        SPECIAL_CHARS_FILE_NAME,
    ),
    (1, 6, None, None, None, "Flood", "windows.csv"),
    (2, 17, None, None, None, None, "windows.csv"),
    (None, None, None, None, None, "Flood", "texts_only.csv"),
    (None, None, None, None, None, "Label", "texts_only.csv"),
    (None, None, None, None, None, None, "texts_only.csv"),
]
EXPECTED_FILE_REPORT = [
    ("bad_numbers.csv", "failed", "bad_lines", 7, 6),
    (SPECIAL_CHARS_FILE_NAME, "loaded", None, 2, 0),
    ("empty.csv", "failed", "no_header", 0, 0),
    ("header_again.csv", "failed", "bad_lines", 3, 2),
    ("header_only.csv", "loaded", None, 0, 0),
    ("plain.csv", "loaded", None, 6, 0),
    ("surplus.csv", "failed", "bad_lines", 3, 2),
    ("texts_only.csv", "loaded", None, 3, 0),
    ("windows.csv", "loaded", None, 2, 0),
]
REPORT_COLUMNS = ("file_path", "status", "reason", "data_lines", "bad_lines")


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "drop [1]", CSV_FILES)


def make_existing_row(source_file):
    return (1, 1, parse_timestamp("2024-03-10 02:00"), 1, 1.0, "earlier", source_file)


def sorted_rows(spark, records):
    return rows(create_local_dataframe(spark, records, FLOWS_SCHEMA))


def create_table(spark, table_cls, path):
    table = table_cls(spark, str(path))
    table.create(StructType.fromDDL(FLOWS_SCHEMA))
    return table


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_appends_valid_files_and_reports_failures(spark, folder, tmp_path, caplog):
    target = ParquetTable(spark, str(tmp_path / "flows"))
    target.replace(
        create_local_dataframe(spark, [make_existing_row("plain.csv")], FLOWS_SCHEMA)
    )
    report = loading.load_folder(folder, target)
    assert rows(report) == EXPECTED_FILE_REPORT
    assert rows(target.read()) == sorted_rows(
        spark, [make_existing_row("plain.csv"), *EXPECTED_LOADED_ROWS]
    )
    assert "Skipping surplus.csv: bad_lines" in caplog.text


def test_folder_without_csv_files_loads_nothing(spark, tmp_path):
    target = create_table(spark, ParquetTable, tmp_path / "flows")
    folder = write_files(tmp_path / "drop", {"notes.txt": "x"})
    assert rows(loading.load_folder(folder, target)) == []


def test_loads_files_with_names_unsupported_by_spark(spark, tmp_path):
    target = create_table(spark, ParquetTable, tmp_path / "flows")
    folder = write_files(
        tmp_path / "drop", dict.fromkeys(UNSCANNED_FILE_NAMES, CSV_FILES["plain.csv"])
    )
    assert set(rows(loading.load_folder(folder, target), "status")) == {("loaded",)}
    assert rows(target.read().groupBy("source_file").count()) == [
        (n, 6) for n in UNSCANNED_FILE_NAMES
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    target = create_table(spark, ParquetTable, tmp_path / "flows")
    (tmp_path / "latin.csv").write_bytes(
        'Duração,Label,Protocol\n1,"é",6\n'.encode("latin-1")
    )
    loading.load_folder(str(tmp_path), target)
    assert rows(target.read(), "label", "protocol") == [
        ("\N{REPLACEMENT CHARACTER}", 6)
    ]


def test_large_file_is_partitioned_and_only_first_header_is_dropped(spark, tmp_path):
    lines = [f"{port},6" for port in range(3_000)]
    lines[1_500] = "Dst Port,Protocol"
    folder = write_files(
        tmp_path, {"big.csv": "\n".join(["Dst Port,Protocol", *lines])}
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        delivery = read_folder(spark, folder)
        assert delivery.lines.rdd.getNumPartitions() > 8
        assert rows(delivery.files, "header_line") == [("Dst Port,Protocol",)]
        assert [line for _, line in rows(delivery.lines)] == sorted(lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@dataclass(frozen=True)
class FailingLedger(ParquetTable):
    def append(self, df):
        if Path(self.path).exists():
            raise OSError("stopped")
        super().append(df)


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, folder, tmp_path
):
    target = create_table(spark, FlowsByFile, tmp_path / "flows")
    ledger = ParquetTable(spark, str(tmp_path / "ledger"))
    failing_ledger = FailingLedger(spark, ledger.path)
    with pytest.raises(OSError, match="stopped"):
        loading.load_pending_files(folder, target, failing_ledger, files_per_step=3)
    assert rows(ledger.read(), *REPORT_COLUMNS) == EXPECTED_FILE_REPORT[:3]
    assert target.read().filter("source_file = 'plain.csv'").count() == 6

    loading.load_pending_files(folder, target, ledger)
    assert rows(target.read()) == sorted_rows(spark, EXPECTED_LOADED_ROWS)
    assert rows(ledger.read(), *REPORT_COLUMNS) == EXPECTED_FILE_REPORT

    files_before = list_data_files(target) | list_data_files(ledger)
    loading.load_pending_files(folder, target, ledger)
    assert list_data_files(target) | list_data_files(ledger) == files_before

    write_files(folder, {"surplus.csv": f"{HEADER}\n1,6,,1,1,mended\n"})
    loading.load_pending_files(folder, target, ledger)
    assert target.read().count() == len(EXPECTED_LOADED_ROWS) + 1


def test_reload_overwrites_only_partitions_of_reloaded_files(spark, folder, tmp_path):
    target = FlowsByFile(spark, str(tmp_path / "flows"))
    retained_rows = [
        make_existing_row(name) for name in ("surplus.csv", "PLAIN.csv", "", None)
    ]
    target.replace(create_local_dataframe(spark, retained_rows, FLOWS_SCHEMA))
    retained_files = list_data_files(target)
    stale_rows = [make_existing_row("plain.csv"), make_existing_row("header_only.csv")]
    target.append(create_local_dataframe(spark, stale_rows, FLOWS_SCHEMA))

    outcomes = dict(
        rows(loading.reload_and_reconcile(folder, target), "source_file", "outcome")
    )
    assert outcomes == {
        "plain.csv": "replaced",
        **dict.fromkeys(
            [SPECIAL_CHARS_FILE_NAME, "windows.csv", "texts_only.csv"], "added"
        ),
        **dict.fromkeys(["surplus.csv", "PLAIN.csv", "", None], "kept"),
    }
    assert rows(loading.reload_files(folder, target)) == EXPECTED_FILE_REPORT
    assert rows(target.read()) == sorted_rows(
        spark, retained_rows + EXPECTED_LOADED_ROWS
    )
    assert retained_files <= list_data_files(target)


def test_reload_reports_every_failed_file(spark, tmp_path, caplog):
    names = [f"bad-{i:03}.csv" for i in range(150)]
    folder = write_files(tmp_path / "drop", dict.fromkeys(names, "Dst Port\nmany\n"))
    statuses = ParquetTable(spark, str(tmp_path / "statuses"))
    loading.reload_and_reconcile(
        folder, create_table(spark, FlowsByFile, tmp_path / "flows"), statuses
    )
    assert rows(statuses.read(), "file_path", "status") == [
        (name, "failed") for name in names
    ]
    assert all(f"Skipping {name}" in caplog.text for name in names)


def test_malformed_lines_are_quarantined_unchanged(spark, folder, tmp_path):
    target = create_table(spark, ParquetTable, tmp_path / "flows")
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"))
    loading.load_with_quarantine(folder, target, quarantine)
    assert target.read().count() == len(EXPECTED_LOADED_ROWS) + 3
    assert rows(quarantine.read()) == [
        ("bad_numbers.csv", "bad_number", "dst_port", "1,1e-30,a"),
        ("bad_numbers.csv", "bad_number", "dst_port", "1,6.5,a"),
        ("bad_numbers.csv", "bad_number", "dst_port", "1,9223372036854775808,a"),
        ("bad_numbers.csv", "bad_number", "dst_port", "1,Infinity,a"),
        ("bad_numbers.csv", "bad_number", "flow_byts_s", "1d,6,a"),
        ("bad_numbers.csv", "bad_number", "flow_byts_s", "many,many,a"),
        ("header_again.csv", "bad_number", "dst_port", HEADER),
        ("header_again.csv", "bad_number", "dst_port", HEADER),
        ("surplus.csv", "surplus_fields", None, "1,6,,1,1,Benign,"),
        ("surplus.csv", "surplus_fields", None, "x,6,,1,1,Benign,more"),
    ]


def test_hourly_counts_merge_is_idempotent(spark, folder, tmp_path):
    counts = loading.HourlyCounts(spark, str(tmp_path / "hourly"))
    schema = StructType.fromDDL(FLOWS_SCHEMA)
    counts.start_from(
        create_local_dataframe(spark, [make_existing_row("plain.csv")], FLOWS_SCHEMA)
    )
    for _ in range(2):
        counts.merge_folder(folder, schema)
        assert rows(counts.totals.read()) == [
            (parse_timestamp("2024-03-04 08:00"), 1, 1, 1),
            (parse_timestamp("2024-03-09 01:00"), 1, 0, 1),
            (parse_timestamp("2024-03-09 23:00"), 1, 1, 1),
            (parse_timestamp("2024-03-10 02:00"), 3, 1, 2),
        ]
    write_files(folder, {"plain.csv": f"{HEADER}\n1,6\n"})
    counts.merge_folder(folder, schema)
    assert rows(counts.totals.read(), "flows", "added_flows") == [(1, 0), (1, 1)]
