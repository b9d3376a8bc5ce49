"""Test helpers for comparing results and building small inputs."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np

from flowsieve.runtime import create_local_dataframe

TABLES = (
    "network_flows",
    "flow_history",
    "sensor_flows",
    "detectors",
    "detector_scores",
    "csv_files",
    "csv_lines",
)


def query_duckdb(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, tuple(map(_sort_key, value)))
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (1, value)


def _to_sorted_tuples(table):
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def sql_rows(sql, data_dir):
    return _to_sorted_tuples(query_duckdb(sql, data_dir))


def _values_match(left, right):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df, sql, data_dir):
    expected = query_duckdb(sql, data_dir)
    assert df.columns == expected.column_names
    actual_rows = rows(df)
    expected_rows = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_local_dataframe(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    )
    results = rows(df, "position", expression(df["value"]).alias("result"))
    return [result for _, result in results]


def collect_matrix(df, key="row_id", column="features"):
    """Return the sorted keys and a matrix whose rows are the corresponding ``column`` arrays."""
    keys, arrays = zip(
        *sorted((row[key], row[column]) for row in df.toArrow().to_pylist())
    )
    return np.array(keys), np.array(arrays)


def pairwise_auc(labels, probabilities):
    labels = np.asarray(labels, dtype=bool)
    probabilities = np.asarray(probabilities)
    margins = probabilities[labels][:, None] - probabilities[~labels]
    return ((margins > 0) + (margins == 0) / 2).mean()


def write_files(output_dir, contents_by_name):
    for name, text in contents_by_name.items():
        path = Path(output_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(output_dir)


def read_exported_text(export_dir):
    """Read the single part file in an export directory."""
    (part_file,) = Path(export_dir).glob("part-*")
    return part_file.read_text(encoding="utf-8")
