import math

import pytest
from pyspark.sql.types import StructType

from flowsieve.operators import cleaning
from flowsieve.runtime import create_local_dataframe
from tests.helpers import parse_timestamp, rows


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    df = spark.sql("select 1 a, 2 `b.c`, 3 a")
    deduplicated_df = cleaning.drop_duplicate_columns(df)
    assert (deduplicated_df.columns, rows(deduplicated_df)) == (["a", "b.c"], [(1, 2)])


def test_conform_to_schema_drops_casts_and_adds_columns_by_name(spark):
    df = create_local_dataframe(
        spark, [("x", 443, 6)], "extra string, src_port int, protocol int"
    )
    schema = StructType.fromDDL("protocol bigint, `Flow ID` string, src_port string")
    conformed_df = cleaning.conform_to_schema(df, schema)
    assert (conformed_df.schema, rows(conformed_df)) == (schema, [(6, None, "443")])


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_local_dataframe(
        spark, [(1, "a"), (1, "a")], "port int, label string"
    )
    second_df = create_local_dataframe(spark, [(2.5, "b")], "rate double, label string")
    assert rows(
        cleaning.union_with_source({"top": first_df, "below": second_df}, "origin")
    ) == [
        ("below", None, "b", 2.5),
        ("top", 1, "a", None),
        ("top", 1, "a", None),
    ]


def test_drop_null_timestamps_is_noop_without_timestamp_column(spark):
    assert cleaning.drop_null_timestamps(spark.range(3)).count() == 3


def test_missing_label_column_raises(spark):
    with pytest.raises(ValueError, match="no 'label' column"):
        cleaning.with_class_labels(spark.range(3))


def test_normalize_columns_renames_and_parses_timestamps(spark):
    df = create_local_dataframe(
        spark, [("x", "3/4/2024 8:05"), ("y", "junk")], "Class string, Seen string"
    )
    normalized_df = cleaning.normalize_columns(
        df, {"Class": "label", "Seen": "timestamp"}
    )
    assert rows(normalized_df, "label", "timestamp") == [
        ("x", parse_timestamp("2024-03-04 08:05")),
        ("y", None),
    ]
    with pytest.raises(ValueError, match="already has"):
        cleaning.normalize_columns(df, {"Class": "Seen"})


def test_converts_nan_or_all_non_finite_values_to_null(spark):
    df = create_local_dataframe(
        spark, [(1, math.nan), (2, -math.inf), (3, 0.5)], "n int, rate double"
    )
    assert rows(cleaning.nan_as_null(df)) == [(1, None), (2, -math.inf), (3, 0.5)]
    assert rows(cleaning.non_finite_as_null(df)) == [(1, None), (2, None), (3, 0.5)]
