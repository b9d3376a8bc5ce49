"""Profile a CSV delivery before loading it, including files that would fail validation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    when,
)

from flowsieve.functions.arrays import string_array_literal
from flowsieve.functions.csv_text import read_columns
from flowsieve.functions.timestamps import parse_day_first
from flowsieve.kernels import csv_fields
from flowsieve.kernels.csv_fields import FIELD_KINDS
from flowsieve.sources.csv_delivery import CsvDelivery


def _infer_field_types(lines: DataFrame) -> DataFrame:
    """Return the non-empty count (``filled``) and widest type (``kind``) per file and position."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = csv_fields.split(batch["line_text"])
            row_idx = fields.value_parent_indices()
            kinds = csv_fields.kinds(fields.flatten())
            columns = {
                "file_id": batch["file_id"].take(row_idx),
                "position": np.arange(len(row_idx), dtype=np.int32)
                - fields.offsets.take(row_idx),
                "filled": np.sign(kinds),
                "kind": kinds,
            }
            grouped = pa.table(columns).group_by(
                ["file_id", "position"], use_threads=False
            )
            field_stats = grouped.aggregate([("filled", "sum"), ("kind", "max")])
            yield from field_stats.rename_columns(list(columns)).to_batches()

    id_type = lines.schema["file_id"].dataType.simpleString()
    return (
        lines.withColumn("line_text", make_valid_utf8("line_text"))
        .mapInArrow(
            aggregate_batches,
            f"file_id {id_type}, position int, filled bigint, kind bigint",
        )
        .groupBy("file_id", "position")
        .agg(F.sum("filled").alias("filled"), F.max("kind").cast("int").alias("kind"))
    )


def detect_schema_drift(
    delivery: CsvDelivery, table_columns: Sequence[str]
) -> DataFrame:
    """Return each header field's cleaned name, match status and type inferred from the whole file.

    The match status (``fate``) is ``unknown`` if the table lacks the column, ``repeated`` if an
    earlier field already maps to it, and ``known`` otherwise.
    """
    fields = delivery.headers().select(
        "*", posexplode("column_names").alias("position", "column_name")
    )
    column_name = col("column_name")
    field_number = col("position") + 1
    match_status = (
        when(
            ~array_contains(string_array_literal(table_columns), column_name), "unknown"
        )
        .when(array_position("column_names", column_name) < field_number, "repeated")
        .otherwise("known")
    )
    return (
        fields.withColumn("fate", match_status)
        .join(_infer_field_types(delivery.lines), ["file_id", "position"], "left")
        .select(
            "file_path",
            field_number.alias("field_number"),
            "column_name",
            "fate",
            coalesce("filled", lit(0)).alias("filled"),
            get(string_array_literal(FIELD_KINDS), coalesce("kind", lit(0))).alias(
                "inferred_type"
            ),
        )
    )


def timestamp_coverage(delivery: CsvDelivery) -> DataFrame:
    """Return the time range and parsed/missing/unparseable timestamp counts per file with data."""
    values = read_columns(col("line_text"), col("positions"), whole_numbers=0, floats=0)
    non_null_count = count("field")
    parsed_count = count("time")
    return (
        delivery.lines_with_layout(["timestamp"])
        .withColumn("field", values["texts"][0])
        .withColumn("time", parse_day_first(col("field")))
        .groupBy("file_path")
        .agg(
            parsed_count.alias("parsed"),
            (count("*") - non_null_count).alias("missing"),
            (non_null_count - parsed_count).alias("unreadable"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
