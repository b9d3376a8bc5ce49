"""Parse the lines of a CSV delivery into flow table rows.

Each file has its own header. Column positions are resolved per file and joined to the lines, so a
single query plan can parse any number of layouts.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flowsieve.functions.arrays import string_array_literal, wide_projection
from flowsieve.functions.csv_text import (
    VALUE_ARRAYS,
    read_columns,
    get_value_array_name,
)
from flowsieve.functions.timestamps import parse_day_first
from flowsieve.runtime import cached, materialize
from flowsieve.sources.csv_delivery import CsvDelivery, is_csv_file

log = logging.getLogger(__name__)

SOURCE_COLUMN = "source_file"

# Unparseable dates and timestamps become null. An invalid value of any other type rejects the line.
_TIME_TYPES = (TimestampNTZType, TimestampType, DateType)


@dataclass(frozen=True)
class _ColumnSlot:
    """A target column and its location in a parsed line's value arrays."""

    name: str
    data_type: DataType
    array: str
    index: int

    @property
    def is_narrowed(self) -> bool:
        """Whether the parsed value needs a cast that may fail, e.g. to a 32-bit or decimal type."""
        is_temporal = isinstance(self.data_type, _TIME_TYPES)
        return not is_temporal and self.data_type != VALUE_ARRAYS[self.array]

    def as_read(self) -> Column:
        return expr(f"{self.array}[{self.index}]")

    def value(self) -> Column:
        if isinstance(self.data_type, _TIME_TYPES):
            return parse_day_first(self.as_read()).cast(self.data_type)
        return (
            self.as_read().try_cast(self.data_type)
            if self.is_narrowed
            else self.as_read()
        )


def _build_column_slots(schema: StructType) -> list[_ColumnSlot]:
    fields = [field for field in schema if field.name != SOURCE_COLUMN]
    return [
        _ColumnSlot(field.name, field.dataType, array, index)
        for array in VALUE_ARRAYS
        for index, field in enumerate(
            f for f in fields if get_value_array_name(f.dataType) == array
        )
    ]


def _first_invalid_column(slots: list[_ColumnSlot]) -> Column:
    failed_casts = [
        when(
            slot.as_read().isNotNull() & slot.value().isNull(), get("positions", index)
        )
        for index, slot in enumerate(slots)
        if slot.is_narrowed
    ]
    ordinal = array_position(
        "positions", array_min(F.array("unfit_position", *failed_casts))
    )
    return get(
        string_array_literal(slot.name for slot in slots), (ordinal - 1).cast("int")
    )


def parse_lines(delivery: CsvDelivery, schema: StructType) -> DataFrame:
    """Parse and validate the data lines of eligible files; ``to_table_rows`` unpacks the values.

    ``outcome`` is ``surplus_fields`` if a line has more fields than its header, else ``bad_number``
    if a value is invalid for its type (``bad_column`` names the leftmost), else ``loaded``. Missing
    fields and unparseable timestamps become null. Rejected lines retain their ``line_text``.
    """
    slots = _build_column_slots(schema)
    sizes = Counter(slot.array for slot in slots)
    line_text = col("line_text")
    values = read_columns(
        line_text, col("positions"), sizes["whole_numbers"], sizes["floats"]
    )
    has_extra_fields = col("field_count") > col("width")
    outcome = (
        when(has_extra_fields, "surplus_fields")
        .when(isnotnull("bad_column"), "bad_number")
        .otherwise("loaded")
    )
    return (
        delivery.lines_with_layout([slot.name for slot in slots])
        .withColumn("values", values)
        .select("*", "values.*")
        .withColumn("bad_column", when(~has_extra_fields, _first_invalid_column(slots)))
        .select(
            "file_id",
            "file_path",
            outcome.alias("outcome"),
            "bad_column",
            when(outcome != "loaded", line_text).alias("line_text"),
            *VALUE_ARRAYS,
        )
    )


def to_table_rows(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Project parsed lines onto the table schema. ``source_file`` is always the input file name."""
    values = wide_projection(
        {slot.name: slot.value() for slot in _build_column_slots(schema)}
    )
    values[SOURCE_COLUMN] = col("file_path")
    return parsed_df.select([values[name] for name in schema.names]).toDF(*schema.names)


def compute_file_status(delivery: CsvDelivery, parsed_df: DataFrame) -> DataFrame:
    """Return each file's status (``loaded``, ``failed`` or ``ignored``), reason and line counts."""
    line_counts = parsed_df.groupBy("file_id").agg(
        count("*").alias("data_lines"),
        count_if(col("outcome") != "loaded").alias("bad_lines"),
    )
    is_eligible = is_csv_file(col("file_path"))
    reason = when(isnull("header_line"), "no_header").when(
        col("bad_lines") > 0, "bad_lines"
    )
    status = (
        when(~is_eligible, "ignored")
        .when(reason.isNull(), "loaded")
        .otherwise("failed")
    )
    return delivery.files.join(line_counts, "file_id", "left").select(
        "file_id",
        "file_path",
        status.alias("status"),
        when(is_eligible, reason).alias("reason"),
        when(is_eligible, coalesce("data_lines", lit(0))).alias("data_lines"),
        when(is_eligible, coalesce("bad_lines", lit(0))).alias("bad_lines"),
    )


def _log_failures(report: DataFrame) -> None:
    failed_files = report.filter(col("status") == "failed").select(
        "file_path", "reason"
    )
    for file_path, reason in failed_files.coalesce(1).toLocalIterator():
        log.warning("Skipping %s: %s", file_path, reason)


@dataclass(frozen=True)
class ValidatedDelivery:
    """A per-file validation ``report`` and the ``flows`` from the valid files."""

    report: DataFrame
    flows: DataFrame


def _validate_parsed_delivery(
    delivery: CsvDelivery, parsed_df: DataFrame, schema: StructType
) -> ValidatedDelivery:
    report = materialize(compute_file_status(delivery, parsed_df))
    _log_failures(report)
    valid_files = report.filter(col("status") == "loaded").select("file_id")
    flows = to_table_rows(delivery.attach(valid_files, rows=parsed_df), schema)
    return ValidatedDelivery(report.drop("file_id"), flows)


def check(delivery: CsvDelivery, schema: StructType) -> ValidatedDelivery:
    """Validate entire files before using any of their rows. Reading the flows reparses them."""
    return _validate_parsed_delivery(delivery, parse_lines(delivery, schema), schema)


@contextmanager
def checked(delivery: CsvDelivery, schema: StructType) -> Iterator[ValidatedDelivery]:
    """Validate like ``check``, but cache the parsed lines. They must fit on the executors."""
    with cached(
        parse_lines(delivery, schema).drop("line_text", "bad_column")
    ) as parsed_df:
        yield _validate_parsed_delivery(delivery, parsed_df, schema)
