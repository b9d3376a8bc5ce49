"""Parse raw CSV lines into fields and typed values.

Spark's CSV reader applies one header to all files in a scan, cannot distinguish too few fields from
too many, and rejects ``6.0`` as an integer. Meter exports need all three cases handled, so they are
read as text lines. Fields are parsed with Arrow because Spark's higher-order array functions are
interpreted and much slower.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, left, length, make_valid_utf8, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
)

from flowsieve.kernels import csv_fields
from flowsieve.kernels.vectors import to_matrix

# Names and element types of the arrays that ``read_columns`` returns, in ``positions`` order.
VALUE_ARRAYS = {
    "whole_numbers": LongType(),
    "floats": DoubleType(),
    "texts": StringType(),
}


def strip_line_ending(line: Column) -> Column:
    """Drop the carriage return of a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    @arrow_udf("array<string>")
    def split(lines: pa.Array) -> pa.Array:
        return csv_fields.split(lines)

    return split(make_valid_utf8(line))


def get_value_array_name(data_type: DataType) -> str:
    """Return the ``VALUE_ARRAYS`` key for a column of the given type."""
    if isinstance(data_type, IntegralType):
        return "whole_numbers"
    return "floats" if isinstance(data_type, (DoubleType, FloatType)) else "texts"


def read_columns(
    line: Column, positions: Column, whole_numbers: int, floats: int
) -> Column:
    """Parse the fields at the zero-based ``positions`` into a struct of ``VALUE_ARRAYS``.

    Missing values and values that fail to parse as their numeric type become null. The struct also
    has the line's ``field_count`` and ``unfit_position``, the position of the leftmost parse failure.
    """
    arrays_ddl = ", ".join(
        f"{name} array<{data_type.typeName()}>"
        for name, data_type in VALUE_ARRAYS.items()
    )

    @arrow_udf(f"{arrays_ddl}, field_count int, unfit_position int")
    def read(lines: pa.Array, field_positions: pa.Array) -> pa.Array:
        return csv_fields.read_columns(
            lines, to_matrix(field_positions), (whole_numbers, floats)
        )

    return read(make_valid_utf8(line), positions)
