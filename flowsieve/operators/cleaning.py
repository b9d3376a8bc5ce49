"""Bringing tables of flows into the shape that the other operators expect."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from flowsieve.functions.arrays import wide_projection
from flowsieve.functions.labels import CLASSES, ClassNames
from flowsieve.functions.names import quoted
from flowsieve.functions.numbers import is_finite_sql
from flowsieve.functions.timestamps import parse_month_first


def require_columns(frame: DataFrame, *names: str) -> None:
    """Fail with a plain message, before any job starts, if a column is missing."""
    for name in names:
        if name not in frame.columns:
            raise ValueError(f"The table has no {name!r} column")


def get_existing_columns(frame: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Those of several possible names that the table has, matched case-sensitively."""
    return [name for name in candidates if name in frame.columns]


def drop_duplicate_columns(frame: DataFrame) -> DataFrame:
    """Keep the first of same-named columns. They can only be told apart by position."""
    names = frame.columns
    if len(set(names)) == len(names):
        return frame
    by_position = frame.toDF(*(f"c{position}" for position in range(len(names))))
    return by_position.select(
        [col(f"c{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def normalize_columns(frame: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns to the names the operators use, and make ``timestamp`` zoneless.

    Times given as text are read as ISO or month-first; unreadable ones become null.
    """
    renames = {
        old: new for old, new in renames.items() if old != new and old in frame.columns
    }
    taken = get_existing_columns(frame, renames.values())
    if taken:
        raise ValueError(
            f"Cannot rename a column to {taken[0]!r}: the table already has one"
        )
    frame = frame.withColumnsRenamed(renames)
    if "timestamp" not in frame.columns:
        return frame
    time = col("timestamp")
    is_text = isinstance(frame.schema["timestamp"].dataType, StringType)
    return frame.withColumn(
        "timestamp", parse_month_first(time) if is_text else time.cast("timestamp_ntz")
    )


def drop_null_timestamps(flows: DataFrame) -> DataFrame:
    """Drop flows without a timestamp. A table with no such column is left as it is."""
    if "timestamp" not in flows.columns:
        return flows
    return flows.filter(col("timestamp").isNotNull())


def with_class_labels(flows: DataFrame, classes: ClassNames = CLASSES) -> DataFrame:
    """Overwrite the free-text label with the name of its class."""
    require_columns(flows, "label")
    return flows.withColumn("label", classes.of_label())


def _transform_float_columns(
    frame: DataFrame, rewrite: Callable[[str], str]
) -> DataFrame:
    rewritten = {
        field.name: expr(rewrite(quoted(field.name)))
        for field in frame.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    return frame.withColumns(wide_projection(rewritten))


def nan_as_null(frame: DataFrame) -> DataFrame:
    """Store NaN as the missing value it stands for. Infinities stay."""
    return _transform_float_columns(
        frame, lambda value: f"if(isnan({value}), null, {value})"
    )


def non_finite_as_null(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinities, which many databases cannot store, by null."""
    return _transform_float_columns(
        frame, lambda value: f"if({is_finite_sql(value)}, {value}, null)"
    )


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Give ``frame`` a table's columns and types: surplus columns go, absent ones are null."""
    return frame.selectExpr(
        *(
            f"cast({quoted(field.name) if field.name in frame.columns else 'null'}"
            f" as {field.dataType.simpleString()}) as {quoted(field.name)}"
            for field in schema
        )
    )


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of several tables, matched by column name; what a table lacks is null."""
    return reduce(
        lambda top, below: top.unionByName(below, allowMissingColumns=True), frames
    )


def union_with_source(frames: Mapping[str, DataFrame], column: str) -> DataFrame:
    """As ``stack``, with a first column that names the table each row came from."""
    return union_by_name(
        [frame.select(lit(name).alias(column), "*") for name, frame in frames.items()]
    )


def pack_numeric_columns(flows: DataFrame) -> DataFrame:
    """A compact view of wide flows: the measures go into one array per type, in column order."""
    packed = {
        kind: [
            name for name, actual in flows.dtypes if actual == kind and name != "row_id"
        ]
        for kind in ("bigint", "double")
    }
    others = [
        name
        for name in flows.columns
        if name not in packed["bigint"] + packed["double"]
    ]
    arrays = (
        f"array({', '.join(map(quoted, packed[kind]))}) {kind}_values"
        for kind in packed
    )
    return flows.selectExpr(*map(quoted, others), *arrays)
