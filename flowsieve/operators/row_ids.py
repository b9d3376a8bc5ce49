"""Unique ID assignment for rows appended to a table."""

from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from flowsieve.functions.arrays import string_array_literal
from flowsieve.operators.cleaning import conform_to_schema
from flowsieve.runtime import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
# Existing IDs are aggregated into at most 4,096 min/max ranges.
_ID_BLOCK_BITS = 52


def with_new_row_ids(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Assign consecutive IDs not used in ``target_df`` and conform ``df`` to its schema.

    ``df`` is returned unchanged if it already has a ``row_id`` column or the target has none.
    Only one job at a time may append to a table.
    """
    if "row_id" in df.columns or "row_id" not in target_df.columns:
        return df
    df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
    partition_id = shiftright("row_id", _POSITION_BITS).cast("int")
    sizes = dict(df.groupBy(partition_id).count().collect())
    first_id = _find_free_id_range_start(target_df, sum(sizes.values()))
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first_id
    )
    partition_offset = string_array_literal(map(str, offsets)).cast("array<bigint>")[
        partition_id
    ]
    row_id = partition_offset + col("row_id") % (1 << _POSITION_BITS)
    return conform_to_schema(df.withColumn("row_id", row_id), target_df.schema)


def _find_free_id_range_start(target_df: DataFrame, count: int) -> int:
    """Find the start of ``count`` unused IDs: after the maximum, or in a gap if that overflows."""
    row_id = col("row_id").cast("bigint")
    block_ranges = target_df.groupBy(shiftright(row_id, _ID_BLOCK_BITS)).agg(
        F.min(row_id), F.max(row_id)
    )
    used_ranges = sorted(
        (low, high) for _, low, high in block_ranges.dropna().collect()
    ) or [(0, 0)]
    with_sentinels = [(None, -(2**63) - 1), *used_ranges, (2**63, None)]
    return max(
        high + 1
        for (_, high), (low, _) in pairwise(with_sentinels)
        if low - high > count
    )
