"""Size-balanced sharding by sampled range partitioning, using only DataFrame functions.

Records are sorted by a key with the text hash in its high bits and the id hash in its low bits, so
identical texts are adjacent. Keys are sampled in proportion to record size, and the sample
quantiles split them into ranges, many per shard. The exact size of each range is then computed, and
oversized ranges are split again in the same way. Each shard consists of consecutive ranges.

The number of samples and ranges scales with the shard and task counts, not with the data volume.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from flowsieve.llm.texts import unique_column_name
from flowsieve.runtime import materialize, get_parallelism

RECORD_OVERHEAD = 8
ID_BITS = 24
# An oversized range is split into parts of about 2/5 of the limit, each estimated from 16 samples.
SAMPLES_PER_LIMIT = 40
SAMPLES_PER_PART = 16
# The sample is sorted in 64 slices of the key space, each spanning this many key bits.
SLICE_BITS = 56


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.05, seed: int = 42
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (position in the shard). Both indices are zero-based.

    The size is the text's UTF-8 byte length (0 for null) plus ``RECORD_OVERHEAD``. Every shard is
    within ``tolerance`` of the mean size, or within the largest record's size if that is greater.
    Identical texts share a shard unless together they exceed the range size limit. Slots are
    contiguous. Every row is a separate record, even if its id is null or duplicated.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("Sharding needs at least one shard and a positive tolerance")
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD
    target_range_count = max(
        num_shards / tolerance, 2 * get_parallelism(docs.sparkSession)
    )

    records = docs.withColumns({"size": size, key_col: _key(col("doc_id"), seed)})
    ranges = _compute_key_ranges(
        records.select(key_col, "size"), target_range_count, seed
    )
    if ranges is None:
        # Identical rows differ only by input position. Materialize to keep generated ids stable.
        records = materialize(
            records.withColumn(key_col, _key(monotonically_increasing_id(), seed))
        )
        ranges = _compute_key_ranges(
            records.select(key_col, "size"), target_range_count, seed, allow_ties=True
        )

    range_shards, first_slots = _assign_ranges_to_shards(ranges, num_shards)
    range_window = Window.partitionBy(range_col).orderBy(key_col, "doc_id", "size")
    shard_columns = {
        "shard": _array_literal(range_shards)[col(range_col)].cast("int"),
        "slot": _array_literal(first_slots)[col(range_col)]
        + row_number().over(range_window)
        - 1,
    }
    starts = [key_range.low for key_range in ranges]
    records = records.withColumn(range_col, _find_range_index(col(key_col), starts))
    return records.withColumns(shard_columns).drop(key_col, range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each shard is written by multiple tasks, and each file is sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _key(row_id: Column, seed: int) -> Column:
    text_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), ID_BITS + 2)
    return shiftleft(text_hash, ID_BITS) + pmod(xxhash64(row_id), lit(1 << ID_BITS))


def _compute_key_ranges(
    records: DataFrame, target_range_count: float, seed: int, allow_ties: bool = False
) -> list[Row] | None:
    """Return sorted key ranges, each limited to ``1 / target_range_count`` of the total bytes.

    A range holding copies of a single text may be as large as the largest record. Records with the
    same key cannot be split; if they exceed the limit, return None unless ``allow_ties`` is set.
    """
    records = materialize(records.toDF("key", "size"))
    ranges = _compute_range_sizes(records, [0])
    size_limit = sum(key_range.bytes for key_range in ranges) / target_range_count
    single_text_limit = max([size_limit, *(key_range.largest for key_range in ranges)])

    def is_oversized(key_range: Row) -> bool:
        return key_range.bytes > (
            single_text_limit if _is_single_text_range(key_range) else size_limit
        )

    def should_split(key_range: Row) -> bool:
        return is_oversized(key_range) and key_range.low < key_range.high

    while oversized_indices := [
        index for index, key_range in enumerate(ranges) if should_split(key_range)
    ]:
        ranges = _compute_range_sizes(
            records,
            _split_oversized_ranges(
                records, ranges, oversized_indices, size_limit, seed
            ),
        )
    return ranges if allow_ties or not any(map(is_oversized, ranges)) else None


def _is_single_text_range(key_range: Row) -> bool:
    return key_range.low >> ID_BITS == key_range.high >> ID_BITS


def _compute_range_sizes(records: DataFrame, starts: Sequence[int]) -> list[Row]:
    range_stats = records.groupBy(
        _find_range_index(col("key"), starts).alias("range")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    return sorted(range_stats.collect(), key=lambda key_range: key_range.low)


def _split_oversized_ranges(
    records: DataFrame,
    ranges: Sequence[Row],
    oversized_indices: Sequence[int],
    size_limit: float,
    seed: int,
) -> list[int]:
    """Return the range starts, adding split points at sampled quantiles of oversized ranges."""
    starts = [key_range.low for key_range in ranges]
    splits_by_range = {index: [ranges[index].high] for index in oversized_indices}
    records_to_split = records.withColumn(
        "range", _find_range_index(col("key"), starts)
    )
    is_oversized = _array_literal(
        [int(index in splits_by_range) for index in range(len(ranges))]
    )
    records_to_split = records_to_split.filter(is_oversized[col("range")] == 1)
    for index, key in _sampled_quantiles(records_to_split, size_limit, seed).collect():
        splits_by_range[index].append(key)
    for index, split_points in splits_by_range.items():
        if _is_single_text_range(ranges[index]):
            starts += split_points
        else:
            # Split at text hash boundaries. Copies of a text are split only if oversized alone.
            text_hashes = [key >> ID_BITS for key in split_points]
            starts += [
                boundary << ID_BITS
                for text_hash in text_hashes
                for boundary in (text_hash, text_hash + 1)
            ]
    return sorted(set(starts))


def _sampled_quantiles(records: DataFrame, size_limit: float, seed: int) -> DataFrame:
    """Return evenly spaced keys from a size-weighted sample of each ``range``."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / 2.0**53
    sample_count = floor(col("size") * (SAMPLES_PER_LIMIT / size_limit) + uniform)
    sample = (
        records.filter(sample_count > 0)
        .groupBy("range", "key")
        .agg(F.sum(sample_count).alias("times"))
    )
    slice_window = Window.partitionBy("range", shiftright("key", SLICE_BITS)).orderBy(
        "key"
    )
    running_count = F.sum("times").over(slice_window)
    quantiles_crossed = ceil(running_count / SAMPLES_PER_PART) - ceil(
        (running_count - col("times")) / SAMPLES_PER_PART
    )
    return (
        sample.withColumn("passed", quantiles_crossed)
        .filter(col("passed") > 0)
        .select("range", "key")
    )


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its first slot in that shard."""
    total_bytes = sum(key_range.bytes for key_range in ranges)
    byte_offset = 0
    range_shards = []
    first_slots = []
    rows_per_shard = Counter()
    for key_range in ranges:
        shard = (2 * byte_offset + key_range.bytes) * num_shards // (2 * total_bytes)
        range_shards.append(shard)
        first_slots.append(rows_per_shard[shard])
        rows_per_shard[shard] += key_range.rows
        byte_offset += key_range.bytes
    return range_shards, first_slots


def _find_range_index(key: Column, starts: Sequence[int]) -> Column:
    """Binary search the sorted ``starts`` for the index of the last value <= ``key``."""
    starts_array = _array_literal(starts)
    strides = _array_literal(
        [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = (index + stride).cast("int")
        return when(get(starts_array, next_index) <= key, next_index).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")
