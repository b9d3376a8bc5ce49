"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from flowsieve.functions.draws import DEFAULT_SEED, random_below
from flowsieve.kernels import meetings
from flowsieve.runtime import materialize, get_parallelism

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_KEYS = 1_000_000
NUM_SALT_BUCKETS = 256
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 4_096
HOT_KEY_SAMPLE_INTERVAL = 200


def explode_range(limit: Column | int) -> Column:
    """Explode each row into one row per bigint in ``[0, limit)``. ``limit`` must be positive."""
    return explode(sequence(lit(0).cast("bigint"), lit(limit) - 1))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    max_lookup_rows: int,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a lookup table of at most ``max_lookup_rows`` narrow rows, one per key.

    A small lookup is broadcast to avoid shuffling ``df``. A larger one is replicated across all
    salt buckets, and ``df`` is salted by the hash of ``spread_by``.
    """
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), join_key, how)
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), NUM_SALT_BUCKETS))
    replicated_df = lookup_df.withColumn("salt", explode_range(NUM_SALT_BUCKETS))
    return salted_df.join(replicated_df.hint("merge"), [join_key, "salt"], how).drop(
        "salt"
    )


def join_large_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner-join a table scan to a lookup table of any size that has one row per key.

    Hot keys are detected by sampling. Only those keys are salted, by row position in the scan.
    """
    sample_df = (
        df.select(join_key).sample(1 / HOT_KEY_SAMPLE_INTERVAL, DEFAULT_SEED).dropna()
    )
    is_hot = col("count") * HOT_KEY_SAMPLE_INTERVAL > HOT_KEY_ROWS
    hot_keys = (
        sample_df.groupBy(join_key)
        .count()
        .filter(is_hot)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df.join(lookup_df, join_key)
    num_buckets = when(
        col(join_key).isin([value for value, _ in hot_keys]), NUM_SALT_BUCKETS
    ).otherwise(1)
    salted_df = df.withColumn("salt", monotonically_increasing_id() % num_buckets)
    return salted_df.join(
        lookup_df.withColumn("salt", explode_range(num_buckets)), [join_key, "salt"]
    ).drop("salt")


def salt_join_inputs(
    visitors: DataFrame,
    hosts: DataFrame,
    join_key: str,
    id_col: str,
    rows_per_bucket: int,
    max_rows_per_key: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt the probe side (``visitors``) and replicate the build side (``hosts``) per salt bucket.

    The salt is stored in ``lane``, with one bucket per ``rows_per_bucket`` probe rows of a key.
    ``id_col`` identifies the probe rows within a key, and ``max_rows_per_key`` is an upper bound
    on their count.
    """
    if max_rows_per_key <= rows_per_bucket:
        return visitors.withColumn("lane", lit(0)), hosts.withColumn("lane", lit(0))
    num_buckets = ceil(count("*") / rows_per_bucket).alias("lanes")
    hot_keys_df = materialize(
        visitors.groupBy(join_key).agg(num_buckets).filter(col("lanes") > 1)
    )
    hot_key_count = hot_keys_df.count()
    num_buckets = coalesce("lanes", lit(1))
    visitors = join_lookup(
        visitors, hot_keys_df, join_key, hot_key_count, id_col, "left"
    )
    hosts = join_lookup(
        hosts, hot_keys_df, join_key, hot_key_count, struct("*"), "left"
    )
    salt = random_below(num_buckets, id_col, "lane", DEFAULT_SEED)
    return (
        visitors.withColumn("lane", salt).drop("lanes"),
        hosts.withColumn("lane", explode_range(num_buckets)).drop("lanes"),
    )


def meet(
    visitors: DataFrame,
    hosts: DataFrame,
    keys: Sequence[str],
    work: Callable[[Iterator[pa.Table], pa.Table], Iterator[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Cogroup the probe (``visitors``) and build (``hosts``) sides and apply ``work`` per key.

    Keys must be integers, and those without probe rows are skipped. Probe rows and results are
    streamed in batches, so only a key's build rows are buffered in memory.
    """
    probe_cols = visitors.columns
    build_cols = hosts.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for probe_batches, build_table in meetings.cogroup_by_key(batches, keys):
            probe_tables = (
                pa.table(batch.select(probe_cols)) for batch in probe_batches
            )
            for result in work(probe_tables, build_table.select(build_cols)):
                yield from result.select(schema.names).to_batches()
            del build_table

    side_col = meetings.IS_PROBE
    return (
        hosts.withColumn(side_col, lit(0))
        .unionByName(visitors.withColumn(side_col, lit(1)), allowMissingColumns=True)
        .repartition(get_parallelism(visitors.sparkSession), *keys)
        .sortWithinPartitions(*keys, side_col)
        .mapInArrow(process_partition, schema.toNullable())
    )


def prefilter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Prefilter a large table before joining it to a batch on a numeric key.

    The batch's key range is pushed down to the scan, so keys that increase over time let Parquet
    skip all but recent row groups. For a small batch, a broadcast semi join also drops the
    remaining unmatched rows before they are shuffled.
    """
    min_key, max_key, row_count = batch_df.agg(
        F.min(join_key), F.max(join_key), count("*")
    ).first()
    in_range_df = df.filter(col(join_key).between(lit(min_key), lit(max_key)))
    if row_count > MAX_BROADCAST_KEYS:
        return in_range_df
    return in_range_df.join(broadcast(batch_df.select(join_key)), join_key, "left_semi")
