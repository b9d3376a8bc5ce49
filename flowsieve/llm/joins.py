"""Joins and aggregations that stay balanced under heavy key skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flowsieve.llm.texts import arrow_schema
from flowsieve.operators.joins import explode_range, join_lookup
from flowsieve.runtime import materialize, get_parallelism

ROWS_PER_SALT = 100_000
NARROW_ROWS_PER_TASK = 100_000
MAX_SALTED_KEYS = 20_000
MAX_BROADCAST_KEYS = 2_000_000


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows and coalesce their partitions to avoid many small tasks."""
    materialized = materialize(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialized.coalesce(
        max(cores, materialized.count() // NARROW_ROWS_PER_TASK)
    )


def count_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with its row count as ``members``, plus any extra aggregates."""
    return rows.groupBy(*keys).agg(count("*").alias("members"), *aggregates)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialized ``count_groups`` result, salting skewed keys.

    The rows of a large group are hashed on ``spread_by`` into salt buckets of about ``lane_rows``
    rows, and the group's row is replicated to each bucket. Only the bucket counts of the
    ``MAX_SALTED_KEYS`` largest groups are broadcast. Every other group gets a single bucket; one
    excluded by that limit holds at most ``1 / MAX_SALTED_KEYS`` of all rows.
    """
    keys = list(keys)
    skewed_keys = broadcast(
        groups.filter(col("members") > lane_rows)
        .orderBy(desc("members"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, ceil(col("members") / lane_rows).alias("lanes"))
    )
    num_salts = coalesce("lanes", lit(1))
    salt = pmod(xxhash64(spread_by), num_salts)
    salted = rows.join(skewed_keys, keys, "left").withColumn("lane", salt)
    replicated = groups.join(skewed_keys, keys, "left").withColumn(
        "lane", explode_range(num_salts)
    )
    joined = salted.drop("lanes").join(
        replicated.drop("lanes").hint("merge"), [*keys, "lane"], how
    )
    return joined.drop("lane")


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi- or anti-join ``rows`` on ``key`` against ``keys``, a materialized column of bigints.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling wide rows.
    """
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    lookup = keys.toDF("listed_key").hint("broadcast" if can_broadcast else "merge")
    return rows.join(lookup, key == lookup["listed_key"], how)


def tiled_self_join(
    rows: DataFrame,
    spread_by: str,
    row_weight: Column,
    process_tile: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Pair each probe row with each build row in the same ``group`` exactly once.

    ``visits`` flags probe rows and ``hosts`` flags build rows. ``row_weight`` is the fraction of
    one side of a tile that a row occupies. A group too large for one tile has both sides hashed
    into salt buckets, with one tile per pair of buckets. ``process_tile`` receives the rows of one
    tile, with both flags set for that tile, and returns the output columns. Row pairs are never
    materialized.
    """
    probe_buckets, build_buckets = (
        ceil(F.sum(when(col(flag), row_weight))) for flag in ("visits", "hosts")
    )
    bucket_counts = rows.groupBy("group").agg(
        probe_buckets.alias("lanes"), build_buckets.alias("parts")
    )
    skewed_groups = materialize_narrow(
        bucket_counts.filter(greatest("lanes", "parts") > 1)
    )
    rows = join_lookup(
        rows, skewed_groups, "group", skewed_groups.count(), spread_by, "left"
    )

    probe_buckets, build_buckets = (
        coalesce(name, lit(1)) for name in ("lanes", "parts")
    )
    probe_salt, build_salt = (
        pmod(xxhash64(spread_by), n) for n in (probe_buckets, build_buckets)
    )
    probe_tiles = sequence(
        probe_salt * build_buckets, (probe_salt + 1) * build_buckets - 1
    )
    build_tiles = sequence(build_salt, probe_buckets * build_buckets - 1, build_buckets)
    tiles = (
        when(~col("hosts"), probe_tiles)
        .when(~col("visits"), build_tiles)
        .otherwise(array_union(probe_tiles, build_tiles))
    )
    side_columns = {
        "visits": col("visits") & (floor(col("tile") / build_buckets) == probe_salt),
        "hosts": col("hosts") & (col("tile") % build_buckets == build_salt),
    }
    tiled = (
        rows.withColumn("tile", explode(tiles))
        .withColumns(side_columns)
        .drop("lanes", "parts")
    )
    output_schema = arrow_schema(schema)

    def apply_to_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(process_tile(pa.concat_batches(tile.to_batches()))),
            schema=output_schema,
        )

    tiled = tiled.repartition(get_parallelism(rows.sparkSession), "group", "tile")
    return tiled.groupBy("group", "tile").applyInArrow(apply_to_tile, schema)
