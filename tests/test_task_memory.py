"""Tests for per-task memory usage during class rebalancing and model fitting."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from flowsieve.kernels import geometry, log_loss
from flowsieve.operators import logistic


def test_full_arrow_batch_of_packed_blocks_is_under_20_mib(spark):
    examples_df = spark.range(2_000, numPartitions=1).selectExpr(
        "int(id % 2) as is_attack", "array_repeat(double(id), 78) as features"
    )
    block_sizes_df = logistic._pack_into_blocks(examples_df).select(
        length("block").alias("size")
    )
    max_block_bytes, total_bytes = block_sizes_df.agg(
        F.max("size"), F.sum("size")
    ).first()
    max_batch_rows = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    assert (
        total_bytes == 2_000 * 79 * 8 and max_block_bytes * max_batch_rows < 20 * 2**20
    )


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
@pytest.mark.parametrize("width", [1, 78, 300])
def test_design_matrix_round_trip_preserves_values_and_order(kind, width):
    features = np.random.default_rng(0).normal(size=(2_300, width))
    batch = pa.record_batch(
        {"features": list(features), "is_attack": np.ones(len(features), int)}
    )
    packed_blocks = pa.concat_arrays(
        [pa.array([bytes(8)]), log_loss.pack_design_matrix(batch)]
    ).cast(kind)[1:]
    design_matrix = np.vstack(log_loss.blocks(packed_blocks, width + 1))
    assert np.array_equal(design_matrix, np.c_[features, np.ones(len(features))])


def test_queries_are_replicated_to_all_partitions_in_bounded_batches():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(50, 3))
    points = rng.normal(size=(1_000, 3))
    partitions = pa.table(
        {"part": range(50), "centre": list(centroids), "cell_rows": [20] * 50}
    )
    queries = pa.Table.from_pylist(
        [
            {"features": point, "radius": 1e9, "cell": 0, "cell_rows": 1_000}
            for point in points
        ]
    )
    batch_sizes = [
        len(batch)
        for batch in geometry.replicate_queries_to_parts([queries], partitions, 64)
    ]
    assert sum(batch_sizes) == 50 * 1_000 and max(batch_sizes) <= geometry.CHUNK_ROWS
