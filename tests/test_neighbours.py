from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sqrt

from flowsieve.kernels import geometry
from flowsieve.operators import neighbours, oversampling
from flowsieve.operators.features import FeatureSet, build_feature_table
from flowsieve.operators.neighbours import (
    APPROX_RADIUS_FACTOR,
    CellSizes,
    find_nearest_neighbours,
)
from flowsieve.plans import preparation
from flowsieve.runtime import create_local_dataframe
from flowsieve.sources.catalog import network_flows
from tests.helpers import collect_matrix, rows

# Small enough that a few hundred points need multiple levels, blocks and query buckets.
TINY_CELLS = CellSizes(
    cell_rows=12, block_rows=16, visitors_per_lane=50, min_parts=2, max_parts=4
)


def make_points(spark, points):
    records = list(enumerate(points.tolist()))
    return create_local_dataframe(
        spark, records, "row_id bigint, features array<double>"
    )


def pairwise_distances(points):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def brute_force_neighbours(ids, points, k=5):
    distances = pairwise_distances(points)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return [
        (
            ids[query_idx],
            rank,
            ids[neighbour_idx],
            pytest.approx(distances[query_idx, neighbour_idx], rel=1e-9, abs=0),
        )
        for query_idx, neighbour_indices in enumerate(nearest)
        for rank, neighbour_idx in enumerate(neighbour_indices, start=1)
    ]


def load_scaled_minority_class(spark, data_dir):
    flows = network_flows(spark, data_dir)
    examples = build_feature_table(flows, FeatureSet.of(flows).scaled_to(flows))
    class_counts = dict(rows(examples.groupBy("is_attack").count()))
    minority_class = int(class_counts[1] <= class_counts[0])
    return *collect_matrix(examples.filter(col("is_attack") == minority_class)), abs(
        class_counts[0] - class_counts[1]
    )


@pytest.mark.parametrize(
    "sizes", [CellSizes(), TINY_CELLS], ids=["one level", "many levels"]
)
def test_knn_matches_brute_force_with_duplicates_ties_and_outliers(spark, sizes):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.normal(size=(150, 4)),
            np.zeros((170, 4)),
            rng.integers(0, 3, size=(120, 4)),
            1_000 + rng.normal(size=(60, 4)) * 1e-9,
            [[1e6, 0, 0, 0], [0, -1e7, 0, 0]],
        ]
    )
    rng.shuffle(points)
    actual = rows(find_nearest_neighbours(make_points(spark, points), sizes=sizes))
    assert actual == brute_force_neighbours(range(len(points)), points)


@pytest.mark.parametrize(
    "points", [[], [[1.0]], [[1.0], [3.0]], [[1.0], [1.0], [4.0]], [[2.0]] * 9], ids=len
)
def test_knn_handles_empty_and_small_inputs(spark, points):
    points = np.array(points)
    expected = brute_force_neighbours(range(len(points)), points) if len(points) else []
    assert rows(find_nearest_neighbours(make_points(spark, points))) == expected


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_minority_neighbours_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids, points, _ = load_scaled_minority_class(spark, data_dir)
    actual = rows(
        preparation.minority_neighbours(spark, data_dir), "row_id", "place", "distance"
    )
    expected = brute_force_neighbours(ids, points)
    assert actual == [
        (row_id, rank, distance) for row_id, rank, _, distance in expected
    ]


def test_approx_knn_has_high_recall(spark, data_dir):
    ids, points, _ = load_scaled_minority_class(spark, data_dir)
    distances = pairwise_distances(points)
    actual = np.array(rows(preparation.approx_minority_neighbours(spark, data_dir)))
    query_idx = np.searchsorted(ids, actual[:, 0])
    neighbour_idx = np.searchsorted(ids, actual[:, 2])
    assert len(set(zip(query_idx, neighbour_idx))) == len(actual) == 5 * len(ids)
    assert actual[:, 3] == pytest.approx(distances[query_idx, neighbour_idx])
    assert np.mean(actual[:, 3] <= np.sort(distances)[query_idx, 4] + 1e-9) > 0.95


def test_approx_knn_has_high_recall_with_two_cell_levels(spark, data_dir):
    _, points, _ = load_scaled_minority_class(spark, data_dir)
    sizes = CellSizes(cell_rows=40, block_rows=80, min_parts=2, max_parts=8)
    actual = np.array(
        rows(
            find_nearest_neighbours(
                make_points(spark, points), 5, APPROX_RADIUS_FACTOR, sizes
            )
        )
    )
    kth_distances = np.sort(pairwise_distances(points))[actual[:, 0].astype(int), 4]
    assert (
        len(actual) == 5 * len(points)
        and np.mean(actual[:, 3] <= kth_distances + 1e-9) >= 0.9
    )


def test_outlier_is_not_replicated_to_cells_outside_its_search_radius(
    spark, monkeypatch
):
    collinear_points = np.c_[np.arange(2_000.0), np.zeros(2_000)]
    original_meet, query_counts = neighbours.meet, []

    def spy_meet(queries, *args):
        query_counts.append(queries.filter("row_id = 2000").count())
        return original_meet(queries, *args)

    monkeypatch.setattr(neighbours, "meet", spy_meet)
    find_nearest_neighbours(make_points(spark, np.r_[collinear_points, [[1_000, 1e6]]]))
    assert query_counts in ([0], [1])


def test_oversampling_balances_classes_by_interpolating_between_neighbours(
    spark, data_dir, tmp_path
):
    ids, points, shortfall = load_scaled_minority_class(spark, data_dir)
    synthetic_rows = rows(
        preparation.oversample_minority(spark, data_dir, str(tmp_path))
    )
    labels, base_ids, neighbour_ids, gaps, features = map(
        np.array, zip(*synthetic_rows)
    )
    base_idx = np.searchsorted(ids, base_ids)
    neighbour_idx = np.searchsorted(ids, neighbour_ids)
    distances = pairwise_distances(points)

    assert len(synthetic_rows) == shortfall and set(labels) == {"ATTACK"}
    assert (base_idx != neighbour_idx).all()
    assert np.allclose(
        features,
        points[base_idx] + gaps[:, None] * (points[neighbour_idx] - points[base_idx]),
    )
    assert (
        np.mean(
            distances[base_idx, neighbour_idx] <= np.sort(distances)[base_idx, 4] + 1e-9
        )
        > 0.95
    )
    assert 0 <= gaps.min() and gaps.max() < 1 and abs(gaps.mean() - 0.5) < 0.02
    assert len(set(base_idx)) > 0.9 * len(ids) and len(
        set(zip(base_idx, neighbour_idx))
    ) > 2 * len(ids)

    output_counts = Counter(
        rows(spark.read.parquet(str(tmp_path / "balanced")), "is_attack", "synthetic")
    )
    assert output_counts == {
        (1, False): len(ids),
        (1, True): shortfall,
        (0, False): len(ids) + shortfall,
    }


def make_examples(spark, benign, attacks):
    return spark.range(benign + attacks).select(
        col("id").alias("row_id"),
        (col("id") >= benign).cast("int").alias("is_attack"),
        array(sqrt("id"), col("id") % 3.0).alias("features"),
    )


@pytest.mark.parametrize(
    ("benign", "attacks", "expected"),
    [
        (20, 6, {1: 14}),
        (2, 9, {0: 7}),
        (20, 1, {}),
        (20, 0, {}),
        (5, 5, {}),
        (0, 0, {}),
    ],
)
def test_synthetic_example_counts_per_class(spark, benign, attacks, expected):
    synthetic_df = oversampling.generate_synthetic_examples(
        make_examples(spark, benign, attacks)
    )
    assert Counter(is_attack for is_attack, *_ in rows(synthetic_df)) == expected


def test_oversampling_is_independent_of_partitioning(spark):
    examples = make_examples(spark, 60, 15)
    repartitioned_df = examples.repartition(3)
    assert rows(oversampling.balance_classes(examples)) == rows(
        oversampling.balance_classes(repartitioned_df)
    )


def test_query_replication_grows_at_most_linearly(spark, monkeypatch):
    original_meet, query_counts = neighbours.meet, []

    def spy_meet(queries, *args):
        query_counts.append(queries.count())
        return original_meet(queries, *args)

    monkeypatch.setattr(neighbours, "meet", spy_meet)
    features = array(*(F.hash("id", lit(axis)) / 2**31 for axis in range(10))).alias(
        "features"
    )
    for size in 30_000, 150_000:
        find_nearest_neighbours(
            spark.range(size).select(col("id").alias("row_id"), features)
        )
    assert query_counts[1] <= 5 * query_counts[0]


def test_leaf_pruning_in_large_block_matches_brute_force():
    rng = np.random.default_rng(5)
    points = np.vstack(
        [
            rng.normal(size=(1_800, 4)),
            rng.integers(0, 5, size=(900, 4)),
            1_000 + rng.normal(size=(400, 4)) * 1e-9,
            [[1e6, 0, 0, 0], [0, -1e7, 0, 0]],
        ]
    )
    ids = np.arange(len(points))
    block = pa.table(
        {"row_id": ids, "features": list(points), "limit": np.full(len(ids), np.inf)}
    )
    expected = [
        (neighbour_id, distance)
        for _, _, neighbour_id, distance in brute_force_neighbours(ids, points)
    ]
    within_block_results = geometry.search_own_block(block, 5)["found"].to_pylist()
    cross_block_results = geometry.search_other_block(
        map(pa.table, block.to_batches(1_000)), block, 5
    )
    assert [
        tuple(pair.values()) for pairs in within_block_results for pair in pairs
    ] == expected
    assert [
        tuple(pair.values())[1:]
        for pair in pa.concat_tables(cross_block_results).to_pylist()
    ] == expected
