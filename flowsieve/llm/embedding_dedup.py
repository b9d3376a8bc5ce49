"""Find near-duplicate embeddings with an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
When the coordinates are split into blocks, at least one block must stay within its proportional
share of that distance budget. A random rotation first spreads the variance evenly across blocks.

Each block is range-joined on a grid: a vector is indexed in its home cell (build side) and probes
the cells within its budget (probe side). Candidate pairs are verified on the full vectors and
counted only in the first matching block. Tasks return link counts and spanning edges, never pairs.

A large group of near-duplicates would skew the same cells in every block. Vectors within half the
threshold angle of its centre form a dense cluster (the ``crowd`` column). By the triangle
inequality they are all linked, so they are counted directly and joined only with vectors outside
the cluster.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from flowsieve.llm.arrays import hash_columns, lengths_to_offsets, to_lists
from flowsieve.llm.components import connected_components, with_component
from flowsieve.llm.joins import (
    count_groups,
    join_groups,
    tiled_self_join,
    materialize_narrow,
)
from flowsieve.llm.samples import sample_rows
from flowsieve.operators.joins import join_lookup
from flowsieve.runtime import materialize

# Cells much narrower than the search radius would only add more probes.
MAX_SLABS = 4
# Added to every distance budget so that rounding error never drops a candidate.
ROUNDING_TOLERANCE = 1e-9
PAIR_BATCH_SIZE = 1 << 16
VECTOR_BATCH_SIZE = 2_048
# Above this many dimensions, a tile holds fewer vectors.
TILE_DIMS = 64
MIN_SAMPLED_MEMBERS = 8
NO_CLUSTER = -1


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Similarity threshold and tuning settings for the join.

    Vectors are linked if their cosine similarity is at least ``min_cosine``. The other settings
    affect only performance. Blocks have about ``block_dims`` dimensions, the grid targets
    ``cell_rows`` vectors per cell, and a tile compares up to about ``tile_rows`` vectors per side.
    Cluster centres are estimated from a sample of ``crowd_sample`` vectors.
    """

    min_cosine: float = 0.95
    block_dims: int = 8
    cell_rows: int = 4_096
    tile_rows: int = 16_384
    seed: int = 42
    crowd_sample: int = 2_048
    _rotations: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def blocks(self, vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Split the rotated unit vectors into blocks, each with its squared-distance budget."""
        dims = vectors.shape[1]
        if dims not in self._rotations:
            gaussian = np.random.default_rng(self.seed).normal(size=(dims, dims))
            self._rotations[dims] = np.linalg.qr(gaussian).Q
        rotated = _l2_normalize(vectors) @ self._rotations[dims]
        budget_per_dim = (2 - 2 * self.min_cosine) / dims
        blocks = np.array_split(rotated, math.ceil(dims / self.block_dims), axis=1)
        return [
            (block.copy(), budget_per_dim * block.shape[1] + ROUNDING_TOLERANCE)
            for block in blocks
        ]


def find_near_duplicate_vectors(
    embeddings: DataFrame, join: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows that meet the cosine threshold, computed in double precision.
    ``component_id`` is the smallest id in the connected component, and that vector is the one kept.
    Vectors of different dimensions are never linked. A vector that is null, zero or has a null or
    non-finite element has no links and is kept, as is a row with a null id. Duplicate rows are
    linked to each other; different vectors that share an id are treated as connected.
    """
    rows = embeddings.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    digests = (xxhash64(lit(salt), "embedding") for salt in ("high", "low"))
    keyed = rows.filter(is_valid).withColumns(dict(zip(("digest", "check"), digests)))
    leader = F.min("vec_id").alias("leader")
    vector = first("embedding").alias("embedding")
    distinct_vectors = materialize(
        count_groups(keyed, ["digest", "check"], leader, vector)
    )

    links = materialize(_find_links(distinct_vectors, join))
    components = connected_components(links.select("leader", "root"))
    link_counts = links.groupBy("leader", "digest").agg(F.sum("links").alias("links"))
    groups = distinct_vectors.drop("embedding").join(
        link_counts.hint("merge"), ["leader", "digest"], "left"
    )
    groups = materialize(with_component(groups, "leader", components))
    labelled = join_groups(
        keyed.drop("embedding"), groups, ["digest", "check"], "vec_id"
    )
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id", col("vec_id").alias("component")
    )
    return labelled.unionByName(invalid_rows, allowMissingColumns=True).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("members", lit(1)) - 1).alias("n_links"),
        col("component").alias("component_id"),
        col("vec_id").eqNullSafe(col("component")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _find_links(distinct_vectors: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Return each vector's ``links`` count and a connected ``root`` id, per tile or cluster."""
    vectors = distinct_vectors.select("leader", "digest", "members", "embedding")
    cells = distinct_vectors.count() / join.cell_rows
    centres = _estimate_centres(vectors, join)
    partition = partial(_partition_vectors, join=join, cells=cells, centres=centres)
    extra_fields = (
        "crowd bigint, stays array<struct<group: bigint, block: int, at_home: boolean>>"
    )
    partitioned = materialize(
        vectors.mapInArrow(partition, f"{vectors.schema.toDDL()}, {extra_fields}")
    )
    rows = _assign_join_sides(
        partitioned.select(*vectors.columns, "crowd", inline("stays"))
    )
    schema = "leader bigint, digest bigint, links bigint, root bigint"
    row_weight = greatest(F.size("embedding") / TILE_DIMS, lit(1.0)) / join.tile_rows
    tile_links = tiled_self_join(
        rows, "digest", row_weight, partial(_link_tile, join=join), schema
    )
    return tile_links.unionByName(_links_within_clusters(partitioned))


def _estimate_centres(
    vectors: DataFrame, join: SimilarityJoinConfig
) -> dict[int, np.ndarray]:
    """Estimate the mean directions of dense clusters from a sample, keyed by vector dimension."""
    sample = sample_rows(vectors, col("digest"), join.crowd_sample, join.seed)
    centres = {}
    for dims, group in _group_by_dimension(sample.select("embedding").toArrow()):
        remaining = _l2_normalize(
            _to_scaled_matrix(group["embedding"].combine_chunks())
        )
        cluster_sums = []
        while len(remaining):
            is_neighbour = np.append(
                True, remaining[1:] @ remaining[0] >= join.min_cosine
            )
            if is_neighbour.sum() >= MIN_SAMPLED_MEMBERS:
                cluster_sums.append(remaining[is_neighbour].sum(axis=0))
            remaining = remaining[~is_neighbour]
        if cluster_sums:
            centres[dims] = _l2_normalize(np.array(cluster_sums))
    return centres


def _assign_clusters(
    vectors: np.ndarray, centres: np.ndarray | None, join: SimilarityJoinConfig
) -> np.ndarray:
    """Return each vector's cluster id. Vectors of different dimensions never share a cluster."""
    if centres is None:
        return np.full(len(vectors), NO_CLUSTER)
    in_cluster = (
        _l2_normalize(vectors) @ centres.T
        >= math.sqrt((1 + join.min_cosine) / 2) + ROUNDING_TOLERANCE
    )
    cluster_ids = vectors.shape[1] * join.crowd_sample + in_cluster.argmax(axis=1)
    return np.where(in_cluster.any(axis=1), cluster_ids, NO_CLUSTER)


def _links_within_clusters(partitioned: DataFrame) -> DataFrame:
    """Derive intra-cluster link counts from the cluster sizes.

    There are fewer clusters than sampled vectors, so their totals are safe to broadcast.
    """
    members = partitioned.filter(col("crowd") != NO_CLUSTER)
    size = F.sum("members").alias("size")
    root = F.min("leader").alias("root")
    with_totals = members.join(
        broadcast(members.groupBy("crowd").agg(size, root)), "crowd"
    )
    links = (col("size") - col("members")).alias("links")
    return with_totals.select("leader", "digest", links, "root")


def _assign_join_sides(assignments: DataFrame) -> DataFrame:
    """Flag rows as probe side (``visits``) and build side (``hosts``).

    To avoid joining a cell's largest cluster with itself, the cell is split into two groups. In
    one, non-members probe all build rows; in the other, the cluster probes the non-members. Both
    grow only linearly with the cluster size.
    """
    cluster_sizes = count_groups(
        assignments.filter(col("crowd") != NO_CLUSTER), ["group", "crowd"]
    )
    largest = F.max(struct("members", "crowd"))["crowd"].alias("largest")
    cells = materialize_narrow(cluster_sizes.groupBy("group").agg(largest))
    assignments = join_lookup(
        assignments, cells, "group", cells.count(), "digest", "left"
    )
    subgroups = when(col("largest").isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    in_largest = col("crowd").eqNullSafe(col("largest"))
    cluster_probes = col("crowd_visits")
    side_columns = {
        "group": xxhash64("group", cluster_probes),
        "visits": in_largest == cluster_probes,
        "hosts": col("at_home") & ~(in_largest & cluster_probes),
    }
    with_sides = assignments.withColumn("crowd_visits", explode(subgroups)).withColumns(
        side_columns
    )
    return with_sides.filter(col("visits") | col("hosts")).drop(
        "largest", "crowd_visits"
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = np.array(pc.list_value_length(rows["embedding"]))
    return (
        (dims, rows.filter(lengths == dims)) for dims in np.unique(lengths).tolist()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _partition_vectors(
    batches: Iterator[pa.RecordBatch],
    join: SimilarityJoinConfig,
    cells: float,
    centres: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dims, group in _group_by_dimension(batch):
            for start in range(0, len(group), VECTOR_BATCH_SIZE):
                rows = group.slice(start, VECTOR_BATCH_SIZE)
                vectors = _to_scaled_matrix(rows["embedding"])
                cluster_ids = pa.array(
                    _assign_clusters(vectors, centres.get(dims), join)
                )
                rows = rows.append_column("crowd", cluster_ids)
                yield rows.append_column("stays", _assign_cells(vectors, join, cells))


def _assign_cells(
    vectors: np.ndarray, join: SimilarityJoinConfig, cells: float
) -> pa.ListArray:
    """Assign each vector to its home cell and higher-numbered cells within budget, per block."""
    dims, assignments = vectors.shape[1], []
    for block_id, (block, budget) in enumerate(join.blocks(vectors)):
        home_cell = np.zeros(len(block), np.int64)
        row = np.arange(len(block))
        cell = home_cell
        sq_dist = np.zeros(len(block))
        for axis, edges in enumerate(_build_grid(block.shape[1], dims, cells)):
            home_cell = (
                home_cell * MAX_SLABS + np.searchsorted(edges, block[:, axis]) - 1
            )
            values = block[row, axis, None]
            slab_sq_dist = (
                sq_dist[:, None]
                + (values - np.clip(values, edges[:-1], edges[1:])) ** 2
            )
            in_range, slab = np.nonzero(slab_sq_dist <= budget + ROUNDING_TOLERANCE)
            row = row[in_range]
            cell = cell[in_range] * MAX_SLABS + slab
            sq_dist = slab_sq_dist[in_range, slab]
        row, cell = row[cell >= home_cell[row]], cell[cell >= home_cell[row]]
        block_ids = np.full(len(row), block_id, np.int32)
        group = hash_columns(block_ids, cell, seed=dims).view(np.int64)
        assignments.append((row, group, block_ids, cell == home_cell[row]))
    row, *columns = map(np.concatenate, zip(*assignments))
    structs = pa.StructArray.from_arrays(columns, ["group", "block", "at_home"])
    return to_lists(structs.take(np.argsort(row)), lengths_to_offsets(np.bincount(row)))


def _build_grid(num_axes: int, dims: int, cells: float) -> list[np.ndarray]:
    """Return per-axis bin edges for about ``cells`` cells, balanced for random unit vectors."""
    slabs = [1] * num_axes
    while math.prod(slabs) < cells and min(slabs) < MAX_SLABS:
        slabs[slabs.index(min(slabs))] += 1
    quantile = NormalDist(sigma=dims**-0.5).inv_cdf
    return [
        np.array([-np.inf, *(quantile(i / n) for i in range(1, n)), np.inf])
        for n in slabs
    ]


def _range_join(
    block: np.ndarray, budget: float, probe_rows: np.ndarray, build_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, build) index pairs within the squared-distance budget."""
    # |p - b|^2 <= budget is equivalent to (p, 1) . (b, -|b|^2 / 2) >= (|p|^2 - budget) / 2.
    half_sq_norms = (block * block).sum(axis=1, keepdims=True) / 2
    left = np.hstack([block, np.ones_like(half_sq_norms)])
    right = np.hstack([block, -half_sq_norms])[build_rows].T.copy()
    thresholds = half_sq_norms - budget / 2 - ROUNDING_TOLERANCE
    step = PAIR_BATCH_SIZE // (len(build_rows) + 1) + 1
    matches = []
    num_buffered = 0
    for start in range(0, len(probe_rows) if len(build_rows) else 0, step):
        rows = probe_rows[start : start + step]
        matches.append(
            np.flatnonzero(left[rows] @ right >= thresholds[rows])
            + start * len(build_rows)
        )
        num_buffered += len(matches[-1])
        if num_buffered >= PAIR_BATCH_SIZE // 4 or start + step >= len(probe_rows):
            probe_idx, build_idx = np.divmod(np.concatenate(matches), len(build_rows))
            yield probe_rows[probe_idx], build_rows[build_idx]
            matches, num_buffered = [], 0


def _link_tile(tile: pa.RecordBatch, join: SimilarityJoinConfig) -> list:
    tile = tile.sort_by([("leader", "ascending"), ("digest", "ascending")])
    vectors = _to_scaled_matrix(tile["embedding"])
    tile_block_id = tile["block"][0].as_py()
    blocks = join.blocks(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    members, in_home_cell, cluster_ids = (
        np.array(tile[name]) for name in ("members", "at_home", "crowd")
    )
    link_counts, roots = np.zeros(len(tile), np.int64), np.arange(len(tile))
    sides = np.flatnonzero(tile["visits"]), np.flatnonzero(tile["hosts"])
    for left, right in _range_join(*blocks[tile_block_id], *sides):
        # Vectors with the same home cell probe each other, so count each pair only once.
        mask = (left < right) | ~in_home_cell[left]
        mask &= (cluster_ids[left] != cluster_ids[right]) | (
            cluster_ids[left] == NO_CLUSTER
        )
        for block_id, (block, budget) in enumerate(blocks[: tile_block_id + 1]):
            left, right = left[mask], right[mask]
            in_range = ((block[left] - block[right]) ** 2).sum(axis=1) <= budget
            mask = in_range == (block_id == tile_block_id)
        cosines = np.vecdot(vectors[left], vectors[right]) / (
            norms[left] * norms[right]
        )
        is_linked = mask & (cosines >= join.min_cosine)
        left, right = left[is_linked], right[is_linked]
        np.add.at(link_counts, left, members[right])
        np.add.at(link_counts, right, members[left])
        roots = _union_components(roots, left, right)
    leaders = np.array(tile["leader"])
    digests = np.array(tile["digest"])
    return [
        column[link_counts > 0]
        for column in (leaders, digests, link_counts, leaders[roots])
    ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each index pair using union-find with full path compression."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
