"""NumPy kernels that each nearest-neighbour search task runs on its block of points."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from flowsieve.kernels.vectors import to_matrix

CLUSTERING_PASSES = 5
# Pairs compared per chunk, sized so that the distance matrix fits in the CPU cache.
CHUNK_PAIRS = 2**18
# Points copied per chunk, regardless of how many partitions each is replicated to.
CHUNK_ROWS = 2_048
# Approximate number of points per leaf of a block. Leaves are searched by brute force.
LEAF_ROWS = 512
SAMPLE_ROWS_PER_LEAF = 32
# Error bound for squared distances computed by matrix product, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-12
# Sentinel for an unbounded radius that can be multiplied by a distance without overflow.
MAX_MAGNITUDE = 1e150

_GROUPS_PER_NEIGHBOUR = 32
_PAIRS_SCHEMA = pa.schema(
    {"row_id": pa.int64(), "neighbour_row_id": pa.int64(), "distance": pa.float64()}
)


def _squared_distances(points: np.ndarray, targets: np.ndarray):
    """Yield the slice, squared distances and rounding error bounds for each chunk of points."""
    origin = targets.mean(axis=0)
    target_sq_norms = np.square(targets - origin).sum(axis=1)
    factors = np.vstack(
        [-2 * (targets - origin).T, np.ones(len(targets)), target_sq_norms]
    )
    max_sq_norm = target_sq_norms.max()
    chunk_rows = max(CHUNK_PAIRS // max(factors.shape), 1)
    for start in range(0, len(points), chunk_rows):
        chunk = slice(start, start + chunk_rows)
        centred = points[chunk] - origin
        sq_norms = np.square(centred).sum(axis=1, keepdims=True)
        sq_distances = np.hstack([centred, sq_norms, np.ones_like(sq_norms)]) @ factors
        yield chunk, sq_distances, ROUNDING_TOLERANCE * (sq_norms + max_sq_norm)


def _kth_smallest_upper_bound(values: np.ndarray, count: int) -> np.ndarray:
    """Return an upper bound on each row's ``count`` smallest values, using group minima for speed."""
    num_groups = _GROUPS_PER_NEIGHBOUR * count
    if values.shape[1] >= 2 * num_groups:
        trimmed_width = values.shape[1] // num_groups * num_groups
        values = (
            values[:, :trimmed_width].reshape(len(values), -1, num_groups).min(axis=1)
        )
    kth = min(count, values.shape[1]) - 1
    return np.partition(values, kth, axis=1)[:, [kth]]


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = _squared_distances(points, centres)
    return np.concatenate(
        [sq_distances.argmin(axis=1) for _, sq_distances, _ in chunks]
    )


def _cluster(points: np.ndarray, count: int) -> np.ndarray:
    """Return at most ``count`` k-means centres. The points must be in random order."""
    centres = points[:count]
    for _ in range(CLUSTERING_PASSES):
        labels = _find_nearest_centres(points, centres)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres


def choose_centres(sample: pa.Table, min_rows: int) -> pa.Table:
    """Cluster a ``cell``'s sample into at most ``parts`` partitions of at least ``min_rows`` rows.

    Each partition's ``cell_rows`` is estimated from its fraction of the sample.
    """
    points = to_matrix(sample.sort_by("draw")["features"])
    centres = _cluster(points, sample["parts"][0].as_py())
    cluster_sizes = np.bincount(
        _find_nearest_centres(points, centres), minlength=len(centres)
    )
    centres = centres[cluster_sizes >= min(min_rows, cluster_sizes.max())]
    fractions = np.bincount(
        _find_nearest_centres(points, centres), minlength=len(centres)
    ) / len(points)
    cell_rows = np.int64(fractions * sample["cell_rows"][0].as_py()) + 1
    columns = [
        sample["cell"][: len(centres)],
        np.arange(len(centres)),
        list(centres),
        cell_rows,
    ]
    return pa.table(columns, names=["cell", "part", "centre", "cell_rows"])


def enclose(part: pa.Table) -> pa.Table:
    """Merge the bounding boxes of a partition's block rows into the ``box`` of its centre row."""
    centre_row = part.filter(part["centre"].is_valid())
    boxes = part["box"].drop_null()
    if not len(boxes):
        return centre_row
    return centre_row.drop_columns("box").append_column(
        "box", [[to_matrix(boxes).max(axis=0)]]
    )


def _bounding_box(points: np.ndarray) -> np.ndarray:
    """Return the negated lower corner and the upper corner, so boxes merge by element-wise max."""
    return np.r_[-points.min(axis=0), points.max(axis=0)]


def _is_box_within_limits(
    points: np.ndarray, limits: np.ndarray, box: np.ndarray
) -> np.ndarray:
    negated_lower, upper = np.split(box, 2)
    return np.linalg.norm(points - points.clip(-negated_lower, upper), axis=1) <= limits


def _iter_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + CHUNK_ROWS] for start in range(0, len(rows), CHUNK_ROWS)
    )


def _pairwise_centre_distances(centres: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(centres - centre, axis=1) for centre in centres])


def _within_radius(
    points: np.ndarray,
    radius: np.ndarray,
    centres: np.ndarray,
    centre_distances: np.ndarray,
) -> np.ndarray:
    """Return a point-by-centre mask of the partitions that may lie within each point's radius.

    A point belongs to the partition with the nearest centre. Any other partition lies beyond the
    hyperplane bisecting the two centres, so the distance to that hyperplane is a lower bound on the
    distance to all of its points.
    """
    probe_mask = np.empty((len(points), len(centres)), dtype=bool)
    for chunk, sq_distances, tolerance in _squared_distances(points, centres):
        nearest = sq_distances.argmin(axis=1)
        excess = sq_distances - sq_distances.min(axis=1, keepdims=True)
        probe_mask[chunk] = (
            excess <= 2 * centre_distances[nearest] * radius[chunk, None] + tolerance
        )
        probe_mask[chunk][np.arange(len(nearest)), nearest] = True
    return probe_mask


def replicate_queries_to_parts(
    batches: Iterable[pa.Table], parts: pa.Table, max_parts: int
) -> Iterator[pa.Table]:
    """Replicate each query to every partition of its cell within its ``radius``.

    An outlier is close to the boundaries of all partitions, so once a partition's ``box`` is known,
    it must also be within the query's ``limit``. A null radius selects only the nearest partition.
    """
    parts = parts.sort_by("part")
    centre_distances = _pairwise_centre_distances(centres := to_matrix(parts["centre"]))
    for queries in batches:
        points = to_matrix(queries["features"])
        probe_mask = _within_radius(
            points, queries["radius"].to_numpy(), centres, centre_distances
        )
        if "box" in parts.column_names:
            limits = queries["limit"].to_numpy()
            for part_mask, box in zip(probe_mask.T, parts["box"].to_numpy()):
                for rows in _iter_chunks(np.flatnonzero(part_mask)):
                    part_mask[rows] = box is not None and _is_box_within_limits(
                        points[rows], limits[rows], box
                    )
        for flat_indices in _iter_chunks(np.flatnonzero(probe_mask)):
            rows, part = np.divmod(flat_indices, len(centres))
            replicated = dict(zip(queries.column_names, queries.take(rows).columns))
            replicated["cell"] = replicated["cell"].to_numpy() * max_parts + part
            replicated["cell_rows"] = parts["cell_rows"].take(part)
            yield pa.table(replicated, schema=queries.schema)


class _NearestNeighbours:
    """Running top-k nearest neighbours for each query. Unfilled slots have a NaN distance."""

    def __init__(self, queries: pa.Table, points: np.ndarray, count: int) -> None:
        self.ids = queries["row_id"].to_numpy()
        self.points = points
        self.count = count
        self.limits = queries["limit"].to_numpy().copy()
        self.distances = np.full((len(points), count), np.nan)
        self.other_ids = np.zeros((len(points), count), np.int64)

    def compare(
        self, query_rows: np.ndarray, candidate_ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Update the nearest neighbours of the given queries with new candidates.

        A matrix product prefilters the candidates. The remaining distances are recomputed from
        coordinate differences, so duplicate points have a distance of exactly 0.
        """
        for chunk, sq_distances, tolerance in _squared_distances(
            self.points[query_rows], candidates
        ):
            chunk_rows = query_rows[chunk]
            is_near = (
                sq_distances <= np.square(self.limits[chunk_rows, None]) + tolerance
            )
            if np.count_nonzero(is_near) > len(chunk_rows):
                is_near &= (
                    sq_distances
                    <= _kth_smallest_upper_bound(sq_distances, self.count + 1)
                    + tolerance
                )
            rows, columns = np.divmod(np.flatnonzero(is_near), len(candidates))
            is_not_self = self.ids[chunk_rows[rows]] != candidate_ids[columns]
            rows = chunk_rows[rows[is_not_self]]
            columns = columns[is_not_self]
            distances = np.linalg.norm(self.points[rows] - candidates[columns], axis=1)
            self._keep(rows, candidate_ids[columns], distances)

    def _keep(
        self, rows: np.ndarray, candidate_ids: np.ndarray, distances: np.ndarray
    ) -> None:
        query_rows = np.unique(rows)
        rows = np.concatenate([rows, query_rows.repeat(self.count)])
        candidate_ids = np.concatenate(
            [candidate_ids, self.other_ids[query_rows].ravel()]
        )
        distances = np.concatenate([distances, self.distances[query_rows].ravel()])
        order = np.lexsort((candidate_ids, distances, rows))
        top_k = order[
            np.searchsorted(rows[order], query_rows)[:, None] + np.arange(self.count)
        ]
        self.other_ids[query_rows], self.distances[query_rows] = (
            candidate_ids[top_k],
            distances[top_k],
        )
        self.limits[query_rows] = np.fmin(
            self.limits[query_rows], self.distances[query_rows, -1]
        )

    def pairs(self) -> pa.Table:
        filled_slots = np.nonzero(~np.isnan(self.distances))
        columns = [
            self.ids[filled_slots[0]],
            self.other_ids[filled_slots],
            self.distances[filled_slots],
        ]
        return pa.table(columns, schema=_PAIRS_SCHEMA)


class _BlockIndex:
    """Spatial index that groups a block's points into leaves by nearest cluster centre."""

    def __init__(self, block: pa.Table) -> None:
        self.ids = block["row_id"].to_numpy()
        self.points = to_matrix(block["features"])
        num_leaves = max(len(block) // LEAF_ROWS, 1)
        sample_rows = np.random.default_rng(0).permutation(len(block))[
            : num_leaves * SAMPLE_ROWS_PER_LEAF
        ]
        centres = _cluster(self.points[sample_rows], num_leaves)
        non_empty = np.unique(labels := _find_nearest_centres(self.points, centres))
        self.centres = centres[non_empty]
        self.gaps = _pairwise_centre_distances(centres[non_empty])
        self.leaves = [np.flatnonzero(labels == leaf) for leaf in non_empty]
        self.boxes = np.array(
            [_bounding_box(self.points[leaf]) for leaf in self.leaves]
        )

    def closest(self, queries: pa.Table, points: np.ndarray, count: int) -> pa.Table:
        """Return up to ``count`` nearest neighbours within each query's ``limit``, in query order.

        The nearest leaf is searched first to tighten the limit for the remaining leaves.
        Self-matches are excluded, and ties are broken by lowest id.
        """
        neighbours = _NearestNeighbours(queries, points, count)
        is_nearest_leaf = _find_nearest_centres(points, self.centres)[
            :, None
        ] == np.arange(len(self.leaves))
        self._visit(neighbours, is_nearest_leaf)
        radius = np.minimum(neighbours.limits, MAX_MAGNITUDE)
        self._visit(
            neighbours,
            _within_radius(points, radius, self.centres, self.gaps) & ~is_nearest_leaf,
        )
        return neighbours.pairs()

    def _visit(self, neighbours: _NearestNeighbours, probe_mask: np.ndarray) -> None:
        for leaf_mask, leaf, box in zip(probe_mask.T, self.leaves, self.boxes):
            for rows in _iter_chunks(np.flatnonzero(leaf_mask)):
                query_rows = rows[
                    _is_box_within_limits(
                        neighbours.points[rows], neighbours.limits[rows], box
                    )
                ]
                if len(query_rows):
                    neighbours.compare(query_rows, self.ids[leaf], self.points[leaf])


def search_other_block(
    batches: Iterable[pa.Table], block: pa.Table, count: int
) -> Iterator[pa.Table]:
    """Yield up to ``count`` nearest neighbours in ``block`` within each query's ``limit``."""
    if len(block):
        index = _BlockIndex(block)
        for queries in batches:
            yield index.closest(queries, to_matrix(queries["features"]), count)


def search_own_block(block: pa.Table, count: int) -> pa.Table:
    """Add each point's nearest neighbours within its block as ``found`` and tighten its ``limit``.

    The first row also stores the block's bounding ``box``.
    """
    index = _BlockIndex(block)
    pairs = index.closest(block, index.points, count).drop_columns("row_id")
    neighbours_per_point = len(pairs) // len(block)
    if neighbours_per_point == count:
        limits = pairs["distance"].to_numpy()[count - 1 :: count]
        block = block.set_column(block.column_names.index("limit"), "limit", [limits])
    entries = pa.StructArray.from_arrays(
        [c.combine_chunks() for c in pairs], pairs.column_names
    )
    neighbours = pa.ListArray.from_arrays(
        np.arange(len(block) + 1) * neighbours_per_point, entries
    )
    boxes = pa.array([index.boxes.max(axis=0)] + [None] * (len(block) - 1))
    return block.append_column("found", neighbours).append_column("box", boxes)
