"""Distributed k-nearest-neighbour search that avoids comparing all pairs.

1. Points are partitioned into cells around cluster centres, with as many levels as the row count
   requires. Oversized cells are split into blocks, so no task holds more than one block.
2. Each point searches its own block. The distance to its k-th neighbour there bounds its search
   radius.
3. It then queries only the other blocks whose cell and bounding box both intersect that radius.

Each query shuffles a copy of the point, and small cells mean many queries. Cells are therefore
large, and each task splits its block further into leaves, which it prunes with the same two tests.

The result is exact. See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using
MapReduce", VLDB 2012.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from flowsieve.functions.draws import (
    DEFAULT_SEED,
    fingerprint,
    random_below,
    random_fraction,
)
from flowsieve.kernels import geometry
from flowsieve.operators.cleaning import union_by_name
from flowsieve.operators.joins import explode_range, salt_join_inputs, join_lookup, meet
from flowsieve.operators.ranking import top_n_per_group
from flowsieve.runtime import materialize, create_local_dataframe, get_parallelism

DEFAULT_NEIGHBOURS = 5

# Fraction of a point's search radius within which other cells are queried. In high dimensions,
# little of a ball lies beyond a plane at half its radius, so the approximate search finds nearly
# all neighbours.
EXACT_RADIUS_FACTOR = 1.0
APPROX_RADIUS_FACTOR = 0.5

_NEIGHBOUR_SCHEMA = "neighbour_row_id bigint, distance double"
_SUBCELL_SCHEMA = "cell bigint, part bigint, centre array<double>, cell_rows bigint"
_BOUNDING_BOX_SCHEMA = "box array<double>"


@dataclass(frozen=True)
class CellSizes:
    """Partition sizes for the search. They affect speed and memory, but not exact results."""

    cell_rows: int = 16_384
    block_rows: int = 65_536
    visitors_per_lane: int = 262_144
    min_parts: int = 16
    max_parts: int = 512
    sample_rows_per_part: int = 32


def _assign_to_subcells(
    points: DataFrame, rows: int, subcells: DataFrame, is_root: bool, sizes: CellSizes
) -> DataFrame:
    """Assign each point to every subcell of its ``cell`` that its ``radius`` intersects."""
    max_parts = sizes.max_parts
    if is_root:
        # The root has at most max_parts subcells. Ship them in the task closure to avoid a shuffle.
        root_subcells = subcells.toArrow()

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for assigned in geometry.replicate_queries_to_parts(
                map(pa.table, batches), root_subcells, max_parts
            ):
                yield from assigned.to_batches()

        return points.mapInArrow(assign_partition, points.schema)

    def assign_group(
        batches: Iterator[pa.Table], group_subcells: pa.Table
    ) -> Iterator[pa.Table]:
        return geometry.replicate_queries_to_parts(
            (batch.drop_columns("lane") for batch in batches), group_subcells, max_parts
        )

    salted_points, salted_subcells = salt_join_inputs(
        points, subcells, "cell", "row_id", sizes.visitors_per_lane, rows
    )
    return materialize(
        meet(
            salted_points,
            salted_subcells,
            ["cell", "lane"],
            assign_group,
            points.schema,
        )
    )


def _build_cell_tree(
    points: DataFrame, rows: int, min_rows: int, sizes: CellSizes
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell`` and estimated ``cell_rows``, and each level's subcells.

    Each cell's centres are fitted on a sample of that cell's points.
    """
    depth = max(math.ceil(math.log(rows / sizes.cell_rows, sizes.max_parts)), 1)
    root_cols = {"cell": lit(0).cast("bigint"), "cell_rows": lit(rows).cast("bigint")}
    assigned = points.withColumns({**root_cols, "radius": lit(None).cast("double")})
    levels = []
    for remaining in range(depth, 0, -1):
        target_fanout = ceil(F.pow(col("cell_rows") / sizes.cell_rows, 1 / remaining))
        min_fanout = 1 if levels else sizes.min_parts
        fanout = least(greatest(target_fanout, lit(min_fanout)), lit(sizes.max_parts))
        sample_key = random_fraction("row_id", f"centres {remaining}", DEFAULT_SEED)
        centres = materialize(
            assigned.filter(
                sample_key * col("cell_rows") < fanout * sizes.sample_rows_per_part
            )
            .select(
                "cell",
                "cell_rows",
                "features",
                fanout.alias("parts"),
                sample_key.alias("draw"),
            )
            .repartition(get_parallelism(points.sparkSession) if levels else 1, "cell")
            .groupBy("cell")
            .applyInArrow(
                lambda sample: geometry.choose_centres(sample, min_rows),
                _SUBCELL_SCHEMA,
            )
        )
        assigned = _assign_to_subcells(assigned, rows, centres, not levels, sizes)
        levels.append(centres)
        if remaining > 1:
            # Use exact counts for cells that are split further, so their samples cannot be empty.
            assigned = materialize(assigned.drop("cell_rows"))
            cell_counts = assigned.groupBy("cell").agg(F.count("*").alias("cell_rows"))
            assigned = join_lookup(
                assigned, cell_counts, "cell", centres.count(), spread_by="row_id"
            )
    return assigned.drop("radius"), levels


def _with_bounding_boxes(
    subcells: DataFrame, local_results: DataFrame, levels_below: int, max_parts: int
) -> DataFrame:
    """Add the bounding ``box`` of its points to each subcell of one level."""
    ancestor = f"cell div {max_parts**levels_below}"
    block_boxes = local_results.filter(col("box").isNotNull()).selectExpr(
        f"{ancestor} div {max_parts} as cell",
        f"{ancestor} % {max_parts} as part",
        "box",
    )
    grouped = union_by_name([subcells, block_boxes]).groupBy("cell", "part")
    return grouped.applyInArrow(
        geometry.enclose, f"{_SUBCELL_SCHEMA}, {_BOUNDING_BOX_SCHEMA}"
    )


def _find_candidate_pairs(
    points: DataFrame, rows: int, count: int, reach: float, sizes: CellSizes
) -> DataFrame:
    """Return candidate pairs that include each point's ``count`` nearest neighbours."""
    assigned, levels = _build_cell_tree(points, rows, count + 1, sizes)
    block_count = ceil(col("cell_rows") / sizes.block_rows)
    block_id = random_below(block_count, "row_id", "block", DEFAULT_SEED)
    assigned = assigned.withColumns({"block": block_id, "limit": lit(math.inf)})
    local_results = materialize(
        assigned.repartition(get_parallelism(points.sparkSession), "cell", "block")
        .groupBy("cell", "block")
        .applyInArrow(
            lambda block: geometry.search_own_block(block, count),
            f"{assigned.schema.toNullable().toDDL()}, found array<struct<{_NEIGHBOUR_SCHEMA}>>, {_BOUNDING_BOX_SCHEMA}",
        )
    )

    queries = local_results.filter(col("limit") > 0).select(
        "row_id",
        "features",
        "limit",
        "cell_rows",
        struct("cell", "block").alias("home"),
        lit(0).cast("bigint").alias("cell"),
        least(col("limit") * reach, lit(geometry.MAX_MAGNITUDE)).alias("radius"),
    )
    for depth, subcells in enumerate(levels, start=1):
        subcell_boxes = _with_bounding_boxes(
            subcells, local_results, len(levels) - depth, sizes.max_parts
        )
        queries = _assign_to_subcells(queries, rows, subcell_boxes, depth == 1, sizes)

    references = local_results.select("cell", "block", "row_id", "features")
    queries, references = salt_join_inputs(
        queries, references, "cell", "row_id", sizes.visitors_per_lane, rows
    )
    queries = (
        queries.withColumn("block", explode_range(block_count))
        .filter((col("cell") != col("home.cell")) | (col("block") != col("home.block")))
        .select("cell", "block", "lane", "row_id", "features", "limit")
    )
    cross_block_pairs = meet(
        queries,
        references,
        ["cell", "block", "lane"],
        lambda query_batches, block: geometry.search_other_block(
            query_batches, block, count
        ),
        StructType.fromDDL(f"row_id bigint, {_NEIGHBOUR_SCHEMA}"),
    )
    return local_results.select("row_id", inline("found")).unionByName(
        cross_block_pairs
    )


def find_nearest_neighbours(
    points: DataFrame,
    count: int = DEFAULT_NEIGHBOURS,
    reach: float = EXACT_RADIUS_FACTOR,
    sizes: CellSizes = CellSizes(),
) -> DataFrame:
    """Find up to ``count`` nearest other points for each ``row_id``, by Euclidean distance.

    ``points`` holds finite ``features`` arrays; it is read twice and should be materialized. The
    result has ``row_id``, a 1-based rank ``place``, ``neighbour_row_id`` and ``distance``. A
    ``reach`` below 1 makes the search approximate: a few neighbours may be slightly farther than
    the true ones, but the reported distances are always exact.

    At most ``count + 1`` duplicates of any point are searched. That is enough for every other
    point, and the excess duplicates take their neighbours from the retained ones, at distance 0.
    """
    points = points.select(
        "row_id", "features", fingerprint("features").alias("fingerprint")
    )
    search_points = materialize(
        top_n_per_group(points, ["fingerprint"], ["row_id"], count + 1)
    )
    rows = search_points.count()
    if rows < 2:
        return create_local_dataframe(
            points.sparkSession, [], f"row_id bigint, place int, {_NEIGHBOUR_SCHEMA}"
        )

    pairs = _find_candidate_pairs(
        search_points.select("row_id", "features"), rows, count, reach, sizes
    )
    nearest = top_n_per_group(
        pairs, ["row_id"], ["distance", "neighbour_row_id"], count
    )

    retained_duplicates = (
        search_points.groupBy("fingerprint")
        .agg(sort_array(collect_list("row_id")).alias("ids"))
        .filter(size("ids") > count)
    )
    excess_duplicate_pairs = (
        join_lookup(
            points,
            retained_duplicates,
            "fingerprint",
            rows // (count + 1),
            spread_by="row_id",
        )
        .filter(col("row_id") > array_max("ids"))
        .select(
            "row_id",
            posexplode(F.slice("ids", 1, count)).alias("index", "neighbour_row_id"),
        )
        .withColumns({"place": col("index") + 1, "distance": lit(0.0)})
    )
    columns = ["row_id", "place", "neighbour_row_id", "distance"]
    return nearest.select(columns).unionByName(excess_duplicate_pairs.select(columns))
