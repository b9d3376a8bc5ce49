"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets two small collections of half keys, and each (left, right) pair forms the key of
one hash table. This builds 784 tables of eight minhashes from only 224 minhashes, versus 6,272 for
standard banding (Christiani, "Fast Locality-Sensitive Hashing Frameworks", SISAP 2019).

Documents that share a bucket are candidates. Each candidate pair is verified on the full shingle
sets, pruned by an exact bound, or already connected. The pairs are never materialized:

1. Deduplicate identical shingle sets.
2. Compare each document with its pivot, the most frequent leader (minimum id) of its buckets. This
   connects near-duplicate clusters of any size in linear time.
3. Verify buckets that still span multiple components exactly, in tiles of bounded size.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    lit,
    octet_length,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from flowsieve.llm.arrays import (
    expand_segments,
    from_lists,
    hash_columns,
    hash_slices,
    lengths_to_offsets,
    segment_sums,
    to_lists,
)
from flowsieve.llm.components import connected_components, with_component
from flowsieve.llm.joins import (
    count_groups,
    filter_by_keys,
    join_groups,
    tiled_self_join,
    materialize_narrow,
)
from flowsieve.llm.texts import (
    block_slices,
    select_id_and_text,
    map_blocks,
    split_words,
    unique_column_name,
)
from flowsieve.runtime import materialize, get_parallelism

MIN_TILE_ROWS = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. The left and right collections each have ``halves`` keys of
    ``hashes_per_half`` minhashes. A task compares two blocks of about ``tile_bytes`` of text each;
    the tile size does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    halves: int = 28
    hashes_per_half: int = 4
    tile_bytes: int = 4 << 20
    seed: int = 42

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair shares a bucket (99.9999% at 0.8 by default)."""
        return (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2


def near_duplicates(
    docs: DataFrame, banding: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Only
    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle. Rows with no
    words or a null id are never linked and are kept. Rows that share an id are treated as one
    document, linked through any of their texts.
    """
    docs = select_id_and_text(docs)
    schema = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    signatures = materialize(
        map_blocks(docs, partial(_compute_signatures, banding=banding), schema)
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    leader = F.min("doc_id").alias("leader")
    half_keys = first("halves").alias("halves")
    unique_sets = materialize_narrow(
        count_groups(signatures.filter(is_linkable), ["digest"], leader, half_keys)
    )

    shared_keys = _find_shared_half_keys(
        unique_sets.select(col("leader").alias("doc_id"), "halves")
    )
    pivots = _select_pivots(shared_keys)
    candidates = filter_by_keys(docs, col("doc_id"), pivots.select("doc_id")).distinct()
    candidates = materialize(candidates.join(shared_keys.hint("merge"), "doc_id"))
    components = connected_components(_links_to_pivots(candidates, pivots, banding))
    remaining_edges = _remaining_links(
        with_component(candidates, "doc_id", components), banding
    )

    clusters = with_component(
        unique_sets.select("digest", "members", "leader"), "leader", components
    )
    clusters = clusters.withColumnRenamed("component", "part")
    clusters = with_component(clusters, "part", connected_components(remaining_edges))
    rows = signatures.drop("halves")
    labelled = join_groups(
        rows.filter(is_linkable), materialize_narrow(clusters), ["digest"], "doc_id"
    )
    singletons = rows.filter(~is_linkable).withColumn("component", col("doc_id"))
    return labelled.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, banding: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null
    id are kept.
    """
    keep_flags = count_groups(
        near_duplicates(docs, banding), ["doc_id"], F.min("kept").alias("kept")
    )
    affected = materialize_narrow(
        keep_flags.filter(~col("kept") | (col("members") > 1))
    )
    unaffected_rows = filter_by_keys(
        docs, col("doc_id"), affected.select("doc_id"), "anti"
    )
    duplicate_id_rows = filter_by_keys(
        docs, col("doc_id"), affected.filter("kept").select("doc_id")
    )
    rank_col = unique_column_name(docs, "copy")
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    deduplicated = duplicate_id_rows.withColumn(
        rank_col, row_number().over(window)
    ).filter(col(rank_col) == 1)
    return unaffected_rows.union(deduplicated.drop(rank_col))


def _find_shared_half_keys(signatures: DataFrame) -> DataFrame:
    """Collect the half keys each shingle set shares with another into ``lefts`` and ``rights``.

    A table key can only collide if both halves do, so most sets never generate any table keys.
    """
    half_keys = signatures.select("doc_id", explode("halves").alias("half"))
    shared_keys = materialize_narrow(
        count_groups(half_keys, ["half"]).filter(col("members") > 1)
    )
    is_left = col("half") % 2 == 0
    keys_by_doc = (
        join_groups(half_keys, shared_keys, ["half"], "doc_id")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
        )
    )
    return materialize_narrow(
        keys_by_doc.filter((size("lefts") > 0) & (size("rights") > 0))
    )


def _select_pivots(shared_keys: DataFrame) -> DataFrame:
    """Assign each colliding set a ``pivot``: its most frequent bucket leader other than itself."""
    doc_buckets = (
        shared_keys.withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select("doc_id", xxhash64("left", "right").alias("bucket"))
    )
    buckets = count_groups(doc_buckets, ["bucket"], F.min("doc_id").alias("leader"))
    buckets = materialize_narrow(buckets.filter(col("members") > 1))
    leader_counts = count_groups(
        join_groups(doc_buckets, buckets, ["bucket"], "doc_id"), ["doc_id", "leader"]
    )
    sort_key = struct((-col("members")).alias("rank"), "leader")
    top_leader = F.min(when(col("leader") != col("doc_id"), sort_key))["leader"]
    return materialize_narrow(
        leader_counts.groupBy("doc_id").agg(top_leader.alias("pivot"))
    )


def _links_to_pivots(
    candidates: DataFrame, pivots: DataFrame, banding: MinHashConfig
) -> DataFrame:
    member_rows = pivots.filter(col("pivot").isNotNull()).toDF("doc_id", "group")
    pivot_rows = member_rows.select(col("group").alias("doc_id"), "group").distinct()
    is_pivot = col("doc_id") == col("group")
    rows = member_rows.union(pivot_rows).join(candidates.hint("merge"), "doc_id")
    roles = {"visits": is_pivot, "hosts": ~is_pivot, "component": col("doc_id")}
    rows = rows.withColumns(roles).withColumn(
        "elsewhere", array().cast("array<bigint>")
    )
    return _verify_candidates(rows, banding)


def _remaining_links(candidates: DataFrame, banding: MinHashConfig) -> DataFrame:
    """Find edges between components whose documents share a bucket.

    All buckets with the same left half key are processed as one group. Members of its largest
    component are only on the build side (``hosts``), which avoids comparing a large cluster with
    itself because of a few outliers. A pair that shares several left half keys is compared only
    under the smallest; ``elsewhere`` lists the smaller keys so that other groups skip the pair.
    """
    members = materialize_narrow(
        candidates.select("doc_id", "component", explode("lefts").alias("group"))
    )
    unresolved_ids = _filter_multi_component_groups(members).select("doc_id").distinct()
    eligible_ids = _filter_by_overlap_bound(
        candidates.join(unresolved_ids.hint("merge"), "doc_id", "semi"), banding
    )
    members = materialize_narrow(
        members.join(eligible_ids.hint("merge"), "doc_id", "semi")
    )
    rows = _filter_multi_component_groups(members).join(
        candidates.drop("component").hint("merge"), "doc_id"
    )
    roles = {"visits": col("component") != col("largest"), "hosts": lit(True)}
    smaller_left_keys = F.filter("lefts", lambda left: left < col("group"))
    rows = rows.withColumns(roles).withColumn("elsewhere", smaller_left_keys)
    return _verify_candidates(rows, banding)


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep members of multi-component groups and add each group's ``largest`` component."""
    group_stats = (
        count_groups(members, ["group", "component"])
        .groupBy("group")
        .agg(
            F.sum("members").alias("members"),
            F.max(struct("members", "component"))["component"].alias("largest"),
            count("*").alias("components"),
        )
    )
    multi_component = materialize_narrow(
        group_stats.filter(col("components") > 1).drop("components")
    )
    return join_groups(members, multi_component, ["group"], "doc_id")


def _filter_by_overlap_bound(
    candidates: DataFrame, banding: MinHashConfig
) -> DataFrame:
    """Return the ids of documents that share enough shingles with the union of all the others.

    This exact bound prunes documents that collide only through common boilerplate, in linear time.
    """

    def explode_shingles(block: pa.RecordBatch) -> list:
        shingles, offsets = _shingle_sets(block["text"], banding)
        rows, _ = expand_segments(np.diff(offsets))
        return [
            shingles.view(np.int64),
            block["owner"].take(rows),
            np.diff(offsets)[rows],
        ]

    texts = candidates.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("owner")
    )
    shingles = map_blocks(
        texts, explode_shingles, "shingle bigint, owner bigint, size bigint"
    )
    owner_aggs = (F.min(column).alias(column) for column in ("owner", "size"))
    unshared_shingles = count_groups(shingles, ["shingle"], *owner_aggs).filter(
        col("members") == 1
    )
    below_threshold = 100 * (col("size") - col("members")) < banding.min_percent * col(
        "size"
    )
    pruned = count_groups(unshared_shingles, ["owner", "size"]).filter(below_threshold)
    return texts.join(pruned.hint("merge"), "owner", "anti").select("doc_id")


def _verify_candidates(candidates: DataFrame, banding: MinHashConfig) -> DataFrame:
    """Verify candidates in tiles, capping each side near ``tile_bytes`` or one task's row share."""
    payload_columns = ["doc_id", "component", "elsewhere", "rights", "text"]
    candidates = materialize(
        candidates.select("group", "visits", "hosts", *payload_columns)
    )
    tile_rows = max(
        candidates.count() / get_parallelism(candidates.sparkSession), MIN_TILE_ROWS
    )
    row_bytes = octet_length("text") + 8 * banding.halves
    row_weight = greatest(row_bytes / banding.tile_bytes, lit(1 / tile_rows))
    process_tile = partial(_link_tile, banding=banding)
    return tiled_self_join(
        candidates, "doc_id", row_weight, process_tile, "node bigint, component bigint"
    )


def _shingle_sets(
    texts: pa.Array, banding: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - banding.shingle_words + 1, word_counts > 0
    )
    rows, positions = expand_segments(shingle_counts)
    starts = words.offsets[rows] + positions
    ends = np.minimum(starts + banding.shingle_words, words.offsets[rows + 1])
    shingles = hash_slices(words.hashes, starts, ends)
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], lengths_to_offsets(
        np.bincount(rows[is_first], minlength=len(texts))
    )


def _compute_signatures(block: pa.RecordBatch, banding: MinHashConfig) -> list:
    """Compute each shingle set's size, digest and half keys (even for left, odd for right)."""
    shingles, offsets = _shingle_sets(block["text"], banding)
    sizes = np.diff(offsets)
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    shape = (2 * banding.halves, banding.hashes_per_half, 2)
    permutations = np.random.default_rng(banding.seed).integers(
        2**32, size=shape, dtype=np.uint32
    )
    half_keys = np.zeros((len(block), 2 * banding.halves), np.uint64)
    for index, coefficients in enumerate(permutations):
        minhashes = [
            np.minimum.reduceat((values ^ b) * (a | 1), starts) for a, b in coefficients
        ]
        half_keys[sizes > 0, index] = (
            hash_columns(*minhashes, seed=index) << 1 | index % 2
        )
    digests = [
        hashlib.sha256(hashes).digest()[:16]
        for hashes in np.split(shingles, offsets[1:-1])
    ]
    key_lists = to_lists(
        half_keys.view(np.int64).ravel(), np.arange(len(block) + 1) * half_keys.shape[1]
    )
    return [block["doc_id"], sizes, digests, key_lists]


class _ShingleSets:
    """Sets of hashes stored in a flat array for one-to-many intersection counts."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        distinct, self._codes = np.unique(values, return_inverse=True)
        self._offsets = offsets
        self._marked = np.zeros(len(distinct), bool)

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each set in ``other_rows``."""
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        starts = self._offsets[other_rows]
        ends = self._offsets[other_rows + 1]
        offsets = lengths_to_offsets(ends - starts)
        indices = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(
            offsets[-1]
        )
        self._marked[row_codes] = True
        is_shared = self._marked[self._codes[indices]]
        self._marked[row_codes] = False
        return segment_sums(is_shared, offsets, np.int64)


def _link_tile(tile: pa.RecordBatch, banding: MinHashConfig) -> list:
    """Verify a tile's candidates on full shingle sets and return one edge per merged component."""
    blocks = [
        _shingle_sets(tile["text"][rows], banding)
        for rows in block_slices(tile["text"])
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in blocks])
    shingles = _ShingleSets(
        np.concatenate([hashes for hashes, _ in blocks]), lengths_to_offsets(sizes)
    )
    smaller_left_keys, right_keys = (
        _ShingleSets(*from_lists(tile[name])) for name in ("elsewhere", "rights")
    )
    is_build_side = np.array(tile["hosts"])
    components = np.array(tile["component"])
    src_ids, dst_ids = [], []
    for row in np.flatnonzero(tile["visits"]):
        candidates = np.flatnonzero(is_build_side & (components != components[row]))
        candidates = candidates[smaller_left_keys.shared(row, candidates) == 0]
        candidates = candidates[right_keys.shared(row, candidates) > 0]
        overlap = shingles.shared(row, candidates)
        is_similar = 100 * overlap >= banding.min_percent * (
            sizes[row] + sizes[candidates] - overlap
        )
        if is_similar.any():
            matched_components = np.unique(components[candidates[is_similar]])
            components[np.isin(components, matched_components)] = components[row]
            src_ids += matched_components.tolist()
            dst_ids += [components[row]] * len(matched_components)
    return [src_ids, dst_ids]
