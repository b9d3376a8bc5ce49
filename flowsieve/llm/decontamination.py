"""Detect exact and approximate copies of benchmark items in documents.

Items are bucketed into size classes, and documents are scanned with overlapping windows of each
class's size. Windows are CGK-embedded and hashed by bit sampling, using enough independent walks to
reach the target recall. Items are indexed at every character offset, so a copy need not align with
a window. Each LSH collision identifies a candidate span, which is verified by exact edit distance.

The index is a distributed table, so the benchmark may be large. Only size-bounded Bloom filters are
sent to the tasks, where they drop nearly all non-matching keys before the join.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from flowsieve.llm.cgk import WINDOW_SIZES, WindowConfig, calibrate, compute_lsh_keys
from flowsieve.llm.joins import count_groups, filter_by_keys, join_groups
from flowsieve.llm.texts import select_id_and_text, map_blocks, sanitize_text
from flowsieve.runtime import materialize

log = logging.getLogger(__name__)

IGNORED_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
QGRAM_LENGTH = 5
INDEX_BLOCK_BYTES = 1 << 14
PROBE_BLOCK_BYTES = 1 << 21
# A Bloom filter uses at least 32 bits per key, up to a maximum size of 2^28 bits (32 MiB).
FILTER_BITS_PER_KEY = 32
MAX_FILTER_ORDER = 28
MAX_FILTER_KEYS = 1 << 24
# Odd multipliers, one per Bloom filter hash function.
BLOOM_HASH_MULTIPLIERS = (1, 0x2C1B3C6D, 0x297A2D39, 0x7FEB352D, 0x31848BAB)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Edit distance threshold and recall target for leak detection.

    A leak is a document span that matches a whole item within ``max_edit_percent`` edits per 100
    characters. Exact copies are always found. Copies at the edit limit are found with probability
    ``target_recall``, as measured in trials on the shortest length of each size class.
    """

    max_edit_percent: int = 10
    target_recall: float = 0.9


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the detected ``leaks`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``leaks`` lists each matched ``item_id``
    with its minimum edit distance, ``edits``. Texts are case-folded and stripped of ASCII
    whitespace and punctuation before comparison. Items that are null or shorter than
    ``WINDOW_SIZES[0]`` characters after normalization are no evidence of a leak and never match.
    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    rows = select_id_and_text(docs).select("doc_id", _row_key().alias("row"))
    leak = struct("item_id", "edits")
    leaks = (
        _find_leak_matches(docs, benchmark, config)
        .groupBy("row")
        .agg(collect_list(leak).alias("leaks"))
    )
    return rows.join(leaks.hint("merge"), "row", "left").select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(sort_array("leaks"), array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    contaminated_keys = materialize(
        _find_leak_matches(docs, benchmark, config).select("row").distinct()
    )
    return filter_by_keys(docs, _row_key(), contaminated_keys, "anti")


def normalize_text(text: str) -> str:
    """Case-fold the text and remove non-alphanumeric ASCII characters."""
    return text.casefold().encode().translate(None, IGNORED_BYTES).decode()


def edits_within(item: str, text: str, allowed: int) -> int | None:
    """Return ``substring_edit_distance`` if it is at most ``allowed``, otherwise None."""
    if item in text:
        return 0
    # Each edit changes at most one non-overlapping q-gram, which rejects most candidates early.
    qgrams = (
        item[start : start + QGRAM_LENGTH]
        for start in range(0, len(item), QGRAM_LENGTH)
    )
    if sum(qgram not in text for qgram in qgrams) > allowed:
        return None
    edits = substring_edit_distance(item, text)
    return edits if edits <= allowed else None


def substring_edit_distance(item: str, text: str) -> int:
    """Return the minimum edit distance between ``item`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (JACM 1999), with each bit vector spanning a whole DP column.
    ``vp``/``vn`` and ``hp``/``hn`` mark the positive/negative vertical and horizontal deltas, and
    ``d0`` marks the zero diagonal deltas.
    """
    char_masks = {}
    full_mask = (1 << len(item)) - 1
    last_bit = 1 << len(item) - 1
    for position, character in enumerate(item):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    vp, vn = full_mask, 0
    edits = min_edits = len(item)
    for character in text:
        match_mask = char_masks.get(character, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        if hp & last_bit:
            edits += 1
        elif hn & last_bit:
            edits -= 1
            min_edits = min(min_edits, edits)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return min_edits


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), sanitize_text())


def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the ``row`` key, ``item_id`` and ``edits`` of every detected leak."""
    docs = docs.select(_row_key().alias("row"), sanitize_text())
    items = _prepare_benchmark_items(benchmark, config)
    classes = _calibrate_size_classes(items, config)
    build_index = partial(_index_block, classes=classes)
    schema = "key bigint, item bigint, shift bigint"
    index = materialize(
        map_blocks(items, build_index, schema, INDEX_BLOCK_BYTES).distinct()
    )

    probes = _find_candidate_keys(docs, index, classes)
    postings = index.groupBy("key").agg(
        collect_list(struct("item", "shift")).alias("entries")
    )
    matched_keys = materialize(
        count_groups(probes, ["key"]).join(postings.hint("merge"), "key")
    )
    matched_probes = join_groups(probes, matched_keys, ["key"], "row")
    collisions = matched_probes.select("row", "place", inline("entries"))
    start = (col("place") - col("shift")).alias("start")
    return _verify_collisions(
        materialize(collisions.select("row", "item", start).distinct()), docs, items
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each ``item`` key with its normalized text, ``window`` size and ``allowed`` edits."""
    length = F.length("text")
    items = benchmark.select(
        "item_id", _normalize_text_column(sanitize_text()).alias("text")
    ).distinct()
    derived_columns = {
        "item": xxhash64("item_id", "text"),
        "window": greatest(*(when(length >= size, size) for size in WINDOW_SIZES)),
        "allowed": floor(length.cast("bigint") * config.max_edit_percent / 100),
    }
    return materialize(
        items.withColumns(derived_columns).filter(col("window").isNotNull())
    )


def _normalize_text_column(text: Column | str) -> Column:
    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array((normalize_text(text.as_py()) for text in texts), pa.string())

    return normalize_texts(text)


def _calibrate_size_classes(
    items: DataFrame, config: LeakSearchConfig
) -> list[WindowConfig]:
    classes = []
    for size, min_length in sorted(
        items.groupBy("window").agg(F.min(F.length("text"))).collect()
    ):
        length = min(min_length, 2 * size)
        edits = length * config.max_edit_percent // 100
        window_config, recall = calibrate(size, length, edits, config.target_recall)
        if recall < config.target_recall:
            log.warning(
                "Items of %d characters reach a recall of only %.2f", length, recall
            )
        classes.append(window_config)
    return classes


def _index_block(block: pa.RecordBatch, classes: Sequence[WindowConfig]) -> list:
    entries = []
    for window_config in classes:
        class_items = block.filter(np.array(block["window"]) == window_config.size)
        for walk in range(window_config.walks):
            keys, rows, shifts = compute_lsh_keys(
                class_items["text"].to_pylist(), window_config, walk, stride=1
            )
            entries.append(
                np.array([keys, np.array(class_items["item"])[rows], shifts])
            )
    return list(np.hstack(entries))


def _find_candidate_keys(
    docs: DataFrame, index: DataFrame, classes: Sequence[WindowConfig]
) -> DataFrame:
    """Return document LSH keys that may be in the index, using one pass per Bloom filter shard."""
    num_shards = index.count() // MAX_FILTER_KEYS + 1
    candidates = []
    for shard in range(num_shards):
        bloom = _build_bloom_filter(
            index.filter(pmod(xxhash64("key"), lit(num_shards)) == shard)
        )
        probe = partial(_probe_block, classes=classes, bloom=bloom)
        candidates.append(
            map_blocks(docs, probe, "key long, row long, place long", PROBE_BLOCK_BYTES)
        )
    return materialize(reduce(DataFrame.union, candidates))


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a power-of-two-sized Bloom filter over the low 32 bits of the index keys."""
    log2_size = min(
        (64 + index.count() * FILTER_BITS_PER_KEY).bit_length(), MAX_FILTER_ORDER
    )
    low_bits = col("key") % 2**32
    bits = array(
        *(
            shiftright(low_bits * factor % 2**32, 32 - log2_size)
            for factor in BLOOM_HASH_MULTIPLIERS
        )
    )
    words = (
        index.select(explode(bits).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(1 << log2_size - 6, "<i8")
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom.view(np.uint8)


def _query_bloom_filter(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the positions of the keys that may be in the index."""
    shift = 33 - (8 * len(bloom)).bit_length()

    def is_set(hashes: np.ndarray) -> np.ndarray:
        bits = hashes >> shift
        return (bloom.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1).view(bool)

    candidates = np.flatnonzero(is_set(keys))
    return candidates[
        is_set(
            np.array(BLOOM_HASH_MULTIPLIERS[1:], np.uint32)[:, None] * keys[candidates]
        ).all(axis=0)
    ]


def _probe_block(
    block: pa.RecordBatch, classes: Sequence[WindowConfig], bloom: np.ndarray
) -> list:
    texts = [normalize_text(text) for text in block["text"].to_pylist()]
    candidates = [np.zeros((3, 0), np.int64)]
    for window_config in classes:
        for walk in range(window_config.walks):
            key_filter = partial(_query_bloom_filter, bloom=bloom)
            candidates.append(
                np.array(
                    compute_lsh_keys(
                        texts, window_config, walk, window_config.stride, key_filter
                    )
                )
            )
    keys, rows, offsets = np.hstack(candidates)
    return [keys, block["row"].take(rows), offsets]


def _verify_collisions(
    collisions: DataFrame, docs: DataFrame, items: DataFrame
) -> DataFrame:
    """Verify each candidate span by edit distance, padding both sides by the allowed edits."""

    @arrow_udf("bigint")
    def compute_distances(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(edits_within, *(column.to_pylist() for column in columns)), pa.int64()
        )

    candidate_docs = filter_by_keys(
        docs, col("row"), materialize(collisions.select("row").distinct())
    )
    candidate_docs = candidate_docs.dropDuplicates(["row"]).select(
        "row", _normalize_text_column("text").alias("document")
    )
    candidate_items = materialize(
        count_groups(collisions, ["item"]).join(items.hint("merge"), "item")
    )
    span_start = greatest(col("start") - col("allowed"), lit(0)) + 1
    span_length = F.length("text") + 2 * col("allowed")
    spans = (
        join_groups(collisions, candidate_items, ["item"], "row")
        .join(candidate_docs.hint("merge"), "row")
        .withColumn(
            "stretch",
            substring("document", span_start.cast("int"), span_length.cast("int")),
        )
    )
    edits = F.min(compute_distances("text", "stretch", "allowed")).alias("edits")
    return (
        spans.groupBy("row", "item", "item_id")
        .agg(edits)
        .filter(col("edits").isNotNull())
    )
