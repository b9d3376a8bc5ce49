"""Passage-level deduplication using a sliding window of sentences.

A span starts at every sentence. All spans in the corpus are hashed and joined. A span's first
occurrence is the earliest one in the document with the smallest id, and sentences covered by any
other occurrence are removed. Only hashes and ids are shuffled for the global join.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from flowsieve.llm.arrays import (
    expand_segments,
    from_lists,
    hash_columns,
    hash_slices,
    lengths_to_offsets,
    segment_sums,
)
from flowsieve.llm.joins import count_groups, join_groups
from flowsieve.llm.texts import select_id_and_text, map_blocks, split_words, utf8_bytes
from flowsieve.runtime import materialize

SENTENCE_TERMINATORS = b".!?"

CLEANED_SCHEMA = (
    "doc_id bigint, text string, n_sentences bigint, removed_sentences bigint, "
    "n_words bigint, removed_words bigint"
)


@dataclass(frozen=True)
class SpanRule:
    """Span length settings. A span normally covers ``sentences`` consecutive sentences.

    It is extended until it has ``min_words`` words, since short phrases repeat by chance, and ends
    early once it has ``enough_words``, so that passages of long sentences are also detected.
    Sentences longer than ``enough_words`` are split after each word that has more bytes than its
    two neighbours on either side, so that unpunctuated text also produces spans.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans, returning each row's ``doc_id``, cleaned ``text``, and original and
    removed counts (``n_sentences``, ``removed_sentences``, ``n_words``, ``removed_words``).

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``. Sentences match if
    their words match. A sentence is removed along with its trailing whitespace, and all other text
    is unchanged. Rows that share an id are not deduplicated against each other. A row with a null
    id is deduplicated only against itself.
    """
    docs = select_id_and_text(docs)
    join_keys = ["span", "check"]
    spans = map_blocks(
        docs.filter(col("doc_id").isNotNull()),
        partial(_distinct_spans, rule=rule),
        "span bigint, check int, doc_id bigint",
    )
    repeated_spans = count_groups(spans, join_keys, F.min("doc_id").alias("first_id"))
    repeated_spans = materialize(repeated_spans.filter(col("members") > 1))
    duplicates_by_doc = (
        join_groups(spans, repeated_spans, join_keys, "doc_id")
        .filter(col("doc_id") > col("first_id"))
        .groupBy("doc_id")
        .agg(collect_set("span").alias("seen_before"))
    )
    annotated_docs = docs.join(duplicates_by_doc.hint("merge"), "doc_id", "left")
    return map_blocks(annotated_docs, partial(_clean_block, rule=rule), CLEANED_SCHEMA)


class Sentences(NamedTuple):
    """Hashes, start byte offsets and word counts of a block's sentences, with per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """A block's spans as sentence ranges. ``is_first`` flags first occurrences within a text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    is_first: np.ndarray


def _split_sentences(texts: pa.Array, rule: SpanRule) -> Sentences:
    (data, _), words = utf8_bytes(texts), split_words(texts)
    is_boundary = np.concatenate(
        [[True], np.isin(data[words.ends - 1], list(SENTENCE_TERMINATORS))]
    )
    is_boundary[words.offsets] = True
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_boundary[
        _run_on_breaks(np.flatnonzero(is_boundary), words.ends - words.starts, rule)
    ] = True
    bounds = np.flatnonzero(is_boundary)
    hashes = hash_slices(words.hashes, bounds[:-1], bounds[1:])
    offsets = np.searchsorted(bounds, words.offsets)
    return Sentences(hashes, words.starts[bounds[:-1]], np.diff(bounds), offsets)


def _run_on_breaks(
    bounds: np.ndarray, word_lengths: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the word indices at which to split run-on sentences.

    Split points are content-defined, so they do not depend on where the sentence starts.
    """
    word_counts = np.diff(bounds)
    sentence_idx, position = expand_segments(
        np.where(word_counts > rule.enough_words, np.maximum(word_counts - 4, 0), 0)
    )
    candidates = bounds[sentence_idx] + 2 + position
    return (
        candidates[
            word_lengths[candidates]
            > word_lengths[candidates[:, None] + [-2, -1, 1, 2]].max(axis=1)
        ]
        + 1
    )


def _build_spans(sentences: Sentences, rule: SpanRule) -> Spans:
    rows, _ = expand_segments(np.diff(sentences.offsets))
    starts = np.arange(len(rows))
    word_offsets = lengths_to_offsets(sentences.words)
    min_ends, max_ends = (
        np.searchsorted(word_offsets, word_offsets[:-1] + num_words)
        for num_words in (rule.min_words, rule.enough_words)
    )
    ends = np.maximum(np.minimum(starts + rule.sentences, max_ends), min_ends)
    in_bounds = ends <= sentences.offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    hashes = hash_slices(sentences.hashes, starts, ends)
    is_first = np.zeros(len(rows), bool)
    is_first[np.unique(hash_columns(rows, hashes), return_index=True)[1]] = True
    return Spans(rows, starts, ends, hashes, is_first)


def _distinct_spans(block: pa.RecordBatch, rule: SpanRule) -> list:
    """Return the distinct spans of each text.

    A 64-bit hash collides across trillions of spans, so a 32-bit check hash is added.
    """
    sentences = _split_sentences(block["text"], rule)
    spans = _build_spans(sentences, rule)
    rows, starts, ends, hashes, _ = (column[spans.is_first] for column in spans)
    check_hashes = hash_slices(sentences.hashes, starts, ends, seed=1).astype(np.int32)
    return [hashes.view(np.int64), check_hashes, block["doc_id"].take(rows)]


def _clean_block(block: pa.RecordBatch, rule: SpanRule) -> list:
    sentences = _split_sentences(block["text"], rule)
    spans = _build_spans(sentences, rule)
    seen_hashes, seen_offsets = from_lists(block["seen_before"])
    seen_hashes = hash_columns(expand_segments(np.diff(seen_offsets))[0], seen_hashes)
    is_duplicate = ~spans.is_first | np.isin(
        hash_columns(spans.rows, spans.hashes), seen_hashes
    )
    span_idx, position = expand_segments((spans.ends - spans.starts)[is_duplicate])
    is_removed = np.zeros(len(sentences.hashes), bool)
    is_removed[spans.starts[is_duplicate][span_idx] + position] = True
    return [
        block["doc_id"],
        _remove_sentences(block["text"], sentences.starts, is_removed),
        np.diff(sentences.offsets),
        segment_sums(is_removed, sentences.offsets, np.int64),
        segment_sums(sentences.words, sentences.offsets),
        segment_sums(sentences.words * is_removed, sentences.offsets),
    ]


def _remove_sentences(
    texts: pa.Array, starts: np.ndarray, is_removed: np.ndarray
) -> pa.Array:
    """Remove each flagged sentence, up to the next sentence or the end of its text."""
    data, offsets = utf8_bytes(texts)
    bounds = np.sort(np.concatenate([offsets, starts]))
    keep_mask = np.ones(len(bounds) - 1, bool)
    lengths = np.diff(bounds)
    keep_mask[np.searchsorted(bounds, starts[is_removed], side="right") - 1] = False
    offsets = lengths_to_offsets(lengths * keep_mask)[
        np.searchsorted(bounds, offsets)
    ].astype(np.int32)
    data = data[np.repeat(keep_mask, lengths)]
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
