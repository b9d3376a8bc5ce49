"""Text utilities: Spark column expressions and vectorized block processing within tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.llm.arrays import (
    GOLDEN_GAMMA,
    expand_segments,
    mix64,
    lengths_to_offsets,
    segment_sums,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

# Tasks process this many bytes of text at a time so that their arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 19
REUSED_BYTES = 30 << 20


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def word_count(column: Column | str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(column, lit(f"{NON_SPACE}+")), lit(0)).cast("bigint")


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the operator inputs: ``doc_id`` as bigint, sanitized ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text(), *extra_columns
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group texts into blocks of about ``block_bytes``. No text is split, so blocks may be larger."""
    # Freeing an array this large makes the C allocator reuse memory for smaller ones instead of
    # mapping new memory for every block, which would take as long as the processing itself.
    np.empty(REUSED_BYTES, np.uint8)
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // block_bytes
    )
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to each block. ``text`` must be non-null."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"], block_bytes):
                yield pa.record_batch(list(func(batch[block])), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pa.concat_arrays([texts]).buffers()[2]
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return characters, lengths_to_offsets([len(text) for text in texts])


def is_space(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


class Words(NamedTuple):
    """Hashes and byte ranges of a block's words, with per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split a block of texts on whitespace and hash all words using vectorized operations."""
    data, text_offsets = utf8_bytes(texts)
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    is_continuation = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~is_continuation)
    ends = np.flatnonzero(in_word[:-1] & ~is_continuation)
    hashes = _hash_bytes(data, starts, ends - starts)
    return Words(hashes, starts, ends, np.searchsorted(starts, text_offsets))


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    chunk_counts = (lengths + 7) >> 3
    range_idx, positions = expand_segments(chunk_counts)
    remaining_bytes = lengths[range_idx] - 8 * positions
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    chunks = uint64_view[starts[range_idx] + 8 * positions] << excess_bits
    return segment_sums(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts),
    )
