"""Count tokens per field or section using the token offsets of the full text.

Encoding each section separately would count tokens that a model never sees, since tokens merge
across boundaries. Instead, each text is encoded once, every token is mapped to its character span,
and the spans are interval-joined to the sections. No shuffle is required.
"""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from flowsieve.llm.arrays import (
    expand_segments,
    lengths_to_offsets,
    segment_sums,
    to_lists,
)
from flowsieve.llm.texts import (
    select_id_and_text,
    map_blocks,
    utf8_bytes,
    sanitize_text,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The standard byte-level BPE split pattern. Long whitespace runs are consumed 256 characters at a
# time, which produces the same splits but cannot overflow the regex engine's stack.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s"
)
ATTRIBUTION_RULES = ("majority", "first", "last")

SECTION_FIELDS = "name: string, start: bigint, end: bigint"
COUNTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, crossing_tokens bigint, outside_tokens bigint, "
    f"sections array<struct<{SECTION_FIELDS}, tokens: bigint>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer and the byte length of each of its tokens."""

    encoding: tiktoken.Encoding
    token_bytes: np.ndarray


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a BPE ranks file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The ranks are serialized with the job, so executors do not need access to the file.
    """
    ranks_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
    token_bytes[list(ranks.values())] = [len(token) for token in ranks]
    encoding = tiktoken.Encoding(
        ranks_path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary(encoding, token_bytes)


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections_col: str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``sections`` with per-section ``tokens``.

    ``sections_col`` names an array of ``(name, start, end)`` in code points, end exclusive, as
    produced by ``concat_fields``. By default, each paragraph with its line breaks is a section.
    Sections are sorted and clipped to the text, and an overlapping section is trimmed to start
    where the earlier one ends. Null sections and bounds are treated as empty.

    A token that spans multiple sections is counted in ``crossing_tokens`` and assigned to exactly
    one of them. ``rule`` selects the ``first``, the ``last``, or the one with the ``majority`` of
    its characters (ties go to the first). Tokens outside all sections are counted in
    ``outside_tokens``, so the totals always reconcile. Rows are counted independently, even if
    they share an ID.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    input_df = (
        select_id_and_text(docs, _sort_sections(sections_col))
        if sections_col
        else select_id_and_text(docs)
    )
    return map_blocks(
        input_df,
        partial(_attribute_block_tokens, vocabulary=vocabulary, rule=rule),
        COUNTS_SCHEMA,
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and record each field's offsets in ``sections``.

    Null fields are treated as empty strings. Separators are not part of any section.
    """
    values = [sanitize_text(col(field).cast("string")) for field in fields]
    start, sections = lit(0), []
    for field, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": array(sections)})


def _sort_sections(sections_col: str) -> Column:
    def to_sortable_struct(section: Column) -> Column:
        start, end = (
            section[field].cast("bigint").alias(field) for field in ("start", "end")
        )
        return struct(start, end, section["name"].cast("string").alias("name"))

    return sort_array(transform(sections_col, to_sortable_struct)).alias("sections")


def _attribute_block_tokens(
    block: pa.RecordBatch, vocabulary: Vocabulary, rule: str
) -> list:
    """Count tokens per section in one block, using block-relative character offsets internally."""
    text_bytes, byte_offsets = utf8_bytes(block["text"])
    is_lead_byte = text_bytes & 0xC0 != 0x80
    byte_to_char_offset = lengths_to_offsets(is_lead_byte)
    text_offsets = byte_to_char_offset[byte_offsets]

    encode = partial(vocabulary.encoding.encode_to_numpy, disallowed_special=())
    tokens = [encode(text) for text in block["text"].to_pylist()]
    token_offsets = lengths_to_offsets([len(doc_tokens) for doc_tokens in tokens])
    token_byte_offsets = lengths_to_offsets(
        vocabulary.token_bytes[np.concatenate(tokens)]
    )
    # A token containing only part of a multi-byte character spans that whole character.
    token_spans = (
        byte_to_char_offset[token_byte_offsets[:-1] + 1] - 1,
        byte_to_char_offset[token_byte_offsets[1:]],
    )

    if "sections" in block.column_names:
        names, starts, ends, section_offsets = _unpack_sections(
            block["sections"], text_offsets
        )
    else:
        names, starts, ends, section_offsets = _split_paragraphs(
            text_bytes[is_lead_byte], text_offsets
        )
    assignments, sections_per_token = _assign_tokens_to_sections(
        *token_spans, starts, ends, rule
    )
    doc_starts = np.repeat(text_offsets[:-1], np.diff(section_offsets))
    sections_with_counts = pa.StructArray.from_arrays(
        [
            names,
            starts - doc_starts,
            ends - doc_starts,
            np.bincount(assignments, minlength=len(starts)),
        ],
        ["name", "start", "end", "tokens"],
    )
    return [
        block["doc_id"],
        np.diff(token_offsets),
        segment_sums(sections_per_token > 1, token_offsets, np.int64),
        segment_sums(sections_per_token == 0, token_offsets, np.int64),
        to_lists(sections_with_counts, section_offsets),
    ]


def _split_paragraphs(lead_bytes: np.ndarray, text_offsets: np.ndarray) -> tuple:
    is_newline = np.isin(lead_bytes, list(b"\r\n"))
    bounds = np.union1d(
        np.flatnonzero(is_newline[:-1] & ~is_newline[1:]) + 1, text_offsets
    )
    names = pa.repeat("paragraph", len(bounds) - 1)
    return names, bounds[:-1], bounds[1:], np.searchsorted(bounds, text_offsets)


def _unpack_sections(sections: pa.ListArray, text_offsets: np.ndarray) -> tuple:
    sections_per_doc = sections.value_lengths().fill_null(0).to_numpy()
    *bounds, names = sections.flatten().flatten()
    doc_starts, doc_ends = np.repeat(
        list(pairwise(text_offsets)), sections_per_doc, axis=0
    ).T
    starts, ends = (
        doc_starts + np.clip(bound.fill_null(0), 0, doc_ends - doc_starts)
        for bound in bounds
    )
    ends = np.maximum.accumulate(
        np.where(bounds[0].is_valid(), np.maximum(starts, ends), starts)
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return names, starts, ends, lengths_to_offsets(sections_per_doc)


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each matched token's section index and the number of sections each token overlaps."""
    non_empty_idx = np.flatnonzero(section_ends > section_starts)
    section_starts = section_starts[non_empty_idx]
    section_ends = section_ends[non_empty_idx]
    first_section = np.searchsorted(section_ends, token_starts, side="right")
    sections_per_token = np.searchsorted(section_starts, token_ends) - first_section
    assignments = (
        first_section + sections_per_token - 1 if rule == "last" else first_section
    )
    if rule == "majority":
        crossing_idx = np.flatnonzero(sections_per_token > 1)
        segment_idx, position = expand_segments(sections_per_token[crossing_idx])
        token_idx = crossing_idx[segment_idx]
        section_idx = first_section[crossing_idx[segment_idx]] + position
        overlap_start = np.maximum(token_starts[token_idx], section_starts[section_idx])
        overlap = (
            np.minimum(token_ends[token_idx], section_ends[section_idx]) - overlap_start
        )
        sort_order = np.lexsort((section_idx, -overlap, token_idx))
        assignments[crossing_idx] = section_idx[sort_order[position == 0]]
    return non_empty_idx[assignments[sections_per_token > 0]], sections_per_token
