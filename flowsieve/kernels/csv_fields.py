"""Vectorised CSV field splitting and numeric parsing."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Field values treated as null.
MISSING_MARKERS = ("", "NaN")

# Inferred field types from narrowest to widest; each includes the ones before it.
FIELD_KINDS = ("empty", "integer", "float", "text")

# Parsing uses over ten times the input size in memory, so process chunks of about this size.
CHUNK_BYTES = 2**19

_INTEGER = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)$"
_NUMBER_PARTS = r"^(?P<sign>[+-]?)(?P<whole>\d*)\.?(?P<fraction>\d*)(?:[eE](?P<power>[+-]?\d{1,3}))?$"

# Numbers with at most this many digits cannot overflow their type.
_SAFE_INTEGER_LENGTH = 18
_SAFE_FLOAT_LENGTH = 300

# This byte never occurs in valid UTF-8, so it can safely replace the commas that delimit fields.
_SEPARATOR = 0xFF


def split(lines: pa.Array) -> pa.ListArray:
    """Split each line into unquoted fields. An opening quote only counts at the start of a field."""
    lengths = pc.binary_length(lines).to_numpy()
    offsets = np.r_[0, np.cumsum(lengths)]
    data = np.frombuffer(
        pa.concat_arrays([lines]).buffers()[2] or b"", np.uint8, offsets[-1]
    )
    quote_pos = np.flatnonzero(data == ord('"'))
    if not len(quote_pos):
        return pc.split_pattern(lines, ",")
    is_quoted, drop_pos = _parse_simple_quotes(
        data, offsets, quote_pos
    ) or _parse_quotes(data, offsets, quote_pos)
    is_delimiter = (data == ord(",")) & ~is_quoted
    delimited = np.delete(data | is_delimiter * np.uint8(_SEPARATOR), drop_pos)
    offsets = np.int32(offsets - drop_pos.searchsorted(offsets))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(delimited)]
    unquoted = pa.Array.from_buffers(pa.binary(), len(lines), buffers)
    return pc.split_pattern(unquoted, bytes([_SEPARATOR])).view(pa.list_(pa.string()))


def _mask_between_bounds(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within each [start, end) pair in ``bounds``."""
    is_inside = np.zeros(len(bounds) + 1, bool)
    is_inside[1::2] = True
    return np.repeat(is_inside, np.diff(bounds, prepend=0, append=size))


def _parse_simple_quotes(data: np.ndarray, offsets: np.ndarray, quote_pos: np.ndarray):
    """Fast path for ``_parse_quotes``. Return None unless quotes alternately open and close fields."""
    may_open = np.r_[True, data == ord(",")]
    may_open[offsets] = True
    is_paired = not (quote_pos.searchsorted(offsets) % 2).any()
    is_simple = is_paired and may_open[quote_pos[::2]].all()
    return (
        (_mask_between_bounds(quote_pos, len(data)), quote_pos) if is_simple else None
    )


def _parse_quotes(data: np.ndarray, offsets: np.ndarray, quote_pos: np.ndarray):
    """Return a mask of quoted bytes and the positions of the enclosing and escape quotes to drop.

    An even-length run of quotes leaves the quoting state unchanged. An odd-length run after a comma
    or at the start of a line toggles it. Any other odd-length run closes the quoted section, or is
    literal text if none is open.
    """
    line_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(quote_pos.searchsorted(offsets))
    )
    run_idx = np.flatnonzero(
        (np.diff(quote_pos, prepend=-2) > 1) | (quote_pos == offsets[line_idx])
    )
    starts = quote_pos[run_idx]
    run_lengths = np.diff(run_idx, append=len(quote_pos))
    line_idx = line_idx[run_idx]
    may_open = (starts == offsets[line_idx]) | (data[starts - 1] == ord(","))
    is_odd = run_lengths % 2 == 1
    is_reset = np.r_[True, (np.diff(line_idx) > 0) | (is_odd & ~may_open)[:-1]]
    prior_odd_runs = np.cumsum(is_odd) - is_odd
    was_inside = (
        prior_odd_runs - np.maximum.accumulate(prior_odd_runs * is_reset)
    ) % 2 == 1
    is_inside = np.where(is_odd, may_open & ~was_inside, was_inside)

    ends = np.minimum(np.r_[starts[1:], len(data)], offsets[line_idx + 1])
    is_quoted = _mask_between_bounds(np.c_[starts, ends][is_inside].ravel(), len(data))
    literal_counts = np.select(
        [was_inside, may_open], [run_lengths // 2, (run_lengths - 1) // 2], run_lengths
    )
    return (
        is_quoted,
        quote_pos[quote_pos >= np.repeat(starts + literal_counts, run_lengths)],
    )


def _missing_as_null(texts: pa.Array) -> pa.Array:
    return pc.if_else(pc.is_in(texts, pa.array(MISSING_MARKERS)), None, texts)


def take_fields(fields: pa.ListArray, positions: np.ndarray) -> pa.Array:
    """Gather each line's fields at its row of ``positions`` into a flat array; null where missing."""
    offsets = fields.offsets.to_numpy()[:, None]
    indices = offsets[:-1] + positions
    is_out_of_bounds = (positions < 0) | (indices >= offsets[1:])
    return _missing_as_null(
        fields.values.take(pa.array(indices.ravel(), mask=is_out_of_bounds.ravel()))
    )


def _is_digits(texts: pa.Array, max_length: int) -> pa.Array:
    return pc.and_(
        pc.ascii_is_decimal(texts), pc.less_equal(pc.binary_length(texts), max_length)
    )


def _cast_with_fallback(
    texts: pa.Array, can_cast: pa.Array, kind: pa.DataType, fallback_parser: Callable
) -> pa.Array:
    """Cast strings directly where ``can_cast`` is true; use the slower ``fallback_parser`` elsewhere."""
    needs_fallback = pc.invert(can_cast).fill_null(False)
    fallback_values = fallback_parser(pc.ascii_trim(texts.filter(needs_fallback), " "))
    return pc.replace_with_mask(
        pc.if_else(needs_fallback, None, texts).cast(kind),
        needs_fallback,
        fallback_values,
    )


def _parse_integers_fallback(texts: pa.Array) -> pa.Array:
    """Parse integers as a significand times a non-negative power of ten; otherwise return null."""

    def length(part: pa.Array) -> np.ndarray:
        return pc.binary_length(part).to_numpy()

    parts = pc.extract_regex(texts, _NUMBER_PARTS).flatten()
    sign, integer_part, fraction, exponent = (part.fill_null("") for part in parts)
    digits = pc.binary_join_element_wise(integer_part, fraction, "")
    significand = pc.ascii_trim(digits, "0")
    exponent = pc.if_else(
        length(exponent) > 0, pc.ascii_ltrim(exponent, "+"), "0"
    ).cast(pa.int64())
    trailing_zeros = length(digits) - length(pc.ascii_rtrim(digits, "0"))
    exponent = exponent.to_numpy() - length(fraction) + trailing_zeros
    is_safe_uint64 = (
        (length(significand) > 0)
        & (exponent >= 0)
        & (length(significand) + exponent <= 19)
    )
    magnitude = (
        pc.if_else(is_safe_uint64, significand, "0").cast(pa.uint64()).to_numpy()
    )
    magnitude = magnitude * 10 ** np.uint64(exponent * is_safe_uint64)
    is_negative = np.array(pc.equal(sign, "-"))
    is_zero = (length(digits) > 0) & (length(significand) == 0)
    fits_int64 = is_zero | is_safe_uint64 & (magnitude - is_negative < 2**63)
    return pa.array(
        np.where(is_negative, -magnitude, magnitude).view(np.int64), mask=~fits_int64
    )


def _parse_floats_fallback(texts: pa.Array) -> pa.Array:
    return pc.if_else(pc.match_substring_regex(texts, _NUMBER), texts, None).cast(
        pa.float64()
    )


def whole_numbers(texts: pa.Array) -> pa.Array:
    """Parse integers such as ``6``, ``6.0`` or ``1.5E+04`` losslessly; ``6.5`` becomes null."""
    return _cast_with_fallback(
        texts,
        _is_digits(texts, _SAFE_INTEGER_LENGTH),
        pa.int64(),
        _parse_integers_fallback,
    )


def floats(texts: pa.Array) -> pa.Array:
    """Parse decimal numbers and ``Infinity``; anything else becomes null."""
    digits = pc.replace_substring(texts, ".", "", max_replacements=1)
    return _cast_with_fallback(
        texts,
        _is_digits(digits, _SAFE_FLOAT_LENGTH),
        pa.float64(),
        _parse_floats_fallback,
    )


def kinds(texts: pa.Array) -> np.ndarray:
    """Infer the narrowest type of each string as written and return its ``FIELD_KINDS`` index."""

    def infer_types_fallback(values: pa.Array) -> np.ndarray:
        integers = whole_numbers(
            pc.if_else(pc.match_substring_regex(values, _INTEGER), values, None)
        )
        conditions = [integers.is_valid(), pc.match_substring_regex(values, _NUMBER)]
        return np.select([np.asarray(condition) for condition in conditions], [1, 2], 3)

    texts = _missing_as_null(texts)
    type_codes = np.asarray(texts.is_valid()).astype(np.int64)
    needs_fallback = np.asarray(
        pc.invert(_is_digits(texts, _SAFE_INTEGER_LENGTH)).fill_null(False)
    )
    type_codes[needs_fallback] = infer_types_fallback(texts.filter(needs_fallback))
    return type_codes


def read_columns(
    lines: pa.Array, positions: np.ndarray, type_counts: tuple[int, int]
) -> pa.StructArray:
    """Parse each line's fields at its row of ``positions`` into typed arrays.

    ``positions`` lists integer columns, then floats, then strings; ``type_counts`` gives the number
    of integer and float columns. ``unfit_position`` is the position of the leftmost parse failure.
    """
    chunk_ids = (
        np.cumsum(pc.binary_length(lines).to_numpy() + positions.shape[1])
        // CHUNK_BYTES
    )
    bounds = pairwise([0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(lines)])
    return pa.concat_arrays(
        [
            _read_chunk(lines[start:end], positions[start:end], type_counts)
            for start, end in bounds
        ]
    )


def _read_chunk(
    lines: pa.Array, positions: np.ndarray, type_counts: tuple[int, int]
) -> pa.StructArray:
    fields = split(lines)
    sentinel = np.iinfo(np.int32).max
    parsers = {
        "whole_numbers": whole_numbers,
        "floats": floats,
        "texts": lambda texts: texts,
    }
    columns = {}
    first_invalid_pos = np.full(len(lines), sentinel, np.int32)
    for (name, parse), field_positions in zip(
        parsers.items(), np.hsplit(positions, np.cumsum(type_counts))
    ):
        texts = take_fields(fields, field_positions)
        values = parse(texts)
        is_invalid = np.asarray(pc.and_(texts.is_valid(), values.is_null())).reshape(
            field_positions.shape
        )
        first_invalid_pos = np.minimum(
            first_invalid_pos,
            field_positions.min(axis=1, where=is_invalid, initial=sentinel),
        )
        columns[name] = pa.ListArray.from_arrays(
            np.arange(len(lines) + 1) * len(field_positions.T), values
        )
    columns["field_count"] = pc.list_value_length(fields)
    columns["unfit_position"] = pa.array(
        first_invalid_pos, mask=first_invalid_pos == sentinel
    )
    return pa.StructArray.from_arrays(columns.values(), list(columns))
