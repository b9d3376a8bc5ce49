"""NumPy helpers for variable-length segments stored contiguously, as in an Arrow list array.

Segment ``i`` is ``values[offsets[i] : offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_columns(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a row-wise 64-bit hash over equal-length integer arrays."""
    hashes = np.full(np.shape(columns[0]), seed + 1, np.uint64)
    for column in columns:
        hashes = mix64(hashes * GOLDEN_GAMMA + column.astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment id and position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def hash_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute an order-sensitive hash of each slice of an array of hashes. Slices may overlap."""
    slice_ids, positions = expand_segments(ends - starts)
    salts = (positions + ((seed << 32) + 1)).view(np.uint64) * GOLDEN_GAMMA
    return segment_sums(
        mix64(values[starts[slice_ids] + positions] + salts),
        lengths_to_offsets(ends - starts),
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)
