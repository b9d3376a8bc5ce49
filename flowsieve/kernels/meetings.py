"""Streaming cogroup over a task's sorted rows that buffers only one key's build-side rows."""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa

IS_PROBE = "is_visitor"


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(key values, rows)`` for each run of equal integer keys within each batch."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[name].to_numpy() for name in key_columns])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield key_values[start].tolist(), batch.slice(start, end - start)


def cogroup_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[Iterator[pa.RecordBatch], pa.Table]]:
    """Yield the probe-side batches and the build-side table for each key that has probe rows.

    The input must be sorted by key, with each key's build-side rows first.
    """
    for _, runs in groupby(
        _iter_key_runs(batches, [*keys, IS_PROBE]), lambda run: run[0][:-1]
    ):
        build_batches = []
        for (*_, is_probe), rows in runs:
            if is_probe:
                probe_batches = chain([rows], (batch for _, batch in runs))
                yield probe_batches, pa.Table.from_batches(build_batches, rows.schema)
                break
            build_batches.append(rows)
