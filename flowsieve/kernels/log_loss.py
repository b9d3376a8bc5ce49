"""Log loss and its derivatives for a linear model on one block of examples."""

import numpy as np
import pyarrow as pa

from flowsieve.kernels.vectors import to_matrix

# Spark sends thousands of rows to Python per batch, so a packed row must stay small.
PACK_BYTES = 2_048
# Examples processed per block, sized to fit in the CPU cache.
BLOCK_ROWS = 1_000


def pack_design_matrix(examples: pa.RecordBatch) -> pa.Array:
    """Serialize the examples as a design matrix with a trailing intercept column.

    Benign rows are negated so that the sign encodes the label: a good model gives every row a large
    positive margin. Each binary value in the result holds a few complete rows.
    """
    signs = 2.0 * examples["is_attack"].to_numpy() - 1
    design = np.c_[to_matrix(examples["features"]) * signs[:, None], signs]
    pack_rows = max(PACK_BYTES // design[0].nbytes, 1)
    return pa.array(
        design[start : start + pack_rows].tobytes()
        for start in range(0, len(design), pack_rows)
    )


def blocks(packed: pa.Array, num_columns: int) -> list[np.ndarray]:
    """Split ``pack_design_matrix`` output into blocks, as zero-copy views of Arrow's contiguous buffer."""
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, offset_type)[
        [packed.offset, packed.offset + len(packed)]
    ]
    design = np.frombuffer(data[start:end]).reshape(-1, num_columns)
    return np.split(design, range(BLOCK_ROWS, len(design), BLOCK_ROWS))


def compute_loss_and_derivatives(
    design: np.ndarray, trial_weights: np.ndarray, hessian_trials: slice
) -> np.ndarray:
    """Return the losses, gradients and Hessian for one block, concatenated in that order.

    There is one loss and one gradient per row of ``trial_weights``. The Hessian is averaged over
    the rows selected by ``hessian_trials``.
    """
    margins = trial_weights @ design.T
    losses = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
    errors = (1 - np.tanh(margins / 2)) / 2
    weighted = (
        design * np.sqrt((errors * (1 - errors))[hessian_trials].mean(axis=0))[:, None]
    )
    return np.r_[
        losses.sum(axis=1), (-errors @ design).ravel(), (weighted.T @ weighted).ravel()
    ]
