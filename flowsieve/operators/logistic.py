"""Binary logistic regression with L2 regularization, fitted by Newton's method.

Flow features are strongly collinear, so MLlib's L-BFGS needs hundreds of passes over the data.
With under a hundred features, the full Hessian costs little more than the gradient, and the fit
converges in about ten passes. Each pass is one Spark aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr

from flowsieve.functions.arrays import without_whole_stage_codegen
from flowsieve.kernels import log_loss
from flowsieve.operators.stages import (
    NO_EXAMPLES_MESSAGE,
    ArrayClassifier,
    PersistableStage,
    stage_param,
    with_prediction,
)
from flowsieve.runtime import materialize

MAX_ITERATIONS = 200
# Stop when the next step's predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-6
# Outliers make a full Newton step overshoot, so each pass runs a line search over several step
# lengths. Only one Hessian is computed per pass, for the lengths near 1.
STEP_LENGTHS = np.array([2.0, 1.4, 1.0, 0.6, 0.3, 0.1])
_NEAR_UNIT_STEPS = slice(1, 4)


class LogisticModel(PersistableStage):
    """A fitted logistic regression model that predicts attack probability from ``features``."""

    coefficients = stage_param(
        "coefficients", "log-odds per feature", TypeConverters.toListFloat
    )
    intercept = stage_param(
        "intercept", "log-odds at all zeros", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = enumerate(self.getOrDefault("coefficients"))
        dot_product_sql = " + ".join(
            f"features[{position}] * {weight!r}D" for position, weight in weights
        )
        log_odds = without_whole_stage_codegen(
            expr(dot_product_sql)
        ) + self.getOrDefault("intercept")
        return with_prediction(dataset, 1 / (1 + exp(-log_odds)))


def _pack_into_blocks(examples: DataFrame) -> DataFrame:
    """Pack examples into binary blocks, one per row, that later passes read without conversion."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks = log_loss.pack_design_matrix(batch)
            widths = np.full(len(blocks), len(batch["features"][0]))
            yield pa.record_batch({"width": widths, "block": blocks})

    schema = "width bigint, block binary"
    return materialize(
        examples.select("features", "is_attack").mapInArrow(pack_batches, schema)
    )


def _compute_losses_and_derivatives(blocks_df: DataFrame, candidates: np.ndarray):
    """Return total log loss and gradient per candidate (intercept last), and a shared Hessian."""
    num_candidates, num_weights = candidates.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(num_candidates + candidates.size + num_weights**2)
        for batch in batches:
            for block in log_loss.blocks(batch["block"], num_weights):
                partial_sums += log_loss.compute_loss_and_derivatives(
                    block, candidates, _NEAR_UNIT_STEPS
                )
        yield pa.record_batch(
            {"position": np.arange(len(partial_sums)), "value": partial_sums}
        )

    totals_df = (
        blocks_df.mapInArrow(aggregate_partition, "position bigint, value double")
        .groupBy("position")
        .agg(F.sum("value").alias("value"))
    )
    sums = totals_df.toArrow().sort_by("position")["value"].to_numpy()
    losses, gradients, hessian = np.split(
        sums, [num_candidates, num_candidates + candidates.size]
    )
    return (
        losses,
        gradients.reshape(num_candidates, num_weights),
        hessian.reshape(num_weights, num_weights),
    )


@dataclass
class Logistic(ArrayClassifier):
    """Minimizes total log loss plus ``|coefficients|^2 / (2 c)``; the intercept is unpenalized."""

    c: float = 1.0
    max_iterations: int = MAX_ITERATIONS

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        blocks_df = _pack_into_blocks(dataset)
        first_block = blocks_df.select("width").first()
        if first_block is None:
            raise ValueError(NO_EXAMPLES_MESSAGE)
        penalty = np.r_[np.full(first_block.width, 1 / self.c), 0]
        weights = np.zeros_like(penalty)
        best_objective = math.inf
        step = np.zeros_like(penalty)
        for _ in range(self.max_iterations):
            candidates = weights - STEP_LENGTHS[:, None] * step
            losses, gradients, hessian = _compute_losses_and_derivatives(
                blocks_df, candidates
            )
            objectives = losses + candidates**2 @ penalty / 2
            best_idx = objectives.argmin()
            if not objectives[best_idx] <= best_objective:
                step = step * STEP_LENGTHS.min() / STEP_LENGTHS.max()
                continue
            weights = candidates[best_idx]
            best_objective = objectives[best_idx]
            gradient = gradients[best_idx] + penalty * weights
            step = np.linalg.solve(hessian + np.diag(penalty), gradient)
            if gradient @ step / 2 <= TOLERANCE * max(best_objective, 1):
                break
        return LogisticModel(coefficients=weights[:-1], intercept=weights[-1])
