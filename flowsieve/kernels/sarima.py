"""Fit a seasonal ARIMA model to a single short series within a task.

Uses the exact Gaussian likelihood of the differenced series, with presample values integrated out
(Ljung and Box, Biometrika 66, 1979). Lag polynomials are arrays of coefficients, one row per
candidate model, so that evaluation is vectorized across candidates.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_NEWTON_STEPS = 60
DEVIANCE_TOLERANCE = 1e-3
DERIVATIVE_STEP = 1e-3
STEP_LENGTHS = np.array([2.0, 1.0, 0.4, 0.1, 0.02])[:, None]
START_VALUES = (-1.0, 0.1, 1.2)
MAX_STARTS = 81
# Each candidate needs a row of lags per observation, so longer series get fewer candidates per chunk.
CHUNK_VALUES = 2**16
# Limits how close autoregressive roots get to the unit circle, where the likelihood is undefined.
MAX_AUTOCORRELATION = 1 - 1e-6


@dataclass(frozen=True)
class Sarima:
    """The orders (p, d, q) and (P, D, Q, period) of a SARIMA model with no intercept."""

    order: tuple[int, int, int]
    seasonal_order: tuple[int, int, int, int] = (0, 0, 0, 0)

    @property
    def parameter_counts(self) -> list[int]:
        return [
            self.order[0],
            self.seasonal_order[0],
            self.order[2],
            self.seasonal_order[2],
        ]

    def differencing(self) -> np.ndarray:
        _, seasonal_differences, _, period = self.seasonal_order
        lags = [1] * self.order[1] + [period] * seasonal_differences
        return reduce(
            np.convolve, (np.r_[1, np.zeros(lag - 1), -1] for lag in lags), np.ones(1)
        )

    def polynomials(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return equal-length AR and MA polynomials for each row of unconstrained parameters.

        MA roots may lie on the unit circle. Roots inside it need not be searched: inverting them
        gives a model with the same likelihood and forecasts.
        """
        p, seasonal_p, q, seasonal_q = counts = self.parameter_counts
        period = self.seasonal_order[3]
        length = max(p + seasonal_p * period, q + seasonal_q * period, 1) + 1
        ar, seasonal_ar, ma, seasonal_ma = np.split(
            params, np.cumsum(counts)[:-1], axis=1
        )
        ar, seasonal_ar = (
            MAX_AUTOCORRELATION * np.tanh(part) for part in (ar, seasonal_ar)
        )
        return (
            _seasonal_product(-ar, -seasonal_ar, period, length),
            _seasonal_product(np.sin(ma), np.sin(seasonal_ma), period, length),
        )


def _stable_polynomial(reflections: np.ndarray) -> np.ndarray:
    """Convert reflection coefficients to a lag polynomial using the Levinson recursion.

    Coefficients in [-1, 1] give a polynomial with no roots inside the unit circle.
    """
    polynomial = np.zeros((len(reflections), reflections.shape[1] + 1))
    polynomial[:, 0] = 1
    for degree, reflection in enumerate(reflections.T, start=1):
        polynomial[:, : degree + 1] += reflection[:, None] * polynomial[:, degree::-1]
    return polynomial


def _seasonal_product(
    nonseasonal: np.ndarray, seasonal: np.ndarray, period: int, length: int
):
    nonseasonal, result = _stable_polynomial(nonseasonal), np.zeros(
        (len(nonseasonal), length)
    )
    for power, factor in enumerate(_stable_polynomial(seasonal).T):
        result[:, power * period : power * period + nonseasonal.shape[1]] += (
            factor[:, None] * nonseasonal
        )
    return result


class _PowerSeries:
    """FFT helper for multiplying and dividing power series truncated to ``length`` terms.

    Series are evaluated on a circle of radius below 1, which avoids singularities at unit roots and
    makes wrap-around aliasing negligible.
    """

    def __init__(self, length: int) -> None:
        self._size = 3 << (length - 1).bit_length()
        self._damping = 1e-12 ** (np.arange(length) / self._size)

    def transform(self, series: np.ndarray) -> np.ndarray:
        series = series[..., : len(self._damping)]
        return np.fft.rfft(series * self._damping[: series.shape[-1]], self._size)

    def terms(self, transformed: np.ndarray) -> np.ndarray:
        return (
            np.fft.irfft(transformed, self._size)[..., : len(self._damping)]
            / self._damping
        )


def _lag_matrix(series: np.ndarray, num_lags: int) -> np.ndarray:
    """For each row, build the matrix whose column j is the series lagged by j steps."""
    padded = np.concatenate([np.zeros((len(series), num_lags - 1)), series], axis=1)
    return np.ascontiguousarray(
        sliding_window_view(padded, num_lags, axis=1)[..., ::-1]
    )


def _initial_covariance(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Compute the covariance of the initial (presample) state using the doubling algorithm."""
    state_size = ar.shape[1] - 1
    if not ar[:, 1:].any():
        presample_weights = _lag_matrix(ma[:, :0:-1], state_size)[:, ::-1]
        return presample_weights @ presample_weights.mT
    transition = np.tile(np.eye(state_size, k=1), (len(ar), 1, 1))
    transition[:, :, 0] = -ar[:, 1:]
    gain = (ma - ar)[:, 1:, None]
    covariance = gain @ gain.mT
    for _ in range(40):
        covariance += transition @ covariance @ transition.mT
        transition = transition @ transition
        if np.abs(transition).max() < 1e-8:
            break
    return covariance


def _evaluate(values: np.ndarray, ar: np.ndarray, ma: np.ndarray):
    """Return the deviance, innovation variance and estimated innovations of each candidate."""
    num_obs = len(values)
    state_size = ar.shape[1] - 1
    power_series = _PowerSeries(len(values))
    inverse_ma = 1 / power_series.transform(ma)
    whitening = (
        inverse_ma * power_series.transform(ar) if ar[:, 1:].any() else inverse_ma
    )
    conditional_residuals = power_series.terms(
        whitening * power_series.transform(values)
    )[..., None]
    response = _lag_matrix(power_series.terms(inverse_ma), state_size)
    covariance = _initial_covariance(ar, ma)
    system = np.eye(state_size) + response.mT @ response @ covariance
    initial_state = covariance @ np.linalg.solve(
        system, response.mT @ conditional_residuals
    )
    innovations = conditional_residuals - response @ initial_state
    variance = (conditional_residuals * innovations).mean(axis=(1, 2))
    deviance = num_obs * np.log(variance) + np.linalg.slogdet(system).logabsdet
    return (
        np.where(np.isfinite(deviance), deviance, np.inf),
        variance,
        innovations[..., 0],
    )


def _minimise(deviance, num_params: int) -> np.ndarray:
    """Minimise ``deviance`` by a coarse grid search, then Newton's method with finite differences."""
    grid = np.array(list(product(START_VALUES, repeat=num_params)))
    grid = grid[:: len(grid) // (MAX_STARTS + 1) + 1]
    params = grid[deviance(grid).argmin()]
    axes = np.eye(num_params) * DERIVATIVE_STEP
    pairs = list(combinations(range(num_params), 2))
    stencil = np.vstack(
        [np.zeros(num_params), axes, -axes, *(axes[i] + axes[j] for i, j in pairs)]
    )
    for _ in range(MAX_NEWTON_STEPS if num_params else 0):
        current, forward, backward, mixed = np.split(
            deviance(params + stencil), 1 + num_params * np.arange(3)
        )
        curvature = np.diag(forward + backward - 2 * current)
        for (i, j), value in zip(pairs, mixed):
            curvature[i, j] = curvature[j, i] = (
                value - forward[i] - forward[j] + current[0]
            )
        eigenvalues, eigenvectors = np.linalg.eigh(curvature / DERIVATIVE_STEP**2)
        gradient = eigenvectors.T @ (forward - backward) / (2 * DERIVATIVE_STEP)
        step = eigenvectors @ np.clip(gradient / (np.abs(eigenvalues) + 1e-6), -1, 1)
        candidates = params - STEP_LENGTHS * step
        improvements = current - deviance(candidates)
        if improvements.max() > 0:
            params = candidates[improvements.argmax()]
        if improvements.max() < DEVIANCE_TOLERANCE:
            break
    return params


def _fit_and_forecast(series: np.ndarray, model: Sarima, steps: int):
    differencing = model.differencing()
    num_params = sum(model.parameter_counts)
    differenced = np.convolve(series, differencing, "valid")
    best_params = np.zeros(num_params)

    def compute_deviance(params: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            params, min(len(params) * len(differenced) // CHUNK_VALUES + 1, len(params))
        )
        return np.concatenate(
            [_evaluate(differenced, *model.polynomials(chunk))[0] for chunk in chunks]
        )

    if differenced.any():
        best_params = _minimise(compute_deviance, num_params)
    ar, ma = model.polynomials(best_params[None])
    _, (variance,), (innovations,) = _evaluate(differenced, ar, ma)
    ar, ma = np.convolve(ar[0], differencing), ma[0]
    extended = np.r_[np.zeros(len(ar)), series, np.zeros(steps)]
    shocks = np.r_[
        np.zeros(len(extended) - steps - len(differenced)), innovations, np.zeros(steps)
    ]
    moving_average = np.convolve(shocks, ma)
    for t in range(len(extended) - steps, len(extended)):
        extended[t] = moving_average[t] - ar[:0:-1] @ extended[t - len(ar) + 1 : t]
    power_series = _PowerSeries(steps)
    psi_weights = power_series.terms(
        power_series.transform(ma) / power_series.transform(ar)
    )
    return extended[-steps:], np.sqrt(variance * np.cumsum(psi_weights**2))


def fit_and_forecast(
    series, model: Sarima, steps: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the next ``steps`` forecast means and standard errors, or None if fitting fails."""
    series = np.asarray(series, dtype=float)
    if len(series) < len(model.differencing()) + sum(model.parameter_counts):
        return None
    try:
        with np.errstate(all="ignore"):
            result = _fit_and_forecast(series, model, steps)
    except np.linalg.LinAlgError:
        return None
    return result if np.isfinite(result).all() else None
