import math
import tracemalloc
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from flowsieve.operators import forecasting
from flowsieve.operators.forecasting import (
    ONE_WEEK_HOURLY_CONFIG,
    TWO_DAY_HOURLY_CONFIG,
    ONE_WEEK_DAILY_CONFIG,
    ONE_WEEK_SIX_HOURLY_CONFIG,
    ForecastConfig,
)
from flowsieve.kernels.sarima import Sarima, fit_and_forecast
from flowsieve.plans import forecasts
from flowsieve.plans.shared_sql import FLOWS, IS_ATTACK
from flowsieve.plans.trends_sql import ATTACKS_PER_HOUR
from flowsieve.runtime import create_local_dataframe
from tests.helpers import (
    parse_timestamp,
    query_duckdb,
    read_exported_text,
    rows,
    sql_rows,
)

START = parse_timestamp("2024-03-08")


def lag_polynomial(coefficient, lag):
    return np.r_[1, np.zeros(lag - 1), coefficient]


def apply_arma_filter(ar, ma, shocks):
    values = np.r_[np.zeros(len(ar) - 1), np.convolve(shocks, ma)[: len(shocks)]]
    for t in range(len(ar) - 1, len(values)):
        values[t] -= ar[:0:-1] @ values[t - len(ar) + 1 : t]
    return values[len(ar) - 1 :]


def forecast_with_full_covariance(series, ar, ma, differencing, steps):
    """Return the deviance, forecasts and standard errors from the full joint normal distribution."""
    differenced = np.convolve(series, differencing, "valid")
    n_obs = len(differenced)
    spectrum = np.abs(np.fft.rfft(ma, 2**16) / np.fft.rfft(ar, 2**16)) ** 2
    times = np.arange(n_obs + steps)
    covariance = np.fft.irfft(spectrum)[np.abs(times[:, None] - times)]
    past_cov = covariance[:n_obs, :n_obs]
    future_cov = covariance[n_obs:, n_obs:]
    cross_cov = covariance[n_obs:, :n_obs]
    weights = np.linalg.solve(past_cov, differenced)
    variance = differenced @ weights / n_obs
    extended = list(series)
    for delta in cross_cov @ weights:
        extended.append(
            delta
            - differencing[:0:-1] @ extended[len(extended) - len(differencing) + 1 :]
        )
    integration = np.array(
        [apply_arma_filter(differencing, [1], impulse) for impulse in np.eye(steps)]
    ).T
    forecast_cov = (
        integration
        @ (future_cov - cross_cov @ np.linalg.solve(past_cov, cross_cov.T))
        @ integration.T
    )
    deviance = n_obs * np.log(variance) + np.linalg.slogdet(past_cov).logabsdet
    return (
        deviance,
        np.array(extended[-steps:]),
        np.sqrt(variance * np.diag(forecast_cov)),
    )


def grid_search(objective, dimensions):
    best_params, step_size = np.zeros(dimensions), 0.5
    while step_size > 0.002:
        directions = np.array(list(product((0, -1, 1), repeat=dimensions)))
        best_params = min(
            np.clip(best_params + step_size * directions, -0.99, 0.99), key=objective
        )
        step_size *= 0.6
    return best_params


@pytest.mark.parametrize(
    ("model", "polynomials", "truth"),
    [
        (
            Sarima((1, 1, 1), (0, 1, 1, 6)),
            lambda ar, ma, sma: (
                lag_polynomial(-ar, 1),
                np.convolve(lag_polynomial(ma, 1), lag_polynomial(sma, 6)),
            ),
            (0.6, 0.3, -0.7),
        ),
        (
            Sarima((1, 0, 1), (1, 0, 1, 6)),
            lambda ar, sar, ma, sma: (
                np.convolve(lag_polynomial(-ar, 1), lag_polynomial(-sar, 6)),
                np.convolve(lag_polynomial(ma, 1), lag_polynomial(sma, 6)),
            ),
            (0.7, 0.85, 0.4, -0.3),
        ),
        (
            Sarima((2, 0, 0)),
            lambda ar1, ar2: (np.array([1, -ar1, -ar2]), np.ones(1)),
            (0.5, -0.4),
        ),
    ],
    ids=["differenced", "stationary", "second order"],
)
def test_fit_matches_brute_force_maximum_likelihood(model, polynomials, truth):
    differencing, (ar, ma) = model.differencing(), polynomials(*truth)
    shocks = np.random.default_rng(5).normal(size=400)
    series = apply_arma_filter(np.convolve(ar, differencing), ma, shocks)[-110:]

    def forecast_exact(params, steps):
        with np.errstate(all="ignore"):
            return forecast_with_full_covariance(
                series, *polynomials(*params), differencing, steps
            )

    best_params = grid_search(
        lambda params: np.nan_to_num(forecast_exact(params, 1)[0], nan=np.inf),
        len(truth),
    )
    _, expected, expected_std_error = forecast_exact(best_params, 20)
    mean, std_error = fit_and_forecast(series, model, 20)
    assert (np.abs(mean - expected) < 0.03 * expected_std_error).all()
    assert std_error == pytest.approx(expected_std_error, rel=0.03)


def test_random_walk_forecast_matches_closed_form():
    mean, std_error = fit_and_forecast([1, 2] * 30, Sarima((0, 1, 0)), 4)
    assert mean == pytest.approx([2] * 4) and std_error == pytest.approx(
        np.sqrt([1, 2, 3, 4])
    )


@pytest.mark.parametrize(
    "model", [TWO_DAY_HOURLY_CONFIG.model, ONE_WEEK_HOURLY_CONFIG.model]
)
def test_handles_degenerate_series(model):
    assert np.allclose(fit_and_forecast([0] * 72, model, 3), 0)
    mean, _ = fit_and_forecast(list(range(24)) * 4, model, 3)
    assert mean == pytest.approx([0, 1, 2], abs=0.01)
    assert np.isfinite(fit_and_forecast([0] * 70 + [1, 0], model, 48)).all()
    assert fit_and_forecast([1, 2], model, 3) is None


def make_hourly_series(spark, **series):
    records = [
        (name, START + timedelta(hours=hour), float(count))
        for name, counts in series.items()
        for hour, count in enumerate(counts)
    ]
    return create_local_dataframe(
        spark, records[::-1], "name string, period timestamp_ntz, attacks double"
    )


def test_fits_each_key_independently_and_isolates_failures(spark):
    counts = np.random.default_rng(2).poisson(20, 48)
    series_df = make_hourly_series(
        spark, a=counts, same=counts, short=counts[:47], broken=[math.nan] * 48
    )
    result = {name: [] for name in ("a", "same", "broken")}
    for name, *row in rows(
        forecasting.forecast(series_df, TWO_DAY_HOURLY_CONFIG, ["name"])
    ):
        result[name].append(row)

    assert result["a"] == result["same"]
    assert [row[:3] for row in result["a"]] == [
        [step, START + timedelta(hours=47 + step), "ok"] for step in range(1, 49)
    ]
    means, _ = fit_and_forecast(counts, TWO_DAY_HOURLY_CONFIG.model, 48)
    assert [row[3] for row in result["a"]] == pytest.approx(means)
    assert [row[2:] for row in result["broken"]] == [
        ["failed", None, None, None, None]
    ] * 48


def test_seasonal_naive_baseline_matches_seasonal_random_walk(spark):
    series_df = make_hourly_series(spark, a=np.random.default_rng(4).poisson(9, 77))
    config = ForecastConfig(Sarima((0, 0, 0), (0, 1, 0, 24)), steps=60, coverage=0.8)
    columns = ("step", "forecast", "std_error", "lower_ci", "upper_ci")
    sarima_rows = rows(forecasting.forecast(series_df, config), *columns)
    assert np.allclose(
        sarima_rows,
        rows(forecasting.forecast_seasonal_naive(series_df, config), *columns),
    )


@pytest.mark.parametrize(
    ("report", "outlook", "z"),
    [
        (forecasts.forecast_two_days, TWO_DAY_HOURLY_CONFIG, 1.959964),
        (forecasts.forecast_week, ONE_WEEK_HOURLY_CONFIG, 1.281552),
    ],
    ids=["two days", "week"],
)
@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_forecasts_and_exports_total_attacks(
    spark, request, tmp_path, report, outlook, z, folder
):
    data_dir = request.getfixturevalue(folder)
    hours, counts = zip(*sql_rows(ATTACKS_PER_HOUR, data_dir))
    expected, std_error = fit_and_forecast(counts, outlook.model, outlook.steps)
    result_df = report(spark, data_dir, str(tmp_path))
    steps, times, mean, lower_ci, upper_ci = map(np.array, zip(*rows(result_df)))

    assert list(times) == [
        hours[-1] + timedelta(hours=n) for n in range(1, outlook.steps + 1)
    ]
    bounds = expected - z * std_error, expected + z * std_error
    assert np.allclose([mean, lower_ci, upper_ci], [expected, *bounds], atol=0.02)
    assert (np.diff(upper_ci - lower_ci) >= -1e-12).all()
    header, *lines = read_exported_text(tmp_path / "forecast").splitlines()
    assert header == ",".join(result_df.columns)
    assert [int(line.split(",")[0]) for line in lines] == list(steps)


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (forecasts.forecast_by_attack_type, "attack_type"),
        (forecasts.forecast_by_host, "dst_ip"),
    ],
)
def test_grouped_forecasts_use_hourly_counts_per_key(spark, data_dir, report, key):
    hours = [hour for hour, _ in sql_rows(ATTACKS_PER_HOUR, data_dir)]
    attacks_sql = f"""WITH {FLOWS} SELECT {key}, hour_start FROM flows
        WHERE is_attack AND {key} IS NOT NULL AND timestamp IS NOT NULL"""
    counts = Counter(sql_rows(attacks_sql, data_dir))
    names = sorted({name for name, _ in counts})
    actual = rows(
        report(spark, data_dir), key, "step", "status", "forecast", "upper_ci"
    )
    assert [row[:3] for row in actual] == list(product(names, range(1, 49), ["ok"]))
    for name in names[:: len(names) // 12]:
        mean, std_error = fit_and_forecast(
            [counts[name, hour] for hour in hours], TWO_DAY_HOURLY_CONFIG.model, 48
        )
        group_rows = [row[3:] for row in actual if row[0] == name]
        assert np.allclose(
            group_rows, np.c_[mean, mean + 1.959964 * std_error], atol=0.02
        )


@pytest.mark.parametrize(
    ("report", "table", "outlook", "width"),
    [
        (forecasts.forecast_daily, "flow_history", ONE_WEEK_DAILY_CONFIG, "1D"),
        (
            forecasts.forecast_six_hourly,
            "network_flows",
            ONE_WEEK_SIX_HOURLY_CONFIG,
            "6h",
        ),
    ],
    ids=["daily", "six-hourly"],
)
def test_forecasts_at_other_frequencies(
    spark, data_dir, tmp_path, report, table, outlook, width
):
    flows = query_duckdb(
        f"SELECT timestamp, {IS_ATTACK} AS attack FROM {table}", data_dir
    )
    counts = flows.to_pandas().dropna().resample(width, on="timestamp").attack.sum()
    mean, std_error = fit_and_forecast(counts, outlook.model, outlook.steps)
    steps, times, *values = zip(*rows(report(spark, data_dir, str(tmp_path))))
    assert list(map(pd.Timestamp, times)) == [
        counts.index[-1] + n * pd.Timedelta(width) for n in steps
    ]
    assert np.allclose(
        values,
        [mean, mean - 1.281552 * std_error, mean + 1.281552 * std_error],
        atol=0.02,
    )
    exported_lines = read_exported_text(tmp_path / "attack_series").splitlines()[1:]
    assert [int(line.split(",")[-1]) for line in exported_lines] == list(counts)


def test_fits_long_series_within_memory_limit():
    counts = np.r_[1, np.zeros(3 * 365 * 24), np.random.default_rng(0).poisson(20, 504)]
    tracemalloc.start()
    try:
        assert fit_and_forecast(counts, ONE_WEEK_HOURLY_CONFIG.model, 168) is not None
        assert tracemalloc.get_traced_memory()[1] < 40 * 2**20
    finally:
        tracemalloc.stop()


def test_backtest_trains_only_on_hours_before_holdout(spark, data_dir):
    hours, counts = zip(*sql_rows(ATTACKS_PER_HOUR, data_dir))
    expected = {
        "baseline": counts[-72:-48] * 2,
        "basic": fit_and_forecast(counts[:-48], TWO_DAY_HOURLY_CONFIG.model, 48)[0],
        "full": fit_and_forecast(counts[:-48], ONE_WEEK_HOURLY_CONFIG.model, 48)[0],
    }
    assert rows(forecasts.forecast_backtest(spark, data_dir)) == [
        (
            name,
            hour,
            actual,
            *(pytest.approx(n, abs=0.02) for n in (mean, abs(actual - mean))),
        )
        for name, means in expected.items()
        for hour, actual, mean in zip(hours[-48:], counts[-48:], means)
    ]
    assert (
        forecasting.backtest(
            make_hourly_series(spark, a=[1] * 95),
            {"basic": TWO_DAY_HOURLY_CONFIG.model},
        ).count()
        == 0
    )


def test_empty_input_returns_empty_forecast(spark, empty_dir):
    reports = (
        forecasts.forecast_week,
        forecasts.forecast_by_host,
        forecasts.forecast_backtest,
    )
    for report in (*reports, forecasts.forecast_daily):
        assert report(spark, empty_dir).count() == 0
