"""Forecast multiple attack time series in parallel.

The input is a gap-filled DataFrame from ``series``. Flows are already aggregated to one count per
key and period, so series length depends on the time range rather than the data volume. Each key is
fitted independently.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from flowsieve.functions.timestamps import period_length
from flowsieve.kernels import sarima
from flowsieve.kernels.sarima import Sarima
from flowsieve.operators.series import MIN_FORECAST_PERIODS
from flowsieve.runtime import get_parallelism

HOURS_PER_DAY = 24


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast settings, including the model, horizon and prediction interval coverage."""

    model: Sarima
    steps: int
    coverage: float
    grain: str = "hour"
    min_periods: int = MIN_FORECAST_PERIODS


TWO_DAY_HOURLY_CONFIG = ForecastConfig(
    Sarima((1, 1, 1), (0, 1, 1, HOURS_PER_DAY)), steps=48, coverage=0.95
)
ONE_WEEK_HOURLY_CONFIG = ForecastConfig(
    Sarima((1, 0, 1), (1, 0, 1, HOURS_PER_DAY)), steps=168, coverage=0.8
)
ONE_WEEK_DAILY_CONFIG = ForecastConfig(
    Sarima((1, 0, 1), (1, 0, 1, 7)), steps=7, coverage=0.8, grain="day"
)
ONE_WEEK_SIX_HOURLY_CONFIG = ForecastConfig(
    Sarima((1, 0, 1), (1, 0, 1, 4)), steps=28, coverage=0.8, grain="6 hours"
)


def _build_histories(
    series_df: DataFrame, keys: Sequence[str], min_periods: int
) -> DataFrame:
    """Collect ordered attack ``counts`` and the ``last_period`` per series, dropping short ones."""
    sorted_observations = sort_array(collect_list(struct("period", "attacks")))
    return (
        series_df.groupBy(*keys)
        .agg(
            sorted_observations["attacks"].alias("counts"),
            F.max("period").alias("last_period"),
        )
        .filter(size("counts") >= min_periods)
    )


def _fit_and_forecast(counts: Column, model: Sarima, steps: int) -> Column:
    """Return arrays of forecast means and standard errors, or null if the fit fails."""

    @arrow_udf("array<array<double>>")
    def forecast_udf(histories: pa.Array) -> pa.Array:
        forecasts = [
            sarima.fit_and_forecast(history.values, model, steps)
            for history in histories
        ]
        return pa.array(forecasts, pa.list_(pa.list_(pa.float64())))

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and fit twice.
    return forecast_udf.asNondeterministic()(counts)


def _seasonal_naive_value(counts: Column, step: Column, season_length: int) -> Column:
    return element_at(counts, (step - 1) % season_length - season_length).cast("double")


def _explode_forecast_steps(history_df: DataFrame, steps: int, grain: str) -> DataFrame:
    return history_df.withColumn(
        "step", explode(sequence(lit(1), lit(steps)))
    ).withColumn("period", col("last_period") + period_length(grain) * col("step"))


def _with_prediction_intervals(forecast_df: DataFrame, coverage: float) -> DataFrame:
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * col("std_error")
    mean = col("forecast")
    return forecast_df.withColumns(
        {"lower_ci": mean - margin, "upper_ci": mean + margin}
    )


def forecast(
    series_df: DataFrame, config: ForecastConfig, keys: Sequence[str] = ()
) -> DataFrame:
    """Forecast the unclipped mean, standard error and normal interval per key and ``step``.

    Series that are too short are omitted. A series that cannot be fitted gets ``status`` set to
    ``failed`` and null forecasts, without affecting the others.
    """
    history_df = _build_histories(series_df, keys, config.min_periods)
    if keys:
        history_df = history_df.repartition(get_parallelism(series_df.sparkSession))
    fitted_df = history_df.select(
        *keys,
        "last_period",
        _fit_and_forecast(col("counts"), config.model, config.steps).alias("path"),
    )
    forecast_df = _explode_forecast_steps(fitted_df, config.steps, config.grain).select(
        *keys,
        "step",
        "period",
        when(isnull("path"), "failed").otherwise("ok").alias("status"),
        element_at(col("path")[0], col("step")).alias("forecast"),
        element_at(col("path")[1], col("step")).alias("std_error"),
    )
    return _with_prediction_intervals(forecast_df, config.coverage)


def forecast_seasonal_naive(
    series_df: DataFrame,
    config: ForecastConfig,
    keys: Sequence[str] = (),
    season_length: int = HOURS_PER_DAY,
) -> DataFrame:
    """Forecast by repeating the last season, as a baseline for the configured model.

    The error variance is the mean squared seasonal difference times the number of seasons ahead.
    """
    counts, step = col("counts"), col("step")
    num_diffs = size(counts) - season_length
    seasonal_diffs = zip_with(
        F.slice(counts, 1, num_diffs),
        F.slice(counts, season_length + 1, num_diffs),
        lambda prev, curr: curr - prev,
    )
    variance = (
        aggregate(seasonal_diffs, lit(0.0), lambda acc, diff: acc + diff**2) / num_diffs
    )
    history_df = _build_histories(
        series_df, keys, max(config.min_periods, season_length + 1)
    ).select(
        *keys,
        "last_period",
        F.slice(counts, -season_length, season_length).alias("counts"),
        variance.alias("variance"),
    )
    forecast_df = _explode_forecast_steps(
        history_df, config.steps, config.grain
    ).select(
        *keys,
        "step",
        "period",
        _seasonal_naive_value(counts, step, season_length).alias("forecast"),
        sqrt(col("variance") * ceil(step / season_length)).alias("std_error"),
    )
    return _with_prediction_intervals(forecast_df, config.coverage)


def backtest(
    hourly_df: DataFrame,
    models: dict[str, Sarima],
    holdout_hours: int = 48,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Hold out each series' last hours and forecast them with each model and the ``baseline``."""
    counts, step = col("counts"), col("step")
    train_counts = F.slice(counts, 1, size(counts) - holdout_hours)
    history_df = _build_histories(hourly_df, keys, MIN_FORECAST_PERIODS + holdout_hours)
    if keys:
        history_df = history_df.repartition(get_parallelism(hourly_df.sparkSession))
    last_day = F.slice(train_counts, -HOURS_PER_DAY, HOURS_PER_DAY).cast(
        "array<double>"
    )
    forecasts = {
        name: _fit_and_forecast(train_counts, model, holdout_hours)[0]
        for name, model in models.items()
    }
    forecasts["baseline"] = flatten(
        array_repeat(last_day, math.ceil(holdout_hours / HOURS_PER_DAY))
    )
    fitted_df = history_df.select(
        *keys,
        (col("last_period") - period_length("hour") * holdout_hours).alias(
            "last_period"
        ),
        F.slice(counts, -holdout_hours, holdout_hours).alias("actuals"),
        map_from_arrays(lit(list(forecasts)), array(*forecasts.values())).alias(
            "paths"
        ),
    )
    per_model_df = fitted_df.select("*", explode("paths").alias("model_name", "path"))
    actual = element_at("actuals", step)
    predicted = element_at("path", step)
    return _explode_forecast_steps(per_model_df, holdout_hours, "hour").select(
        *keys,
        "model_name",
        "period",
        actual.alias("actual"),
        predicted.alias("forecast"),
        F.abs(actual - predicted).alias("abs_error"),
    )
