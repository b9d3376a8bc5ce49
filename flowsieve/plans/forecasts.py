"""Forecasts of attack volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from flowsieve.operators import forecasting, series
from flowsieve.operators.forecasting import (
    ONE_WEEK_HOURLY_CONFIG,
    TWO_DAY_HOURLY_CONFIG,
    ONE_WEEK_DAILY_CONFIG,
    ONE_WEEK_SIX_HOURLY_CONFIG,
    ForecastConfig,
)
from flowsieve.runtime import materialize, resolve_output_dir
from flowsieve.sources import exports
from flowsieve.sources.catalog import flow_history, network_flows

BOUND_COLUMNS = ("lower_ci", "upper_ci")
SHORT_BOUND_COLUMNS = ("lo", "hi")


def export_forecast(
    attack_series: DataFrame,
    outlook: ForecastConfig,
    path: str,
    bound_columns: tuple[str, str] = BOUND_COLUMNS,
) -> DataFrame:
    """Forecast a single series and write it as CSV. The result is empty if the series is too short."""
    period_column = (
        f"{outlook.grain}_start" if outlook.grain.isalpha() else "bucket_start"
    )
    forecast_df = materialize(
        forecasting.forecast(attack_series, outlook)
        .select("step", "period", "forecast", *BOUND_COLUMNS)
        .toDF("step", period_column, "forecast", *bound_columns)
    )
    exports.write_report(forecast_df, path, ["step"])
    return forecast_df


def forecast_two_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast hourly attacks for the next 48 hours with 95% intervals, and export as CSV."""
    hourly_series = series.attack_series(network_flows(spark, data_dir))
    return export_forecast(
        hourly_series,
        TWO_DAY_HOURLY_CONFIG,
        f"{resolve_output_dir(spark, out_dir)}/forecast",
    )


def forecast_week(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast hourly attacks for the next seven days with 80% intervals, and export as CSV."""
    hourly_series = series.attack_series(network_flows(spark, data_dir))
    path = f"{resolve_output_dir(spark, out_dir)}/forecast"
    return export_forecast(
        hourly_series, ONE_WEEK_HOURLY_CONFIG, path, SHORT_BOUND_COLUMNS
    )


def export_series_and_forecast(
    flows: DataFrame, outlook: ForecastConfig, out_dir: str
) -> DataFrame:
    """Write ``attack_series`` and ``forecast`` at the configured grain, and return the forecast."""
    attack_series = series.attack_series(flows, outlook.grain)
    exports.write_report(attack_series, f"{out_dir}/attack_series", ["period"])
    return export_forecast(
        attack_series, outlook, f"{out_dir}/forecast", SHORT_BOUND_COLUMNS
    )


def forecast_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outlook: ForecastConfig = ONE_WEEK_DAILY_CONFIG,
) -> DataFrame:
    """Forecast daily attacks for the next seven days with 80% intervals, from months of flow history."""
    history = flow_history(spark, data_dir)
    forecast_df = export_series_and_forecast(
        history, outlook, resolve_output_dir(spark, out_dir)
    )
    if outlook.grain != "day":
        return forecast_df
    return forecast_df.select(
        "step",
        to_date("day_start").alias("flow_date"),
        "forecast",
        *SHORT_BOUND_COLUMNS,
    )


def forecast_six_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast attacks per six-hour shift for the next seven days with 80% intervals, for staffing."""
    flows = network_flows(spark, data_dir)
    return export_series_and_forecast(
        flows, ONE_WEEK_SIX_HOURLY_CONFIG, resolve_output_dir(spark, out_dir)
    )


def _forecast_two_days_per_key(hourly_series: DataFrame, key: str) -> DataFrame:
    forecast_df = forecasting.forecast(hourly_series, TWO_DAY_HOURLY_CONFIG, [key])
    return forecast_df.withColumnRenamed("period", "hour_start").drop("std_error")


def forecast_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours with a separate seasonal model for each attack type."""
    hourly_series = series.series_by_attack_type(network_flows(spark, data_dir))
    return _forecast_two_days_per_key(hourly_series, "attack_type")


def forecast_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours with a separate seasonal model for each attacked host."""
    return _forecast_two_days_per_key(
        series.series_by_host(network_flows(spark, data_dir)), "dst_ip"
    )


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 48-hour seasonal naive baseline per attack type by repeating its last 24 hours."""
    hourly_series = series.series_by_attack_type(network_flows(spark, data_dir))
    baseline = forecasting.forecast_seasonal_naive(
        hourly_series, TWO_DAY_HOURLY_CONFIG, ["attack_type"]
    )
    return baseline.withColumnRenamed("period", "hour_start")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors for both seasonal models and the baseline over the last 48 observed hours."""
    hourly_series = series.attack_series(network_flows(spark, data_dir))
    errors = forecasting.backtest(
        hourly_series,
        {"basic": TWO_DAY_HOURLY_CONFIG.model, "full": ONE_WEEK_HOURLY_CONFIG.model},
    )
    return errors.withColumnRenamed("period", "hour_start")
