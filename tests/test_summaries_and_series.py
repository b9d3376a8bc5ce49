import math

from pyspark.sql.functions import col, lit

from flowsieve.operators import series, summaries
from flowsieve.plans import trends
from flowsieve.plans.trends_sql import ATTACKS_PER_PERIOD
from flowsieve.runtime import create_local_dataframe
from tests.helpers import parse_timestamp, rows, sql_rows


def make_flows(spark, *flows):
    records = [
        (parse_timestamp(timestamp), label, dst_ip)
        for timestamp, label, dst_ip in flows
    ]
    return create_local_dataframe(
        spark, records, "timestamp timestamp_ntz, label string, dst_ip string"
    )


def test_attack_series_spans_benign_flows_and_zero_fills_gaps(spark):
    flows_df = make_flows(
        spark,
        ("2024-03-10 00:10", "Benign", "a"),
        ("2024-03-10 01:00", "Flood", "a"),
        ("2024-03-10 01:59", "Flood", "a"),
        ("2024-03-10 03:05", "Benign", "a"),
    )
    counts = [
        (period.hour, attacks)
        for period, _, attacks in rows(series.attack_series(flows_df))
    ]
    assert counts == [(0, 0), (1, 2), (2, 0), (3, 0)]


def test_monthly_series_by_host_uses_global_date_range(spark):
    flows_df = make_flows(
        spark,
        ("2023-12-31 23:00", "Benign", None),
        ("2024-01-31 12:00", "Flood", "a"),
        ("2024-03-01 00:00", "Benign", "never attacked"),
    )
    assert rows(series.series_by_host(flows_df, "month")) == [
        ("a", parse_timestamp("2023-12-01"), 0, 0),
        ("a", parse_timestamp("2024-01-01"), 1, 1),
        ("a", parse_timestamp("2024-02-01"), 0, 0),
        ("a", parse_timestamp("2024-03-01"), 0, 0),
    ]


def test_series_requires_48_hours_to_be_forecastable(spark):
    flows_df = make_flows(
        spark,
        ("2024-03-09 00:59", "Flood", "short"),
        ("2024-03-10 22:59", "Benign", "short"),
        ("2024-03-09 00:59", "Flood", "long"),
        ("2024-03-10 23:00", "Benign", "long"),
    )
    lengths = rows(
        series.series_lengths(flows_df, ["dst_ip"]),
        "dst_ip",
        "hour_count",
        "forecastable",
    )
    assert lengths == [("long", 48, True), ("short", 47, False)]


def test_top_values_matches_exact_column_names(spark):
    flows_df = create_local_dataframe(
        spark,
        [(80, "TCP", 1), (80, None, 1), (None, None, 1), (9, "UDP", 1)],
        "`Dst Port` int, ProtocolName string, SRC_PORT int",
    )
    assert rows(summaries.top_values(flows_df, places=2)) == [
        ("Dst Port", 1, "80", 2),
        ("Dst Port", 2, "9", 1),
        ("ProtocolName", 1, None, 2),
        ("ProtocolName", 2, "TCP", 1),
    ]
    assert rows(summaries.top_values(flows_df.select("SRC_PORT"))) == []


def test_sampled_estimates_are_within_tolerance_of_exact_daily_counts(spark, data_dir):
    period_counts = sql_rows(ATTACKS_PER_PERIOD, data_dir)
    exact_counts = {
        day: attacks for grain, day, _, attacks in period_counts if grain == "day"
    }
    estimates = rows(trends.sampled_attack_estimate(spark, data_dir))
    assert [day for day, *_ in estimates] == sorted(exact_counts)
    for day, sampled_count, estimate, std_error in estimates:
        assert sampled_count <= exact_counts[day] and estimate == 20 * sampled_count
        assert math.isclose(std_error, math.sqrt(380 * sampled_count))
        assert (
            abs(estimate - exact_counts[day])
            <= 5 * math.sqrt(19 * exact_counts[day]) + 40
        )


def test_daily_attack_estimate_uses_five_percent_sample(spark):
    flows_df = spark.range(200_000).select(
        col("id").alias("row_id"),
        lit("2024-03-01").cast("timestamp_ntz").alias("timestamp"),
        lit("Flood").alias("label"),
    )
    ((_, _, estimate, std_error),) = rows(series.estimate_daily_attacks(flows_df))
    assert abs(estimate - 200_000) < 4 * std_error
