"""Tests for the physical plan properties that let reports scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from flowsieve.operators import metrics
from flowsieve.operators.features import build_feature_table
from flowsieve.plans import (
    deliveries,
    detectors,
    forecasts,
    preparation,
    samples,
    traffic,
    trends,
)
from flowsieve.sources.catalog import network_flows
from tests.helpers import rows


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (traffic.class_balance, {"timestamp", "label"}),
        (traffic.top_ports, {"dst_port", "src_port"}),
        (traffic.host_attack_summary, {"timestamp", "label", "src_ip", "dst_ip"}),
        (samples.working_sample, {"row_id", "timestamp", "label"}),
        (samples.cap_per_class, {"row_id", "label"}),
        (detectors.confusion_matrix, {"row_id", "label", "detector_id", "flagged"}),
    ],
    ids=name_of,
)
def test_unused_columns_are_pruned(spark, tiny_dir, report, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(report(spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "report",
    [samples.working_sample, samples.stratified_split, preparation.scaled_features],
    ids=name_of,
)
def test_sampling_and_scaling_do_not_shuffle(spark, tiny_dir, report):
    assert "Exchange" not in physical_plan(report(spark, tiny_dir))


@pytest.mark.parametrize(
    "report", [traffic.top_ports, traffic.top_ports_by_host], ids=name_of
)
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, report):
    assert re.search(
        r"WindowGroupLimit .* 15, Partial", physical_plan(report(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    ("report", "python_steps"),
    [
        (trends.attacks_per_day_by_host, 0),
        (traffic.source_file_audit, 0),
        (detectors.detector_quality_by_day, 0),
        (forecasts.forecast_by_host, 1),
        (deliveries.csv_file_status, 2),
    ],
    ids=name_of,
)
def test_plan_has_no_cross_joins_or_redundant_udf_evaluation(
    spark, tiny_dir, report, python_steps
):
    plan = physical_plan(report(spark, tiny_dir))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    assert plan.count("ArrowEvalPython") == python_steps


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    flows = session.range(60_000).selectExpr(
        "id row_id", "null timestamp", "'Flood' label"
    )
    scores = session.range(60_000).selectExpr("if(id % 3 = 0, 7, id) as row_id")
    partition_sizes = Counter(
        rows(metrics.join_ground_truth(scores, flows), spark_partition_id())
    )
    assert partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 10_000
