from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, rand

from flowsieve.operators import sketches
from flowsieve.plans import detectors, preparation, traffic
from flowsieve.plans.detectors_sql import ROC_AUC
from flowsieve.plans.shared_sql import FLOW_NUMBERS, FLOWS
from flowsieve.sources.catalog import network_flows
from tests.helpers import rows, sql_rows

DATA_DIR_FIXTURES = ["data_dir", "awkward_dir", "empty_dir"]


def assert_top_ports_are_close(flows):
    estimates = rows(sketches.approx_top_ports(flows))
    for column in ("dst_port", "src_port"):
        exact_counts = dict(
            rows(flows.groupBy(col(column).cast("string")).count().dropna())
        )
        total = sum(exact_counts.values())
        top_counts = {
            port: count for name, _, port, count in estimates if name == column
        }
        assert len(top_counts) == min(15, len(exact_counts))
        assert list(top_counts) == sorted(
            top_counts, key=lambda port: (-top_counts[port], port)
        )
        max_excluded_count = max(
            (n for port, n in exact_counts.items() if port not in top_counts), default=0
        )
        for port, estimate in top_counts.items():
            assert abs(estimate - exact_counts[port]) <= total / 1_000
            assert max_excluded_count - exact_counts[port] <= total / 500


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_top_ports_on_stored_flows(spark, request, folder):
    assert_top_ports_are_close(network_flows(spark, request.getfixturevalue(folder)))


def test_approx_top_ports_on_long_tail_distribution(spark):
    assert_top_ports_are_close(
        spark.range(300_000).selectExpr(
            "if(id % 3 = 0, 443, pmod(hash(id), 60000)) as dst_port",
            "string(pmod(hash(id, 1), 60000)) as src_port",
        )
    )


def test_rare_ports_padding_top_n_have_exact_counts_in_any_row_order(spark):
    flows = spark.range(120_000).selectExpr("string(id % 40000) as src_port")
    top_ports = rows(sketches.approx_top_ports(flows))
    assert [count for *_, count in top_ports] == [3] * 15
    assert rows(sketches.approx_top_ports(flows.orderBy(rand(1)))) == top_ports


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = sql_rows(
        f"""WITH {FLOWS}
        SELECT attack_type, flow_date, count(*),
               count(DISTINCT src_ip), count(DISTINCT dst_ip), count(DISTINCT dst_port)
        FROM flows WHERE is_attack AND timestamp IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    estimates = rows(traffic.approx_attack_sources(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    for estimated, exact in zip(estimates, expected):
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.03)


def test_large_distinct_counts_ignore_order_and_duplicates(spark):
    flows = spark.range(50_000).selectExpr(
        "'Flood' label",
        "timestamp_ntz '2024-03-01' timestamp",
        "string(id) src_ip",
        "string(id % 3000) dst_ip",
        "cast(null as bigint) dst_port",
    )
    (baseline,) = rows(sketches.approx_attack_sources(flows.coalesce(1)))
    (with_duplicates,) = rows(
        sketches.approx_attack_sources(flows.union(flows).repartition(5))
    )
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == pytest.approx((50_000, 3_000, 0), rel=0.03)
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = sql_rows(
        f"""WITH {FLOWS}, {FLOW_NUMBERS}
        SELECT class, column_name,
               coalesce(list(number ORDER BY number) FILTER (isfinite(number)), [])
        FROM numbers JOIN flows USING (row_id) GROUP BY 1, 2""",
        data_dir,
    )
    estimates = rows(preparation.approx_feature_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*row[:2], len(row[2])) for row in expected
    ]
    for (_, _, count, *quantiles), (_, _, values) in zip(estimates, expected):
        for level, value in zip(sketches.QUANTILES.values(), quantiles):
            if not values:
                assert value is None
                continue
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (count / 1_000 + 1)
                <= level * count
                <= max_rank + count / 1_000 + 1
            )


def test_approx_quantiles_when_input_exceeds_sketch_capacity(spark):
    count = 600_000
    flows = spark.range(count).selectExpr(
        "'Flood' label", f"id * 7919 % {count} as rank"
    )
    ((_, _, finite_count, *quantiles),) = rows(sketches.approx_feature_quantiles(flows))
    expected = [level * count for level in sketches.QUANTILES.values()]
    assert finite_count == count and quantiles == pytest.approx(
        expected, abs=count / 1_000
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_auc_is_within_tolerance_even_for_clustered_scores(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (
            detector,
            attacks + benign,
            auc if auc is None else pytest.approx(auc, abs=0.0012),
        )
        for detector, attacks, benign, auc in sql_rows(ROC_AUC, data_dir)
    ]
    assert rows(detectors.approx_roc_auc(spark, data_dir)) == expected
