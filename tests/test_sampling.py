import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, row_number, when

from flowsieve.operators import sampling, selection
from flowsieve.plans import samples
from flowsieve.plans.shared_sql import FLOWS
from tests.helpers import rows, sql_rows


def make_flows(spark, benign, attacks, undated=0):
    row_id = col("id")
    timestamp = lit("2024-03-01").cast("timestamp_ntz")
    return spark.range(benign + attacks + undated).select(
        row_id.alias("row_id"),
        when(row_id < benign, " Benign").otherwise("Flood").alias("label"),
        when(row_id < benign + attacks, timestamp).alias("timestamp"),
    )


def class_sizes(df):
    sizes = Counter(label for (label,) in rows(df, "label"))
    return sizes[" Benign"], sizes["Flood"]


@pytest.mark.parametrize(
    ("target", "expected"),
    [(10, (44, 6)), (200, (178, 22)), (5_000, (890, 110)), (0, (44, 6))],
)
def test_fraction_is_clamped_between_5_and_100_percent_and_quotas_round_half_to_even(
    target, expected
):
    quotas = sampling.fraction_quotas({False: 890, True: 110}, target, table_rows=1_000)
    assert (quotas[False], quotas[True]) == expected


def test_quotas_round_up_in_exact_arithmetic():
    assert sampling.proportional_quotas({"a": 7, "b": 3}, 5) == {"a": 4, "b": 2}
    assert sampling.proportional_quotas({"a": 100, "b": 900}, 70) == {"a": 7, "b": 63}
    assert sampling.proportional_quotas({"a": 7, "b": 3}, 10) == {"a": 7, "b": 3}


def test_apportion_uses_largest_remainder_and_favours_attacks_on_ties():
    assert sampling.apportion({False: 90, True: 10}, 20) == {False: 18, True: 2}
    assert sampling.apportion({False: 9, True: 1}, 2) == {False: 2, True: 0}
    assert sampling.apportion({True: 2, False: 2}, 1) == {False: 0, True: 1}


@pytest.mark.parametrize(
    "key",
    ["xxhash64(id)", "id", "if(id % 3 = 0, id - 9223372036854775807, id * id * id)"],
    ids=["random", "dense", "huge gaps"],
)
def test_selection_matches_full_sort(spark, monkeypatch, key):
    monkeypatch.setattr(selection, "MAX_LISTED_KEYS", 8)
    monkeypatch.setattr(selection, "HISTOGRAM_BITS", 3)
    df = spark.range(3_000).selectExpr(
        f"{key} as key", "nullif(greatest(id % 7, 3), 6) as kind"
    )
    quotas = {3: 777, 4: 1, 5: 10_000, None: 200}
    ranks = selection.KeyRanks(df, col("key"), col("kind"))
    selected_df = ranks.numbered(df.filter(ranks.lowest(quotas)), "rank")

    window = Window.partitionBy("kind").orderBy("key")
    ranked_df = df.withColumn("rank", row_number().over(window))
    assert rows(selected_df) == [
        row for row in rows(ranked_df) if row[2] <= quotas[row[1]]
    ]


def test_selection_rejects_too_many_strata(spark):
    with pytest.raises(ValueError, match="strata"):
        selection.KeyRanks(spark.range(100), col("id"), col("id"))


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (10, (8, 3)),
        (200, (140, 40)),
        (5_000, (700, 200)),
        (0, (0, 0)),
        (None, (700, 200)),
    ],
)
def test_working_sample_sizes(spark, target, expected):
    flows = make_flows(spark, benign=700, attacks=200, undated=100)
    sample = sampling.working_sample(flows, target)
    assert class_sizes(sample) == expected
    assert sample.filter("timestamp is null").count() == 0


@pytest.mark.parametrize(
    "draw",
    [
        lambda flows, seed: sampling.working_sample(flows, 100, seed),
        lambda flows, seed: sampling.fraction_sample(flows, 100, seed),
        lambda flows, seed: sampling.quota_sample(flows, 100, seed),
        lambda flows, seed: sampling.ranked_sample(flows, col("label"), 50, seed),
        lambda flows, seed: sampling.random_split(flows, seed=seed),
        lambda flows, seed: sampling.stratified_split(flows, seed=seed),
    ],
    ids=[
        "working",
        "fraction",
        "quota",
        "numbered",
        "random split",
        "stratified split",
    ],
)
def test_sampling_depends_on_seed_and_not_on_partitioning(spark, draw):
    flows = make_flows(spark, 700, 200, 100)
    sampled_rows = rows(draw(flows, 42))
    assert sampled_rows == rows(draw(flows.orderBy(desc("row_id")).repartition(3), 42))
    assert sampled_rows != rows(draw(flows, 43))
    assert rows(draw(flows.limit(0), 42)) == []


def test_sample_is_uniform_across_row_ids(spark):
    sample = sampling.quota_sample(make_flows(spark, 100_000, 0), 10_000)
    decile_counts = Counter(row_id // 10_000 for (row_id,) in rows(sample, "row_id"))
    assert all(abs(decile_counts[decile] - 1_000) < 120 for decile in range(10))


def test_split_is_independent_of_sampling(spark):
    flows = make_flows(spark, 8_000, 2_000)
    test_set = sampling.get_test_rows(sampling.random_split(flows))
    overlap = test_set.join(sampling.working_sample(flows, 1_000), "row_id").count()
    assert 240 < overlap < 360


def test_split_sizes_are_exact(spark):
    flows = make_flows(spark, 90, 10)
    assert class_sizes(sampling.get_test_rows(sampling.stratified_split(flows))) == (
        18,
        2,
    )
    assert sampling.get_test_rows(sampling.random_split(flows, 0.07)).count() == 7
    with pytest.raises(ValueError, match="test share"):
        sampling.random_split(flows, 1.0)


def test_sampling_requires_label_column(spark):
    with pytest.raises(ValueError, match="no 'label' column"):
        sampling.working_sample(make_flows(spark, 5, 5).drop("label"), 3)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_sample_reports_return_source_rows_with_expected_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows = sql_rows(
        f"WITH {FLOWS} SELECT row_id, timestamp, class FROM flows", data_dir
    )
    label_by_id = {row_id: label for row_id, _, label in flows}
    sizes = Counter(label_by_id.values())
    dated_sizes = Counter(label for _, timestamp, label in flows if timestamp)
    quota_fn_by_report = {
        samples.stratified_fraction_sample: lambda n: sampling.fraction_quotas(
            sizes, n, len(flows)
        ),
        samples.stratified_quota_sample: lambda n: sampling.proportional_quotas(
            sizes, n
        ),
        samples.working_sample: lambda n: sampling.proportional_quotas(
            sampling.fraction_quotas(dated_sizes, n, len(flows)), n
        ),
    }
    for report, quota_fn in quota_fn_by_report.items():
        sampled_rows = rows(
            report(spark, data_dir, sizes=(100, 50_000)),
            "target_rows",
            "row_id",
            "label",
        )
        assert len(set(sampled_rows)) == len(sampled_rows)
        assert all(label_by_id[row_id] == label for _, row_id, label in sampled_rows)
        for size in (100, 50_000):
            assert Counter(
                label for target, _, label in sampled_rows if target == size
            ) == quota_fn(size)

    for report, test_percent in (
        (samples.random_split, 30),
        (samples.stratified_split, 20),
    ):
        split_rows = rows(report(spark, data_dir))
        assert {row_id: label for row_id, label, _ in split_rows} == label_by_id
        assert sum(split == "test" for *_, split in split_rows) == math.ceil(
            test_percent * len(flows) / 100
        )


def test_cap_per_class_ranks_rows_in_three_groups_and_keeps_all_columns(
    spark, awkward_dir
):
    sampled_rows = rows(
        samples.cap_per_class(spark, awkward_dir, caps=(20,), view="capped")
    )
    groups_sql = "SELECT upper(label) IN ('BENIGN', 'NORMAL', 'BENIGNO'), count(*) FROM network_flows"
    sizes = sql_rows(f"{groups_sql} GROUP BY 1", awkward_dir)
    assert len(sizes) == 3
    for group, size in sizes:
        ranks = [rank for _, is_benign, rank, _ in sampled_rows if is_benign is group]
        assert ranks == list(range(1, min(size, 20) + 1))
    assert "flow_duration" in spark.table("capped").columns
