from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, greatest, lit

from flowsieve import runtime
from flowsieve.operators import joins
from tests.helpers import rows


class FakeSparkContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def make_fake_session(master, conf):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert runtime.new_scratch_path(spark, "output").startswith(
        "hdfs:///scratch/output-"
    )
    assert spark.sparkContext.folder == "hdfs:///scratch/"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session("yarn", {}))


def test_parallel_jobs_preserve_order_and_propagate_job_group_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        jobs = [lambda: sc.getLocalProperty("spark.jobGroup.id"), spark.range(5).count]
        assert runtime.run_in_parallel(spark, jobs) == ["nightly", 5]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, [lambda: 1 / 0])


def test_salted_join_for_large_lookup_matches_broadcast_join(spark):
    lines = spark.range(900).select("id", greatest(col("id") % 9, lit(3)).alias("file"))
    files = spark.range(8).select(
        col("id").alias("file"), (col("id") * 10).alias("width")
    )
    broadcast_df = joins.join_lookup(lines, files, "file", 8, spread_by="id")
    salted_df = joins.join_lookup(
        lines, files, "file", joins.MAX_BROADCAST_ROWS + 1, spread_by="id"
    )
    assert rows(salted_df) == rows(broadcast_df)
    assert "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()
