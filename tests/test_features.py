import math

import pytest

from flowsieve.operators.features import FeatureSet, fit_scaling
from flowsieve.plans import preparation
from flowsieve.runtime import create_local_dataframe
from flowsieve.sources.catalog import network_flows
from tests.helpers import rows

FLOWS_SCHEMA = """row_id bigint, protocol int, `pkt.size` double, flat int, ticket bigint, ok boolean,
    ip string"""


@pytest.fixture
def flows(spark):
    records = [(1, 6, 4.0, 5, 900, True, "a"), (2, 17, math.inf, 5, 901, None, "b")]
    return create_local_dataframe(spark, records, FLOWS_SCHEMA)


def test_selects_features_by_type_excluding_identifiers(flows):
    assert FeatureSet.of(flows, id_like=["ticket"]).names == (
        "protocol",
        "pkt.size",
        "flat",
        "ok",
    )
    with pytest.raises(ValueError, match="no numeric columns"):
        FeatureSet.of(flows.select("row_id", "ip"))


def test_scaling_imputes_first_and_skips_constant_and_categorical_columns(flows):
    scaling = fit_scaling(flows, id_like=["ticket"])
    assert scaling.names == ("pkt.size", "flat", "ok", "protocol")
    assert rows(flows, "row_id", scaling.values().alias("features")) == [
        (1, [2.0, 5.0, 2.0, 6.0]),
        (2, [0.0, 5.0, 0.0, 17.0]),
    ]


def test_saved_divisors_reproduce_scaled_features(spark, awkward_dir, tmp_path):
    scaled = dict(rows(preparation.scaled_features(spark, awkward_dir, str(tmp_path))))
    restored = FeatureSet.from_frame(spark.read.parquet(str(tmp_path / "divisors")))
    sample_df = network_flows(spark, awkward_dir).limit(3)
    for row_id, features in rows(
        sample_df, "row_id", restored.values().alias("features")
    ):
        assert features == scaled[row_id]
