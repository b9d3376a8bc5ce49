import math
import uuid
from pathlib import Path

import pytest

from flowsieve.operators import sampling
from flowsieve.operators.row_ids import with_new_row_ids
from flowsieve.runtime import create_local_dataframe
from flowsieve.sources.catalog import flow_schema, network_flows, sensor_flows
from flowsieve.sources.meter import meter_schema
from flowsieve.sources.tables import (
    DatePartitionedFlows,
    FlowsByFile,
    ParquetTable,
    open_parquet_table,
)
from tests.helpers import parse_timestamp, rows


def test_generated_row_ids_are_unique_and_stable(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "flows"))
    table.replace(spark.range(100).selectExpr("id % 2 as dst_port"))
    rows_with_ids = rows(table.read_with_row_ids())
    assert len(set(rows_with_ids)) == 100 and rows_with_ids == rows(
        table.read_with_row_ids()
    )


@pytest.mark.parametrize("layout", [ParquetTable, DatePartitionedFlows, FlowsByFile])
def test_open_parquet_table_detects_partition_layout(spark, tmp_path, layout):
    flows = create_local_dataframe(
        spark, [(None, "a.csv")], "timestamp timestamp_ntz, source_file string"
    )
    layout(spark, str(tmp_path / "flows")).replace(flows)
    assert type(open_parquet_table(spark, str(tmp_path / "flows"))) is layout


@pytest.mark.parametrize(
    ("used", "first"),
    [([], 1), ([3, None, 9], 10), ([5, 2**63 - 2], 6), ([2**63 - 1], -(2**63))],
)
def test_new_row_ids_follow_max_id_or_fill_gap_on_overflow(spark, used, first):
    existing_df = create_local_dataframe(
        spark, [(row_id, 0) for row_id in used], "row_id bigint, id bigint"
    )
    new_df = with_new_row_ids(spark.range(20).filter("id % 7 = 6"), existing_df)
    assert rows(new_df) == [(first, 6), (first + 1, 13)]


def test_random_split_rejects_null_row_ids(spark):
    with pytest.raises(ValueError, match="some have none"):
        sampling.random_split(spark.range(9).selectExpr("nullif(id, 3) as row_id"))


def test_table_can_be_overwritten_with_rows_read_from_itself(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "my flows"))
    table.replace(spark.range(10))
    table.replace(table.read().filter("id < 4"))
    assert rows(table.read()) == rows(spark.range(4))


def test_meter_schema_matches_stored_flow_schema(spark, tiny_dir):
    assert meter_schema() == flow_schema(spark, tiny_dir)
