"""Read and normalize records from the live sensor feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year

from flowsieve.functions.timestamps import parse_month_first

SENSOR_SCHEMA = """
    record_id bigint, sent_at timestamp_ntz, sensor string, timestamp string,
    src_ip string, source_port int, dst_ip string, destination_port int, protocol int,
    flow_duration bigint, tot_fwd_pkts bigint, tot_bwd_pkts bigint,
    totlen_fwd_pkts bigint, totlen_bwd_pkts bigint,
    fwd_pkt_len_max bigint, fwd_pkt_len_min bigint, bwd_pkt_len_max bigint, bwd_pkt_len_min bigint,
    pkt_len_std double, label string
"""

# Features common to sensor records and the flow table, so one model can score both.
SENSOR_FEATURES = (
    "flow_duration",
    "tot_fwd_pkts",
    "tot_bwd_pkts",
    "totlen_fwd_pkts",
    "totlen_bwd_pkts",
    "fwd_pkt_len_max",
    "fwd_pkt_len_min",
    "bwd_pkt_len_max",
    "bwd_pkt_len_min",
    "pkt_len_std",
)

# A sensor clock that was never set starts at the Unix epoch (1970).
FIRST_PLAUSIBLE_YEAR = 2000


def read_sensor_stream(
    spark: SparkSession, directory: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a stream of sensor records from a directory of Parquet files."""
    reader = spark.readStream.schema(SENSOR_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(directory)


def with_parsed_timestamps(records: DataFrame) -> DataFrame:
    """Parse ``timestamp`` from ISO or month-first format. Unparseable values become null."""
    return records.withColumn("timestamp", parse_month_first(col("timestamp")))


def has_plausible_timestamp() -> Column:
    """Check whether the parsed ``timestamp`` is in or after ``FIRST_PLAUSIBLE_YEAR``."""
    return year("timestamp") >= FIRST_PLAUSIBLE_YEAR


def as_flows(records: DataFrame) -> DataFrame:
    """Parse timestamps, then rename and cast the port columns to match the flow table."""
    renamed_df = with_parsed_timestamps(records).withColumnsRenamed(
        {"destination_port": "dst_port", "source_port": "src_port"}
    )
    return renamed_df.withColumns(
        {
            "dst_port": col("dst_port").cast("bigint"),
            "src_port": col("src_port").cast("string"),
        }
    )
