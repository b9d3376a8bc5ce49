"""Traffic summaries: classes, labels, ports, protocols and attacked hosts.

Each summary is a single scan that starts with a partial aggregate, so hot ports and hosts are
combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    grouping,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from flowsieve.functions.labels import CLASSES, ClassNames, attack_type, is_attack
from flowsieve.functions.names import quoted
from flowsieve.operators.cleaning import get_existing_columns
from flowsieve.operators.ranking import DEFAULT_TOP_N, top_n_per_group

# Port and protocol column names used in flow meter exports.
PORT_COLUMNS = (
    "dst_port",
    "src_port",
    "destination_port",
    "source_port",
    "Dst Port",
    "Src Port",
    "Destination Port",
    "Source Port",
)
PROTOCOL_COLUMNS = ("protocol", "Protocol", "ProtocolName")


def time_span(flows: DataFrame) -> DataFrame:
    """Return one row with the flow count, non-null timestamp count and min/max timestamps."""
    return flows.agg(
        count("*").alias("flows"),
        count("timestamp").alias("dated_flows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def label_counts(flows: DataFrame) -> DataFrame:
    """Count flows per uppercased label. Whitespace is preserved to expose inconsistent labels."""
    return flows.groupBy(upper("label").alias("label")).agg(count("*").alias("flows"))


def class_balance(flows: DataFrame, classes: ClassNames = CLASSES) -> DataFrame:
    """Return the count and share of flows for each class present in the data."""
    counts = flows.agg(
        count("*").alias("total"), count_if(is_attack()).alias("attacks")
    )
    count_by_class = create_map(
        lit(classes.attack),
        "attacks",
        lit(classes.benign),
        col("total") - col("attacks"),
    )
    return (
        counts.select(explode(count_by_class).alias("label", "flows"), "total")
        .filter(col("flows") > 0)
        .select("label", "flows", (col("flows") / col("total")).alias("share"))
    )


def _value_counts(
    flows: DataFrame, column_names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count ``flows`` per key, ``column_name`` and ``value_text`` in a single scan."""
    if not column_names:
        placeholder_exprs = (
            "string(null) column_name",
            "string(null) value_text",
            "0L flows",
        )
        return flows.limit(0).select(*keys, *map(expr, placeholder_exprs))
    columns = {name: col(quoted(name)) for name in column_names}
    name_exprs = (when(grouping(column) == 0, name) for name, column in columns.items())
    value_exprs = (column.cast("string") for column in columns.values())
    grouping_sets = [[*keys, column] for column in columns.values()]
    return (
        flows.groupingSets(grouping_sets, *keys, *columns.values())
        .agg(coalesce(*name_exprs).alias("column_name"), count("*").alias("flows"))
        .select(
            *keys, "column_name", coalesce(*value_exprs).alias("value_text"), "flows"
        )
    )


def top_values(
    flows: DataFrame,
    columns: Sequence[str] = PORT_COLUMNS + PROTOCOL_COLUMNS,
    keys: Sequence[str] = (),
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the most frequent values per ``keys`` for each of ``columns`` present in the table.

    Null ports are uninformative and excluded. Null protocols are worth reporting and are counted.
    Ties are broken by the value's string representation.
    """
    counts = _value_counts(flows, get_existing_columns(flows, columns), keys).filter(
        col("value_text").isNotNull() | col("column_name").isin(*PROTOCOL_COLUMNS)
    )
    order_by = [desc("flows"), asc_nulls_last("value_text")]
    ranked = top_n_per_group(counts, [*keys, "column_name"], order_by, places)
    return ranked.select(*keys, "column_name", "place", "value_text", "flows")


def top_ports_by_attack_type(
    flows: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top destination ports per attack type, with their share of that type's attacks."""
    counts = (
        flows.filter(is_attack() & col("dst_port").isNotNull())
        .groupBy(attack_type().alias("attack_type"), "dst_port")
        .agg(count("*").alias("attacks"))
    )
    # After aggregation, each window partition has at most one row per port number.
    share = col("attacks") / F.sum("attacks").over(Window.partitionBy("attack_type"))
    ranked = top_n_per_group(
        counts.withColumn("share", share),
        ["attack_type"],
        [desc("attacks"), "dst_port"],
        places,
    )
    return ranked.select("attack_type", "place", "dst_port", "attacks", "share")


def top_ports_by_host(flows: DataFrame, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each host's top destination ports by flow count, with their attack counts."""
    counts = (
        flows.filter(col("dst_ip").isNotNull() & col("dst_port").isNotNull())
        .groupBy("dst_ip", "dst_port")
        .agg(count("*").alias("flows"), count_if(is_attack()).alias("attacks"))
    )
    ranked = top_n_per_group(counts, ["dst_ip"], [desc("flows"), "dst_port"], places)
    return ranked.select("dst_ip", "place", "dst_port", "flows", "attacks")


def host_attack_summary(flows: DataFrame) -> DataFrame:
    """Summarize attacks per host: count, exact distinct sources, time range and most frequent type.

    The first shuffle groups by (host, type) and (host, source), spreading a hot host across all
    tasks to avoid skew. The second only merges partial aggregates.
    """
    is_attack_flow = is_attack()
    traffic = flows.filter(col("dst_ip").isNotNull()).select(
        "dst_ip",
        when(is_attack_flow, attack_type()).alias("attack_type"),
        when(is_attack_flow, col("src_ip")).alias("attacker"),
        when(is_attack_flow, col("timestamp")).alias("attacked_at"),
    )
    counts = traffic.groupingSets(
        [["dst_ip", "attack_type"], ["dst_ip", "attacker"]],
        "dst_ip",
        "attack_type",
        "attacker",
    ).agg(
        (grouping("attacker") == 1).alias("by_type"),
        count("*").alias("flows"),
        F.min("attacked_at").alias("first_attack"),
        F.max("attacked_at").alias("last_attack"),
    )
    attacks_per_type = when(col("attack_type").isNotNull(), col("flows"))
    type_sort_key = when(
        attacks_per_type.isNotNull(), struct(-attacks_per_type, "attack_type")
    )
    return counts.groupBy("dst_ip").agg(
        F.sum(when(col("by_type"), col("flows"))).alias("flows"),
        coalesce(F.sum(attacks_per_type), lit(0)).alias("attacks"),
        count("attacker").alias("attack_sources"),
        F.min("first_attack").alias("first_attack"),
        F.max("last_attack").alias("last_attack"),
        min_by("attack_type", type_sort_key).alias("main_type"),
    )
