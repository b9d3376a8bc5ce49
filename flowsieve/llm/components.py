"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never
increases, and in practice the number of steps is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from flowsieve.llm.joins import count_groups, join_groups, materialize_narrow


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node id in that component.

    ``input_edges`` has two columns of bigint node ids. The result is materialized.
    """
    node = col("node")
    neighbour = col("other")
    min_node = col("component")
    edges = input_edges.toDF("node", "other").filter(node != neighbour)
    edges = edges.select(greatest(node, neighbour), least(node, neighbour))
    is_large_star = True
    while True:
        edges = materialize_narrow(edges.toDF("node", "other").distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        min_node_agg = F.min(least(node, neighbour)).alias("component")
        nodes = materialize_narrow(
            count_groups(symmetric_edges, ["node"], min_node_agg)
        )
        if not nodes.filter((min_node < node) & (col("members") > 1)).count():
            return nodes.select("node", "component")
        symmetric_edges = join_groups(
            symmetric_edges, nodes, ["node"], spread_by="other"
        )
        if is_large_star:
            edges = symmetric_edges.filter(neighbour > node).select(neighbour, min_node)
        else:
            source_node = when(neighbour == min_node, node).otherwise(neighbour)
            edges = symmetric_edges.filter(neighbour < node).select(
                source_node, min_node
            )
        is_large_star = not is_large_star


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. Isolated nodes default to their own id."""
    joined = df.join(
        components.toDF(node_col, "component").hint("merge"), node_col, "left"
    )
    return joined.withColumn("component", coalesce("component", node_col))
