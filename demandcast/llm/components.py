"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from demandcast.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its component's smallest node, `root`.

    Each iteration hooks a node's other smaller neighbours to its smallest one and applies pointer
    jumping, until only star graphs remain. It uses partial aggregation and joins that adaptive query
    execution can split, so skew from high-degree nodes does not overload any task.
    """
    src_col, dst_col = edge_list.columns
    node = col("node")
    root = col("root")
    min_root = col("least")
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter(node != root).distinct())
    while True:
        min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
        hooked_edges = edges.join(min_roots, "node").select(
            when(root == min_root, node).otherwise(root).alias("node"),
            "least",
            (root != min_root).alias("hooked"),
        )
        with_grandparents = hooked_edges.join(
            min_roots.toDF("least", "further"), "least", "left"
        )
        has_changed = col("hooked") | col("further").isNotNull()
        grouped_edges = with_grandparents.groupBy(
            "node", coalesce("further", "least").alias("root")
        )
        edges = materialize(grouped_edges.agg(F.max(has_changed).alias("moved")))
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select("node", "root")
