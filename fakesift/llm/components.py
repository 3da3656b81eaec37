"""Distributed connected components for large graphs with arbitrarily skewed node degrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from fakesift.operators.partitioning import materialize_compacted, lookup
from fakesift.sources.scratch import materialize

_BYTES_PER_NODE = 16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given integer edges (``node``, ``other``).

    Roots have no output row. In each iteration, a node takes its smallest neighbour as its parent and is relinked to
    its grandparent, while its other edges move to the parents (Liu and Tarjan, 2019). This halves path lengths until
    only stars remain. No task collects a node's neighbours, and each iteration is materialized, so losing an executor
    costs at most one iteration.
    """
    edges = materialize(
        _canonical_edges(input_edges, col("node"), col("other")), "edges"
    )
    while True:
        endpoints = edges.selectExpr(
            "stack(2, high, low, 1, 0, low, low, 0, 1) AS (node, parent, as_high, as_low)"
        )
        aggregates = [
            F.min("parent").alias("parent"),
            F.sum("as_high").alias("as_high"),
            F.sum("as_low").alias("as_low"),
        ]
        nodes = materialize_compacted(
            endpoints.groupBy("node").agg(*aggregates), "nodes", at_most=edges
        )
        n_nodes, n_unconverged = nodes.selectExpr(
            "count(*)", "count_if(as_high > 0 AND as_high + as_low > 1)"
        ).first()
        if not n_unconverged:
            return edges.selectExpr("high AS node", "low AS root")
        joined, n_bytes = edges, n_nodes * _BYTES_PER_NODE
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents = nodes.selectExpr(
                f"node AS {endpoint}", f"parent AS {endpoint}_parent"
            )
            degrees = nodes.selectExpr(f"node AS {endpoint}", f"as_{endpoint} AS count")
            joined = lookup(
                joined,
                parents,
                endpoint,
                "inner",
                spread_by=other_endpoint,
                table_bytes=n_bytes,
                counts=degrees,
            )
        next_edges = _canonical_edges(
            joined, expr("if(low = high_parent, high, high_parent)"), col("low_parent")
        )
        edges = materialize_compacted(next_edges, "edges", at_most=edges)


def _canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return oriented.filter("high != low").distinct()
