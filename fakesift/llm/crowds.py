"""Partition the members of shared buckets into comparison tiles of bounded size, regardless of bucket skew.

Each member row has a ``bucket``, a ``node``, the node's ``load`` on a block, and a ``pivot`` (one of the bucket's nodes).
The caller compares the nodes within each tile. Tiles built around the pivots take linear work and resolve most buckets.
Only oversized buckets that still span multiple clusters afterwards need cross-cluster tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    xxhash64,
)

from fakesift.llm.components import connected_components
from fakesift.operators.partitioning import materialize_compacted, lookup

# A tile compares one or two blocks. These limits bound the average number of texts and shingles per block.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 19


def block_load(n_shingles: Column, packing_factor: int = 1) -> Column:
    """Return the fraction of a block a text occupies when blocks hold ``packing_factor`` times the usual number of texts."""
    return greatest(
        n_shingles / BLOCK_SHINGLES, lit(1 / (packing_factor * BLOCK_TEXTS))
    )


class Buckets:
    """Materialized bucket ``members``. ``followers`` maps each pivot to the distinct nodes of all its buckets."""

    def __init__(self, members: DataFrame):
        self._members = members
        self.followers = materialize_compacted(
            members.select("pivot", "node", "load").distinct(),
            "followers",
            at_most=members,
        )
        block_counts = self.followers.groupBy("pivot").agg(
            ceil(F.sum("load")).alias("n_blocks")
        )
        self._crowds = materialize_compacted(
            block_counts.filter("n_blocks > 1"), "crowds", at_most=self.followers
        )

    def tiles_around_pivots(self) -> DataFrame:
        """Return (``node``, ``tile``) rows. A pivot's nodes share one tile, or several that each include the pivot."""
        blocks_sql = "if(node = pivot, sequence(0, n_blocks - 1), array(pmod(xxhash64(pivot, node), n_blocks)))"
        return (
            lookup(self.followers, self._crowds, "pivot", spread_by="node")
            .fillna(1, "n_blocks")
            .selectExpr("node", "pivot", f"explode({blocks_sql}) AS block")
            .select("node", xxhash64("pivot", "block").alias("tile"))
        )

    def unsettled(self, roots: DataFrame) -> DataFrame | None:
        """Return the members, with their ``root``, of multi-tile buckets that span multiple clusters, or None if none do."""
        if self._crowds.isEmpty():
            return None
        multi_tile_members = with_root(
            lookup(self._members, self._crowds, "pivot", "left_semi", spread_by="node"),
            roots,
        )
        unresolved_buckets = aggregate_groups(
            multi_tile_members, "bucket", "min(root) < max(root) AS is_divided"
        ).filter("is_divided")
        unresolved_buckets = materialize_compacted(
            unresolved_buckets, "divided", at_most=self._members
        )
        if unresolved_buckets.isEmpty():
            return None
        members = join_group_totals(
            multi_tile_members, unresolved_buckets, "bucket"
        ).select("bucket", "pivot", "node", "root", "load")
        return materialize_compacted(members, "unsettled", at_most=self._members)


def merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets of the materialized, unresolved ``members`` so that their node pairs are compared once.

    Buckets are merged by pivot and then by shared nodes, wherever the merged bucket needs fewer tiles than its parts.
    """
    by_pivot = _merge_buckets(
        members.withColumn("crowd", col("pivot")), "pivot", "node", "root", "load"
    )
    components = connected_components(
        by_pivot.selectExpr("node", "pivot AS other")
    ).toDF("node", "crowd")
    labelled = by_pivot.join(components, "node", "left").withColumn(
        "crowd", coalesce("crowd", "node")
    )
    return _merge_buckets(
        materialize_compacted(labelled, "overlapping", at_most=members),
        "node",
        "root",
        "load",
    )


def assign_cross_cluster_tiles(members: DataFrame) -> DataFrame:
    """Replicate ``members`` so that every pair in a bucket shares a ``tile``, unless both are in its largest cluster."""
    plans = aggregate_groups(members, ["bucket", "root"], "sum(load) AS load").groupBy(
        "bucket"
    )
    plans = plans.agg(
        max_by("root", struct("load", "root")).alias("main_root"),
        expr("ceil(sum(load) - max(load)) AS n_stray"),
        expr("ceil(max(load)) AS n_main"),
        F.sum("count").alias("count"),
    )
    block_sql = "if(root = main_root, n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray))"
    paired_blocks_sql = "array_remove(sequence(0, n_stray - 1 + if(root = main_root, 0, n_main)), block)"
    return (
        join_group_totals(
            members,
            materialize_compacted(
                plans.filter("n_stray > 0"), "plans", at_most=members
            ),
            "bucket",
        )
        .withColumn("block", expr(block_sql))
        .withColumn("partner", explode(expr(paired_blocks_sql)))
        .selectExpr(
            *members.columns,
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        )
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` from ``roots``, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def aggregate_groups(
    df: DataFrame, key: str | list[str], *aggregates: str
) -> DataFrame:
    """Group by ``key`` and compute the ``aggregates`` and a row ``count``."""
    return df.groupBy(key).agg(*map(expr, aggregates), count("*").alias("count"))


def join_group_totals(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner-join rows to the materialized totals in ``groups``. Unlike a window, this scales to groups of any size."""
    return lookup(
        df,
        groups.drop("count"),
        key,
        "inner",
        spread_by="node",
        counts=groups.select(key, "count"),
    )


def _merge_buckets(members: DataFrame, *columns: str) -> DataFrame:
    """Return the members' ``bucket`` and ``columns``, merging buckets with the same ``crowd`` unless that costs more."""
    cost_sql = "sum(load) * ceil(sum(load)) AS cost"
    bucket_costs = aggregate_groups(members, ["crowd", "bucket"], cost_sql)
    unmerged_costs = bucket_costs.groupBy("crowd").agg(
        F.sum("cost").alias("cost_apart"), F.sum("count").alias("count")
    )
    merged_costs = (
        members.select("crowd", "node", "load")
        .distinct()
        .groupBy("crowd")
        .agg(expr(cost_sql))
    )
    costs = materialize_compacted(
        unmerged_costs.join(merged_costs, "crowd"), "costs", at_most=members
    )
    bucket_sql = (
        f"if(cost <= cost_apart, xxhash64('{columns[0]}', crowd), bucket) AS bucket"
    )
    return materialize_compacted(
        join_group_totals(members, costs, "crowd")
        .selectExpr(bucket_sql, *columns)
        .distinct(),
        "merged",
        members,
    )
