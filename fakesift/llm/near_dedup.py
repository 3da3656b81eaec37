"""Cluster near-duplicate documents by their bags (multisets) of word shingles.

Two texts share an edge if their weighted Jaccard similarity (multiset intersection over multiset union) meets the
threshold. Each connected component is a cluster, called a class in the output columns. There are five steps:

1. Compute a BagMinHash signature for each text, and deduplicate texts with identical words into one node.
2. Group nodes that match in a signature band into an LSH bucket, with the smallest node as its pivot.
3. Compare all nodes that share a pivot in any bucket by exact multiset overlap, in tiles of bounded size. Each tile
   emits one edge per node rather than all pairs. This resolves every bucket whose pivot needed only one tile.
4. Resolve the remaining oversized buckets exactly if they still span several clusters: prune nodes with too many
   unique shingles to match anything, then compare the rest with the largest cluster and each other in tiles.
   Large buckets are first merged across bands so that each pair is compared once, and only each bag's difference
   from its bucket's majority shingles is shuffled.
5. Run connected components on the edges to assign clusters.

There are no false-positive edges, and an edge is missed only if its texts match in no band. Cost is linear in the
number of exact duplicates, near duplicates and texts sharing a common passage. It is quadratic only for a large group
of texts whose similarity is just below the threshold.

Words are split on whitespace and lowercased. A text shorter than the shingle width becomes a single shingle, so it
only matches texts with the same words; null and empty texts form one cluster. Each cluster keeps its smallest id
(nulls last), and only one of any rows with the same id and text. Texts are never truncated and take eight bytes per
shingle. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    isnull,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from fakesift.llm.components import connected_components
from fakesift.llm.crowds import (
    Buckets,
    join_group_totals,
    block_load,
    merge_overlapping_buckets,
    assign_cross_cluster_tiles,
    aggregate_groups,
    with_root,
)
from fakesift.llm.kernels.bags import band_keys, find_spanning_edges
from fakesift.llm.rows import (
    first_row_per_key,
    restore_columns,
    row_key,
    stash_columns,
    words,
)
from fakesift.llm.sieve import split_by_bloom_filter
from fakesift.operators.partitioning import materialize_compacted, lookup, spread
from fakesift.sources.scratch import materialize

# If their tiles would exceed this many blocks, oversized buckets are first merged and stripped of common shingles.
MAX_PLAIN_BLOCKS = 256
# The resulting residual bags are small, so block capacity is multiplied by this factor.
RESIDUAL_PACKING = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle width and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` matches in no band with probability ``(1 - s ** band_width) ** n_bands``. With the
    defaults, this false-negative rate is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_width: int = 6


DEFAULT_SIMILARITY = SimilarityConfig()


def mark_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``class_id`` (the id kept for its cluster), ``class_size`` and ``kept`` flag."""
    decisions = _compute_dedup_decisions(docs, config, id_column, text_column)
    return decisions.select(
        col("key.id").alias(id_column),
        col("keeper.id").alias("class_id"),
        "class_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per cluster, preserving all columns."""
    duplicates = materialize(
        _compute_dedup_decisions(docs, config, id_column, text_column).filter(
            "NOT kept"
        ),
        "losers",
    )
    candidates, passthrough = split_by_bloom_filter(
        stash_columns(docs, key=row_key(id_column, text_column)), duplicates, "key"
    )
    deduplicated = first_row_per_key(candidates, "key", "key").join(
        duplicates.filter("key != keeper"), "key", "left_anti"
    )
    return restore_columns(passthrough.unionByName(deduplicated))


def with_shingle_bags(texts: DataFrame, width: int) -> DataFrame:
    """Add the ``words`` of ``text`` and its ``bag``, the sorted 64-bit hashes of all ``width``-word shingles."""
    starts = sequence(lit(0), greatest(size("words") - width, lit(0)))
    shingles = transform(
        starts,
        lambda start: xxhash64(
            *[get("words", start + offset) for offset in range(width)]
        ),
    )
    return texts.withColumn("words", words(lower("text"))).withColumn(
        "bag", sort_array(shingles)
    )


def _compute_dedup_decisions(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``keeper`` (the key kept for its cluster), ``class_size`` and ``kept`` flag."""
    texts = spread(docs.select(id_column, text_column))
    texts = texts.select(
        row_key(id_column, text_column).alias("key"), col(text_column).alias("text")
    )
    signatures = materialize(_compute_signatures(texts, config), "signatures")
    first_aggs = [first(name).alias(name) for name in ("load", "bands")]
    distinct_texts = signatures.groupBy("wording").agg(
        F.min("claim").alias("claim"), count("*").alias("count"), *first_aggs
    )
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "wordings"
    )

    clustered_nodes = with_root(
        nodes.select("node", "wording", "claim", "count"),
        _find_clusters(nodes, texts, config),
    )
    clusters = aggregate_groups(
        clustered_nodes, "root", "min(claim) AS winner", "sum(count) AS class_size"
    ).filter("class_size > 1")
    members = join_group_totals(
        clustered_nodes,
        materialize_compacted(clusters, "classes", at_most=nodes),
        "root",
    )
    members = materialize_compacted(
        members.select("wording", "winner", "class_size", "count"),
        "shared",
        at_most=nodes,
    )
    counts = members.select("wording", "count")
    joined = lookup(
        signatures.drop("bands"),
        members.drop("count"),
        "wording",
        spread_by="claim",
        counts=counts,
    )
    return joined.selectExpr(
        "claim.key",
        "coalesce(winner.key, claim.key) AS keeper",
        "coalesce(class_size, 1) AS class_size",
        "winner IS NULL OR winner = claim AS kept",
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's ``claim`` (unique ranking key), ``wording`` (word digest), block ``load`` and LSH ``bands``."""
    ranking_key = struct(
        isnull("key.id").alias("lacks_id"),
        "key",
        monotonically_increasing_id().alias("row_no"),
    )
    bags = with_shingle_bags(texts, config.shingle_words).select(
        ranking_key.alias("claim"),
        unhex(md5(array_join("words", " "))).alias("wording"),
        block_load(size("words")).alias("load"),
        "bag",
    )
    band_params = config.n_bands, config.band_width

    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("bag").append_column(
                "bands", band_keys(batch["bag"], *band_params)
            )

    return bags.mapInArrow(
        compute_band_keys, bags.withColumnRenamed("bag", "bands").schema
    )


def _find_clusters(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its cluster ``root`` for every node connected to a smaller node."""
    band_entries = nodes.select("node", "load", explode("bands").alias("bucket"))
    buckets = materialize(
        aggregate_groups(band_entries, "bucket", "min(node) AS pivot").filter(
            "count > 1"
        ),
        "buckets",
    )
    members = materialize_compacted(
        join_group_totals(
            split_by_bloom_filter(band_entries, buckets, "bucket")[0], buckets, "bucket"
        ),
        "members",
        at_most=nodes,
    )
    lsh_index = Buckets(members)

    candidates = nodes.join(lsh_index.followers, "node", "left_semi").select(
        "node", "claim.key"
    )
    candidates = materialize_compacted(
        candidates, "candidates", at_most=lsh_index.followers
    )
    candidate_texts = first_row_per_key(
        split_by_bloom_filter(texts, candidates, "key")[0], "key", "key"
    ).join(candidates, "key")
    bags = materialize(
        with_shingle_bags(candidate_texts, config.shingle_words).select("node", "bag"),
        "bags",
    )
    roots = connected_components(
        _find_verified_edges(
            lsh_index.tiles_around_pivots().join(bags, "node"), config.threshold
        )
    )
    if (unresolved := lsh_index.unsettled(roots)) is None:
        return roots

    eligible_members = _prune_candidates(unresolved, bags, config.threshold).select(
        unresolved.columns
    )
    tiles = assign_cross_cluster_tiles(eligible_members)
    if not (n_blocks := tiles.agg(F.sum("load")).first()[0]):
        return roots
    if n_blocks > MAX_PLAIN_BLOCKS:
        tiled_bags = assign_cross_cluster_tiles(
            _compute_residuals(merge_overlapping_buckets(eligible_members), bags)
        ).select("tile", "node", "bag", "size")
    else:
        tiled_bags = tiles.select("tile", "node").join(bags, "node")
    edges = _find_verified_edges(tiled_bags, config.threshold)
    return connected_components(
        edges.unionByName(roots.withColumnRenamed("root", "other"))
    )


def _prune_candidates(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Keep only the ``members`` that could meet the similarity threshold with another member of their bucket.

    A shingle unique to one member counts toward the union but not the intersection. A text's similarity is therefore
    at most its non-unique shingle count divided by the sum of its total count and the bucket's minimum unique count.
    """
    member_bags = bags.join(members, "node", "left_semi")
    shingles = member_bags.select("node", explode("bag").alias("shingle"))
    shingle_stats = aggregate_groups(
        shingles, "shingle", "min(node) AS node", "max(node) AS last"
    )
    unique_counts = (
        shingle_stats.filter("node = last")
        .groupBy("node")
        .agg(F.sum("count").alias("n_private"))
    )
    sizes = (
        member_bags.select("node", size("bag").alias("n_shingles"))
        .join(unique_counts, "node", "left")
        .fillna(0)
    )
    member_stats = materialize_compacted(
        members.join(sizes, "node"), "sized", at_most=bags
    )
    min_unique_counts = materialize_compacted(
        aggregate_groups(member_stats, "bucket", "min(n_private) AS fewest"),
        "fewest",
        at_most=member_stats,
    )
    upper_bound = expr("(n_shingles - n_private) / (n_shingles + fewest)")
    return materialize_compacted(
        join_group_totals(member_stats, min_unique_counts, "bucket").filter(
            upper_bound >= threshold
        ),
        "within-reach",
        at_most=member_stats,
    )


def _compute_residuals(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Return ``members`` with their original bag ``size`` and a ``bag`` delta-encoded against their bucket's core.

    The core is the set of shingles found in most members. A core shingle missing from a bag is encoded as its bitwise
    complement. The symmetric difference of two residuals has the same size as that of the original bags.
    """
    member_bags = materialize(members.join(bags, "node"), "crowd-bags")
    bucket_sizes = materialize_compacted(
        aggregate_groups(members, "bucket", "count(*) AS n_members"),
        "crowd-sizes",
        at_most=members,
    )
    shingle_counts = aggregate_groups(
        member_bags.select("bucket", explode(array_distinct("bag")).alias("shingle")),
        ["bucket", "shingle"],
    )
    shared_shingles = lookup(
        shingle_counts.filter("count > 1"),
        bucket_sizes.drop("count"),
        "bucket",
        spread_by="shingle",
        counts=bucket_sizes,
    )
    cores = (
        shared_shingles.filter("2 * count > n_members")
        .groupBy("bucket")
        .agg(collect_list("shingle").alias("core"))
    )
    bags_with_core = lookup(
        member_bags,
        materialize_compacted(cores, "cores", at_most=member_bags),
        "bucket",
        spread_by="node",
        counts=bucket_sizes,
    )
    repeated_sql = "filter(bag, (shingle, at) -> shingle = get(bag, at - 1))"
    missing_sql = "transform(array_except(core, bag), shingle -> ~shingle)"
    residual_bag = expr(
        f"coalesce(sort_array(concat(array_except(bag, core), {repeated_sql}, {missing_sql})), bag)"
    )
    residuals = bags_with_core.select(
        "bucket", "node", "root", size("bag").alias("size"), residual_bag.alias("bag")
    )
    return materialize(
        residuals.withColumn("load", block_load(size("bag"), RESIDUAL_PACKING)),
        "residuals",
    )


def _find_verified_edges(tiled_bags: DataFrame, threshold: float) -> DataFrame:
    tiles = tiled_bags.groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: find_spanning_edges(tile, threshold), "node bigint, other bigint"
    )
