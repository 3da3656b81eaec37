"""Exact Jaccard similarity self-join on word shingles, with matching documents grouped into connected components.

A set can only match sets that occur in at least T of its inverted lists, where T is derived from the threshold. This
T-occurrence search is split at two levels, first across Spark tasks and then within each task:

1. Texts with identical sets are deduplicated into one node, and each set's prefix in hash order (``head``) is indexed.
2. Each node prunes as many of its longest lists as it can while still sharing one list with every match. Nodes with no
   remaining lists need no further work. Nodes left in an oversized list are reindexed on their full sets, so that
   boilerplate shared by many texts generates no candidates.
3. Members of the remaining lists are grouped into tiles of bounded size. Within a tile, DivideSkip merges each set's
   short lists on a heap, probes its long lists by binary search, and keeps the sets that reach the required overlap.
4. Connected components turn the edges into groups without enumerating all pairs within a group.

No candidates are dropped or capped, and shingles are compared by 64-bit hashes. The cost is quadratic only for a
cluster of texts that fall just below the threshold and have almost no unique shingles.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from fakesift.kernels.arrays import reuse_freed_memory, lengths_to_offsets, to_lists
from fakesift.llm.components import connected_components
from fakesift.llm.crowds import (
    Buckets,
    join_group_totals,
    block_load,
    merge_overlapping_buckets,
    assign_cross_cluster_tiles,
    aggregate_groups,
)
from fakesift.llm.kernels.inverted_lists import shingle_sets, find_spanning_edges
from fakesift.llm.kernels.postings import pack_postings, unpack_shared_postings
from fakesift.llm.kernels.words import iter_slices
from fakesift.llm.rows import first_row_per_key, row_key, text_or_empty
from fakesift.llm.sieve import split_by_bloom_filter
from fakesift.operators.partitioning import (
    materialize_compacted,
    get_core_count,
    lookup,
    spread,
    task_count,
)
from fakesift.sources.frames import collect_small_table
from fakesift.sources.scratch import materialize

SHINGLE_WORDS = 4
THRESHOLD = 0.85
# A set's prefix omits this fraction of the required overlap, leaving a quarter of the set at the default threshold.
TAIL_SHARE = Fraction(7, 8)
# Postings sampled per shuffle partition to detect hot lists. A list is hot if it is sampled at least HOT_DRAWS times.
DRAWS_PER_PARTITION = 400
HOT_DRAWS = 10
# Target number of postings per partition when computing list lengths, at 16 bytes per posting.
POSTINGS_PER_PARTITION = 1 << 19


def jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``component_size`` (in rows) for each input row.

    Each text becomes a set of distinct ``shingle_words``-word shingles, split on ASCII whitespace with A-Z lowercased.
    A shorter text is a single shingle. Two rows match if their Jaccard similarity is at least ``threshold``.
    The ``component_id`` is the smallest id in the component, and is null only if all of its ids are null.

    Null, empty and blank texts have no shingles and never match, even when identical. Duplicate rows are preserved,
    texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    texts = spread(docs.select(id_column, text_column))
    texts = texts.select(
        row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    search = _SimilaritySearch(
        texts, Fraction(threshold).limit_denominator(), shingle_words
    )

    sets = materialize(
        search.sets(texts, TAIL_SHARE).withColumn(
            "node", monotonically_increasing_id()
        ),
        "sets",
    )
    non_empty = sets.where("n_shingles > 0")
    duplicates = materialize_compacted(
        aggregate_groups(non_empty, "digest", "min(node) AS original").where(
            "count > 1"
        ),
        "copied",
        at_most=sets,
    )
    maybe_duplicates, unique = split_by_bloom_filter(non_empty, duplicates, "digest")
    roots = search.roots(
        unique.unionByName(first_row_per_key(maybe_duplicates, "digest", "node")), sets
    )

    nodes = lookup(
        sets.drop("head"),
        duplicates.drop("count"),
        "digest",
        spread_by="node",
        counts=duplicates,
    )
    nodes = nodes.selectExpr(
        "key.id", "n_shingles", "node AS row_no", "coalesce(original, node) AS node"
    )
    with_roots = lookup(
        nodes,
        roots,
        "node",
        spread_by="row_no",
        counts=duplicates.selectExpr("original AS node", "count"),
    )
    with_roots = materialize(
        with_roots.selectExpr(
            "id", "n_shingles", "row_no", "coalesce(root, node) AS root"
        ),
        "roots",
    )
    components = materialize_compacted(
        aggregate_groups(with_roots, "root", "min(id) AS least").where("count > 1"),
        "components",
        at_most=with_roots,
    )
    return lookup(
        with_roots, components, "root", spread_by="row_no", counts=components
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("least", "id").alias("component_id"),
        coalesce("count", lit(1)).alias("component_size"),
    )


class _SimilaritySearch:
    """Finds similar pairs in ``texts``, a DataFrame with ``key`` and ``text`` columns."""

    def __init__(self, texts: DataFrame, threshold: Fraction, width: int):
        self._texts = texts
        self._threshold = threshold
        self._width = width

    def sets(self, texts: DataFrame, tail_share: Fraction) -> DataFrame:
        """Replace ``text`` with its shingle set's ``digest``, ``n_shingles``, ``head`` (prefix) and ``head_size``."""
        threshold, width = self._threshold, self._width

        def summarize_slice(text_slice: pa.Array) -> pa.Array:
            sets = shingle_sets(text_slice, width)
            sizes = [len(shingles) for shingles in sets]
            suffix_lengths = {
                size: int(tail_share * math.ceil(threshold * size))
                for size in set(sizes)
            }
            prefixes = [
                shingles[: len(shingles) - suffix_lengths[len(shingles)]]
                for shingles in sets
            ]
            fields = {
                "digest": pa.array(
                    [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ]
                ),
                "n_shingles": pa.array(sizes),
                "head": to_lists(
                    lengths_to_offsets([len(prefix) for prefix in prefixes]),
                    np.concatenate(prefixes),
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        @arrow_udf("digest binary, n_shingles bigint, head array<bigint>")
        def summarize_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reuse_freed_memory()
            for batch in batches:
                yield from map(summarize_slice, iter_slices(batch))

        summaries = texts.withColumn("set", summarize_sets("text"))
        return summaries.selectExpr(
            "* EXCEPT (text, set)", "set.*", "size(set.head) AS head_size"
        )

    def roots(self, distinct_sets: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for each distinct set in the materialized ``sets`` connected to a lower node id."""
        members = self._short_lists(distinct_sets, sets, TAIL_SHARE)
        candidates = sets.select("node", "key").join(
            members.select("node").distinct(), "node"
        )
        candidates = materialize_compacted(candidates, "candidates", at_most=members)
        texts = first_row_per_key(
            split_by_bloom_filter(self._texts, candidates, "key")[0], "key", "key"
        ).join(candidates, "key")
        texts = materialize(texts.select("node", "text"), "texts")

        reindex_nodes = materialize_compacted(
            members.where("is_crowded").select("node").distinct(),
            "crowded",
            at_most=candidates,
        )
        if not reindex_nodes.isEmpty():
            reindex_texts = split_by_bloom_filter(texts, reindex_nodes, "node")[0].join(
                reindex_nodes, "node"
            )
            full_sets = materialize(self.sets(reindex_texts, Fraction(0)), "whole-sets")
            refined = self._short_lists(full_sets, full_sets, Fraction(0)).withColumn(
                "bucket", xxhash64("bucket")
            )
            members = members.where("NOT is_crowded").union(refined)

        buckets = Buckets(members)
        pivot_tiles = buckets.tiles_around_pivots().withColumn("root", col("node"))
        roots = connected_components(self._links(pivot_tiles, texts))
        if (unresolved := buckets.unsettled(roots)) is None:
            return roots
        merged_buckets = merge_overlapping_buckets(unresolved)
        edges = self._links(
            assign_cross_cluster_tiles(merged_buckets),
            split_by_bloom_filter(texts, merged_buckets, "node")[0],
        )
        return connected_components(
            edges.unionByName(roots.withColumnRenamed("root", "other"))
        )

    def _short_lists(
        self, distinct_sets: DataFrame, sets: DataFrame, tail_share: Fraction
    ) -> DataFrame:
        """Prune each node's longest inverted lists and return the remaining members as buckets, each with a pivot.

        If two sets share T shingles, all but ``tail_share`` of those are in both prefixes. Every node ranks lists in
        the same order, so neither side of a matching pair prunes the shortest list they share.
        """
        # Spark cannot estimate the row count of the unpacked postings, so force a sort-merge join to avoid a broadcast.
        postings = (
            _find_shared_postings(distinct_sets, sets)
            .hint("merge")
            .join(sets.select("node", "n_shingles"), "node")
        )
        node_window = Window.partitionBy("node")
        rank = row_number().over(node_window.orderBy(desc("length"), "bucket"))
        ranked = postings.withColumns(
            {"rank": rank, "likeness": count("*").over(node_window) / col("n_shingles")}
        )

        numerator, denominator = self._threshold.as_integer_ratio()

        def is_short_list(overlap: str) -> Column:
            return expr(
                f"rank >= {overlap} - {overlap} * {tail_share.numerator} DIV {tail_share.denominator}"
            )

        min_overlap = (
            f"(({numerator} * n_shingles + {denominator - 1}) DIV {denominator})"
        )
        min_bucket_overlap = f"(({numerator} * (n_shingles + smallest) + {numerator + denominator - 1}) DIV {numerator + denominator})"
        short_lists = ranked.where(is_short_list(min_overlap)).withColumn(
            "load", block_load(col("n_shingles"))
        )
        short_lists = materialize_compacted(
            short_lists.drop("length"), "short-lists", at_most=sets
        )
        # The node with the highest fraction of shared shingles is the pivot, as it is most likely to match all others.
        aggregations = [
            "max((likeness, node)).node AS pivot",
            "min(n_shingles) AS smallest",
            "sum(load) > 1 AS is_crowded",
        ]
        buckets = materialize_compacted(
            aggregate_groups(short_lists, "bucket", *aggregations).where("count > 1"),
            "buckets",
            at_most=short_lists,
        )
        members = join_group_totals(short_lists, buckets, "bucket").where(
            is_short_list(min_bucket_overlap)
        )
        return materialize_compacted(
            members.select("bucket", "pivot", "node", "load", "is_crowded"),
            "members",
            at_most=short_lists,
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        threshold, width = self._threshold, self._width
        texts_by_tile = (
            tiles.select("tile", "node", "root").join(texts, "node").groupBy("tile")
        )
        return texts_by_tile.applyInArrow(
            lambda tile: find_spanning_edges(tile, width, threshold),
            "node bigint, other bigint",
        )


def _find_shared_postings(distinct_sets: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and list ``length`` for shingles found in multiple prefixes, using a single shuffle.

    Most lists hold only one posting, so postings are shuffled in packed form and only shared ones are expanded to rows.
    """
    n_postings = sets.agg(F.sum("head_size")).first()[0] or 0
    n_partitions = max(
        get_core_count(sets), math.ceil(n_postings / POSTINGS_PER_PARTITION)
    )
    hot_lengths = _estimate_hot_list_lengths(sets, n_postings)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pack_postings(batch, n_partitions, hot_lengths) for batch in batches)

    packed = distinct_sets.select("node", "head").mapInArrow(
        pack_batches, "part bigint, nodes binary, buckets binary"
    )
    schema = "node bigint, bucket bigint, length bigint"
    return packed.groupBy("part").applyInArrow(
        lambda partition: unpack_shared_postings(partition, hot_lengths), schema
    )


def _estimate_hot_list_lengths(sets: DataFrame, n_postings: int) -> pd.Series:
    """Estimate the length of each list too long for one task. At most one is found per :data:`HOT_DRAWS` samples.

    Exact lengths are unnecessary, because all nodes in a list get the same estimate.
    """
    sample_size = DRAWS_PER_PARTITION * task_count(sets)
    stride = 1 + n_postings // sample_size
    postings = sets.select("node", explode("head").alias("bucket"))
    sample_counts = (
        postings.where(xxhash64("node", "bucket") % stride == 0)
        .groupBy("bucket")
        .count()
    )
    hot_lists = collect_small_table(
        sample_counts.where(col("count") >= HOT_DRAWS),
        sample_size,
        "the sample of hot lists",
    )
    return pd.Series(
        hot_lists["count"].to_numpy() * stride, hot_lists["bucket"].to_numpy()
    )
