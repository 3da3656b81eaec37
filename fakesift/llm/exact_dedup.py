"""Exact deduplication that handles any number of duplicates per text.

A Misra-Gries sketch finds candidate heavy hitters (frequent digests), and an exact count verifies them and picks each
one's winner, the row to keep. Those few winners are broadcast, so heavy hitters are deduplicated map-side. All other
digests are shuffled, and none of them is frequent enough to overload a task.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The longest
original text is kept, with ties broken by the smallest id (nulls last). Of rows with the same id and text, exactly one
is kept. Texts are compared in full regardless of length, and empty input gives empty output.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    xxhash64,
)

from fakesift.llm.rows import (
    WHITE_SPACE,
    first_row_per_key,
    restore_columns,
    row_key,
    stash_columns,
    text_or_empty,
)
from fakesift.llm.sieve import split_by_bloom_filter
from fakesift.operators.partitioning import spread
from fakesift.sources.scratch import materialize

# A digest is a heavy hitter if it accounts for at least this fraction of the rows.
HEAVY_HITTER_SHARE = 1 / 2048
# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 64


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text with its whitespace removed."""
    return unhex(sha2(translate(text_or_empty(text), WHITE_SPACE, ""), 256))


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Return each input row's id, ``keep_id`` (the id kept for its group), ``group_size``, ``kept`` and ``text_sha256``.

    No text is shuffled, and other columns are ignored. ``heavy_share`` affects only the query plan, never the result.
    """
    digests = _digest_rows(docs, id_column, text_column)
    return _with_winners(
        digests, find_heavy_hitter_winners(digests, heavy_share)
    ).select(
        col("claim.rank.key.id").alias(id_column),
        col("winner.rank.key.id").alias("keep_id"),
        "group_size",
        (col("claim") == col("winner")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Return the deduplicated rows with all their columns.

    Unique texts bypass the shuffle, and duplicates of heavy hitters are filtered out before the rest are shuffled once.
    """
    digests = _digest_rows(docs, id_column, text_column)
    winners = find_heavy_hitter_winners(digests, heavy_share)
    duplicate_keys = materialize(
        _with_winners(digests, winners)
        .filter("group_size > 1")
        .select("claim.rank.key"),
        "copied",
    )
    dedup_columns = {
        "digest": text_digest(text_column),
        "rank": _dedup_rank(id_column, text_column),
    }
    possible_duplicates, unique_rows = split_by_bloom_filter(
        stash_columns(docs, key=row_key(id_column, text_column), **dedup_columns),
        duplicate_keys,
        "key",
    )
    candidates = possible_duplicates.join(broadcast(winners), "digest", "left").filter(
        "winner IS NULL OR winner.rank = rank"
    )
    return restore_columns(unique_rows).union(
        restore_columns(first_row_per_key(candidates, "digest", "rank"))
    )


def find_heavy_hitter_candidates(
    df: DataFrame, item: Column, min_share: float
) -> DataFrame:
    """Return at most ``8 / min_share`` values of the integer ``item``, including all with at least ``min_share`` of the rows.

    Spark's top-k sketch is the mergeable Misra-Gries summary of Anderson et al. (2017): each task keeps a fixed number of
    counters and decrements them all when none is free for a new item. Only those counters are shuffled. With ``k``
    counters the undercount is less than ``3 / k`` of the rows, and an item is reported once it exceeds that error bound.
    """
    n_counters = lit(math.ceil(8 / min_share))
    sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", item, n_counters).alias("summary")
    )
    # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("summary"), n_counters).alias(
            "summary"
        )
    )
    return merged.select(
        inline(call_function("approx_top_k_estimate", col("summary"), n_counters))
    ).select("item")


def find_heavy_hitter_winners(digests: DataFrame, min_share: float) -> DataFrame:
    """Return ``digest``, ``winner`` (lowest ``claim``) and exact ``group_size`` of the at most ``1 / min_share`` heavy hitters."""
    digest_hash = xxhash64("digest")
    candidates = digests.join(
        broadcast(find_heavy_hitter_candidates(digests, digest_hash, min_share)),
        digest_hash == col("item"),
        "left_semi",
    )
    groups = candidates.groupBy("digest").agg(
        F.min("claim").alias("winner"), count("*").alias("group_size")
    )
    return materialize(
        groups.filter(col("group_size") >= max(min_share * digests.count(), 2)),
        "winners",
    )


def _with_winners(digests: DataFrame, winners: DataFrame) -> DataFrame:
    """Add ``winner`` and ``group_size``, using a broadcast join for heavy hitters and a window for the other digests."""
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(broadcast(winners), "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return digests.join(broadcast(winners), "digest").unionByName(infrequent)


def _digest_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each row's ``digest`` and unique sort key ``claim`` (lowest is kept), materialized for stable row numbers."""
    sort_key = struct(
        _dedup_rank(id_column, text_column).alias("rank"),
        monotonically_increasing_id().alias("row_no"),
    )
    texts = spread(docs.select(id_column, text_column))
    return materialize(
        texts.select(text_digest(text_column).alias("digest"), sort_key.alias("claim")),
        "digests",
    )


def _dedup_rank(id_column: str, text_column: str) -> Column:
    return struct(
        (-length(text_or_empty(text_column))).alias("shortness"),
        isnull(id_column).alias("lacks_id"),
        row_key(id_column, text_column).alias("key"),
    )
