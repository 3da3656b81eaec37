"""Size estimation, partition sizing and joins that handle skewed keys."""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from fakesift.sources.scratch import materialize

# The hot key threshold is the average row count per shuffle partition divided by this, and at least HOT_KEY_ROWS.
# A key above the threshold gets ceil(count / threshold) salts.
PARTS_PER_PARTITION = 8
HOT_KEY_ROWS = 100
# Minimum compressed input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 32 << 10
# Maximum cached data scanned per task in an iterative fit.
MAX_PASS_BYTES = 256 << 20
# The Bloom filter has 2**FILTER_BITS bits (2 MB), regardless of the number of keys.
FILTER_BITS = 24


class Dimension(NamedTuple):
    """A dimension ``table`` with one row per ``key``, and its size if Spark cannot estimate it from files."""

    table: DataFrame
    key: str
    n_bytes: int | None = None


def get_core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def task_count(df: DataFrame, n_bytes: float = 0, min_tasks: int | None = None) -> int:
    """Return one task per ``maxPartitionBytes`` of data, and at least ``min_tasks`` (default: shuffle partitions)."""
    min_tasks = min_tasks or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        min_tasks,
        math.ceil(n_bytes / _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes")),
    )


def round_up_to_full_waves(df: DataFrame, n_tasks: int) -> int:
    """Round a task count above the core count up to a multiple of it, so no cores idle in the last wave."""
    n_cores = get_core_count(df)
    return n_tasks if n_tasks <= n_cores else n_cores * math.ceil(n_tasks / n_cores)


def get_iterative_task_count(
    df: DataFrame, n_rows: int, row_bytes: int, min_task_rows: int = 1
) -> int:
    """Return a small task count, balanced across cores, for data that is scanned repeatedly.

    Each iteration relaunches all tasks and waits for the slowest, so extra tasks and idle cores add cost every time.
    """
    parallelism = min(get_core_count(df), math.ceil(n_rows / min_task_rows))
    return round_up_to_full_waves(
        df, max(parallelism, math.ceil(n_rows * row_bytes / MAX_PASS_BYTES))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a stored table, or a conservative one after filters and joins."""
    # The public API only prints this statistic, via ``explain("cost")``.
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Whether ``frame``, of ``n_bytes`` if that is known, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size = estimate_size_bytes(df) if n_bytes is None else n_bytes
    return size <= _get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")


def materialize_for_size_estimate(table: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large input, so :func:`lookup` uses its actual size rather than the input's."""
    return table if fits_broadcast(table) else materialize(table, "lookup")


def materialize_compacted(df: DataFrame, label: str, at_most: DataFrame) -> DataFrame:
    """Coalesce and materialize ``df``, using the stored table ``at_most`` as an approximate upper bound on its size."""
    return materialize(
        df.coalesce(task_count(df, estimate_size_bytes(at_most), get_core_count(df))),
        label,
    )


def spread(df: DataFrame, is_uneven: bool = False) -> DataFrame:
    """Repartition an input with few files across all cores before expensive per-row work.

    A table that already has enough partitions is not shuffled, unless they are known to be skewed.
    A stream is always repartitioned, because any micro-batch may be a single file.
    """
    n_cores = get_core_count(df)
    if df.isStreaming:
        return df.repartition(n_cores)
    n_bytes = estimate_size_bytes(df)
    if (
        n_bytes >= n_cores * _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes")
        or len(df.inputFiles()) >= n_cores
    ):
        return df.hint("rebalance") if is_uneven else df
    n_tasks = min(n_cores, n_bytes // MIN_TASK_BYTES)
    return df.repartition(n_tasks) if n_tasks > 1 else df


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str = "id",
    table_bytes: int | None = None,
    counts: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one row per ``key``.

    A table within the broadcast threshold is broadcast to avoid shuffling ``df``. Pass ``table_bytes`` if Spark
    cannot estimate the table's size from its files.

    Otherwise both sides are shuffled, and hot keys are salted by ``spread_by`` to distribute them across tasks. Hot
    keys are detected by scanning the join key of ``df``, unless ``counts`` provides a cheaper ``count`` per ``key``.
    The counts only affect load balancing, so they may come from similar data. Pass ``n_tasks`` if expensive work
    follows on narrow rows, which Spark would otherwise coalesce into few partitions.
    """
    if fits_broadcast(table, table_bytes):
        return df.join(broadcast(table), key, how)
    hot_keys = _hot_keys(df.groupBy(key).count() if counts is None else counts, key)
    join_keys = [key]
    if hot_keys is not None:
        n_salts = expr("coalesce(_salts, 1)")
        # Hashing the partition ID distributes even exact duplicates and, unlike a random salt, is stable on retries.
        row_salt = pmod(xxhash64(spread_by, spark_partition_id()), n_salts)
        exploded_salts = explode(sequence(lit(0), n_salts - 1))
        df = df.join(hot_keys, key, "left").withColumn("_salt", row_salt).drop("_salts")
        table = (
            table.join(hot_keys, key, "left")
            .withColumn("_salt", exploded_salts)
            .drop("_salts")
        )
        join_keys.append("_salt")
    if n_tasks:
        df = df.repartition(n_tasks, *join_keys)
        table = table.repartition(n_tasks, *join_keys)
    # Force a sort-merge join when Spark's size estimate is unreliable, so it cannot choose a broadcast.
    return df.join(
        table if table_bytes is None else table.hint("merge"), join_keys, how
    ).drop("_salt")


def lookup_in_buckets(
    df: DataFrame, table: DataFrame, key: str, weight: Column
) -> DataFrame:
    """Perform a left :func:`lookup` against a table bucketed by ``key``, without shuffling or sorting that table.

    Uses a shuffled hash join with ``df`` as the build side. Hot keys would make a bucket's hash table too large, so
    their few table rows are materialized and joined separately. ``weight`` is a table row's size in bytes.
    """
    counts = df.groupBy(key).count()
    if (hot_keys := _hot_keys(counts, key)) is None:
        return df.hint("shuffle_hash").join(table, key, "left")
    hot_table = materialize(table.join(hot_keys, key, "left_semi"), "hot-keys")
    n_bytes = hot_table.agg(zeroifnull(F.sum(weight))).first()[0]
    hot_df = lookup(
        df.join(hot_keys, key, "left_semi"),
        hot_table,
        key,
        table_bytes=n_bytes,
        counts=counts,
    )
    return (
        df.join(hot_keys, key, "left_anti")
        .hint("shuffle_hash")
        .join(table, key, "left")
        .unionByName(hot_df)
    )


def lookup_all(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Perform a left :func:`lookup` of each dimension, shuffling the wide ``df`` at most once.

    ``df`` must have an ``id`` column. If several dimensions are too large to broadcast, the join keys are counted and
    materialized separately, joined to those dimensions, and then joined back to the wide rows once.
    """
    large_dims = [
        dimension
        for dimension in dimensions
        if not fits_broadcast(dimension.table, dimension.n_bytes)
    ]
    join_keys = [dimension.key for dimension in large_dims]
    if len(large_dims) > 1:
        df = df.withColumn("_keys", struct("id", *join_keys))
        enriched_df = keys_df = materialize(df.groupBy("_keys").count(), "keys").select(
            "*", "_keys.*"
        )
        for table, key, n_bytes in large_dims:
            counts = keys_df.groupBy(key).agg(F.sum("count").alias("count"))
            enriched_df = lookup(
                enriched_df, table, key, table_bytes=n_bytes, counts=counts
            )
        df = lookup(
            df, enriched_df.drop("id", "count", *join_keys), "_keys", counts=keys_df
        ).drop("_keys")
    elif large_dims:
        df = lookup(
            df, large_dims[0].table, join_keys[0], table_bytes=large_dims[0].n_bytes
        )
    for table, key, _ in dimensions:
        if key not in join_keys:
            df = df.join(broadcast(table), key, "left")
    return df


def semi_join(df: DataFrame, other: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs in ``other``. Both sides may contain duplicate keys."""
    return lookup(
        df,
        materialize_for_size_estimate(other.select(key).distinct()),
        key,
        "left_semi",
        spread_by=spread_by,
    )


def approximate_semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` occurs in ``other``, plus some false positives, without shuffling ``df``.

    Builds a fixed-size Bloom filter with a single hash function. Use it to prefilter wide rows before an exact join.
    """
    word_index = shiftrightunsigned(xxhash64(key), 64 - FILTER_BITS + 6)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(xxhash64(key), 64).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0),
        "left_semi",
    )


def _hot_keys(counts: DataFrame, key: str) -> DataFrame | None:
    """Return the hot keys and their salt counts (``_salts``), or ``None``. There are always fewer than ``n_splits``."""
    n_splits = PARTS_PER_PARTITION * task_count(counts)
    threshold = counts.agg(
        expr(f"greatest(sum(count) / {n_splits}, {HOT_KEY_ROWS})")
    ).scalar()
    hot_df = counts.select(key, ceil(col("count") / threshold).alias("_salts")).filter(
        "_salts > 1"
    )
    hot_arrow = hot_df.toArrow()
    return (
        broadcast(counts.sparkSession.createDataFrame(hot_arrow, hot_df.schema))
        if hot_arrow.num_rows
        else None
    )


def _get_conf_bytes(df: DataFrame, name: str) -> int:
    """Parse a Spark size setting such as ``10MB``, ``256k`` or ``-1`` into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", df.sparkSession.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
