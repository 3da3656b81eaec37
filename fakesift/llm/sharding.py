"""Range-partition a corpus into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass computes exact row and byte counts below a set of probe keys. The next pass refines only the ranges that
contain a boundary still out of tolerance. Passes scan a materialized table of keys and sizes and shuffle only
aggregates. The documents are shuffled once, after all boundaries are known.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fakesift.functions.chance import DEFAULT_SEED, seeded_hash
from fakesift.llm.rows import array_literal, restore_columns, stash_columns, stored_size
from fakesift.operators.partitioning import task_count
from fakesift.sources.scratch import materialize

# Number of buckets that each unresolved key range is split into per pass.
FAN_OUT = 64
# Relative tolerance for the sort partitions within a shard. It can be loose, as it only affects load balancing.
PART_TOLERANCE = 0.25
# Cap on the partition count, which bounds the histogram size. Beyond it, partitions get larger instead.
MAX_PARTS = 1 << 15

# Exclusive upper bound on tie-breakers. Keys are (sort value, tie-breaker) pairs, packed into ints to choose probes.
_TIE_BREAKER_RANGE = 1 << 63


class _Boundary(NamedTuple):
    """A boundary key with the exact row and byte counts below it."""

    key: int
    n_rows: int
    n_bytes: int


class _KeyRange(NamedTuple):
    """A half-open range from the minimum key of a set of rows to just past their maximum key."""

    start: _Boundary
    end: _Boundary


class _SplitTarget(NamedTuple):
    """The target byte offset of a boundary and its allowed error."""

    n_bytes: float
    slack: float


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: Column | None = None,
    tolerance: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` (its zero-based position within the shard).

    Shards are ordered by the integer ``order_by``, nulls first; the default is a pseudo-random order of the ids. Each
    boundary is within ``tolerance`` (a fraction of the shard size) of its target, or as close as whole documents
    allow. Ties are broken by a hash of id and text, so even heavily skewed sort values can be split across shards.
    Only rows with the same sort value, id and text always stay together, in consecutive slots.

    ``size`` is the text's UTF-8 byte length plus 1, so 1 for null or empty text. Documents are never split, so some
    shards stay empty if there are too few rows, and all do for empty input. The three columns replace any of the
    same name. Each shard is sorted by multiple tasks, and the result does not depend on the parallelism.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_value = (
        seeded_hash(DEFAULT_SEED, "shard", id_column) if order_by is None else order_by
    )
    tie_breaker = shiftrightunsigned(xxhash64(text_column, id_column), 2)
    key = array(
        coalesce(sort_value.cast("bigint"), lit(-_TIE_BREAKER_RANGE)), tie_breaker
    )
    keyed = stash_columns(docs, key=key, size=stored_size(text_column))
    shard_bounds, partition_bounds = _compute_boundaries(
        materialize(keyed.select("key", "size"), "shard-keys"), n_shards, tolerance
    )

    partition_to_shard = array_literal(
        [0, *(bisect_right(shard_bounds, bound) for bound in partition_bounds)],
        "array<int>",
    )
    partition_offsets = array_literal(
        [0, *(bound.n_rows for bound in partition_bounds)], "array<bigint>"
    )
    shard_offsets = array_literal(
        [0, *(bound.n_rows for bound in shard_bounds)], "array<bigint>"
    )
    partition_id = col("part")
    row_index = row_number().over(Window.partitionBy(partition_id).orderBy("key")) - 1
    sharded = (
        keyed.withColumn(
            "part", _probe_bucket_index([bound.key for bound in partition_bounds])
        )
        .repartitionById(len(partition_bounds) + 1, partition_id)
        .withColumn("shard", partition_to_shard[partition_id])
        .withColumn(
            "slot",
            partition_offsets[partition_id] - shard_offsets[col("shard")] + row_index,
        )
    )
    return restore_columns(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_boundaries(
    keys: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[_Boundary], list[_Boundary]]:
    """Return the shard boundaries and the sort partition boundaries, which include the shard boundaries."""
    stats = keys.agg(F.min("key"), F.max("key"), count("*"), F.sum("size")).first()
    min_key, max_key, n_rows, n_bytes = stats
    if not n_rows:
        return [], []
    shard_bytes = n_bytes / n_shards
    partitions_per_shard = math.ceil(
        min(task_count(keys, n_bytes), MAX_PARTS) / n_shards
    )
    partition_bytes = shard_bytes / partitions_per_shard
    shard_targets = [
        _SplitTarget(shard * shard_bytes, tolerance * shard_bytes)
        for shard in range(1, n_shards)
    ]
    inner_partitions = [
        i for i in range(n_shards * partitions_per_shard) if i % partitions_per_shard
    ]
    partition_targets = [
        _SplitTarget(i * partition_bytes, PART_TOLERANCE * partition_bytes)
        for i in inner_partitions
    ]
    full_range = _KeyRange(
        _Boundary(_key_to_int(min_key), 0, 0),
        _Boundary(_key_to_int(max_key) + 1, n_rows, n_bytes),
    )
    splitters = _find_splitters(keys, full_range, shard_targets + partition_targets)
    return sorted(splitters[target] for target in shard_targets), sorted(
        set(splitters.values())
    )


def _find_splitters(
    keys: DataFrame, full_range: _KeyRange, targets: Sequence[_SplitTarget]
) -> dict[_SplitTarget, _Boundary]:
    """Map each target to the first boundary found within tolerance, or to the nearer end of a single-key range."""
    splitters: dict[_SplitTarget, _Boundary] = {}
    ranges = [full_range]
    while True:
        unresolved = set()
        for target in set(targets) - splitters.keys():
            enclosing = ranges[
                bisect_right(
                    ranges,
                    target.n_bytes,
                    key=lambda key_range: key_range.start.n_bytes,
                )
                - 1
            ]
            error, nearest = min(
                (abs(bound.n_bytes - target.n_bytes), bound) for bound in enclosing
            )
            if error <= target.slack or enclosing.end.key - enclosing.start.key == 1:
                splitters[target] = nearest
            else:
                unresolved.add(enclosing)
        if not unresolved:
            return splitters
        ranges = _refine_ranges(keys, sorted(unresolved))


def _refine_ranges(keys: DataFrame, ranges: Sequence[_KeyRange]) -> list[_KeyRange]:
    """Run one histogram pass, splitting each of ``ranges`` into subranges at evenly spaced probe keys."""
    steps = range(FAN_OUT + 1)
    probes = [
        start.key + (end.key - start.key) * step // FAN_OUT
        for start, end in ranges
        for step in steps
    ]
    in_range = keys.withColumn("bin", _probe_bucket_index(probes)).filter(
        f"bin % {len(steps)} > 0"
    )
    histogram = (
        in_range.groupBy("bin")
        .agg(F.min("key"), F.max("key"), count("*"), F.sum("size"))
        .collect()
    )
    cursors = [start for start, _ in ranges]
    subranges = []
    for bin_index, min_key, max_key, n_rows, n_bytes in sorted(histogram):
        range_index = bin_index // len(steps)
        start = cursors[range_index]._replace(key=_key_to_int(min_key))
        cursors[range_index] = _Boundary(
            _key_to_int(max_key) + 1, start.n_rows + n_rows, start.n_bytes + n_bytes
        )
        subranges.append(_KeyRange(start, cursors[range_index]))
    return subranges


def _probe_bucket_index(probes: Sequence[int]) -> Column:
    """Count the ascending ``probes`` that are less than or equal to the row's key, using binary search."""
    probe_keys = array_literal(
        [divmod(probe, _TIE_BREAKER_RANGE) for probe in probes], "array<array<bigint>>"
    )
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(probe_keys, index + step - 1) <= col("key"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _key_to_int(key: Sequence[int]) -> int:
    sort_value, tie_breaker = key
    return sort_value * _TIE_BREAKER_RANGE + tie_breaker
