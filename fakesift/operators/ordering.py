"""Exact running totals, ranks and medians over groups that are too large for one task.

Each group is range-partitioned into *slices* of bounded size. Slices are summed independently, a prefix sum gives
each slice its starting offset, and a window computes the running total within the slice. Slice boundaries only
affect load balancing, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    median,
    row_number,
    shiftright,
    zeroifnull,
)

from fakesift.operators.partitioning import get_core_count
from fakesift.sources.frames import create_small_df

# Target row count per window partition. Slices grow beyond it only once MAX_SLICES is reached.
SLICE_ROWS = 100_000
MAX_SLICES = 20_000
SLICE = "_slice"
# Up to this many scalar values, sorting in a single task is faster than the extra passes needed for slicing.
ONE_TASK_VALUES = 500_000


def fits_one_task(n_values: int) -> bool:
    """Return whether a column of ``n_values`` numbers is small enough to sort in a single task."""
    return n_values <= ONE_TASK_VALUES


def get_slice_count(n_rows: int) -> int:
    """Return the number of slices needed for ``n_rows`` rows."""
    return min(max(math.ceil(n_rows / SLICE_ROWS), 1), MAX_SLICES)


@dataclass(frozen=True)
class Ordering:
    """A sort ``key`` and a function that adds slice IDs in key order, or ``None`` if one slice is enough."""

    key: Column
    with_slices: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def by_value(
        cls, key: Column, df: DataFrame, n_rows: int | None = None, min_slices: int = 1
    ) -> "Ordering":
        """Partition on the quantiles of a numeric ``key`` in ``df``. ``n_rows`` is an optional row count upper bound.

        Equal values share a slice, so aggregate them into one weighted row before computing running totals.
        """
        n_slices = max(
            get_slice_count(df.count() if n_rows is None else n_rows), min_slices
        )
        if n_slices == 1:
            return cls(key)
        numeric_key = key.cast("double").alias("_number")
        probabilities = [i / n_slices for i in range(1, n_slices)]
        quantiles = df.select(numeric_key).approxQuantile(
            "_number", probabilities, 1 / (8 * n_slices)
        )
        splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
        bucketizer = Bucketizer(splits=splits, inputCol="_number", outputCol=SLICE)

        def with_slices(input_df: DataFrame) -> DataFrame:
            # A non-nullable slice ID stops Spark from adding a null filter to the join, which would evaluate it twice.
            sliced_df = bucketizer.transform(input_df.select("*", numeric_key))
            return sliced_df.withColumn(
                SLICE, F.expr(f"zeroifnull(int({SLICE}))")
            ).drop("_number")

        return cls(key, with_slices)

    @classmethod
    def by_hash(cls, key: Column, n_rows: int) -> "Ordering":
        """Partition on the high bits of a uniform 64-bit ``key``, which balances slices without scanning the data."""
        n_bits = (get_slice_count(n_rows) - 1).bit_length()
        return (
            cls(key, lambda df: df.withColumn(SLICE, shiftright(key, 64 - n_bits)))
            if n_bits
            else cls(key)
        )

    def running_totals(
        self,
        df: DataFrame,
        by: Sequence[str],
        running_exprs: Mapping[str, Column],
        total_exprs: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add per-group sums: through the current row for ``running_exprs``, and over all rows for ``total_exprs``.

        The key must be unique within a group, and the ``by`` columns must not be null.
        """
        total_exprs = total_exprs or {}
        window = Window.partitionBy(*by)
        frame_bounds = (Window.unboundedPreceding, Window.currentRow)
        if self.with_slices is None:
            running_window = window.orderBy(self.key).rowsBetween(*frame_bounds)
            running_sums = {
                name: F.sum(expr).over(running_window)
                for name, expr in running_exprs.items()
            }
            return df.withColumns(
                running_sums
                | {name: F.sum(expr).over(window) for name, expr in total_exprs.items()}
            )

        sliced_df = self.with_slices(df)
        offset_window = window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        offsets_df = (
            sliced_df.groupBy(*by, SLICE)
            .agg(
                *[
                    F.sum(expr).alias(name)
                    for name, expr in {**running_exprs, **total_exprs}.items()
                ]
            )
            .withColumns(
                {
                    name: zeroifnull(F.sum(name).over(offset_window))
                    for name in running_exprs
                }
            )
            .withColumns({name: F.sum(name).over(window) for name in total_exprs})
        )
        slice_window = (
            Window.partitionBy(*by, SLICE).orderBy(self.key).rowsBetween(*frame_bounds)
        )
        running_sums = {
            name: col(name) + F.sum(expr).over(slice_window)
            for name, expr in running_exprs.items()
        }
        return (
            sliced_df.join(offsets_df, [*by, SLICE])
            .withColumns(running_sums)
            .drop(SLICE)
        )


def with_row_numbers(df: DataFrame, key: str, n_rows: int | None = None) -> DataFrame:
    """Add a global, zero-based ``row_no`` ordered by a unique numeric ``key``.

    Uses at least one slice per core, even for small tables. Only per-slice row counts are collected to the driver.
    """
    ordering = Ordering.by_value(
        col(key), df, n_rows, min_slices=max(get_core_count(df), 2)
    )
    sliced_df = ordering.with_slices(df)
    slice_sizes = dict(sorted(sliced_df.groupBy(SLICE).count().collect()))
    slice_offsets = zip(
        slice_sizes, accumulate(slice_sizes.values(), initial=0), strict=False
    )
    offsets_df = create_small_df(
        df.sparkSession, slice_offsets, f"{SLICE} int, row_no bigint"
    )
    local_index = row_number().over(Window.partitionBy(SLICE).orderBy(key)) - 1
    return (
        sliced_df.join(broadcast(offsets_df), SLICE)
        .withColumn("row_no", col("row_no") + local_index)
        .drop(SLICE)
    )


def exact_medians(
    df: DataFrame, key: str, value: str, n_rows: int | None = None
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per ``key``, averaging the two middle values for an even count.

    Neither column may contain missing values. ``n_rows`` is an optional row count upper bound. Spark's built-in
    median holds all of a group's values in one task, so it is used only if the whole table fits in one.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if fits_one_task(n_rows):
        return df.groupBy(key).agg(median(value).alias("median"))
    ordering = Ordering.by_value(col(value), df, n_rows)
    frequency = col("count")
    ranked_df = ordering.running_totals(
        df.groupBy(key, value).count(),
        [key],
        {"_last": frequency},
        {"_size": frequency},
    )
    middle_values_df = ranked_df.filter(
        "_size BETWEEN 2 * (_last - count) AND 2 * _last"
    )
    return middle_values_df.groupBy(key).agg(avg(value).alias("median"))
