"""Mergeable quantile sketches stored as DataFrames of logarithmic bucket counts (DDSketch; Masson, Rim and Lee, 2019).

Merging sums the counts, so it is lossless and order-independent: sketches of different partitions, groups or earlier
corpora combine into exactly the sketch of their union, and task retries cannot change a quantile. A sketch has one row
per non-empty bucket, or about 115 rows per order of magnitude that its values span.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    isnotnull,
    lit,
    ln,
    size,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Lower than the bucket of any positive double, and low enough that its value underflows to 0.
_ZERO_BUCKET = -(1 << 20)


def build_sketch(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``count`` per ``group_by`` key and ``bucket`` for a finite, non-negative column. Nulls are ignored."""
    bucket = when(
        col(value_column) > 0, ceil(ln(value_column) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(isnotnull(value_column))
        .groupBy(*group_by, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge any number of sketches into one per ``group_by`` key."""
    return sketches.groupBy(*group_by, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``group_by``, the value ``count`` and, for each probability, the smallest value whose CDF reaches it."""

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("count", acc["count"] + entry["count"])
            return when(acc["count"] / col("count") < probability, next_acc).otherwise(
                acc
            )

        quantile_entry = aggregate(
            F.slice("entries", 2, size("entries")), col("entries")[0], accumulate
        )
        return F.pow(lit(_BUCKET_GROWTH_FACTOR), quantile_entry["bucket"]) * (
            1 - RELATIVE_ERROR
        )

    entries = sort_array(collect_list(struct("bucket", "count"))).alias("entries")
    histograms = (
        merge(sketches, group_by)
        .groupBy(*group_by)
        .agg(F.sum("count").alias("count"), entries)
    )
    return histograms.select(
        *group_by,
        "count",
        *[
            estimate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
