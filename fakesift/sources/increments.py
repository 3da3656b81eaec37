"""Plain Parquet tables that a stream writes incrementally, one partition per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct
from pyspark.sql.types import StructType

from fakesift.sources.frames import collect_if_small
from fakesift.sources.scratch import overwrite_partitions, read_or_empty

BUCKETS = 16
# Up to this many keys are also pushed down as a scan filter, which skips non-matching row groups within a bucket.
MAX_KEYS_IN_FILTER = 256

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Increments:
    """A table partitioned by ``batch``. Rewriting a batch overwrites it, so replaying a micro-batch is idempotent.

    Reads merge the batches with ``fold``, which leaves one row per key; without it the table is append-only. With a
    ``bucket_key`` it is also partitioned by that key's hash, so key lookups can prune buckets. The bucket count is a
    partition column too, so it can change: batches written with a different count are read without bucket pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: MergeFunction | None = None
    bucket_key: str | None = None
    n_buckets: int = BUCKETS

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``."""
        output_df = self._folded(df).withColumn("batch", lit(batch_id))
        partition_columns = ["batch"]
        if self.bucket_key:
            bucketed_df = output_df.withColumns(
                {"n_buckets": lit(self.n_buckets), "bucket": self._bucket()}
            )
            partition_columns += ["n_buckets", "bucket"]
            output_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                *partition_columns, self.bucket_key
            )
        overwrite_partitions(output_df, self.path, *partition_columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or only the batches with an id less than ``before``."""
        return self._folded(self._scan(before))

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but semi-joined to ``keys`` on all of its columns, which must include the bucket key."""
        key_buckets = keys.select(
            self.bucket_key, self._bucket().alias("bucket")
        ).distinct()
        df = self._scan(before)
        if (
            collected_keys := collect_if_small(key_buckets, MAX_KEYS_IN_FILTER)
        ) is not None:
            df = df.filter(
                col(self.bucket_key).isin(collected_keys[self.bucket_key].to_pylist())
            )
        buckets = (
            key_buckets.select("bucket").distinct().toArrow()
            if collected_keys is None
            else collected_keys
        )["bucket"].unique()
        df = df.filter(
            col("bucket").isin(buckets.to_pylist())
            | (col("n_buckets") != self.n_buckets)
        )
        return self._folded(df.join(keys, keys.columns, "left_semi"))

    def compact(self, path: str) -> "Increments":
        """Compact the table into two batches at a new ``path``. The last stays separate, as a stream may replay it."""
        compacted = replace(self, path=path)
        if not compacted._scan().isEmpty():
            raise FileExistsError(f"{path} already holds a table")
        if (last_batch_id := self._scan().agg(F.max("batch")).first()[0]) is not None:
            compacted.write(self._scan(before=last_batch_id), last_batch_id - 1)
            compacted.write(
                self._scan().filter(col("batch") == last_batch_id), last_batch_id
            )
        return compacted

    def _scan(self, before: int | None = None) -> DataFrame:
        partition_schema = (
            "batch bigint, n_buckets int, bucket int"
            if self.bucket_key
            else "batch bigint"
        )
        df = read_or_empty(self.spark, self.path, f"{self.schema}, {partition_schema}")
        return df if before is None else df.filter(col("batch") < before)

    def _folded(self, df: DataFrame) -> DataFrame:
        return (self.fold(df) if self.fold else df).selectExpr(
            *StructType.fromDDL(self.schema).names
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self.bucket_key), self.n_buckets)


def keep_latest_revision(*key: str) -> MergeFunction:
    """Return a merge function for full-row upserts that keeps the row with the highest ``revision`` per ``key``."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(max_by(struct(*df.columns), "revision").alias("row"))
            .select("row.*")
        )

    return merge
