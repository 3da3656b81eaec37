"""Base class and shared utilities for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fakesift.plans.catalog import Catalog
from fakesift.sources.increments import BUCKETS, MergeFunction, Increments
from fakesift.sources.scratch import scratch_scope

# Default to RocksDB: state retains every key seen and outgrows the executor heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on the ``keys`` columns, keeping the first row for each key.

    ``dropDuplicates`` shuffles all rows for a key to one task, so each Arrow batch is deduplicated locally first to
    reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                indexed.group_by(keys, use_threads=False)
                .aggregate([("place", "min")])[-1]
                .to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


class StreamJob(ABC):
    """Base class for jobs that read a stream from a catalog and incrementally update tables in ``folder``.

    Spark checkpoints to that folder and replays an interrupted micro-batch with the same batch ID. Each table
    overwrites the partition for that ID, giving exactly-once results across restarts. No job sets a watermark, because
    rows can arrive days late and none may be dropped. Tables used for key lookups have ``n_buckets`` buckets; set it
    to several times the number of keys in a typical micro-batch.
    """

    output_mode = "append"

    def __init__(self, catalog: Catalog, folder: str, n_buckets: int = BUCKETS):
        self.catalog, self.folder = catalog, folder
        self._n_buckets = n_buckets
        self._tables: dict[str, Increments] = {}

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the source streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like ``1 minute``. If omitted, process available data and stop."""
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._store_and_tidy)
        )
        spark = self.catalog.spark
        # State partitions are fixed on first start and never coalesced, so match their count to the cluster size.
        defaults = {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        }
        # Without this, a job with a Python source stops after a replayed micro-batch, before it has caught up.
        defaults["spark.sql.streaming.triggerAvailableNowWrapper.enabled"] = "true"
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        try:
            for name, value in missing_settings.items():
                spark.conf.set(name, value)
            return writer.start()
        finally:
            for name in missing_settings:
                spark.conf.unset(name)

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the :meth:`result`."""
        self.start().awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        bucket_key: str | None = None,
    ) -> Increments:
        """Register and return an incremental table managed by this job."""
        path = f"{self.folder}/{name}"
        self._tables[name] = Increments(
            self.catalog.spark, path, schema, merge_fn, bucket_key, self._n_buckets
        )
        return self._tables[name]

    def compact(self, output_dir: str) -> None:
        """Write a compacted copy of each table to ``output_dir``, to be swapped in while the job is stopped."""
        for name, table in self._tables.items():
            table.compact(f"{output_dir}/{name}")

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.catalog.spark):
            self.store(batch_df, batch_id)
