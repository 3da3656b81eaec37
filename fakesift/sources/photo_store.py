"""Two storage layouts for ``image_files``: bucketed by product to avoid shuffling photos, or partitioned by batch."""

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, zeroifnull

from fakesift.functions.file_names import parse_photo_item_id
from fakesift.operators.partitioning import get_core_count, task_count
from fakesift.schema import TABLE_SCHEMAS
from fakesift.sources import storage
from fakesift.sources.frames import create_small_df
from fakesift.sources.scratch import overwrite_partitions, read_or_empty, store_table

# ``decoded`` holds the pixels of PNGs that only Spark's image source can decode, in that source's BGR channel order.
FILE_SCHEMA = f"{TABLE_SCHEMAS['image_files']}, decoded struct<height int, width int, data binary>"
SCHEMA = f"{FILE_SCHEMA}, item_id bigint"
ARRIVAL_SCHEMA = (
    f"{FILE_SCHEMA}, n_bytes bigint, status string, kind string, batch bigint"
)
# Per-file overhead used to size buckets: a bucket's listings are held in memory while its photos are scanned.
LISTING_BYTES = 16 << 10
MAX_BUCKETS = 100_000

_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class PhotoStore:
    """A bucketed photo table stored as standard Parquet files, with the bucket count in a sidecar file.

    Each session registers the files as an external table in its own catalog, so no metastore is needed. ``item_id``
    is set only for files named exactly ``<item_id>.png``.
    """

    spark: SparkSession
    path: str
    n_buckets: int

    @classmethod
    def create(
        cls, path: str, sizes_df: DataFrame, n_buckets: int | None = None
    ) -> "PhotoStore":
        """Overwrite ``path`` with an empty store. Defaults to one bucket per task, based on the total ``n_bytes``."""
        spark = sizes_df.sparkSession
        if n_buckets is None:
            (n_bytes,) = sizes_df.agg(
                F.sum(zeroifnull("n_bytes") + LISTING_BYTES)
            ).first()
            n_buckets = min(
                task_count(sizes_df, n_bytes or 0, get_core_count(sizes_df)),
                MAX_BUCKETS,
            )
        # An empty partitioned write creates no data files, so the table never contains a file without a bucket ID.
        store_table(create_small_df(spark, [], SCHEMA), path, partition_by="folder")
        storage.write_json(spark, f"{path}/{_LAYOUT_FILE}", {"n_buckets": n_buckets})
        return cls(spark, path, n_buckets)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhotoStore | None":
        """Open the store at ``path``, or return ``None`` if the table is not bucketed."""
        layout_path = f"{path}/{_LAYOUT_FILE}"
        return (
            cls(spark, path, **storage.read_json(spark, layout_path))
            if storage.exists(spark, layout_path)
            else None
        )

    def dealt(self, files_df: DataFrame, max_tasks: int = MAX_BUCKETS) -> DataFrame:
        """Add ``item_id`` to ``files_df`` and repartition it by bucket. Only the ``file_name`` column is required.

        If there are more buckets than ``max_tasks``, a task may write multiple buckets.
        """
        keyed_df = files_df.withColumn("item_id", parse_photo_item_id("file_name"))
        bucket = pmod(
            expr("nvl2(item_id, hash(item_id), hash(file_name))"), self.n_buckets
        )
        n_tasks = min(self.n_buckets, max_tasks)
        return keyed_df.repartitionById(n_tasks, bucket % n_tasks)

    def append(self, files_df: DataFrame) -> None:
        """Append the output of :meth:`dealt`. Append one folder at a time so folder filters can skip row groups."""
        df = create_small_df(self.spark, [], SCHEMA)
        df = df.unionByName(files_df, allowMissingColumns=True).select(df.columns)
        df.write.bucketBy(self.n_buckets, "item_id").sortBy("item_id").saveAsTable(
            self._table, "parquet", "append"
        )

    def read(self) -> DataFrame:
        """Refresh the table and return all stored files."""
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    @cached_property
    def _table(self) -> str:
        location = storage.qualify_path(self.spark, self.path)
        name = f"photos_{hashlib.sha256(location.encode()).hexdigest()[:24]}_{self.n_buckets}"
        bucket_spec = (
            f"CLUSTERED BY (item_id) SORTED BY (item_id) INTO {self.n_buckets} BUCKETS"
        )
        statement = f"CREATE TABLE IF NOT EXISTS {name} ({SCHEMA}) USING parquet {bucket_spec} LOCATION :location"
        self.spark.sql(statement, {"location": location})
        return name


@dataclass(frozen=True)
class IngestedFileStore:
    """A table of files ingested by a stream, partitioned by ``kind`` (``plain`` or ``unusual``) and ``batch``.

    Only ``unusual`` (interlaced or non-8-bit) PNGs have ``decoded`` pixels. Writes overwrite their partition, so
    replaying a batch is idempotent.
    """

    spark: SparkSession
    path: str

    def write(self, files_df: DataFrame, batch_id: int, are_unusual: bool) -> None:
        """Write ``files_df`` to the partition for its kind and ``batch_id``."""
        partition = {
            "kind": lit("unusual" if are_unusual else "plain"),
            "batch": lit(batch_id),
        }
        overwrite_partitions(files_df.withColumns(partition), self.path, *partition)

    def read(self) -> DataFrame:
        """Return all files ingested so far."""
        return read_or_empty(self.spark, self.path, ARRIVAL_SCHEMA)

    def plain(self, batch_id: int) -> DataFrame:
        """Return the files in the ``plain`` partition for ``batch_id``."""
        return self.read().filter((col("kind") == "plain") & (col("batch") == batch_id))

    def with_pixels(self) -> DataFrame | None:
        """Return the ``image_files`` columns plus ``decoded``, or ``None`` if there is no ``unusual`` partition."""
        has_unusual = storage.exists(self.spark, f"{self.path}/kind=unusual")
        return (
            self.read().drop("n_bytes", "status", "kind", "batch")
            if has_unusual
            else None
        )
