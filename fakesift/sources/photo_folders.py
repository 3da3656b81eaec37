"""Read flat photo folders as tables of ``folder``, ``file_name``, ``modified_at``, ``n_bytes`` and ``file_bytes``."""

import json
import logging
import math
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct, zeroifnull

from fakesift.functions.png_headers import is_16bit_greyscale
from fakesift.kernels.files import resolve_filesystem
from fakesift.operators.partitioning import get_core_count, task_count
from fakesift.sources import storage
from fakesift.sources.csv_files import source_file_name
from fakesift.sources.folder_listing import FolderListingDataSource
from fakesift.sources.frames import collect_if_small
from fakesift.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Opening a file takes about as long as reading this many bytes.
FILE_OPEN_COST_BYTES = 256 << 10
# Starting a task costs as much as opening thousands of files, so beyond a few tasks per core, pack more files per task.
FILE_OPEN_TASKS_PER_CORE = 2
MAX_FILES_PER_TASK = 50_000
# Each task listing part of a mounted folder still scans all its names, so more tasks than this give little benefit.
MAX_LISTING_TASKS = 32
MAX_EXPLICIT_PATHS = 10_000

_FILES_PER_BATCH = 64
# File names that Spark's file sources treat as neither hidden files nor glob patterns.
_SAFE_NAME_PATTERN = r"^[0-9A-Za-z-][\w.-]*\z"


def estimate_read_tasks(listing: DataFrame) -> int:
    """Estimate the task count for reading the listed files, using all cores while limiting bytes and files per task."""
    n_files, n_bytes = listing.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    cores = get_core_count(listing)
    cost_bytes = n_bytes + n_files * FILE_OPEN_COST_BYTES
    file_open_tasks = min(
        task_count(listing, cost_bytes, cores), FILE_OPEN_TASKS_PER_CORE * cores
    )
    return task_count(
        listing, n_bytes, max(file_open_tasks, math.ceil(n_files / MAX_FILES_PER_TASK))
    )


class PhotoFolders:
    """Reader for named photo folders with optional ``manifests``; see :mod:`fakesift.sources.folder_listing`.

    Empty, hidden and extensionless files are all included. Listing runs on the executors, and a file is opened only
    if its ``file_bytes`` are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        manifests: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.paths = {
            name: storage.qualify_path(spark, path) for name, path in paths.items()
        }
        self._options = {
            "folders": json.dumps(self.paths),
            "manifests": json.dumps(
                {
                    name: storage.qualify_path(spark, path)
                    for name, path in (manifests or {}).items()
                }
            ),
            "parts": min(spark.sparkContext.defaultParallelism, MAX_LISTING_TASKS),
        }
        self._may_repeat = bool(manifests)
        spark.dataSource.register(FolderListingDataSource)

    def names(self) -> DataFrame:
        """The stored listing of all files, without their bytes. A folder that is absent or empty is warned of."""
        listing = self.spark.read.load(
            format=FolderListingDataSource.name(), **self._options
        )
        listing = materialize(
            (
                listing.dropDuplicates(["folder", "file_name"])
                if self._may_repeat
                else listing
            ),
            "names",
        )
        for name in sorted(
            self.paths.keys()
            - {row.folder for row in listing.select("folder").distinct().collect()}
        ):
            logger.warning("The photo folder %s is absent or empty", self.paths[name])
        return listing

    def read(self) -> DataFrame:
        """Read all files, including their contents."""
        return self.opened(self.names())

    def arrivals(self) -> DataFrame:
        """Return a stream that lists each file once, when first seen, regardless of its modification time."""
        listing = self.spark.readStream.load(
            format=FolderListingDataSource.name(), **self._options
        )
        return listing.dropDuplicates(["folder", "file_name"])

    def stream(self) -> DataFrame:
        """Return the :meth:`arrivals` stream with file contents. Files must be moved into place atomically."""
        return self.with_bytes(self.arrivals())

    def opened(self, listing: DataFrame) -> DataFrame:
        """Like :meth:`with_bytes`, but first repartition the listing evenly based on file count and total size."""
        return self.with_bytes(listing.repartition(estimate_read_tasks(listing)))

    def with_bytes(self, listing: DataFrame) -> DataFrame:
        """Add a ``file_bytes`` column with each listed file's contents, or null if it cannot be read."""
        paths = self.paths

        @arrow_udf("binary")
        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            resolved_paths = {
                name: resolve_filesystem(path) for name, path in paths.items()
            }

            def read_file(folder: str, file_name: str) -> bytes | None:
                file_system, folder_path = resolved_paths[folder]
                try:
                    with file_system.open_input_file(
                        f"{folder_path}/{file_name}"
                    ) as file:
                        return file.read()
                except (FileNotFoundError, PermissionError):
                    return None

            for files in batches:
                for chunk in batched(files.to_pylist(), _FILES_PER_BATCH):
                    yield pa.array([read_file(**file) for file in chunk], pa.binary())

        return listing.withColumn(
            "file_bytes", read_files(struct("folder", "file_name"))
        )

    def with_decoded(self, files: DataFrame, folder: str) -> DataFrame:
        """Add a ``decoded`` column to materialized ``files`` from ``folder`` using Spark's image source.

        Hidden and unusually named files, which that source skips, and 16-bit greyscale images, which it corrupts, stay
        undecoded. If no file is eligible, ``files`` is returned unchanged.
        """
        eligible_files = files.filter(
            col("file_name").rlike(_SAFE_NAME_PATTERN) & ~is_16bit_greyscale()
        ).select("file_name")
        collected_names = collect_if_small(eligible_files, MAX_EXPLICIT_PATHS)
        if collected_names is not None and not collected_names.num_rows:
            return files
        path = self.paths[folder]
        paths = (
            [path]
            if collected_names is None
            else [f"{path}/{name}" for name in collected_names["file_name"].to_pylist()]
        )
        images = self.spark.read.load(paths, "image", dropInvalid=True)
        decoded = images.select(
            source_file_name(),
            expr("struct(image.height, image.width, image.data) AS decoded"),
        )
        decoded = materialize(
            decoded.join(eligible_files, "file_name", "left_semi"), "decoded"
        )
        return files.join(decoded.hint("merge"), "file_name", "left")
