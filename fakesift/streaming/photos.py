"""Streaming job that ingests new files from the photo folders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, endswith, expr, lit

from fakesift.functions.file_names import PHOTO_EXTENSION, stem
from fakesift.functions.png_headers import is_interlaced_or_non_8bit_png
from fakesift.operators.photos import (
    PhotoFailureCounter,
    decoder_input,
    file_status,
    pixel_digest,
)
from fakesift.plans.catalog import Catalog
from fakesift.plans.photo_ingestion import with_listing_counts
from fakesift.sources.photo_store import IngestedFileStore
from fakesift.sources.scratch import materialize
from fakesift.streaming.job import StreamJob


class PhotoArrivals(StreamJob):
    """Appends each new file in the catalog's photo folders exactly once to the ``image_files`` table at ``output``.

    The stream carries only file names. Each micro-batch is repartitioned based on file size, so a large backlog does
    not increase the load per task. Files are validated on arrival and stored with their ``n_bytes`` and ``status``.
    Interlaced and non-8-bit PNGs are stored with pixels decoded by Spark's image source.
    """

    def __init__(self, catalog: Catalog, folder: str, output: str):
        super().__init__(catalog, folder)
        self._folders = catalog.photo_folders()
        self.files = IngestedFileStore(catalog.spark, output)

    def source(self) -> DataFrame:
        return self._folders.arrivals()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        names_df = materialize(batch_df, "arrivals")
        observation = Observation()
        if names_df.isEmpty():
            return
        files_df = self._folders.opened(names_df).observe(
            observation, count_if(is_interlaced_or_non_8bit_png()).alias("n_files")
        )
        self._try_and_write(
            files_df.filter(~is_interlaced_or_non_8bit_png()),
            batch_id,
            are_unusual=False,
        )
        if observation.get["n_files"]:
            remaining_df = names_df.join(
                self.files.plain(batch_id), ["folder", "file_name"], "left_anti"
            )
            self._try_and_write(self._decoded(remaining_df), batch_id, are_unusual=True)

    def result(self) -> DataFrame:
        """Return the file names, total size, PNG ``status`` and listing count for each ``folder`` and ``stem``."""
        png_status = f"max(if(file_name = stem || '{PHOTO_EXTENSION}', status, NULL))"
        stems_df = (
            self.files.read()
            .withColumn("stem", stem("file_name"))
            .groupBy("folder", "stem")
            .agg(
                expr("sort_array(collect_list(file_name)) AS file_names"),
                expr("sum(n_bytes) AS n_bytes"),
                expr(f"coalesce({png_status}, 'missing') AS status"),
            )
        )
        return with_listing_counts(
            stems_df,
            {split: self.catalog.listings(split) for split in self._folders.paths},
        )

    def _decoded(self, names_df: DataFrame) -> DataFrame:
        files_df = materialize(self._folders.opened(names_df), "unusual")
        split_dfs = [
            self._folders.with_decoded(files_df.filter(col("folder") == split), split)
            for split in self._folders.paths
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), split_dfs
        )

    def _try_and_write(
        self, files_df: DataFrame, batch_id: int, are_unusual: bool
    ) -> None:
        failures = PhotoFailureCounter(
            "%d arriving photos are %s and cannot be loaded; see %s"
        )
        validated_df = files_df.withColumn(
            "status",
            file_status(pixel_digest().of(decoder_input(files_df))["image_ok"]),
        )
        self.files.write(
            failures.counted(validated_df, endswith("file_name", lit(PHOTO_EXTENSION))),
            batch_id,
            are_unusual,
        )
        failures.report(self.files.path)
