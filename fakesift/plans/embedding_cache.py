"""A content-addressed embedding cache that avoids encoding the same input twice."""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from fakesift.models.encoders import ImageEncoder, TextEncoder
from fakesift.operators import photos
from fakesift.operators.partitioning import (
    get_core_count,
    fits_broadcast,
    lookup,
    approximate_semi_join,
    task_count,
)
from fakesift.sources import storage
from fakesift.sources.scratch import materialize, read_or_empty

logger = logging.getLogger(__name__)

SCHEMA = "input_digest binary, embedding array<float>, modality string, encoder string, run int"
# Text encoding is expensive relative to input size, so size tasks by row count rather than bytes.
TEXTS_PER_TASK = 20_000

Encoder = TextEncoder | ImageEncoder


class EmbeddingCache:
    """Embeddings cached at ``path``, keyed by encoder digest and input digest rather than by id or name.

    A photo shared by many listings or files is encoded once, and changing an encoder invalidates its entries. The
    Parquet table is partitioned by modality, encoder and the ``run`` that added the rows (by default, the next run
    number). It is append-only and supports one writer at a time. Rows written by a failed run remain valid.
    """

    def __init__(self, spark: SparkSession, path: str, run: int | None = None):
        self._spark, self._path = spark, path
        self.run = (
            self.read().agg(expr("zeroifnull(max(run)) + 1")).first()[0]
            if run is None
            else run
        )

    def read(self) -> DataFrame:
        """Read the current contents of the cache."""
        return read_or_empty(self._spark, self._path, SCHEMA)

    def additions(self) -> DataFrame:
        """Return the ``count`` of embeddings added per ``modality`` and ``run``."""
        return self.read().groupBy("modality", "run").count()

    def usage(self, encoders: Sequence[Encoder]) -> DataFrame:
        """Report storage usage per ``modality`` and ``encoder``, flagging any encoder not in ``encoders`` as stale."""
        by_encoder = self.read().groupBy("modality", "encoder")
        totals = by_encoder.agg(
            expr("max(size(embedding)) AS width"),
            expr("count(*) AS n_embeddings"),
            expr("sum(4 * size(embedding)) AS n_bytes"),
            expr("min(run) AS first_run"),
            expr("max(run) AS last_run"),
        )
        return totals.withColumn("is_stale", ~_matches_encoders(encoders))

    def compact(self, output: str, encoders: Sequence[Encoder]) -> "EmbeddingCache":
        """Compact the embeddings of ``encoders`` into a new cache at ``output``, sorted by input digest.

        Each run writes its own small files, so all rows are reassigned to a single run, this cache's next one. The old
        cache is left unchanged for the caller to delete once no job reads it.
        """
        if storage.exists(self._spark, output):
            raise FileExistsError(
                f"{output} exists already; a store is compacted only into a new folder"
            )
        for encoder in {encoder.digest: encoder for encoder in encoders}.values():
            rows = self.read().filter(_matches_encoders([encoder]))
            partitioned = rows.repartitionByRange(
                task_count(rows, 4 * encoder.width * rows.count(), 1), "input_digest"
            )
            _append(
                partitioned.sortWithinPartitions("input_digest"),
                output,
                encoder,
                self.run,
            )
        return EmbeddingCache(self._spark, output, self.run + 1)

    def with_vectors(
        self,
        listings: DataFrame,
        files: DataFrame,
        text: TextEncoder | None,
        image: ImageEncoder | None,
        items: DataFrame | None = None,
    ) -> DataFrame:
        """For each given encoder, add ``<modality>_vector`` and the ``<modality>_run`` that cached it.

        ``listings`` must have ``id``, ``item_id`` and, for a text encoder, ``text``. Cache misses are encoded and
        written eagerly, then all vectors are read from the cache. See :func:`describe_photos` for ``items``.
        """
        if text:
            listings = listings.withColumn(
                "text_digest", text.input_digest(col("text"))
            )
        if image:
            listings = photos.describe_photos(
                listings, files, photos.image_digest(), items
            ).drop("status", "image_ok")
        keyed = materialize(listings, "inputs")

        def encode_texts(misses: DataFrame, n_misses: int) -> DataFrame:
            uncached = lookup(
                keyed, misses.select("text_digest"), "text_digest", "left_semi"
            )
            texts = uncached.select("text_digest", "text").dropDuplicates(
                ["text_digest"]
            )
            partitioned = texts.repartition(
                max(get_core_count(texts), math.ceil(n_misses / TEXTS_PER_TASK))
            )
            return partitioned.select("text_digest", text.encode(col("text")))

        def encode_photos(misses: DataFrame, _: int) -> DataFrame:
            uncached = misses.selectExpr("image_digest", "item_id", "item_id AS id")
            return photos.describe_photos(uncached, files, image.description).select(
                "image_digest", "image_vector"
            )

        joined = keyed.drop("text")
        for encoder, encode in ((text, encode_texts), (image, encode_photos)):
            if encoder:
                key = f"{encoder.modality}_digest"
                inputs = keyed.groupBy(key).agg(
                    count("*").alias("count"), F.min("item_id").alias("item_id")
                )
                inputs = materialize(inputs, "distinct-inputs")
                broadcast_keys = inputs if fits_broadcast(inputs) else None
                self._add(
                    encoder,
                    inputs.join(
                        self._entries(encoder, broadcast_keys), key, "left_anti"
                    ),
                    encode,
                )
                n_bytes = (
                    None
                    if broadcast_keys is None
                    else 4 * encoder.width * broadcast_keys.count()
                )
                entries = self._entries(encoder, broadcast_keys)
                candidates = (
                    approximate_semi_join(entries, inputs, key)
                    if broadcast_keys is None
                    else entries
                )
                joined = lookup(
                    joined, candidates, key, table_bytes=n_bytes, counts=inputs
                ).drop(key)
        return joined

    def _add(
        self,
        encoder: Encoder,
        misses: DataFrame,
        encode: Callable[[DataFrame, int], DataFrame],
    ) -> None:
        misses = materialize(misses, "lacking")
        n_misses = misses.count()
        logger.info(
            "Run %d encodes %d new %s inputs", self.run, n_misses, encoder.modality
        )
        if n_misses:
            _append(
                encode(misses, n_misses).toDF("input_digest", "embedding"),
                self._path,
                encoder,
                self.run,
            )

    def _entries(self, encoder: Encoder, broadcast_keys: DataFrame | None) -> DataFrame:
        """Return the encoder's entries. If given, ``broadcast_keys`` filters them without shuffling the cache."""
        key, *value_columns = [
            f"{encoder.modality}_{name}" for name in ("digest", "vector", "run")
        ]
        entries = (
            self.read()
            .filter(_matches_encoders([encoder]))
            .select("input_digest", "embedding", "run")
            .toDF(key, *value_columns)
        )
        return (
            entries
            if broadcast_keys is None
            else entries.join(broadcast(broadcast_keys.select(key)), key, "left_semi")
        )


def _matches_encoders(encoders: Sequence[Encoder]) -> Column:
    return col("encoder").isin([encoder.digest for encoder in encoders])


def _append(df: DataFrame, path: str, encoder: Encoder, run: int) -> None:
    partition_path = (
        f"{path}/modality={encoder.modality}/encoder={encoder.digest}/run={run}"
    )
    entries = df.select("input_digest", col("embedding").cast("array<float>"))
    entries.write.parquet(partition_path, "append", compression="zstd")
