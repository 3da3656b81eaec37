"""Decode listing photos into pixels, model tensors and compact features.

Photos are by far the largest input. Outputs smaller than a photo are computed once per referenced file, and only
the result is joined to the listings (:func:`describe_photos`). Outputs larger than a photo, such as full tensors,
are built after the join (:func:`with_photo_bytes`) in small batches, as are thumbnail embeddings. Photos read
from a bucketed store are never shuffled.
"""

import base64
import hashlib
import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    endswith,
    expr,
    from_json,
    inline,
    isnotnull,
    length,
    lit,
    when,
    zeroifnull,
)

from fakesift.functions.file_names import PHOTO_EXTENSION
from fakesift.functions.png_headers import is_interlaced_or_non_8bit_png
from fakesift.kernels import tensors
from fakesift.kernels.arrays import from_matrix
from fakesift.kernels.tensors import TensorSpec
from fakesift.operators.partitioning import (
    get_core_count,
    estimate_size_bytes,
    fits_broadcast,
    round_up_to_full_waves,
    lookup,
    lookup_in_buckets,
    spread,
    task_count,
)
from fakesift.operators.photo_files import is_bucketed, item_counts, item_photos
from fakesift.sources.frames import ddl_to_arrow_schema
from fakesift.sources.scratch import new_scratch_path, store_table

logger = logging.getLogger(__name__)

# ImageNet RGB statistics, used to normalize the input of pretrained image models.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_DEVIATIONS = (0.229, 0.224, 0.225)
MODEL_INPUT = TensorSpec(384, CHANNEL_MEANS, CHANNEL_DEVIATIONS)
SERVING_INPUT = TensorSpec(200)
PLACEHOLDER_SIDE = 384
GRID_CELLS = 4

_SIZE_SCHEMA = "image_ok boolean, height int, width int"
SUMMARY_FIELDS = ("channel_means", "channel_mean_squares", "probe")
SUMMARY_SCHEMA = "image_ok boolean, " + ", ".join(
    f"{name} array<double>" for name in SUMMARY_FIELDS
)
# Number of full tensors per Arrow batch sent from Python to the JVM, about 7 MB.
TENSORS_PER_BATCH = 4
# Descriptors of at least this size may be larger than their photos, so compare sizes before shuffling either.
WIDE_DESCRIPTOR_BYTES = 1 << 10
# Reasons for falling back to the black placeholder: no PNG, a corrupt PNG, or a valid PNG in an unsupported format.
FAILURE_STATUSES = ("missing", "unreadable", "unsupported")


@dataclass(frozen=True)
class PhotoDescriptor:
    """A per-photo computation: a struct ``schema`` and a function that maps a batch of files to such structs.

    For a null file, ``describe`` must return the values of the black placeholder image.
    """

    schema: str
    describe: Callable[[pa.Array], pa.Array]

    def of(self, file_bytes: Column | str = "file_bytes") -> Column:
        """Compute the descriptor for each file in a binary column or a :func:`decoder_input` column."""
        return arrow_udf(self.describe, self.schema)(file_bytes)

    def once_per(self, key: Column, file_bytes: Column) -> Column:
        """Like :meth:`of`, but computed once per ``key`` in each batch. Rows with equal keys must share a file."""
        describe = self.describe

        @arrow_udf(self.schema)
        def describe_distinct(keys: pa.Array, files: pa.Array) -> pa.Array:
            codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
            _, first_indices, inverse_indices = np.unique(
                codes, return_index=True, return_inverse=True
            )
            return describe(files.take(first_indices)).take(inverse_indices)

        return describe_distinct(key, file_bytes)

    @cached_property
    def of_black(self) -> pa.Array:
        """The placeholder descriptor for listings without a photo. Every photo's descriptor has the same size."""
        return self.describe(pa.nulls(1, pa.binary()))

    def black_literal(self) -> Column:
        """Return :attr:`of_black` as a literal column."""
        json_text = json.dumps(
            self.of_black[0].as_py(),
            default=lambda content: base64.b64encode(content).decode(),
        )
        return from_json(lit(json_text), self.schema)


class PhotoFailureCounter:
    """Counts rows per ``status`` in :data:`FAILURE_STATUSES` during a write, and logs the counts."""

    def __init__(
        self,
        message: str = "The photo of %d listings is %s and was replaced by black; see %s",
    ):
        self._message = message
        self._observation = Observation()

    def counted(self, df: DataFrame, condition: Column | bool = True) -> DataFrame:
        """Attach the failure metrics to ``df`` before it is written. Only rows matching ``condition`` are counted."""
        counts = [
            count_if((col("status") == status) & condition).alias(status)
            for status in FAILURE_STATUSES
        ]
        return df.observe(self._observation, *counts)

    def report(self, path: str) -> None:
        """Log the counts. Call this after the rows have been written to ``path``."""
        for status, count in self._observation.get.items():
            if count:
                logger.warning(self._message, count, status, path)


def decoder_input(files: DataFrame) -> Column:
    """Return the decoder's input column: ``file_bytes``, plus the ``decoded`` pixels from ingestion if present."""
    return (
        F.struct("file_bytes", "decoded")
        if "decoded" in files.columns
        else col("file_bytes")
    )


def file_status(is_decoded: Column) -> Column:
    """Return the decode status of a row with ``file_bytes``: ok, unreadable or unsupported."""
    return (
        when(is_decoded, "ok")
        .when(is_interlaced_or_non_8bit_png(), "unsupported")
        .otherwise("unreadable")
    )


def pixel_digest() -> PhotoDescriptor:
    """Build a descriptor with ``image_ok``, the image size, per-channel sums and the MD5 of the RGB bytes."""
    schema = f"{_SIZE_SCHEMA}, red_sum bigint, green_sum bigint, blue_sum bigint, pixels_md5 string"
    struct = pa.struct(ddl_to_arrow_schema(schema))

    def digest(is_ok: bool, pixels: np.ndarray) -> tuple:
        pixels = np.ascontiguousarray(pixels)
        channel_sums = np.einsum("hwc->c", pixels, dtype=np.int64).tolist()
        return (
            is_ok,
            *pixels.shape[:2],
            *channel_sums,
            hashlib.md5(pixels, usedforsecurity=False).hexdigest(),
        )

    def digest_pixels(files: pa.Array) -> pa.Array:
        placeholder = digest(
            False, np.zeros((PLACEHOLDER_SIDE, PLACEHOLDER_SIDE, 3), np.uint8)
        )
        return pa.array(
            [
                digest(True, pixels) if is_ok else placeholder
                for is_ok, pixels in tensors.load(files)
            ],
            struct,
        )

    return PhotoDescriptor(schema, digest_pixels)


def image_digest() -> PhotoDescriptor:
    """Build a descriptor with ``image_ok`` and ``image_digest``, a hash of size and pixels that ignores encoding."""
    schema = "image_ok boolean, image_digest binary"
    struct = pa.struct(ddl_to_arrow_schema(schema))

    def digest(pixels: np.ndarray) -> bytes:
        return hashlib.sha256(b"%d %d " % pixels.shape[:2] + pixels.tobytes()).digest()

    def digest_images(files: pa.Array) -> pa.Array:
        placeholder = digest(
            np.zeros((PLACEHOLDER_SIDE, PLACEHOLDER_SIDE, 3), np.uint8)
        )
        return pa.array(
            [
                (is_ok, digest(pixels) if is_ok else placeholder)
                for is_ok, pixels in tensors.load(files)
            ],
            struct,
        )

    return PhotoDescriptor(schema, digest_images)


def tensor_summary(spec: TensorSpec = MODEL_INPUT) -> PhotoDescriptor:
    """Build a descriptor with ``image_ok`` and each tensor channel's mean, mean square and one probe value."""

    def summarize_photos(files: pa.Array) -> pa.Array:
        summaries = [
            (is_ok, tensors.summarize_tensor(spec.tensor(pixels)))
            for is_ok, pixels in tensors.load(files)
        ]
        return tensors.to_flagged_vectors(summaries, SUMMARY_FIELDS, 3)

    return PhotoDescriptor(SUMMARY_SCHEMA, summarize_photos)


def grid_features(
    spec: TensorSpec = MODEL_INPUT, cells: int = GRID_CELLS
) -> PhotoDescriptor:
    """Build a descriptor with ``image_ok`` and ``image_vector``, the average-pooled tensor flattened in CHW order."""

    def pool_photos(files: pa.Array) -> pa.Array:
        ok_flags = np.empty(len(files), bool)
        means = np.empty((len(files), 3, cells, cells))
        for i, (is_ok, pixels) in enumerate(tensors.load(files)):
            ok_flags[i], means[i] = is_ok, spec.raw_grid_means(pixels, cells)
        vectors = from_matrix(spec.normalize(means).reshape(len(files), 3 * cells**2))
        return pa.StructArray.from_arrays(
            [ok_flags, vectors], ["image_ok", "image_vector"]
        )

    return PhotoDescriptor("image_ok boolean, image_vector array<double>", pool_photos)


def describe_photos(
    listings: DataFrame,
    files: DataFrame,
    description: PhotoDescriptor,
    items: DataFrame | None = None,
) -> DataFrame:
    """Add the ``description`` fields for each listing's photo, plus a ``status``: ok or the failure reason.

    Only photos referenced by a listing are decoded. If ``listings`` is expensive to compute, pass ``items``: the
    :func:`item_counts` of the raw listings it is derived from.
    """
    items = item_counts(listings) if items is None else items
    n_bytes = files.count() * description.of_black.nbytes
    if (
        description.of_black.nbytes >= WIDE_DESCRIPTOR_BYTES
        and _is_cheaper_to_shuffle_files(files, n_bytes)
    ):
        return _describe_after_join(listings, files, description, items, n_bytes)
    if is_bucketed(files):
        build_side = items if fits_broadcast(items) else items.hint("shuffle_hash")
        used_photos = item_photos(files).join(build_side, "item_id", "left_semi")
    else:
        used_photos = spread(item_photos(files)).join(items, "item_id", "left_semi")
    descriptors = used_photos.withColumn(
        "_photo", description.of(decoder_input(used_photos))
    )
    descriptors = descriptors.select(
        "item_id", "_photo", file_status(col("_photo.image_ok")).alias("_status")
    )
    joined = lookup(listings, descriptors, "item_id", table_bytes=n_bytes, counts=items)
    filled_columns = {
        "status": coalesce("_status", lit("missing")),
        "_photo": coalesce("_photo", description.black_literal()),
    }
    return joined.withColumns(filled_columns).selectExpr(
        "* EXCEPT (_photo, _status)", "_photo.*"
    )


def describe_readable_files(
    files: DataFrame, description: PhotoDescriptor
) -> DataFrame:
    """Return every decodable ``.png`` file with its ``description`` fields, whether or not a listing references it."""
    candidates = spread(files.filter(endswith("file_name", lit(PHOTO_EXTENSION))))
    # Emit the fields from a generator so that filtering on them does not make Spark decode each file twice.
    return candidates.select(
        "*", inline(array(description.of(decoder_input(files))))
    ).filter("image_ok")


def with_photo_bytes(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Add the compressed ``file_bytes`` of each listing's photo and ``has_file``; both are null without a photo."""
    content_columns = [
        name for name in ("file_bytes", "decoded") if name in files.columns
    ]
    photo_size = _photo_size_bytes(files)
    photos = item_photos(files).selectExpr(
        "item_id", *content_columns, "true AS has_file"
    )
    if is_bucketed(files):
        return lookup_in_buckets(listings, photos, "item_id", photo_size)
    # Parquet stores duplicate photos only once, so measure a seemingly small table before broadcasting it.
    n_bytes = (
        photos.agg(F.sum(photo_size)).first()[0] if fits_broadcast(photos) else None
    )
    n_tasks = round_up_to_full_waves(
        files, max(task_count(files), 2 * get_core_count(files))
    )
    return lookup(listings, photos, "item_id", table_bytes=n_bytes, n_tasks=n_tasks)


def rgb_pixels(file_bytes: Column | str = "file_bytes") -> Column:
    """Decode each file to a struct of ``image_ok``, ``height``, ``width`` and RGB ``pixels`` bytes, top row first."""
    schema = f"{_SIZE_SCHEMA}, pixels binary"
    struct = pa.struct(ddl_to_arrow_schema(schema))

    @arrow_udf(schema)
    def decode_photos(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        placeholder = (
            False,
            PLACEHOLDER_SIDE,
            PLACEHOLDER_SIDE,
            bytes(3 * PLACEHOLDER_SIDE**2),
        )
        for files in batches:
            for chunk in batched(tensors.load(files), TENSORS_PER_BATCH):
                rows = [
                    (
                        (True, *pixels.shape[:2], pixels.tobytes())
                        if is_ok
                        else placeholder
                    )
                    for is_ok, pixels in chunk
                ]
                yield pa.array(rows, struct)

    return decode_photos(file_bytes)


def image_tensor(
    file_bytes: Column | str = "file_bytes", spec: TensorSpec = MODEL_INPUT
) -> Column:
    """Return the photo's full tensor, flattened channels first. Spark computes it only if the column is used."""

    @arrow_udf("array<float>")
    def build_tensors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for files in batches:
            for chunk in batched(tensors.load(files), TENSORS_PER_BATCH):
                yield from_matrix(
                    np.stack([spec.tensor(pixels).ravel() for _, pixels in chunk])
                )

    return build_tensors(file_bytes)


def report_failed_photos(
    df: DataFrame, path: str | None = None, condition: Column | bool = True
) -> DataFrame:
    """Write rows that have a photo ``status``, log the failure counts by reason, and return the stored table."""
    path = path or new_scratch_path(df.sparkSession, "photos")
    failure_counter = PhotoFailureCounter()
    stored = store_table(failure_counter.counted(df, condition), path)
    failure_counter.report(path)
    return stored


def _photo_size_bytes(files: DataFrame) -> Column:
    file_size = expr("bigint(length(file_bytes))")
    return (
        file_size + zeroifnull(length("decoded.data"))
        if "decoded" in files.columns
        else file_size
    )


def _is_cheaper_to_shuffle_files(files: DataFrame, n_bytes: int) -> bool:
    """Return whether descriptors totalling ``n_bytes`` would require a shuffle and are larger than ``files``."""
    if (
        is_bucketed(files)
        or fits_broadcast(files, n_bytes)
        or estimate_size_bytes(files) >= n_bytes
    ):
        return False
    # A directory listing provides the sizes without opening any files.
    photo_size = (
        col("n_bytes") if "n_bytes" in files.columns else _photo_size_bytes(files)
    )
    return files.agg(zeroifnull(F.sum(photo_size))).first()[0] < n_bytes


def _describe_after_join(
    listings: DataFrame,
    files: DataFrame,
    description: PhotoDescriptor,
    items: DataFrame,
    n_bytes: int,
) -> DataFrame:
    """Compute descriptors after the sort-merge join, where an item's listings are adjacent and share one result."""
    contents = item_photos(files).select(
        "item_id",
        decoder_input(files).alias("_content"),
        file_status(lit(False)).alias("_failure"),
    )
    n_tasks = round_up_to_full_waves(
        files, task_count(files, n_bytes, 2 * get_core_count(files))
    )
    joined = lookup(
        listings,
        contents,
        "item_id",
        table_bytes=n_bytes,
        counts=items,
        n_tasks=n_tasks,
    )
    photo = description.once_per(
        when(isnotnull("_failure"), col("item_id")), col("_content")
    )
    status = "if(_photo.image_ok, 'ok', coalesce(_failure, 'missing')) AS status"
    return joined.withColumn("_photo", photo).selectExpr(
        "* EXCEPT (_photo, _content, _failure)", status, "_photo.*"
    )
