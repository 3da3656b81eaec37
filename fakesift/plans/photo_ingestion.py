"""Photo ingestion into one bucketed table, which downstream jobs read far faster than millions of small files."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, concat_ws, count_if, expr, lit

from fakesift.functions.file_names import stem
from fakesift.functions.png_headers import is_interlaced_or_non_8bit_png
from fakesift.operators.partitioning import lookup, materialize_for_size_estimate
from fakesift.operators.photos import decoder_input, file_status, pixel_digest
from fakesift.sources import storage
from fakesift.sources.photo_folders import PhotoFolders, estimate_read_tasks
from fakesift.sources.photo_store import PhotoStore
from fakesift.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_LOGGED_FILE_NAMES = 20


def ingest_photos(
    folders: PhotoFolders, output: str, n_buckets: int | None = None
) -> DataFrame:
    """Overwrite ``output`` with a :class:`PhotoStore` holding the raw bytes of every file in ``folders``.

    File names are partitioned by bucket before the files are opened, so most files are read once and never shuffled.
    Interlaced and non-8-bit PNGs are deferred to a second pass and stored with pixels decoded by Spark's image source.
    """
    file_listing = folders.names()
    store = PhotoStore.create(output, file_listing, n_buckets)
    for folder in folders.paths:
        names = file_listing.filter(col("folder") == folder)
        observation = Observation()
        bucketed = store.dealt(names, estimate_read_tasks(names))
        files = folders.with_bytes(bucketed).observe(
            observation, count_if(is_interlaced_or_non_8bit_png()).alias("n_files")
        )
        store.append(files.filter(~is_interlaced_or_non_8bit_png()))
        if observation.get["n_files"]:
            deferred = folders.with_bytes(
                store.dealt(
                    names.join(store.read(), ["folder", "file_name"], "left_anti")
                )
            )
            decoded = folders.with_decoded(materialize(deferred, "unusual"), folder)
            store.append(store.dealt(decoded))
            _warn_unsupported_files(
                decoded.filter("decoded IS NULL")
                if "decoded" in decoded.columns
                else decoded
            )
    return store.read()


def bucket_photos(
    files: DataFrame, output: str, n_buckets: int | None = None
) -> DataFrame:
    """Overwrite ``output`` with a :class:`PhotoStore` of an ``image_files`` table to avoid later photo shuffles."""
    storage.require_not_input_path(files, output)
    store = PhotoStore.create(
        output, files.selectExpr("bigint(length(file_bytes)) AS n_bytes"), n_buckets
    )
    for (folder,) in files.select("folder").distinct().collect():
        store.append(store.dealt(files.filter(col("folder").eqNullSafe(folder))))
    return store.read()


def photo_inventory(files: DataFrame, listings: Mapping[str, DataFrame]) -> DataFrame:
    """Return each file's size, its dimensions and pixel digest if ``is_png``, and its listing count within its folder.

    PNGs are detected by content only, and listings are matched by file name only. Decoding failures are logged.
    """
    digests = files.select(
        "*",
        stem("file_name").alias("stem"),
        pixel_digest().of(decoder_input(files)).alias("photo"),
    )
    decoded = digests.withColumn(
        "status", file_status(col("photo.image_ok"))
    ).selectExpr(
        *(
            "folder",
            "file_name",
            "stem",
            "bigint(zeroifnull(length(file_bytes))) AS n_bytes",
        ),
        "photo.image_ok AS is_png",
        *[
            f"if(photo.image_ok, photo.{field}, NULL) AS {field}"
            for field in ("height", "width", "pixels_md5")
        ],
        "status",
    )
    decoded = materialize(decoded, "photos")
    for folder, status, count in sorted(
        decoded.filter("NOT is_png").groupBy("folder", "status").count().collect()
    ):
        logger.warning(
            "%d files of the %s folder are %s and cannot be loaded",
            count,
            folder,
            status,
        )
    return with_listing_counts(decoded.drop("status"), listings, spread_by="file_name")


def with_listing_counts(
    stems: DataFrame, listings: Mapping[str, DataFrame], spread_by: str = "stem"
) -> DataFrame:
    """Add ``n_listings``, the number of listings for each row's ``folder`` whose ``item_id`` matches its ``stem``."""
    key_dfs = [
        df.select(array(lit(folder), expr("string(item_id)")))
        for folder, df in listings.items()
    ]
    key_counts = materialize_for_size_estimate(
        reduce(DataFrame.union, key_dfs).toDF("key").groupBy("key").count()
    )
    joined = lookup(
        stems.withColumn("key", array("folder", "stem")),
        key_counts,
        "key",
        spread_by=spread_by,
    )
    return joined.selectExpr("* EXCEPT (key, count)", "zeroifnull(count) AS n_listings")


def _warn_unsupported_files(unsupported: DataFrame) -> None:
    if (
        rows := unsupported.select(concat_ws("/", "folder", "file_name"))
        .sort("file_name")
        .take(MAX_LOGGED_FILE_NAMES)
    ):
        logger.warning(
            "Some PNGs are sound but of an unsupported kind, first %s",
            ", ".join(name for (name,) in rows),
        )
