"""Match listings to photo files by file name, without reading file contents."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, endswith, lit

from fakesift.functions.file_names import (
    PHOTO_EXTENSION,
    parse_item_id,
    parse_photo_item_id,
    stem,
)
from fakesift.operators.partitioning import (
    fits_broadcast,
    lookup,
    materialize_for_size_estimate,
    semi_join,
    spread,
)
from fakesift.schema import quoted
from fakesift.sources.frames import collect_if_small
from fakesift.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_NAMES_IN_FILTER = 10_000
ROW_COUNTS = {
    "rows_before": "count(*)",
    "rows_removed": "count_if(_has_png IS NULL)",
    "rows_after": "count(_has_png)",
    "kept_without_png": "count_if(NOT _has_png)",
}


def file_stems(files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``stem`` with its file count and whether it has the PNG that the loader expects."""
    has_png = F.expr(
        f"bool_or(file_name = concat(stem, '{PHOTO_EXTENSION}')) AS has_png"
    )
    return (
        files.withColumn("stem", stem("file_name"))
        .groupBy(*by, "stem")
        .agg(F.expr("count(*) AS n_files"), has_png)
    )


def filter_listings_with_photos(
    listings: DataFrame, files: DataFrame, strict: bool = False, balance: bool = False
) -> DataFrame:
    """Return the listings whose item has a file with any extension.

    An empty folder usually indicates a wrong path, so this keeps all listings and logs a warning, or raises if
    ``strict``. ``balance`` repartitions the result across all cores, unless the join already shuffles it.
    """
    if _is_folder_missing_or_empty(files, strict):
        return spread(listings) if balance else listings
    items = _get_item_ids_with_files(files)
    matched_df = lookup(
        spread(listings) if balance and fits_broadcast(items) else listings,
        items,
        "item_id",
        "left_semi",
    )
    return matched_df.selectExpr(*map(quoted, listings.columns))


class PhotoFilter:
    """A variant of :func:`filter_listings_with_photos` that records row count metrics as the job reads ``kept``."""

    def __init__(self, listings: DataFrame, files: DataFrame):
        self._listings = listings
        self._files = files
        self._observation = Observation()
        if _is_folder_missing_or_empty(files):
            flagged_df = spread(listings).withColumn("_has_png", lit(False))
        else:
            has_png = bool_or(endswith("file_name", lit(PHOTO_EXTENSION))).alias(
                "_has_png"
            )
            items = materialize(
                files.groupBy(parse_item_id("file_name").alias("item_id")).agg(has_png),
                "items",
            )
            flagged_df = lookup(
                spread(listings) if fits_broadcast(items) else listings,
                items,
                "item_id",
            )
        count_exprs = [F.expr(f"{expr} AS {name}") for name, expr in ROW_COUNTS.items()]
        observed_df = flagged_df.observe(self._observation, *count_exprs)
        self.kept = observed_df.filter("_has_png IS NOT NULL").selectExpr(
            *map(quoted, listings.columns)
        )

    def row_counts(self, n_kept: int) -> dict[str, int]:
        """Return the :data:`ROW_COUNTS` metrics. Call this after the job has processed its ``n_kept`` rows.

        Spark reports no observed metrics for an empty result and double-counts rows recomputed after executor loss.
        Only in those cases are the counts computed in a separate pass.
        """
        if n_kept and (metrics := self._observation.get)["rows_after"] == n_kept:
            return metrics
        return (
            audit_photo_filter(self._listings, self._files)
            .select(*ROW_COUNTS)
            .first()
            .asDict()
        )


def filter_listings_without_photos(listings: DataFrame, files: DataFrame) -> DataFrame:
    """The listings that :func:`keep_photographed` removes, and so none if the folder is absent or empty."""
    if files.select("file_name").isEmpty():
        return listings.limit(0)
    return lookup(listings, _get_item_ids_with_files(files), "item_id", how="left_anti")


def item_counts(listings: DataFrame) -> DataFrame:
    """Return the ``count`` of listings per ``item_id``, used to identify required photos and hot keys."""
    return materialize_for_size_estimate(listings.groupBy("item_id").count())


def audit_photo_filter(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize :func:`filter_listings_with_photos` in one row: listings dropped or kept without a PNG, and orphan files."""
    combined_df = listings.selectExpr(
        "item_id", "1 AS listings", "0 AS files", "false AS has_png"
    ).union(
        files.select(
            parse_item_id("file_name"),
            lit(0),
            lit(1),
            endswith("file_name", lit(PHOTO_EXTENSION)),
        )
    )
    items = combined_df.groupBy("item_id").agg(
        F.expr("sum(listings) AS listings"),
        F.expr("sum(files) AS files"),
        F.expr("bool_or(has_png) AS has_png"),
    )
    sum_exprs = {
        "rows_before": "listings",
        "without_file": "IF(files = 0, listings, 0)",
        "without_png": "IF(has_png, 0, listings)",
        "n_files": "files",
        "orphan_files": "IF(listings = 0, files, 0)",
    }
    totals_df = items.agg(
        *[
            F.expr(f"zeroifnull(sum({expr})) AS {name}")
            for name, expr in sum_exprs.items()
        ]
    )
    return totals_df.selectExpr(
        "rows_before",
        "IF(n_files = 0, 0, without_file) AS rows_removed",
        "rows_before - rows_removed AS rows_after",
        "without_png - rows_removed AS kept_without_png",
        "n_files",
        "orphan_files",
    )


def filter_photos_for_listings(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return the photo files for ``listings``, to avoid decoding a whole folder for a few listings.

    A short list of file names is pushed down to the scan as a filter, so other files need not be read.
    """
    names_df = listings.selectExpr(
        f"concat(bigint(item_id), '{PHOTO_EXTENSION}') AS file_name"
    )
    collected_names = collect_if_small(names_df.distinct(), MAX_NAMES_IN_FILTER)
    if not collected_names:
        return semi_join(files, names_df, "file_name", spread_by="modified_at")
    return files.filter(
        f"file_name IN ({', '.join(map(repr, collected_names['file_name'].to_pylist()))})"
    )


def item_photos(files: DataFrame) -> DataFrame:
    """Return files named exactly ``<item_id>.png`` (at most one per item), replacing ``file_name`` with ``item_id``."""
    keyed_df = (
        files
        if is_bucketed(files)
        else files.withColumn("item_id", parse_photo_item_id("file_name"))
    )
    return keyed_df.filter("item_id IS NOT NULL").drop("file_name")


def is_bucketed(files: DataFrame) -> bool:
    """Return whether ``files`` comes from a photo store, which is bucketed by ``item_id``."""
    return "item_id" in files.columns


def _is_folder_missing_or_empty(files: DataFrame, strict: bool = False) -> bool:
    if not files.select("file_name").isEmpty():
        return False
    if strict:
        raise FileNotFoundError("the photo folder is absent or empty")
    logger.warning("The photo folder is absent or empty; keeping every listing")
    return True


def _get_item_ids_with_files(files: DataFrame) -> DataFrame:
    items = files.select(parse_item_id("file_name").alias("item_id"))
    # Duplicates do not affect semi or anti joins, so skip the deduplication shuffle if the IDs can be broadcast.
    return (
        items
        if fits_broadcast(items)
        else materialize_for_size_estimate(items.distinct())
    )
