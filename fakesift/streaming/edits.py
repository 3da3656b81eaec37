"""Streaming jobs that consume the feed of new and edited listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fakesift.functions.signals import KEYWORDS
from fakesift.operators.encoding import ENCODED_COLUMNS
from fakesift.operators.features import PRICE_RATIO
from fakesift.operators.partitioning import lookup, spread
from fakesift.operators.photo_files import (
    item_counts,
    item_photos,
    filter_photos_for_listings,
)
from fakesift.operators.versions import newest_versions
from fakesift.plans.catalog import Catalog
from fakesift.plans.preprocessing import KeyStatistics
from fakesift.plans.scoring import Scorer
from fakesift.schema import to_ddl
from fakesift.sources.increments import BUCKETS
from fakesift.sources.scratch import materialize
from fakesift.streaming.job import StreamJob, deduplicate_stream

MAX_PHOTO_WAIT_SECONDS = 24 * 60 * 60


class EditEvidence(StreamJob):
    """Appends evidence features for each deduplicated edit, using the :class:`KeyStatistics` saved at ``state``."""

    def __init__(self, catalog: Catalog, folder: str, state: str):
        super().__init__(catalog, folder)
        self._statistics = KeyStatistics.load(catalog.spark, state)
        column_types = {
            **dict.fromkeys(["update_id", "id"], "bigint"),
            **dict.fromkeys([PRICE_RATIO, "brand_in_name_score"], "double"),
            **dict.fromkeys(KEYWORDS, "int"),
            **dict.fromkeys(ENCODED_COLUMNS, "double"),
        }
        self.evidence = self.table("evidence", to_ddl(column_types))

    def source(self) -> DataFrame:
        return deduplicate_stream(
            self.catalog.table("listing_updates", streaming=True), "update_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Lookups may scan the edits more than once, so materialize them to avoid reloading the state store each time.
        edits_df = materialize(batch_df, "edits")
        self.evidence.write(
            self._statistics.transform(edits_df, self.catalog.cleaner), batch_id
        )

    def result(self) -> DataFrame:
        """Return one evidence row per update message."""
        return self.evidence.read()


class EditVerdicts(StreamJob):
    """Scores each listing's latest version with a saved model. Late older versions never override newer ones."""

    def __init__(self, catalog: Catalog, folder: str, scorer: Scorer):
        super().__init__(catalog, folder)
        self._scorer = scorer
        schema = "id bigint, update_id bigint, updated_at timestamp, logit double, probability double, is_counterfeit int"
        self.verdicts = self.table("verdicts", schema, newest_versions)

    def source(self) -> DataFrame:
        return self.catalog.table("listing_updates", streaming=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        edits_df = materialize(newest_versions(batch_df), "edits")
        features_df = self._scorer.preprocessor.transform(
            spread(edits_df), self.catalog.cleaner
        )
        photos_df = filter_photos_for_listings(edits_df, self.catalog.photos("test"))
        scored_df = self._scorer.score(
            features_df,
            photos_df,
            "id",
            "update_id",
            "updated_at",
            items=item_counts(edits_df),
        )
        self.verdicts.write(scored_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest prediction for each listing."""
        return self.verdicts.read().drop("updated_at")


class PhotoReadiness(StreamJob):
    """Matches edits with photos by event time, regardless of delivery order.

    An edit without a photo is stored as timed out, then updated if a photo timestamped within the timeout arrives
    later. The join uses stored tables because a stream-stream join would be skewed, sending all edits for a product
    to one task. New photos are joined only to waiting edits, and only the buckets for their products are read.
    """

    _EDIT = ("update_id", "id", "item_id", "updated_at")

    def __init__(self, catalog: Catalog, folder: str, n_buckets: int = BUCKETS):
        super().__init__(catalog, folder, n_buckets)
        arrival_schema = "item_id bigint, modified_at timestamp"
        self.arrivals = self.table(
            "photo_arrivals", arrival_schema, self._first_arrivals, bucket_key="item_id"
        )
        edit_schema = (
            "update_id bigint, id bigint, item_id bigint, updated_at timestamp"
        )
        self.waiting = self.table("waiting", edit_schema, bucket_key="item_id")
        outcome_schema = (
            f"{edit_schema}, modified_at timestamp, status string, wait_seconds bigint"
        )
        self.outcomes = self.table("outcomes", outcome_schema, self._outcomes)

    def source(self) -> DataFrame:
        edits_df = self.catalog.table("listing_updates", streaming=True).select(
            *self._EDIT
        )
        photos_df = item_photos(self.catalog.photos("test", streaming=True)).select(
            "item_id", "modified_at"
        )
        return edits_df.unionByName(photos_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_photos_df = materialize(
            self._first_arrivals(batch_df.filter("update_id IS NULL")), "photos"
        )
        new_edits_df = materialize(
            batch_df.filter("update_id IS NOT NULL").select(*self._EDIT).distinct(),
            "edits",
        )
        self.arrivals.write(new_photos_df, batch_id)

        known_photos_df = self.arrivals.read_keys(
            new_edits_df.select("item_id").distinct()
        )
        joined_df = materialize(
            lookup(new_edits_df, known_photos_df, "item_id", spread_by="update_id"),
            "matched",
        )
        waiting_df = materialize(
            self.waiting.read_keys(new_photos_df.select("item_id"), before=batch_id),
            "waiting",
        )
        resolved_df = lookup(
            waiting_df, new_photos_df, "item_id", "inner", spread_by="update_id"
        )
        self.waiting.write(
            joined_df.filter("(modified_at <= updated_at) IS NOT TRUE"), batch_id
        )
        self.outcomes.write(joined_df.unionByName(resolved_df), batch_id)

    def result(self) -> DataFrame:
        """Return the ``status`` (ready, waited or timed_out) and ``wait_seconds`` for each update message."""
        return self.outcomes.read().select("update_id", "id", "status", "wait_seconds")

    @staticmethod
    def _first_arrivals(photos_df: DataFrame) -> DataFrame:
        return photos_df.groupBy("item_id").agg(expr("min(modified_at) AS modified_at"))

    @classmethod
    def _outcomes(cls, matches_df: DataFrame) -> DataFrame:
        wait_us = "unix_micros(modified_at) - unix_micros(updated_at)"
        is_on_time = f"{wait_us} <= {MAX_PHOTO_WAIT_SECONDS * 10**6}"
        return (
            matches_df.groupBy(*cls._EDIT)
            .agg(expr("min(modified_at) AS modified_at"))
            .selectExpr(
                "*",
                f"CASE WHEN {wait_us} <= 0 THEN 'ready' WHEN {is_on_time} THEN 'waited' ELSE 'timed_out' END AS status",
                f"IF({is_on_time}, greatest({wait_us}, 0) DIV 1000000, NULL) AS wait_seconds",
            )
        )
