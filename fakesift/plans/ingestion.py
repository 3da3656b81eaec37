"""Listing ingestion: CSV exports, the change feed, and incremental updates to scaler statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fakesift.operators.partitioning import lookup
from fakesift.operators.scaling import STATE_FILE, Scaler
from fakesift.operators.validation import (
    accepted_rows,
    prune_validated_records,
    rejected_rows,
    validate,
)
from fakesift.operators.versions import newest_versions
from fakesift.schema import UNLABELLED_TYPES, to_ddl, require_columns
from fakesift.sources import storage
from fakesift.sources.scratch import cached, read_or_empty, store_table


def ingest_exports(records: DataFrame, output: str) -> DataFrame:
    """Validate CSV records, overwrite ``output/listings`` and ``output/quarantine``, and return the stored listings."""
    with cached(prune_validated_records(validate(records))) as validated:
        store_table(rejected_rows(validated), f"{output}/quarantine")
        return store_table(accepted_rows(validated), f"{output}/listings")


class ListingTable:
    """A merge-on-read table of unlabelled listings, upserted from a change feed with late and duplicate messages.

    Versions are appended to a Parquet table and reads select the latest per id, so the cost of a merge depends only on
    its batch size. Duplicate versions, such as those left by a failed merge, do not affect the result.
    """

    _COLUMNS = {
        **UNLABELLED_TYPES,
        "update_id": "bigint",
        "updated_at": "timestamp",
        "was_loaded": "boolean",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def load(self, listings: DataFrame) -> None:
        """Load the initial snapshot of listings. Any update from the change feed supersedes these rows."""
        require_columns(listings, UNLABELLED_TYPES, "the listing table")
        metadata_exprs = [
            "bigint(NULL) AS update_id",
            "timestamp(NULL) AS updated_at",
            "true AS was_loaded",
        ]
        listings.selectExpr(*UNLABELLED_TYPES, *metadata_exprs).write.parquet(
            self._path, "append"
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Merges are idempotent and can be applied in any order."""
        latest_updates = newest_versions(updates).withColumn("was_loaded", lit(False))
        latest_updates.selectExpr(*self._COLUMNS).write.parquet(self._path, "append")

    def read(self) -> DataFrame:
        """Return current listings with their ``outcome`` (kept, updated or inserted) and latest update id and time."""
        outcome = "CASE WHEN update_id IS NULL THEN 'kept' WHEN was_loaded THEN 'updated' ELSE 'inserted' END"
        return self._newest().selectExpr(
            *UNLABELLED_TYPES, f"{outcome} AS outcome", "update_id", "updated_at"
        )

    def compact(self, path: str) -> "ListingTable":
        """Rewrite the table to a new ``path``, dropping superseded versions."""
        self._newest().write.parquet(path)
        return ListingTable(self._spark, path)

    def _newest(self) -> DataFrame:
        versions = read_or_empty(self._spark, self._path, to_ddl(self._COLUMNS))
        return newest_versions(versions, was_loaded=F.max("was_loaded"))


class RollingScaler:
    """Scaler statistics updated incrementally from new exports, without rescanning earlier listings.

    Each refresh writes a numbered version with a manifest of the files it merged and the cumulative statistics. The
    statistics are written last and commit the version, so an interrupted refresh has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(self, listings: DataFrame) -> Scaler:
        """Fit and save the first version."""
        if self._versions():
            raise FileExistsError(
                f"scaler statistics are already saved at {self._path}"
            )
        Scaler.fit(listings).save(self._spark, self._next_version())
        return self.current()

    def current(self) -> Scaler:
        """Load the latest cumulative statistics."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no scaler statistics are saved at {self._path}")
        return Scaler.load(self._spark, versions[-1])

    def refresh(self, records: DataFrame) -> Scaler:
        """Update the statistics with valid records, skipping file names that were already processed."""
        previous = self.current()
        version = self._next_version()
        manifest_paths = [
            f"{prior_version}/files" for prior_version in self._versions()[1:]
        ]
        if manifest_paths:
            processed_files = self._spark.read.schema("file_name string").parquet(
                *manifest_paths
            )
            records = lookup(
                records,
                processed_files,
                "file_name",
                how="left_anti",
                spread_by="record",
            )
        store_table(records.select("file_name").distinct(), f"{version}/files")
        previous.merge(
            Scaler.fit(accepted_rows(validate(records)), list(previous.moments))
        ).save(self._spark, version)
        return self.current()

    def _versions(self) -> list[str]:
        return [
            f"{self._path}/{name}"
            for name in storage.list_folders_containing(
                self._spark, self._path, STATE_FILE
            )
        ]

    def _next_version(self) -> str:
        return f"{self._path}/{len(self._versions()):08d}"
