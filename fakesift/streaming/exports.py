"""Streaming jobs that process labelled CSV exports as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fakesift.operators.encoding import (
    COUNTS_SCHEMA,
    TargetEncoder,
    count_keys,
    sum_counts,
)
from fakesift.operators.validation import (
    accepted_rows,
    prune_validated_records,
    rejected_rows,
    validate,
)
from fakesift.plans.catalog import Catalog
from fakesift.schema import CATEGORY, LABEL, LISTING_TYPES, to_ddl
from fakesift.sources.scratch import cached
from fakesift.streaming.job import StreamJob, deduplicate_stream


class ExportIngest(StreamJob):
    """Appends valid records from each new file to a typed table and quarantines the rest with a rejection reason."""

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog, folder)
        self.listings = self.table(
            "listings", f"file_name string, {to_ddl(LISTING_TYPES)}"
        )
        self.quarantine = self.table(
            "quarantine", "file_name string, reason string, record string"
        )
        self.files = self.table("files", "file_name string")

    def source(self) -> DataFrame:
        return validate(self.catalog.exports(streaming=True))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(prune_validated_records(batch_df)) as validated_df:
            self.listings.write(accepted_rows(validated_df), batch_id)
            self.quarantine.write(rejected_rows(validated_df), batch_id)
            self.files.write(validated_df.select("file_name").distinct(), batch_id)

    def result(self) -> DataFrame:
        """Return the accepted, counterfeit and rejected record counts for each file, including empty files."""
        combined_df = self.files.read()
        record_dfs = [
            self.listings.read().select("file_name", LABEL),
            self.quarantine.read().drop("record"),
        ]
        # A file stream emits no rows for empty files, so get their names from the catalog.
        for df in filter(None, [*record_dfs, self.catalog.export_names()]):
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        return combined_df.groupBy("file_name").agg(
            expr(f"count({LABEL}) AS n_accepted"),
            expr(f"count_if({LABEL} = 1) AS n_counterfeit"),
            expr("count(reason) AS n_rejected"),
        )


class EncoderUpdate(StreamJob):
    """Adds newly labelled records to the target encoder loaded from ``state``. Duplicate records are counted once."""

    def __init__(self, catalog: Catalog, folder: str, state: str):
        super().__init__(catalog, folder)
        self._saved = TargetEncoder.load(catalog.spark, state)
        self.counts = self.table("counts", COUNTS_SCHEMA, sum_counts)

    def source(self) -> DataFrame:
        # Deduplicate on a digest to keep full records out of the state store. Adding zero normalizes -0.0 to 0.0.
        exprs = [
            f"{name} + 0.0D AS {name}" if dtype == "double" else name
            for name, dtype in LISTING_TYPES.items()
        ]
        digest = f"unhex(sha2(to_json(struct({', '.join(exprs)})), 256)) AS digest"
        valid_df = accepted_rows(validate(self.catalog.exports(streaming=True)))
        return deduplicate_stream(
            valid_df.selectExpr(digest, LABEL, "brand_name", "seller_id", CATEGORY),
            "digest",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(count_keys(batch_df), batch_id)

    def encoder(self) -> TargetEncoder:
        """Build an encoder from the saved counts plus all counts streamed so far."""
        counts_df = sum_counts(self._saved.counts.unionByName(self.counts.read()))
        return TargetEncoder.from_counts(counts_df, self._saved.smoothing)

    def result(self) -> DataFrame:
        """Return each key's counts and its smoothed rate under the current prior."""
        return self.encoder().encodings()
