"""Queries that read, validate, export and store listing tables."""

from pyspark.sql import DataFrame, SparkSession

from fakesift.operators.narrowing import StoragePlan
from fakesift.operators.partitioning import spread
from fakesift.operators.validation import infer_types, outcome_counts, validate
from fakesift.plans.catalog import Catalog
from fakesift.plans.ingestion import ListingTable, RollingScaler, ingest_exports
from fakesift.schema import LISTING_TYPES, get_numeric_columns
from fakesift.sources.csv_files import read_csv, write_csv
from fakesift.sources.frames import create_small_df
from fakesift.sources.scratch import new_scratch_path, store_table


def ingest_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the CSV exports into a typed table and return it. Invalid records are quarantined."""
    return ingest_exports(
        Catalog(spark, data_dir).exports(), new_scratch_path(spark, "ingest")
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected records in each CSV export, grouping rejections by reason."""
    return outcome_counts(validate(Catalog(spark, data_dir).exports()))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type from its data, and count the missing and non-numeric values that affect it."""
    return infer_types(Catalog(spark, data_dir).exports(), list(LISTING_TYPES))


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled listings to CSV with a header row and read them back."""
    listings = Catalog(spark, data_dir).listings("train")
    output_dir = new_scratch_path(spark, "export")
    write_csv(spread(listings), output_dir)
    return read_csv(spark, output_dir, listings.schema)


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric column's range, the narrowest type that fits it, and the bytes saved by downcasting."""
    return StoragePlan.fit(Catalog(spark, data_dir).listings("train")).to_frame(spark)


def narrow_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast and store the labelled listings, then read the numeric columns back as their original types."""
    listings = Catalog(spark, data_dir).listings("train")
    downcast = StoragePlan.fit(listings).apply(spread(listings))
    stored = store_table(downcast, new_scratch_path(spark, "narrowed"))
    original_types = dict(listings.dtypes)
    return stored.selectExpr(
        *[
            f"CAST({name} AS {original_types[name]})"
            for name in get_numeric_columns(listings)
        ]
    )


def upsert_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listing updates into a stored table of unlabelled listings and return the result."""
    catalog = Catalog(spark, data_dir)
    table = ListingTable(spark, new_scratch_path(spark, "listings"))
    table.load(catalog.listings("test"))
    table.merge(catalog.table("listing_updates"))
    return table.read()


def refresh_scaler_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaler statistics on the labelled listings, then update them incrementally with the CSV exports."""
    catalog = Catalog(spark, data_dir)
    scaler = RollingScaler(spark, new_scratch_path(spark, "scaler"))
    before = scaler.start(catalog.listings("train")).moments
    after = scaler.refresh(catalog.exports()).moments
    rows = [
        (name, before[name].n, stats.n - before[name].n, stats.centre, stats.scale)
        for name, stats in after.items()
    ]
    return create_small_df(
        spark,
        rows,
        "measure string, n_before bigint, n_added bigint, mean double, scale double",
    )
