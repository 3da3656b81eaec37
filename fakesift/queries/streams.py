"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from fakesift.operators.encoding import TargetEncoder
from fakesift.plans.catalog import Catalog
from fakesift.plans.preprocessing import KeyStatistics, fit_preprocessor
from fakesift.plans.scoring import Scorer
from fakesift.sources.scratch import new_scratch_path
from fakesift.streaming.edits import EditEvidence, EditVerdicts, PhotoReadiness
from fakesift.streaming.exports import EncoderUpdate, ExportIngest
from fakesift.streaming.monitoring import HourlyQuality, RunMonitor


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV exports and return the stored, stored counterfeit and quarantined record counts per file."""
    return ExportIngest(
        Catalog(spark, data_dir), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_target_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit target encodings on the labelled listings, then update them incrementally with incoming exports."""
    catalog = Catalog(spark, data_dir)
    state_path = new_scratch_path(spark, "encoder")
    TargetEncoder.fit(catalog.listings("train"), state_path)
    return EncoderUpdate(
        catalog, new_scratch_path(spark, "stream"), state_path
    ).catch_up()


def stream_listing_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk signals for each incoming edit using fixed statistics fitted on the labelled listings."""
    catalog = Catalog(spark, data_dir)
    state_path = new_scratch_path(spark, "statistics")
    KeyStatistics.fit(catalog.listings("train"), state_path)
    return EditEvidence(
        catalog, new_scratch_path(spark, "stream"), state_path
    ).catch_up()


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest version of each edited listing with the saved classifier head."""
    catalog = Catalog(spark, data_dir)
    state_path = new_scratch_path(spark, "preprocessor")
    fit_preprocessor(catalog, state_path)
    return EditVerdicts(
        catalog,
        new_scratch_path(spark, "stream"),
        Scorer.from_head(catalog, state_path),
    ).catch_up()


def stream_image_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each edit's photo was available immediately, arrived within a day, or timed out."""
    return PhotoReadiness(
        Catalog(spark, data_dir), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each active training run's best validation loss and whether it has stopped improving."""
    return RunMonitor(
        Catalog(spark, data_dir), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_hourly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming predictions into hourly volume, flagged count, accuracy and loss per model."""
    return HourlyQuality(
        Catalog(spark, data_dir), new_scratch_path(spark, "stream")
    ).catch_up()
