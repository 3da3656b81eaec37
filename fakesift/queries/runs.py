"""Queries that analyze metric logs across training runs."""

from pyspark.sql import DataFrame, SparkSession

from fakesift.operators import runs
from fakesift.plans.catalog import Catalog
from fakesift.sources.csv_files import read_csv, write_csv
from fakesift.sources.scratch import new_scratch_path


def running_metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running weighted mean of each metric within each run and epoch."""
    return runs.running_means(Catalog(spark, data_dir).table("batch_metrics"))


def epoch_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metrics to one row per run and epoch and one column per metric and phase, then round-trip through CSV."""
    results = runs.epoch_results(Catalog(spark, data_dir).table("batch_metrics"))
    output_dir = new_scratch_path(spark, "epoch-results")
    write_csv(results, output_dir)
    return read_csv(spark, output_dir, results.schema)


def latest_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest epoch and its metrics."""
    return runs.latest_epochs(
        runs.epoch_results(Catalog(spark, data_dir).table("batch_metrics"))
    )


def improved_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs that improved on each run's best score, and count the epochs since the last improvement."""
    improvements = runs.with_improvement(
        _load_monitored_scores(Catalog(spark, data_dir))
    )
    return improvements.select(
        "run_id", "epoch", "monitor_mode", "score", "improved", "stale_epochs"
    )


def early_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's early stopping epoch and the number of epochs that stopping would have saved."""
    return runs.find_early_stopping_epochs(
        runs.with_improvement(_load_monitored_scores(Catalog(spark, data_dir)))
    )


def top_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoints to retain for each monitored run, ranked best first."""
    return runs.checkpoints_to_keep(_load_monitored_scores(Catalog(spark, data_dir)))


def settings_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hyperparameter settings by the best validation losses of their runs."""
    catalog = Catalog(spark, data_dir)
    return runs.compare_settings(
        catalog.table("batch_metrics"), catalog.table("training_runs")
    )


def _load_monitored_scores(catalog: Catalog) -> DataFrame:
    return runs.monitored_scores(
        catalog.table("batch_metrics"), catalog.table("training_runs")
    )
