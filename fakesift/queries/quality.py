"""Queries that evaluate predictions across model runs."""

from pyspark.sql import DataFrame, SparkSession

from fakesift.functions.text import fill_missing_text
from fakesift.operators import calibration, metrics
from fakesift.operators.partitioning import lookup
from fakesift.operators.ranking import ranking_scores
from fakesift.plans.catalog import Catalog
from fakesift.schema import CATEGORY

RUN = ["run_id"]
UNKNOWN_LISTING = "__UNKNOWN__"


def decide_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's probability and its class under both logit rounding and the standard threshold."""
    decisions = metrics.with_decisions(
        metrics.deduplicate_predictions(_load_predictions(spark, data_dir))
    )
    return decisions.select(
        "run_id", "id", "round_class", "threshold_class", "probability"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and support-weighted precision, recall and F1 under both decision rules."""
    return metrics.classification_scores(
        _load_usable_predictions(spark, data_dir), RUN
    ).drop("loss")


def run_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean cross-entropy and the baseline loss of always predicting its class prior."""
    return metrics.loss_summary(
        metrics.deduplicate_predictions(_load_predictions(spark, data_dir)), RUN
    )


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confidence bins and expected calibration error."""
    return calibration.calibration_bins(_load_usable_predictions(spark, data_dir), RUN)


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration temperature for each run and report the loss before and after scaling."""
    return calibration.fit_temperatures(_load_usable_predictions(spark, data_dir), RUN)


def batch_averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's metrics over mini-batches as its training, validation and evaluation loops would."""
    batch_scores = metrics.classification_scores(
        _load_usable_predictions(spark, data_dir), [*RUN, "batch_no"], rules=["round"]
    )
    return metrics.average_batch_scores(batch_scores, RUN)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's counterfeit-class precision, recall and F1 at 99 thresholds, and flag the best threshold."""
    return metrics.sweep_thresholds(_load_usable_predictions(spark, data_dir), RUN)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC and average precision."""
    predictions = _load_predictions(spark, data_dir).filter(metrics.is_evaluable())
    return ranking_scores(
        metrics.deduplicate_predictions(predictions), RUN, census=predictions
    )


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion metrics, including false negatives and false positives, per run and product category."""
    categories = (
        Catalog(spark, data_dir)
        .listings("train")
        .select("id", fill_missing_text(CATEGORY).alias("category"))
    )
    predictions = _load_predictions(spark, data_dir)
    key_counts = predictions.groupBy("id").count()
    joined = lookup(
        metrics.get_evaluable_predictions(predictions),
        categories,
        "id",
        spread_by="run_id",
        counts=key_counts,
    )
    return metrics.counterfeit_confusion_metrics(
        joined.fillna(UNKNOWN_LISTING, ["category"]), [*RUN, "category"]
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("run_predictions")


def _load_usable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_evaluable_predictions(_load_predictions(spark, data_dir))
