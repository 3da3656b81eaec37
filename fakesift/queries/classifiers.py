"""Queries that train classifiers or use them to score listings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, exp, lit

from fakesift.models.checkpoints import RunFolder
from fakesift.models.config import TrainingConfig
from fakesift.operators.ranking import top_k_by_logit
from fakesift.operators.splitting import IS_VALID
from fakesift.plans import experiments, ml_pipeline, scoring, training
from fakesift.plans.catalog import Catalog
from fakesift.plans.ingestion import ingest_exports
from fakesift.plans.preprocessing import (
    fit_preprocessor,
    build_labelled_features,
    preprocess_labelled,
)
from fakesift.plans.scoring import Scorer
from fakesift.schema import LABEL
from fakesift.sources.frames import create_small_df
from fakesift.sources.scratch import new_scratch_path

REVIEW_QUEUE_SIZE = 20
PRETRAINED_ENCODERS_CONFIG = TrainingConfig(text_encoder="text", image_encoder="image")
AUGMENTATION_CONFIG = TrainingConfig(augment=True, keep_predictions=True)
CALIBRATION_CONFIG = TrainingConfig(
    metrics=("weighted_f1", "ece", "brier"),
    monitor="min ece/valid",
    keep_predictions=True,
)
FEATURE_SET_CONFIGS = {
    "full": TrainingConfig(),
    "short": TrainingConfig(
        tabular=(
            "seller_te",
            "price_vs_cat_median_scaled",
            "item_time_alive_scaled",
            "has_fake_returns_scaled",
        ),
        texts=("name_rus",),
    ),
}


def score_test_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored head's prediction for every unlabelled listing that has a photo file."""
    return _score_with_stored_head(spark, data_dir).select(
        "id", "item_id", "logit", "probability", "is_counterfeit"
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring unlabelled listings per category, for moderators to review first."""
    queue = top_k_by_logit(
        _score_with_stored_head(spark, data_dir), "category", REVIEW_QUEUE_SIZE
    )
    return queue.select("id", "category", "place", "seller_id", "probability")


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored head's loss and batch-averaged metrics on the labelled listings, for both decision rules."""
    catalog = Catalog(spark, data_dir)
    state = new_scratch_path(spark, "preprocessor")
    features = build_labelled_features(catalog, state)
    return scoring.evaluate_labelled(
        catalog, Scorer.from_head(catalog, state), features
    )


def evaluate_on_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored head's loss and metrics on newly labelled CSV exports, whose labels were not used in fitting."""
    catalog = Catalog(spark, data_dir)
    new_listings = ingest_exports(catalog.exports(), new_scratch_path(spark, "ingest"))
    return scoring.evaluate_new_listings(
        catalog, _build_head_scorer(catalog), new_listings
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multimodal classifier and return per-epoch metrics, flagging the best and retained epochs."""
    return training.epoch_report(
        spark, training.train(Catalog(spark, data_dir), new_scratch_path(spark, "run"))
    )


def train_on_augmented_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with new augmentations of the training photos in each epoch, and return every listing's logit per epoch.

    ``channel_means`` are computed from the model's input tensor, and ``loss`` is the loss for the row's epoch and phase.
    """
    run_dir = new_scratch_path(spark, "run")
    training.train(Catalog(spark, data_dir), run_dir, AUGMENTATION_CONFIG)
    predictions = training.epoch_predictions(spark, run_dir)
    return predictions.select(
        "epoch", "id", "phase", LABEL, "channel_means", "logit", "loss", "is_best"
    )


def train_with_configured_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with checkpoints selected by calibration error, and return every listing's logit per epoch.

    Each row has the loss and the configured metrics for its epoch and phase, including a custom Brier score.
    """
    run_dir = new_scratch_path(spark, "run")
    training.train(
        Catalog(spark, data_dir),
        run_dir,
        CALIBRATION_CONFIG,
        own_metrics={"brier": _brier_score},
    )
    predictions = training.epoch_predictions(spark, run_dir)
    return predictions.select(
        "epoch",
        "id",
        "phase",
        LABEL,
        "logit",
        "loss",
        *CALIBRATION_CONFIG.metrics,
        "is_best",
        "kept",
    )


def score_with_saved_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the best model as a single ``PipelineModel``, and score the unlabelled listings."""
    catalog = Catalog(spark, data_dir)
    run_dir = new_scratch_path(spark, "run")
    training.train(catalog, run_dir)
    ml_pipeline.model_of_run(catalog, run_dir).save(f"{run_dir}/model")
    return ml_pipeline.score_with_model(catalog, f"{run_dir}/model")


def resume_training(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Stop a training run midway, resume it using only its saved files, and return the per-epoch losses."""
    run_dir = new_scratch_path(spark, "run")
    training.train(Catalog(spark, data_dir), run_dir, stop_after=stop_after)
    result = training.train(
        Catalog(spark, data_dir), run_dir, resume=RunFolder(spark, run_dir).latest
    )
    fields = ("epoch", "attempt", "n_train", "n_valid", "loss_train", "loss_valid")
    best_epoch = result.ranking()[0]
    return create_small_df(
        spark,
        [
            (*[record[name] for name in fields], record["epoch"] == best_epoch)
            for record in result.history
        ],
        "epoch int, attempt int, n_train bigint, n_valid bigint, train_loss double, valid_loss double, is_best boolean",
    )


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and score the validation and unlabelled listings with its best checkpoint."""
    run_dir = new_scratch_path(spark, "run")
    return training.train_then_score(
        Catalog(spark, data_dir), run_dir, f"{run_dir}/verdicts"
    )


def train_with_pretrained_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier using pretrained text and image embeddings, and return per-epoch metrics."""
    result = training.train(
        Catalog(spark, data_dir),
        new_scratch_path(spark, "run"),
        PRETRAINED_ENCODERS_CONFIG,
    )
    return training.epoch_report(spark, result)


def train_from_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all saved features and on a subset, and return each model's validation inputs and probabilities."""
    catalog = Catalog(spark, data_dir)
    runs_dir = new_scratch_path(spark, "runs")
    state = f"{runs_dir}/state"
    feature_table = f"{runs_dir}/features"
    preprocess_labelled(catalog, state, feature_table)

    def train_and_validate(config_name: str) -> DataFrame:
        run = RunFolder(spark, f"{runs_dir}/{config_name}")
        config = training.train(
            catalog,
            run.path,
            FEATURE_SET_CONFIGS[config_name],
            feature_table=feature_table,
        ).config
        tabular = F.slice("features", 1, len(config.tabular)).cast("array<float>")
        examples = (
            spark.read.parquet(run.examples)
            .filter(IS_VALID)
            .withColumns({"config": lit(config_name), "tabular": tabular})
        )
        scorer = Scorer.from_run(catalog, run.path, state=state)
        return scorer.verdicts(examples, "config", "id", LABEL, "tabular").drop(
            "logit", "is_counterfeit"
        )

    return reduce(DataFrame.union, map(train_and_validate, FEATURE_SET_CONFIGS))


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on tabular features and return each unlabelled listing's counterfeit probability."""
    return experiments.run_logistic_baseline(
        Catalog(spark, data_dir), new_scratch_path(spark, "logistic")
    )


def fit_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on name and description only and return each validation listing's counterfeit probability."""
    return experiments.run_text_baseline(
        Catalog(spark, data_dir), new_scratch_path(spark, "text-model")
    )


def fit_tabular_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-layer network on tabular features and return each validation listing's counterfeit probability."""
    return experiments.run_tabular_network(
        Catalog(spark, data_dir), new_scratch_path(spark, "run")
    )


def modality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation probabilities from tabular, text and image features, both separately and combined."""
    return experiments.compare_modalities(
        Catalog(spark, data_dir), new_scratch_path(spark, "ablation")
    )


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fused linear model's validation logits for several regularization strengths, flagging the best."""
    return experiments.sweep_penalties(
        Catalog(spark, data_dir), new_scratch_path(spark, "sweep")
    )


def _brier_score(logit: Column, label: Column) -> Column:
    return avg((1 / (1 + exp(-logit)) - label) ** 2)


def _score_with_stored_head(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return scoring.score_unlabelled(catalog, _build_head_scorer(catalog))


def _build_head_scorer(catalog: Catalog) -> Scorer:
    state = new_scratch_path(catalog.spark, "preprocessor")
    fit_preprocessor(catalog, state)
    return Scorer.from_head(catalog, state)
