"""Baselines and ablations that measure the full classifier's gains and the contribution of each input."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, create_map, expr, inline, lit, struct

from fakesift.functions import logits
from fakesift.models.bag_of_words import TextModel, listing_terms
from fakesift.models.checkpoints import Checkpoint, RunFolder
from fakesift.models.config import DEFAULT_CONFIG, TrainingConfig
from fakesift.models.linear import LinearModel, fit_logistic
from fakesift.models.packed_training import fit_weights
from fakesift.operators.partitioning import spread
from fakesift.operators.ranking import ranking_scores
from fakesift.operators.splitting import IS_TRAIN, IS_VALID, StratifiedSplit
from fakesift.plans.catalog import Catalog
from fakesift.plans.fusion import FeatureFusion
from fakesift.plans.preprocessing import (
    Preprocessor,
    build_features,
    build_labelled_features,
    get_tabular_feature_names,
)
from fakesift.plans.scoring import Scorer
from fakesift.plans.training import split_examples
from fakesift.schema import LABEL
from fakesift.sources import storage
from fakesift.sources.frames import create_small_df
from fakesift.sources.scratch import materialize

logger = logging.getLogger(__name__)

L2_PENALTY = 0.001
L2_PENALTY_GRID = (0.000001, 0.0001, 0.01, 1.0)
# The baseline's probabilities should match the exact optimum, so fit to the limit of double precision.
EXACT_TOLERANCE = 1e-15
TABULAR_NETWORK_CONFIG = TrainingConfig(
    modalities=("tabular",), hidden_units=(128, 64), epochs=1, steps_per_epoch=40
)


def run_logistic_baseline(
    catalog: Catalog, run_dir: str, penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit and save a logistic regression on tabular features, and predict ``probability`` for unlabelled listings."""
    spark = catalog.spark
    fusion = _build_feature_fusion(catalog, TrainingConfig(modalities=("tabular",)))
    state_path = f"{run_dir}/preprocessor"
    model_path = f"{run_dir}/model.json"
    examples = fusion.transform(
        build_labelled_features(catalog, state_path), catalog.photos("train"), LABEL
    )
    if examples.agg(expr(f"max({LABEL}) - min({LABEL})")).first()[0] != 1:
        logger.warning(
            "Training lacks one of the two labels, so there is no model to score with"
        )
        return create_small_df(spark, [], "id bigint, probability double")
    (model,) = fit_logistic(
        examples, fusion.width, [(range(fusion.width), penalty)], EXACT_TOLERANCE
    )
    model.save(spark, model_path)

    features = build_features(catalog, "test", Preprocessor.load(spark, state_path))
    model = LinearModel.load(spark, model_path)
    scored = fusion.transform(features, catalog.photos("test"), "id").withColumn(
        "logit", model.logit()
    )
    return scored.select("id", logits.probability().alias("probability"))


def run_tabular_network(
    catalog: Catalog, run_dir: str, config: TrainingConfig = TABULAR_NETWORK_CONFIG
) -> DataFrame:
    """Train a network for a fixed number of epochs on the training split only, then score the held-out listings."""
    run = RunFolder(catalog.spark, run_dir)
    fusion = _build_feature_fusion(catalog, config)
    examples = split_examples(catalog, run, fusion)
    weights = fit_weights(examples.filter(IS_TRAIN), fusion.width, config)
    storage.write_bytes(
        catalog.spark, run.best, Checkpoint(fusion.config, weights).to_bytes()
    )
    scored = Scorer.from_run(catalog, run_dir).verdicts(
        examples.filter(IS_VALID), "id", LABEL
    )
    return scored.select("id", LABEL, "probability")


def run_text_baseline(catalog: Catalog, run_dir: str) -> DataFrame:
    """Fit and save a bag-of-words model on the training split, and predict ``probability`` for held-out listings."""
    listings = catalog.listings("train")
    text_columns = {"name_clean": "name_rus", "description_clean": "description"}
    cleaned = catalog.cleaner.clean(
        StratifiedSplit.fit(listings).transform(spread(listings)), text_columns
    )
    examples = materialize(
        cleaned.select("id", LABEL, "split", listing_terms().alias("terms")), "examples"
    )
    scored = TextModel.fit(examples.filter(IS_TRAIN), f"{run_dir}/model").probabilities(
        examples.filter(IS_VALID)
    )
    return scored.select("id", LABEL, "probability")


def compare_modalities(
    catalog: Catalog, run_dir: str, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return held-out probabilities from per-modality and fused linear models, and report their loss and ROC AUC."""
    fusion = _build_feature_fusion(catalog)
    examples = split_examples(catalog, RunFolder(catalog.spark, run_dir), fusion)
    feature_sets = {**fusion.positions, "fused": range(fusion.width)}
    models = fit_logistic(
        examples.filter(IS_TRAIN),
        fusion.width,
        [(indices, penalty) for indices in feature_sets.values()],
    )
    scored = _held_out_logits(
        examples, "modality", dict(zip(feature_sets, models, strict=True))
    )

    losses = _mean_losses(scored, "modality")
    roc_aucs = dict(
        ranking_scores(scored, ["modality"]).select("modality", "roc_auc").collect()
    )
    report = {
        modality: {"loss": losses[modality], "roc_auc": roc_aucs[modality]}
        for modality in feature_sets
    }
    storage.write_json(catalog.spark, f"{run_dir}/held_out_quality.json", report)
    logger.info("Held-out quality per modality: %s", report)
    return scored.select(
        "modality", "id", LABEL, logits.probability().alias("probability")
    )


def sweep_penalties(
    catalog: Catalog, run_dir: str, penalties: Sequence[float] = L2_PENALTY_GRID
) -> DataFrame:
    """Return held-out logits from a fused linear model per penalty, saving the one with the lowest validation loss."""
    spark = catalog.spark
    run = RunFolder(catalog.spark, run_dir)
    fusion = _build_feature_fusion(catalog)
    examples = split_examples(catalog, run, fusion)
    fitted = fit_logistic(
        examples.filter(IS_TRAIN),
        fusion.width,
        [(range(fusion.width), value) for value in penalties],
    )
    models = {float(model.penalty): model for model in fitted}
    scored = _held_out_logits(examples, "penalty", models)

    losses = _mean_losses(scored, "penalty")
    best_penalty = min(losses, key=lambda penalty: (losses[penalty], -penalty))
    models[best_penalty].save(spark, f"{run_dir}/model.json")
    settings = {
        name: getattr(fusion.config, name)
        for name in ("seed", "valid_share", "modalities", "tabular")
    }
    storage.write_json(
        spark,
        run.config,
        {**settings, "penalty": best_penalty, "valid_loss": losses[best_penalty]},
    )
    loss_map = create_map(*[lit(value) for pair in losses.items() for value in pair])
    return scored.withColumns(
        {
            "valid_loss": loss_map[col("penalty")],
            "is_best": col("penalty") == best_penalty,
        }
    )


def _build_feature_fusion(
    catalog: Catalog, config: TrainingConfig = DEFAULT_CONFIG
) -> FeatureFusion:
    return FeatureFusion(catalog, config.resolved(get_tabular_feature_names(catalog)))


def _held_out_logits(examples: DataFrame, key_column: str, models: dict) -> DataFrame:
    outputs = [
        struct(lit(key).alias(key_column), model.logit().alias("logit"))
        for key, model in models.items()
    ]
    scored = examples.filter(IS_VALID).select("id", LABEL, inline(array(*outputs)))
    return materialize(scored.select(key_column, "id", LABEL, "logit"), "held-out")


def _mean_losses(scored: DataFrame, key_column: str) -> dict:
    return dict(scored.groupBy(key_column).agg(avg(logits.log_loss())).collect())
