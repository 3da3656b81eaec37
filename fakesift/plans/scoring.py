"""Inference with a saved model: predictions for new listings and metrics for labelled ones."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fakesift.functions import logits
from fakesift.models import neural
from fakesift.models.checkpoints import Checkpoint, RunFolder
from fakesift.models.config import DEFAULT_CONFIG
from fakesift.models.head import StoredHead
from fakesift.operators.metrics import classification_scores, row_weighted_means
from fakesift.operators.photo_files import (
    item_counts,
    filter_listings_with_photos,
    filter_photos_for_listings,
)
from fakesift.operators.splitting import BATCH_SIZE, assign_ordered_batches
from fakesift.plans.catalog import Catalog
from fakesift.plans.fusion import FeatureFusion
from fakesift.plans.preprocessing import Preprocessor, build_features
from fakesift.schema import LABEL, to_ddl
from fakesift.sources.frames import create_small_df
from fakesift.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorer:
    """A saved preprocessor and the classifier that consumes its features. Loading fails fast on a mismatch."""

    preprocessor: Preprocessor
    fusion: FeatureFusion
    with_logits: Callable[[DataFrame], DataFrame]

    @classmethod
    def from_head(cls, catalog: Catalog, state: str) -> "Scorer":
        """Load the preprocessor saved at ``state`` and the catalog's externally trained ``head_weights``."""
        preprocessor = Preprocessor.load(catalog.spark, state)
        fusion = FeatureFusion(
            catalog, DEFAULT_CONFIG.resolved(preprocessor.tabular_features)
        )
        head = StoredHead(catalog.table("head_weights"))
        head.check_width(fusion.width)
        return cls(
            preprocessor, fusion, lambda fused: fused.withColumn("logit", head.logit())
        )

    @classmethod
    def from_run(
        cls,
        catalog: Catalog,
        run_dir: str,
        checkpoint_path: str | None = None,
        state: str | None = None,
    ) -> "Scorer":
        """Load a checkpoint (the best by default) and the preprocessor of the training run in ``run_dir``.

        A run trained on a saved feature table has no preprocessor, so pass the ``state`` that produced the table.
        """
        run = RunFolder(catalog.spark, run_dir)
        checkpoint = Checkpoint.load(catalog.spark, checkpoint_path or run.best)
        fusion = FeatureFusion(catalog, checkpoint.config)
        network = neural.network_with(
            catalog.spark, fusion.width, checkpoint.config, checkpoint.weights
        )
        preprocessor = Preprocessor.load(catalog.spark, state or run.preprocessor)
        return cls(preprocessor, fusion, partial(neural.with_logits, network))

    def score(
        self,
        features: DataFrame,
        files: DataFrame,
        *keep_cols: str,
        items: DataFrame | None = None
    ) -> DataFrame:
        """Fuse the inputs with :meth:`FeatureFusion.transform` and return the predictions from :meth:`verdicts`."""
        return self.verdicts(
            self.fusion.transform(features, files, *keep_cols, items=items), *keep_cols
        )

    def verdicts(self, fused: DataFrame, *keep_cols: str) -> DataFrame:
        """Score fused rows and return ``keep_cols`` with ``logit``, ``probability`` and ``is_counterfeit``."""
        scored = self.with_logits(fused).select(*keep_cols, "logit")
        return scored.withColumns(
            {
                "probability": logits.probability(),
                "is_counterfeit": logits.threshold_class(),
            }
        )


def score_unlabelled(catalog: Catalog, scorer: Scorer) -> DataFrame:
    """Score every unlabelled listing that has a photo file, keeping its item, seller and category."""
    features = build_features(catalog, "test", scorer.preprocessor)
    items = item_counts(catalog.listings("test"))
    return scorer.score(
        features,
        catalog.photos("test"),
        "id",
        "item_id",
        "seller_id",
        "category",
        items=items,
    )


def evaluate_labelled(
    catalog: Catalog,
    scorer: Scorer,
    features: DataFrame | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Evaluate labelled listings in batches ordered by id; log and return the mean batch metrics per decision rule.

    Pass precomputed ``features`` to avoid rebuilding them.
    """
    features = (
        build_features(catalog, "train", scorer.preprocessor)
        if features is None
        else features
    )
    items = item_counts(catalog.listings("train"))
    scored = scorer.score(
        features, catalog.photos("train"), "id", LABEL, items=items
    ).select("id", LABEL, "logit")
    batch_metrics = classification_scores(
        assign_ordered_batches(materialize(scored, "scored"), batch_size), ["batch_no"]
    )
    return _log_metrics(row_weighted_means(batch_metrics, ["rule"]))


def evaluate_new_listings(
    catalog: Catalog, scorer: Scorer, labelled: DataFrame
) -> DataFrame:
    """Log and return metrics per decision rule for materialized ``labelled`` listings that arrived after training.

    Listings are scored using the training medians, as they would be in production. Duplicate ids are allowed.
    """
    files = catalog.photos("train")
    features = scorer.preprocessor.transform(
        filter_listings_with_photos(labelled, files), catalog.cleaner
    )
    scored = scorer.score(
        features,
        filter_photos_for_listings(labelled, files),
        LABEL,
        items=item_counts(labelled),
    )
    return _log_metrics(classification_scores(scored, []))


def _log_metrics(metrics_by_rule: DataFrame) -> DataFrame:
    results = sorted(metrics_by_rule.collect())
    for result in results:
        logger.info("Evaluation: %s", result.asDict())
    return create_small_df(
        metrics_by_rule.sparkSession, results, to_ddl(dict(metrics_by_rule.dtypes))
    )
