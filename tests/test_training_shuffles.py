"""Tests for how wide feature vectors are shuffled and stored during training."""

import numpy as np
import pytest
from fakesift.models.config import TrainingConfig
from fakesift.plans.catalog import Catalog
from fakesift.plans.fusion import FeatureFusion
from tests.physical import get_exchange_schemas


@pytest.mark.usefixtures("as_if_huge")
def test_pretrained_embeddings_are_computed_after_photo_join(spark, small_dir):
    catalog = Catalog(spark, small_dir)
    encoders = {"text_encoder": "text", "image_encoder": "image"}
    fusion = FeatureFusion(
        catalog, TrainingConfig(modalities=("text", "image"), **encoders)
    )
    fused_df = fusion.transform(
        catalog.listings("train"), catalog.photos("train"), "id"
    )
    assert not any(
        "array<float>" in schema for schema in get_exchange_schemas(fused_df)
    )
    assert fusion.n_singles == fusion.width
