"""Tests for the pretrained encoders, with NumPy reference implementations that use the same raw weights."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from fakesift import cli
from fakesift.models.checkpoints import RunFolder
from fakesift.models.config import TrainingConfig
from fakesift.plans import embedding_cache
from fakesift.plans.catalog import Catalog
from fakesift.plans.embedding_cache import EmbeddingCache
from fakesift.plans.embeddings import EmbeddingStore, embed_photos, embed_texts
from fakesift.plans.fusion import FeatureFusion
from fakesift.queries import classifiers
from fakesift.sources import storage
from fakesift.sources.scratch import materialize
from tests import odd_market, pictures
from tests.comparing import run_sql
from tests.physical import find_plan_nodes


@pytest.fixture(scope="module")
def weights(small_dir):
    rows = run_sql("FROM encoder_weights", small_dir).to_pylist()
    return {
        row["tensor_name"].partition(".")[2]: np.reshape(row["weights"], row["shape"])
        for row in rows
    }


@pytest.fixture(scope="module")
def encoders(small_dir):
    return run_sql("FROM pretrained_encoders", small_dir).to_pylist()


def reference_cls_embedding(weights: dict, token_ids: list[int]) -> np.ndarray:
    def layer_norm(x: np.ndarray, name: str) -> np.ndarray:
        return (x - x.mean()) / np.sqrt(x.var() + 1e-5) * weights[
            f"{name}_gain"
        ] + weights[f"{name}_bias"]

    tokens = (
        weights["tokens"][np.mod(token_ids, len(weights["tokens"]))]
        + weights["positions"][: len(token_ids)]
    )
    attention = np.exp(
        tokens[0] @ weights["query"] @ (tokens @ weights["key"]).T / 32**0.5
    )
    attention_output = layer_norm(
        tokens[0] + attention / attention.sum() @ tokens @ weights["value"], "norm1"
    )
    ffn_hidden = np.maximum(attention_output @ weights["up"] + weights["up_bias"], 0)
    cls_state = layer_norm(
        attention_output + ffn_hidden @ weights["down"] + weights["down_bias"], "norm2"
    )
    return cls_state @ weights["out"] + weights["out_bias"]


def reference_image_embedding(weights: dict, tensor: np.ndarray) -> np.ndarray:
    def convolve(feature_maps: np.ndarray, name: str, stride: int) -> np.ndarray:
        patches = sliding_window_view(
            feature_maps, weights[name].shape[2:], axis=(1, 2)
        )[:, ::stride, ::stride]
        sums = np.einsum("chwyx,fcyx->fhw", patches, weights[name], optimize=True)
        return np.maximum(sums + weights[f"{name}_bias"][:, None, None], 0)

    conv2_output = convolve(
        np.pad(convolve(tensor, "conv1", 8), [(0, 0), (1, 1), (1, 1)]), "conv2", 2
    )
    return convolve(
        conv2_output.reshape(32, 6, 4, 6, 4).mean(axis=(2, 4)), "conv3", 1
    ).mean(axis=(1, 2))


def test_embedding_classifier_beats_baseline_validation_loss(spark, sample_dir):
    epochs_df = classifiers.train_with_pretrained_encoders(spark, sample_dir)
    positive_rate = run_sql("SELECT avg(resolution) FROM train_listings", sample_dir)[
        0
    ][0].as_py()
    baseline_loss = -positive_rate * np.log(positive_rate) - (
        1 - positive_rate
    ) * np.log(1 - positive_rate)
    assert (
        epochs_df.count() == 20
        and epochs_df.filter("is_best AND phase = 'valid'").first().loss
        < 0.9 * baseline_loss
    )


def test_reports_missing_encoder_by_name(spark, encoders, tmp_path):
    text_encoders = [row for row in encoders if row["encoder"] == "text"]
    with pytest.raises(ValueError, match="no pretrained encoder 'image'"):
        EmbeddingStore(
            Catalog(
                spark, odd_market.write(tmp_path, pretrained_encoders=text_encoders)
            )
        )


@pytest.mark.usefixtures("either_size")
def test_cache_key_depends_only_on_content_and_weights(spark, tmp_path):
    image = np.random.default_rng(0).integers(0, 256, (4, 6, 3), np.uint8)
    contents = [
        pictures.encode(image),
        pictures.encode(image, filters=(0,)),
        pictures.encode(image.reshape(6, 4, 3)),
    ]
    contents += [pictures.png_from_scanlines(384, 384, 8, 0, 0, bytes(385 * 384)), b""]
    files = [
        {"file_name": f"{n}.png", "folder": "train", "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    config = TrainingConfig(
        modalities=("text", "image"),
        texts=("name",),
        embedding_store=f"{tmp_path}/store",
    )

    def fuse_features(first_id: int, **tables) -> list:
        catalog = Catalog(
            spark,
            odd_market.write(tmp_path / str(first_id), image_files=files, **tables),
        )
        df = spark.range(first_id, first_id + 12).selectExpr(
            "id", "id % 6 AS item_id", "string(id % 2) AS name"
        )
        fused_df = FeatureFusion(catalog, config).transform(
            df, catalog.photos("train"), "id"
        )
        return [row.features for row in sorted(fused_df.collect())]

    initial = fuse_features(0)
    cached = fuse_features(600)
    vocab = odd_market.make_tables()["subword_vocab"]
    retrained = fuse_features(
        60,
        subword_vocab=[
            {**entry, "embedding": entry["embedding"][::-1]} for entry in vocab
        ],
    )
    assert cached == initial and retrained == [
        [*row[31::-1], *row[32:]] for row in initial
    ]
    additions = EmbeddingCache(spark, config.embedding_store).additions().collect()
    assert sorted(additions) == [("image", 1, 3), ("text", 1, 2), ("text", 2, 2)]


def test_compaction_preserves_current_embeddings_and_drops_stale_ones(
    spark, odd_dir, tmp_path, monkeypatch
):
    settings = {"modalities": ("text",), "texts": ("name",)}
    captured_dfs = {}
    vocab = [
        {**entry, "embedding": entry["embedding"][::-1]}
        for entry in odd_market.make_tables()["subword_vocab"]
    ]

    def fuse_features(folder: str, store: str, n_texts: int) -> list:
        catalog = Catalog(spark, folder)
        config = TrainingConfig(**settings, embedding_store=f"{tmp_path}/{store}")
        df = spark.range(n_texts).selectExpr(
            "id", "id AS item_id", "repeat('1 ', id) AS name"
        )
        return sorted(
            FeatureFusion(catalog, config)
            .transform(df, catalog.photos("train"), "id")
            .collect()
        )

    def spy_materialize(df, label):
        captured_dfs[label] = df
        return materialize(df, label)

    fuse_features(odd_market.write(tmp_path / "retired", subword_vocab=vocab), "old", 4)
    fuse_features(odd_dir, "old", 2)
    expected = fuse_features(odd_dir, "old", 5)
    run = RunFolder(spark, f"{tmp_path}/run")
    storage.write_json(spark, run.config, settings)
    command = [
        "compact-embeddings",
        run.path,
        run.path,
        "--data",
        odd_dir,
        "--store",
        f"{tmp_path}/old",
    ]
    cli.main([*command, "--into", f"{tmp_path}/new"])
    with pytest.raises(FileExistsError):
        cli.main([*command, "--into", f"{tmp_path}/old"])

    monkeypatch.setattr(embedding_cache, "materialize", spy_materialize)
    assert fuse_features(odd_dir, "new", 5) == expected and not find_plan_nodes(
        captured_dfs["lacking"], "Exchange"
    )
    old, new = (
        sorted(EmbeddingCache(spark, f"{tmp_path}/{name}").additions().collect())
        for name in ("old", "new")
    )
    assert old == [("text", 1, 4), ("text", 2, 2), ("text", 3, 3)] and new == [
        ("text", 4, 5)
    ]
    assert len(list((tmp_path / "new").rglob("*.parquet"))) == 1
