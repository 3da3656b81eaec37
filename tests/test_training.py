import csv
import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from fakesift import cli
from fakesift.models.checkpoints import Checkpoint, RunFolder
from fakesift.models.config import TrainingConfig
from fakesift.plans.preprocessing import TABULAR_FEATURES
from fakesift.queries import classifiers, features_sql
from tests import odd_market
from tests.comparing import run_sql

FAST_CONFIG = TrainingConfig(
    epochs=4, save_topk=2, hidden_units=(8,), steps_per_epoch=3, batch_size=16
)


def compute_roc_auc(pdf) -> float:
    assert pdf.probability.between(0, 1).all()
    is_positive = pdf.resolution == 1
    return (
        pdf.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def compute_validation_loss(predictions_pdf) -> float:
    valid_pdf = predictions_pdf[predictions_pdf.source == "valid"]
    return -np.log(
        np.where(
            valid_pdf.resolution == 1, valid_pdf.probability, 1 - valid_pdf.probability
        )
    ).mean()


def compute_baseline_loss(data_dir: str) -> float:
    base_rate = run_sql(
        f"SELECT avg(resolution) FROM {features_sql.FILTERED_TRAIN}", data_dir
    )[0][0].as_py()
    return -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate)


def count(table: str, data_dir: str) -> int:
    return run_sql(f"SELECT count(*) FROM {table}", data_dir)[0][0].as_py()


def assert_only_best_checkpoints_kept(
    run: RunFolder, final_checkpoint: Checkpoint
) -> None:
    file_names = {path.name for path in Path(run.best).parent.glob("[!.]*")}
    assert file_names == {"kept_1.npz", "kept_2.npz", "best.npz", "latest.npz"}
    assert {Checkpoint.load(run.spark, run.kept(slot)).epoch for slot in (1, 2)} == set(
        final_checkpoint.ranking()[:2]
    )


def test_training_beats_baseline_and_resume_reproduces_losses(spark, large_dir):
    epochs_pdf = classifiers.train_classifier(spark, large_dir).toPandas()
    valid_pdf = epochs_pdf[epochs_pdf.phase == "valid"]
    n_listings = count(features_sql.FILTERED_TRAIN, large_dir)
    assert list(valid_pdf.epoch) == list(range(1, 11)) and set(valid_pdf.n_rows) == {
        math.ceil(n_listings / 10)
    }
    assert set(epochs_pdf.groupby("epoch").n_rows.sum()) == {n_listings}
    assert valid_pdf.loss.min() < 0.85 * compute_baseline_loss(large_dir)
    assert (valid_pdf.is_best == (valid_pdf.loss.rank() == 1)).all() and (
        valid_pdf.kept == (valid_pdf.loss.rank() <= 7)
    ).all()
    resumed_pdf = classifiers.resume_training(spark, large_dir).toPandas()
    assert list(resumed_pdf.attempt) == [1] * 4 + [2] * 6 and list(
        resumed_pdf.is_best
    ) == list(valid_pdf.is_best)
    assert list(resumed_pdf.valid_loss) == pytest.approx(list(valid_pdf.loss), rel=1e-3)


def test_train_and_score_from_raw_tables(spark, large_dir):
    pdf = classifiers.train_and_score(spark, large_dir).toPandas()
    unlabelled_pdf = pdf[pdf.source == "test"]
    assert compute_roc_auc(pdf[pdf.source == "valid"]) >= 0.8
    assert (
        len(unlabelled_pdf) == count(features_sql.FILTERED_TEST, large_dir)
        and unlabelled_pdf.resolution.isna().all()
    )
    assert (
        unlabelled_pdf.probability.between(0, 1).all()
        and (pdf.is_counterfeit == (pdf.probability > 0.5)).all()
    )


def test_training_from_feature_table_reads_only_selected_columns(spark, large_dir):
    pdf = (
        classifiers.train_from_feature_table(spark, large_dir)
        .toPandas()
        .set_index("id")
    )
    features_pdf = (
        run_sql(features_sql.TRAIN_FEATURES, large_dir).to_pandas().set_index("id")
    )
    full_pdf, short_pdf = (pdf[pdf.config == name] for name in ("full", "short"))
    assert (
        set(full_pdf.index) == set(short_pdf.index)
        and compute_roc_auc(full_pdf) >= 0.8
        and compute_roc_auc(short_pdf) >= 0.75
    )
    for actual_pdf, columns in (
        (full_pdf, TABULAR_FEATURES),
        (short_pdf, classifiers.FEATURE_SET_CONFIGS["short"].tabular),
    ):
        expected_pdf = features_pdf.loc[actual_pdf.index, list(columns)].fillna(0)
        np.testing.assert_allclose(
            np.stack(actual_pdf.tabular), expected_pdf, rtol=1e-3, atol=1e-6
        )


def test_feature_table_column_mapping_comes_from_config(spark, odd_dir, tmp_path):
    csv_path = tmp_path / "features.csv"
    csv_path.write_text(
        "id,photo,fake,title,weight\n"
        + "".join(f"{n},7,{n % 2},tv,{n % 2}.5\n" for n in range(40))
    )
    overrides = [
        "label=fake",
        "item=photo",
        'texts=["title"]',
        "epochs=2",
        "hidden_units=[4]",
    ]
    command = [
        "train",
        "--data",
        odd_dir,
        "--features",
        str(csv_path),
        "--run",
        f"{tmp_path}/run",
        *overrides,
    ]
    with pytest.raises(ValueError, match="feature table lacks .* colour"):
        cli.main([*command, 'tabular=["weight","colour"]'])
    cli.main([*command, 'tabular=["weight"]'])
    assert (
        Checkpoint.load(spark, RunFolder(spark, f"{tmp_path}/run").latest).history[-1][
            "accuracy_valid"
        ]
        == 1
    )


def test_logistic_model_matches_reference_solver(spark, sample_dir):
    def build_design_matrix(sql):
        pdf = run_sql(sql, sample_dir).to_pandas().sort_values("id")
        return pdf, np.column_stack(
            [pdf[list(TABULAR_FEATURES)].fillna(0), np.ones(len(pdf))]
        )

    train_pdf, x_train = build_design_matrix(features_sql.TRAIN_FEATURES)
    _, x_test = build_design_matrix(features_sql.TEST_FEATURES)
    weights = np.zeros(52)
    ridge = np.diag([0.001] * 51 + [0])
    preconditioner = np.linalg.inv(x_train.T @ x_train / (4 * len(x_train)) + ridge)
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-x_train @ weights)) - train_pdf.resolution.to_numpy()
        weights -= preconditioner @ (errors @ x_train / len(x_train) + ridge @ weights)
    actual_pdf = (
        classifiers.fit_logistic_model(spark, sample_dir).toPandas().sort_values("id")
    )
    np.testing.assert_allclose(
        actual_pdf.probability,
        1 / (1 + np.exp(-x_test @ weights)),
        rtol=1e-5,
        atol=1e-9,
    )


def test_logistic_model_returns_no_rows_for_single_class(spark, tmp_path):
    genuine = [
        {**row, "resolution": 0} for row in odd_market.make_tables()["train_listings"]
    ]
    assert (
        classifiers.fit_logistic_model(
            spark, odd_market.write(tmp_path, train_listings=genuine)
        ).collect()
        == []
    )


def test_text_only_and_tabular_only_models_detect_counterfeits(spark, large_dir):
    text_pdf = classifiers.fit_text_classifier(spark, large_dir).toPandas()
    assert (
        len(text_pdf) == math.ceil(count("train_listings", large_dir) / 10)
        and compute_roc_auc(text_pdf) >= 0.65
    )
    assert (
        compute_roc_auc(classifiers.fit_tabular_network(spark, large_dir).toPandas())
        >= 0.78
    )


def test_each_modality_meets_minimum_auc(spark, large_dir):
    by_modality = dict(
        list(
            classifiers.modality_ablation(spark, large_dir)
            .toPandas()
            .groupby("modality")
        )
    )
    assert len({frozenset(pdf.id) for pdf in by_modality.values()}) == 1
    for modality, min_auc in {
        "tabular": 0.8,
        "fused": 0.8,
        "image": 0.6,
        "text": 0.55,
    }.items():
        assert compute_roc_auc(by_modality[modality]) >= min_auc


def test_penalty_sweep_flags_lowest_validation_loss(spark, large_dir):
    pdf = classifiers.penalty_sweep(spark, large_dir).toPandas()
    losses = (
        np.logaddexp(0, (1 - 2 * pdf.resolution) * pdf.logit)
        .groupby(pdf.penalty)
        .transform("mean")
    )
    np.testing.assert_allclose(pdf.valid_loss, losses)
    assert (
        pdf.penalty.nunique() == 4 and (pdf.is_best == (losses == losses.min())).all()
    )
    assert losses.min() < 0.85 * compute_baseline_loss(large_dir)
