import logging
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fakesift import cli
from fakesift.operators.features import derive_row_features
from fakesift.operators.roles import ColumnRoles
from fakesift.plans import preprocessing, scoring
from fakesift.plans.catalog import Catalog
from fakesift.queries import (
    classifiers,
    features,
    features_sql,
    ingestion_sql,
    text_sql,
)
from tests import odd_market, pictures
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
)
from tests.verdicts import (
    compute_fused_features,
    compute_head_logits,
    logit_to_prediction,
)


@pytest.fixture(scope="module")
def state(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("state"))
    preprocessing.fit_preprocessor(Catalog(spark, odd_dir), path)
    return path


def compute_train_features(data_dir):
    return compute_fused_features(
        data_dir, features_sql.TRAIN_FEATURES, "train_listings", "train"
    )


def compute_test_logits(data_dir):
    return compute_head_logits(
        data_dir,
        compute_fused_features(
            data_dir, features_sql.TEST_FEATURES, "test_listings", "test"
        ),
    )


def channel_means(image: bytes) -> np.ndarray:
    return np.frombuffer(image, np.float32).reshape(3, 384**2).mean(axis=1, dtype=float)


def test_preprocess_command_writes_downcast_csv_and_logs_row_counts(
    spark, odd_dir, state, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "fakesift")
    cli.main(
        [
            "preprocess",
            "--source",
            "test",
            "--data",
            odd_dir,
            "--state",
            state,
            "--output",
            str(tmp_path),
        ]
    )
    expected = (
        run_sql(features_sql.TEST_FEATURES, odd_dir).to_pandas().sort_values("id")
    )
    actual = (
        spark.read.csv(str(tmp_path), header=True, inferSchema=True)
        .toPandas()
        .sort_values("id")
    )
    assert list(actual) == list(expected)
    np.testing.assert_array_equal(
        actual.seller_te.astype(np.float32), expected.seller_te.astype(np.float16)
    )
    assert (
        f"Read 40 listings, removed {40 - len(expected)} for lack of a photo, kept {len(expected)}"
        in caplog.text
    )
    assert "Narrowed numeric columns" in caplog.text


def test_missing_columns_and_state_raise_descriptive_errors(spark, odd_dir, tmp_path):
    unlabelled_catalog = Catalog(
        spark, odd_dir, train_listings=f"{odd_dir}/test_listings.parquet"
    )
    with pytest.raises(ValueError, match="train_listings lacks .* resolution"):
        preprocessing.preprocess_labelled(
            unlabelled_catalog, f"{tmp_path}/state", f"{tmp_path}/out"
        )
    with pytest.raises(FileNotFoundError, match="scaler"):
        preprocessing.preprocess_unlabelled(
            unlabelled_catalog, f"{tmp_path}/state", f"{tmp_path}/out"
        )
    with pytest.raises(ValueError, match="colour"):
        ColumnRoles(tabular=("id", "colour")).tabular_vector(spark.range(1))


def test_presence_flags_can_be_computed_before_imputation(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    features_df = derive_row_features(
        catalog.listings("train"), catalog.cleaner, flags_before_fill=True
    )
    flags_df = features_df.select("id", "has_ratings", "has_brand", "has_fake_returns")
    assert_matches_sql(flags_df, features_sql.PRESENCE_FLAGS, odd_dir)


def test_samples_contain_tokens_tabular_features_and_photo(spark, odd_dir):
    reference_sql = f"""
        SELECT id, input_ids, attention_mask, tabular, label, file_bytes
        FROM ({features_sql.TABULAR_VECTORS}) JOIN ({text_sql.TOKEN_SEQUENCES}) USING (id)
        JOIN train_listings USING (id)
        LEFT JOIN (FROM image_files WHERE folder = 'train') ON file_name = item_id || '.png'"""
    expected_rows = []
    for row in run_sql(reference_sql, odd_dir).to_pylist():
        content = row.pop("file_bytes")
        means = pictures.summary(pictures.to_model_tensor(content))["channel_means"]
        expected_rows.append(
            {
                "id": row["id"],
                "image_ok": pictures.decode(content) is not None,
                "channel_means": means,
                **row,
            }
        )
    assert_same_rows(
        collect_rows(features.build_samples(spark, odd_dir)),
        expected_rows,
        pictures.FLOAT32_TOLERANCE,
    )


def test_exported_batches_are_sorted_and_contain_full_samples(
    spark, odd_dir, state, tmp_path
):
    cli_args = ["--epochs", "1", "--batch-size", "10", "--valid-share", "0.5"]
    cli.main(
        [
            "export-batches",
            "--data",
            odd_dir,
            "--state",
            state,
            "--output",
            str(tmp_path),
            *cli_args,
        ]
    )
    rows = [
        row
        for path in sorted(tmp_path.glob("part-*"))
        for row in pq.read_table(path).to_pylist()
    ]
    sort_keys = [(row["epoch"], row["row_no"]) for row in rows]
    assert sort_keys == sorted(sort_keys) and len(index_by_key(rows)) == len(
        compute_train_features(odd_dir)
    )
    for row in rows:
        assert len(row["input_ids"]) == 512 and row["batch_no"] == row["row_no"] // 10
        assert channel_means(row["image"]) == pytest.approx(
            row["channel_means"], abs=1e-5
        )


def test_fused_features(spark, odd_dir):
    expected = [
        {"id": key, "features": vector}
        for key, vector in compute_train_features(odd_dir).items()
    ]
    assert_same_rows(
        collect_rows(features.fuse_modalities(spark, odd_dir).drop("resolution")),
        expected,
    )


def test_saved_head_predictions_match_reference(spark, small_dir):
    expected = [
        {"id": key, **logit_to_prediction(logit)}
        for key, logit in compute_test_logits(small_dir).items()
    ]
    assert_same_rows(
        collect_rows(classifiers.score_test_listings(spark, small_dir).drop("item_id")),
        expected,
    )


def test_review_queue_keeps_top_20_per_category_and_breaks_ties_by_id(spark, tmp_path):
    listings = odd_market.make_tables()["test_listings"]
    duplicates = [{**listings[3], "id": 500 - n, "item_id": 7} for n in range(45)]
    data_dir = odd_market.write(tmp_path, test_listings=listings + duplicates)
    logits = compute_test_logits(data_dir)
    ids_by_category = {}
    for row in sorted(
        (row for row in listings + duplicates if row["id"] in logits),
        key=lambda row: row["id"],
    ):
        category = row["commercial_type_name4"]
        ids_by_category.setdefault(
            "__MISSING__" if category is None else category, []
        ).append(row["id"])
    expected = {
        (key, category, rank)
        for category, keys in ids_by_category.items()
        for rank, key in enumerate(
            sorted(keys, key=lambda key: -round(logits[key], 9))[:20], start=1
        )
    }
    assert {
        row[:3] for row in classifiers.review_queue(spark, data_dir).collect()
    } == expected


def test_evaluation_weights_metrics_by_batch_size(spark, small_dir):
    logits_by_id = compute_head_logits(small_dir, compute_train_features(small_dir))
    listings = index_by_key(run_sql("FROM train_listings", small_dir).to_pylist())
    logits, labels = np.array(
        [
            (logits_by_id[key], listings[key]["resolution"])
            for key in sorted(logits_by_id)
        ]
    ).T
    expected = []
    for rule, classes in {"round": np.rint(logits), "threshold": logits > 0}.items():
        accuracy = precision = f1 = 0.0
        for batch, label in [
            (slice(start, start + 64), y)
            for start in range(0, len(labels), 64)
            for y in (0, 1)
        ]:
            actual = labels[batch] == label
            predicted = classes[batch] == label
            true_positives = (actual & predicted).sum()
            weight = actual.sum() / len(labels)
            accuracy += true_positives / len(labels)
            precision += weight * (
                true_positives / predicted.sum() if predicted.any() else 1
            )
            f1 += weight * 2 * true_positives / max(actual.sum() + predicted.sum(), 1)
        loss = np.logaddexp(0, (1 - 2 * labels) * logits).mean()
        expected.append(
            pytest.approx((rule, len(labels), loss, accuracy, precision, accuracy, f1))
        )
    assert (
        sorted(map(tuple, classifiers.evaluate_checkpoint(spark, small_dir).collect()))
        == expected
    )


def test_evaluation_on_exports_matches_equivalent_training_listings(
    spark, odd_dir, tmp_path
):
    records = run_sql(ingestion_sql.ACCEPTED_RECORDS, odd_dir).to_pylist()
    data_dir = odd_market.write(
        tmp_path,
        train_listings=[{**record, "id": n} for n, record in enumerate(records)],
    )
    logits_by_id = compute_head_logits(data_dir, compute_train_features(data_dir))
    logits, labels = np.array(
        [(logit, records[key]["resolution"]) for key, logit in logits_by_id.items()]
    ).T
    actual = index_by_key(classifiers.evaluate_on_exports(spark, data_dir), "rule")[
        "threshold"
    ]
    expected = [
        len(labels),
        np.logaddexp(0, (1 - 2 * labels) * logits).mean(),
        ((logits > 0) == labels).mean(),
    ]
    assert [actual["n_rows"], actual["loss"], actual["accuracy"]] == pytest.approx(
        expected
    )


def test_evaluation_returns_no_rows_for_empty_input(spark, tmp_path):
    assert (
        classifiers.evaluate_checkpoint(
            spark, odd_market.write(tmp_path, train_listings=[])
        ).collect()
        == []
    )


def test_rejects_head_with_mismatched_input_dimension(spark, state, tmp_path):
    mismatched_head = [
        {"unit_id": 0, "weights": [1.0] * 130, "bias": 0.0, "out_weight": 1.0}
    ]
    with pytest.raises(ValueError, match="reads 130 inputs, but the features have 131"):
        scoring.Scorer.from_head(
            Catalog(spark, odd_market.write(tmp_path, head_weights=mismatched_head)),
            state,
        )
