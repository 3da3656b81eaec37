"""Queries that impute, derive, scale, encode, split and assemble model features."""

from pyspark.sql import DataFrame, SparkSession

from fakesift.functions import signals
from fakesift.models.config import DEFAULT_CONFIG
from fakesift.operators import features
from fakesift.operators.encoding import ENCODED_COLUMNS, FIELDS, TargetEncoder
from fakesift.operators.photos import report_failed_photos
from fakesift.operators.roles import DEFAULT_ROLES
from fakesift.operators.scaling import Scaler, scaled_name
from fakesift.operators.splitting import (
    IS_TRAIN,
    StratifiedSplit,
    assign_ordered_batches,
    assign_shuffled_batches,
)
from fakesift.plans import preprocessing
from fakesift.plans.catalog import DATASET_SPLITS, Catalog
from fakesift.plans.fusion import FeatureFusion
from fakesift.plans.samples import assemble_samples, export_batches
from fakesift.schema import LABEL, to_ddl
from fakesift.sources import storage
from fakesift.sources.frames import create_small_df
from fakesift.sources.scratch import new_scratch_path


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the labelled listings: a sentinel for text and 0 for counts."""
    return features.fill_missing(Catalog(spark, data_dir).listings("train"))


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listing has ratings, a brand and counterfeit returns, before imputation."""
    flags = signals.presence_flags()
    return (
        Catalog(spark, data_dir)
        .listings("train")
        .withColumns(flags)
        .select("id", *flags)
    )


def price_vs_category_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's price relative to its exact category median. Counterfeits tend to be cheap."""
    listings = Catalog(spark, data_dir).listings("train")
    price_ratios = features.with_price_ratio(
        listings, features.category_medians(listings)
    )
    return price_ratios.select(
        "id", "category", "price", "category_median", features.PRICE_RATIO
    )


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's price relative to its category median, approximated with a single-pass sketch."""
    listings = Catalog(spark, data_dir).listings("train")
    price_ratios = features.with_price_ratio(
        listings, features.approximate_category_medians(listings)
    )
    return price_ratios.selectExpr(
        "id",
        "category",
        "price",
        "category_median AS approx_median",
        features.PRICE_RATIO,
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled listings that have a photo and derive their eleven unscaled risk features."""
    derived = preprocessing.build_derived_features(Catalog(spark, data_dir), "train")
    return derived.select(
        "id",
        "name_rus",
        "description",
        "brand_name",
        "category",
        *features.DERIVED_FEATURES,
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the scaler, and return each measure's mean and standard deviation."""
    state_path = new_scratch_path(spark, "scaler")
    Scaler.fit(Catalog(spark, data_dir).listings("train")).save(spark, state_path)
    return Scaler.load(spark, state_path).to_frame(spark)


def standardize_test_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the unlabelled listings' measures with a scaler fitted on the labelled listings."""
    catalog = Catalog(spark, data_dir)
    scaler = Scaler.fit(catalog.listings("train"))
    return scaler.transform(catalog.listings("test")).select(
        "id", *map(scaled_name, scaler.moments)
    )


def fit_target_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the target encoder, then read back the smoothed counterfeit rate per brand, seller and category."""
    return TargetEncoder.fit(
        Catalog(spark, data_dir).listings("train"), new_scratch_path(spark, "encoder")
    ).encodings()


def target_encode_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each unlabelled listing's brand, seller and category, and flag values seen in training."""
    catalog = Catalog(spark, data_dir)
    encoder = TargetEncoder.fit(
        catalog.listings("train"), new_scratch_path(spark, "encoder")
    )
    encoded = encoder.transform(catalog.listings("test"))
    return encoded.select(
        "id", *ENCODED_COLUMNS, *[f"{field}_seen" for field in FIELDS]
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 90/10 split of the labelled listings with exact label proportions."""
    listings = Catalog(spark, data_dir).listings("train").select("id", LABEL)
    return StratifiedSplit.fit(listings).transform(listings)


def split_then_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode both splits, fitting only on the training split to avoid leaking validation labels."""
    listings = Catalog(spark, data_dir).listings("train")
    split = StratifiedSplit.fit(listings).transform(listings)
    encoder = TargetEncoder.fit(
        split.filter(IS_TRAIN), new_scratch_path(spark, "encoder")
    )
    return encoder.transform(split).select("id", LABEL, "split", *ENCODED_COLUMNS)


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign listings to mini-batches, in order for evaluation (epoch 0) and reshuffled for each training epoch."""
    ids = Catalog(spark, data_dir).listings("train").select("id")
    n_rows = ids.count()
    train_batches = assign_shuffled_batches(ids, DEFAULT_CONFIG.epochs, n_rows=n_rows)
    eval_batches = assign_ordered_batches(ids, n_rows=n_rows).selectExpr(
        "*", "0 AS epoch"
    )
    return eval_batches.unionByName(train_batches).select(
        "epoch", "id", "row_no", "batch_no"
    )


def preprocess_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the labelled listings, saving the preprocessor and a downcast CSV copy."""
    scratch_dir = new_scratch_path(spark, "preprocess")
    return preprocessing.preprocess_labelled(
        Catalog(spark, data_dir), f"{scratch_dir}/state", f"{scratch_dir}/features"
    )


def preprocess_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the unlabelled listings using the preprocessor saved during training."""
    scratch_dir = new_scratch_path(spark, "preprocess")
    _, test_features = preprocessing.preprocess_both(
        Catalog(spark, data_dir), f"{scratch_dir}/state", f"{scratch_dir}/features"
    )
    return test_features


def preprocessing_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, removed and output row counts per split, as recorded during the preprocessing pass."""
    scratch_dir = new_scratch_path(spark, "preprocess")
    preprocessing.preprocess_both(
        Catalog(spark, data_dir), f"{scratch_dir}/state", scratch_dir
    )
    row_counts = {
        split: storage.read_json(
            spark, f"{scratch_dir}/{split}/{preprocessing.ROW_COUNTS_FILE}"
        )
        for split in DATASET_SPLITS
    }
    schema = to_ddl(
        {"folder": "string", **dict.fromkeys(row_counts["train"], "bigint")}
    )
    return create_small_df(
        spark,
        [(split, *counts.values()) for split, counts in row_counts.items()],
        schema,
    )


def preprocess_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the valid records in the CSV exports and return their feature table."""
    scratch_dir = new_scratch_path(spark, "preprocess")
    return preprocessing.preprocess_exports(
        Catalog(spark, data_dir), f"{scratch_dir}/state", f"{scratch_dir}/output"
    )


def tabular_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled listing's configured feature columns as a single-precision vector, with its label."""
    feature_table = preprocessing.build_labelled_features(
        Catalog(spark, data_dir), new_scratch_path(spark, "preprocessor")
    )
    return feature_table.select(
        "id", DEFAULT_ROLES.tabular_vector(feature_table), DEFAULT_ROLES.label_value()
    )


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model sample for each labelled listing, with channel means in place of the image tensor."""
    catalog = Catalog(spark, data_dir)
    feature_table = preprocessing.build_labelled_features(
        catalog, new_scratch_path(spark, "preprocessor")
    )
    assembled = assemble_samples(
        feature_table, catalog.photos("train"), catalog.tokenizer, keep_image=False
    )
    samples = report_failed_photos(assembled)
    return samples.select(
        "id",
        "image_ok",
        "channel_means",
        "input_ids",
        "attention_mask",
        "tabular",
        "label",
    )


def training_sample_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export batched sample summaries for unaugmented validation data and ten reshuffled, augmented training epochs."""
    catalog = Catalog(spark, data_dir)
    feature_table = preprocessing.build_labelled_features(
        catalog, new_scratch_path(spark, "preprocessor")
    )
    return export_batches(
        catalog, feature_table, new_scratch_path(spark, "batches"), full_samples=False
    )


def fuse_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each labelled listing's tabular, text and image features into one input vector for a classifier head."""
    catalog = Catalog(spark, data_dir)
    feature_table = preprocessing.build_labelled_features(
        catalog, new_scratch_path(spark, "preprocessor")
    )
    return FeatureFusion(catalog).transform(
        feature_table, catalog.photos("train"), "id", LABEL
    )
