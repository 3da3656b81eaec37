"""Build model-ready feature tables and a saved preprocessor from raw listings and photo folders."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fakesift.operators.cleaning import TextCleaner
from fakesift.operators.encoding import ENCODED_COLUMNS, TargetEncoder
from fakesift.operators.features import (
    DERIVED_FEATURES,
    MEDIANS_SCHEMA,
    REQUIRED_MEASURES,
    category_medians,
    derive_features,
    with_price_ratio,
)
from fakesift.operators.narrowing import StoragePlan
from fakesift.operators.photo_files import PhotoFilter, filter_listings_with_photos
from fakesift.operators.roles import ColumnRoles, feature_columns
from fakesift.operators.scaling import Scaler, scaled_name
from fakesift.plans.catalog import Catalog
from fakesift.plans.ingestion import ingest_exports
from fakesift.schema import (
    CATEGORY,
    ID_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    PRICE,
    TEXT_COLUMNS,
    to_ddl,
    get_measure_columns,
    quoted,
    require_columns,
)
from fakesift.sources import storage
from fakesift.sources.csv_files import read_csv, read_header, write_csv
from fakesift.sources.scratch import cached, materialize, store_table

logger = logging.getLogger(__name__)

# Default features, for listings with only the standard measure columns.
NUMERIC_FEATURES = (*MEASURE_COLUMNS, *DERIVED_FEATURES)
TABULAR_FEATURES = (*map(scaled_name, NUMERIC_FEATURES), *ENCODED_COLUMNS)
# Sidecar file of an exported feature table, recording how many listings the photo filter kept and removed.
ROW_COUNTS_FILE = "_row_counts.json"
_PASSTHROUGH_COLUMNS = ("id", "name_rus", "item_id", LABEL, "description")


@dataclass(frozen=True)
class KeyStatistics:
    """Training statistics keyed by category, brand and seller: median prices and counterfeit rates."""

    medians: DataFrame
    encoder: TargetEncoder

    @classmethod
    def fit(
        cls, labelled: DataFrame, path: str, train_filter: str = "true"
    ) -> "KeyStatistics":
        """Fit and save to ``path``. Rates use rows matching ``train_filter``; medians need no label and use all rows."""
        medians = store_table(category_medians(labelled), f"{path}/medians")
        return cls(medians, TargetEncoder.fit(labelled.filter(train_filter), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyStatistics":
        """Load the statistics at ``path``, whether saved on their own or as part of a :class:`Preprocessor`."""
        encoder = TargetEncoder.load(spark, path)
        return cls(
            spark.read.schema(MEDIANS_SCHEMA).parquet(f"{path}/medians"), encoder
        )

    def transform(
        self,
        listings: DataFrame,
        cleaner: TextCleaner,
        medians: DataFrame | None = None,
    ) -> DataFrame:
        """Impute and clean raw ``listings`` and add derived features and target encodings, without scaling."""
        enriched = with_price_ratio(
            listings, self.medians if medians is None else medians, self.encoder
        )
        return derive_features(enriched, cleaner)


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on the training data and applied to all later listings.

    Fitting also fixes the feature set: every measure column in the training table, plus the derived features.
    """

    statistics: KeyStatistics
    scaler: Scaler

    @property
    def tabular_features(self) -> tuple[str, ...]:
        """The scaled and encoded columns that :meth:`transform` adds."""
        return (*map(scaled_name, self.scaler.moments), *ENCODED_COLUMNS)

    @classmethod
    def fit(
        cls, labelled: DataFrame, cleaner: TextCleaner, path: str
    ) -> "Preprocessor":
        """Fit on raw labelled listings, save to ``path``, and return the saved preprocessor."""
        statistics = _fit_on_key_columns(labelled, path)
        enriched = with_price_ratio(
            labelled,
            statistics.medians,
            counts=statistics.encoder.key_counts("category"),
        )
        derived = derive_features(enriched, cleaner)
        Scaler.fit(derived, _numeric_features(labelled)).save(
            labelled.sparkSession, path
        )
        return cls.load(labelled.sparkSession, path)

    @staticmethod
    def fit_transform(
        labelled: DataFrame, cleaner: TextCleaner, path: str, train_filter: str = "true"
    ) -> DataFrame:
        """Fit on the rows matching ``train_filter``, save to ``path``, and return features for all rows.

        Rows are materialized just before scaling, so text cleaning and key lookups run only once.
        """
        statistics = _fit_on_key_columns(labelled, path, train_filter)
        unscaled = materialize(statistics.transform(labelled, cleaner), "unscaled")
        scaler = Scaler.fit(unscaled.filter(train_filter), _numeric_features(labelled))
        scaler.save(labelled.sparkSession, path)
        return scaler.transform(unscaled)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load the preprocessor saved at ``path``. Fails if there is none."""
        return cls(
            scaler=Scaler.load(spark, path), statistics=KeyStatistics.load(spark, path)
        )

    def save(self, path: str) -> None:
        """Save a copy to another ``path``."""
        medians = store_table(self.statistics.medians, f"{path}/medians")
        self.statistics.encoder.save(path)
        self.scaler.save(medians.sparkSession, path)

    def transform(
        self,
        listings: DataFrame,
        cleaner: TextCleaner,
        medians: DataFrame | None = None,
    ) -> DataFrame:
        """Compute features for raw ``listings``. Price ratios use ``medians``, defaulting to the training medians."""
        return self.scaler.transform(
            self.statistics.transform(listings, cleaner, medians)
        )


def get_listings_with_photos(catalog: Catalog, split: str) -> DataFrame:
    """Return the catalog's ``train`` or ``test`` listings that have a file in the matching photo folder."""
    return filter_listings_with_photos(
        _get_validated_listings(catalog, split), catalog.photos(split), balance=True
    )


def get_listings_and_medians(
    catalog: Catalog, split: str
) -> tuple[DataFrame, DataFrame]:
    """Return the listings from :func:`get_listings_with_photos` and their median price per category.

    Prices drift, so a later batch table is compared with its own medians. A stream is unbounded and uses the training
    medians instead.
    """
    listings = get_listings_with_photos(catalog, split)
    return listings, category_medians(listings, n_rows=catalog.listings(split).count())


def build_derived_features(catalog: Catalog, split: str) -> DataFrame:
    """Add every feature that needs no fitted state to the listings from :func:`get_listings_with_photos`."""
    listings, medians = get_listings_and_medians(catalog, split)
    return derive_features(with_price_ratio(listings, medians), catalog.cleaner)


def build_features(
    catalog: Catalog, split: str, preprocessor: Preprocessor
) -> DataFrame:
    """Add all features to the listings from :func:`get_listings_with_photos`, using a saved ``preprocessor``."""
    listings, medians = get_listings_and_medians(catalog, split)
    return preprocessor.transform(listings, catalog.cleaner, medians)


def get_tabular_feature_names(catalog: Catalog) -> tuple[str, ...]:
    """Return the scaled and encoded columns that a preprocessor fitted on the catalog's labelled listings will add."""
    return (
        *map(scaled_name, _numeric_features(catalog.listings("train"))),
        *ENCODED_COLUMNS,
    )


def read_feature_table(spark: SparkSession, path: str, roles: ColumnRoles) -> DataFrame:
    """Read the feature CSV at ``path``, with a schema that types all features and the columns named in ``roles``."""
    header = read_header(spark, path)
    numeric_cols = feature_columns(header) + list(roles.tabular or ())
    types = dict.fromkeys(numeric_cols, "double") | {
        roles.key: "bigint",
        roles.item: "bigint",
        roles.label: "int",
    }
    table = read_csv(
        spark, path, to_ddl({name: types.get(name, "string") for name in header})
    )
    roles.check(table)
    return table


def fit_preprocessor(catalog: Catalog, state: str) -> Preprocessor:
    """Fit and save only the preprocessor, for jobs that need no training features."""
    return Preprocessor.fit(
        get_listings_with_photos(catalog, "train"), catalog.cleaner, state
    )


def build_labelled_features(catalog: Catalog, state: str) -> DataFrame:
    """Fit and save the preprocessor, and return the features of the labelled listings without exporting them."""
    return Preprocessor.fit_transform(
        get_listings_with_photos(catalog, "train"), catalog.cleaner, state
    )


def preprocess_labelled(catalog: Catalog, state: str, output: str) -> DataFrame:
    """Save the preprocessor to ``state`` and downcast features to ``output`` as CSV; return them at full precision."""
    return _fit_and_export(
        catalog, _get_validated_listings(catalog, "train"), state, output
    )


def preprocess_unlabelled(catalog: Catalog, state: str, output: str) -> DataFrame:
    """Like :func:`preprocess_labelled` for the unlabelled listings, using the preprocessor saved at ``state``."""
    preprocessor = Preprocessor.load(catalog.spark, state)
    photo_filter = PhotoFilter(
        _get_validated_listings(catalog, "test"), catalog.photos("test")
    )
    prices = materialize(photo_filter.kept.select(CATEGORY, PRICE), "prices")
    features = preprocessor.transform(
        photo_filter.kept, catalog.cleaner, category_medians(prices)
    )
    return _export(
        photo_filter, materialize(_select_model_columns(features), "features"), output
    )


def preprocess_both(
    catalog: Catalog, state: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Preprocess the labelled listings to ``output/train``, then the unlabelled ones to ``output/test``."""
    train = preprocess_labelled(catalog, state, f"{output}/train")
    return train, preprocess_unlabelled(catalog, state, f"{output}/test")


def preprocess_exports(catalog: Catalog, state: str, output: str) -> DataFrame:
    """Like :func:`preprocess_labelled` for CSV exports; write features, typed listings and quarantine to ``output``."""
    listings = ingest_exports(catalog.exports(), output).drop("file_name")
    return _fit_and_export(catalog, listings, state, f"{output}/features")


def _get_validated_listings(catalog: Catalog, split: str) -> DataFrame:
    listings = catalog.listings(split)
    required_cols = [*ID_COLUMNS, *TEXT_COLUMNS, *REQUIRED_MEASURES]
    require_columns(
        listings,
        [*required_cols, LABEL] if split == "train" else required_cols,
        f"{split}_listings",
    )
    return listings


def _fit_and_export(
    catalog: Catalog, labelled: DataFrame, state: str, output: str
) -> DataFrame:
    photo_filter = PhotoFilter(labelled, catalog.photos("train"))
    features = Preprocessor.fit_transform(photo_filter.kept, catalog.cleaner, state)
    return _export(photo_filter, features, output, fitted_state=state)


def _fit_on_key_columns(
    labelled: DataFrame, path: str, train_filter: str = "true"
) -> KeyStatistics:
    """Fit :class:`KeyStatistics`, caching the few input columns because fitting takes several passes."""
    keys = labelled.selectExpr(
        LABEL,
        "brand_name",
        "seller_id",
        CATEGORY,
        PRICE,
        f"{train_filter} AS is_training",
    )
    with cached(keys):
        return KeyStatistics.fit(keys, path, "is_training")


def _numeric_features(labelled: DataFrame) -> list[str]:
    """List standard measures, extra measures sorted by name, then derived features, regardless of column order."""
    measures = set(get_measure_columns(labelled)) - set(DERIVED_FEATURES)
    return [
        *(name for name in MEASURE_COLUMNS if name in measures),
        *sorted(measures - set(MEASURE_COLUMNS)),
        *DERIVED_FEATURES,
    ]


def _select_model_columns(features: DataFrame) -> DataFrame:
    available_cols = set(features.columns)
    passthrough_cols = [name for name in _PASSTHROUGH_COLUMNS if name in available_cols]
    return features.selectExpr(
        *passthrough_cols, *map(quoted, feature_columns(features.columns))
    )


def _export(
    photo_filter: PhotoFilter,
    features: DataFrame,
    output: str,
    fitted_state: str | None = None,
) -> DataFrame:
    """Write the downcast features as CSV with their row counts, and return them at full precision.

    Pass ``fitted_state`` only if it was fitted on these same rows; its scaler then supplies the ranges for downcasting.
    """
    table = _select_model_columns(features)
    known_moments = (
        Scaler.load(table.sparkSession, fitted_state).scaled_moments()
        if fitted_state
        else None
    )
    storage_plan = StoragePlan.fit(table, known_moments)
    counts = photo_filter.row_counts(n_kept=storage_plan.moments["id"].n_rows)
    logger.info(
        "Read %d listings, removed %d for lack of a photo, kept %d, %d of them without a PNG",
        *counts.values(),
    )
    write_csv(storage_plan.apply(table), output)
    storage.write_json(table.sparkSession, f"{output}/{ROW_COUNTS_FILE}", counts)
    return table
