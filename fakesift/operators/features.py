"""Build unscaled risk features from raw listings: fill missing values, clean text and derive features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, struct

from fakesift.functions import signals
from fakesift.functions.text import normalize_name, fill_missing_text
from fakesift.operators.cleaning import TextCleaner
from fakesift.operators.encoding import TargetEncoder
from fakesift.operators.ordering import exact_medians
from fakesift.operators.partitioning import (
    Dimension,
    lookup,
    materialize_for_size_estimate,
)
from fakesift.operators.wide_tables import with_many_columns
from fakesift.schema import (
    CATEGORY,
    MISSING_TEXT,
    PRICE,
    get_measure_columns,
    quoted,
    require_columns,
)

SENTINEL_COLUMNS = ("brand_name", CATEGORY, "description")
# If a measure's name contains one of these, a missing value means no activity. "price_discounted" also matches "count".
ZERO_FILL_FRAGMENTS = ("rating", "count", "gmv", "exemplar", "order")

PRICE_RATIO = "price_vs_cat_median"
DERIVED_FEATURES = (
    PRICE_RATIO,
    "name_len",
    "name_word_count",
    *signals.KEYWORDS,
    "brand_in_name_score",
    "has_ratings",
    "has_brand",
    "has_fake_returns",
)

# Measures that the derived features depend on. All others are optional, and extra measures are allowed.
REQUIRED_MEASURES = (PRICE, "rating_1_count", "item_count_fake_returns90")

MEDIANS_SCHEMA = "category string, category_median double"
# The rank error of an approximate median is at most 1 / MEDIAN_ACCURACY of the category's listing count.
MEDIAN_ACCURACY = 1_000


def fill_missing(
    listings: DataFrame, zero_fragments: Sequence[str] = ZERO_FILL_FRAGMENTS
) -> DataFrame:
    """Fill null text with the sentinel and missing counters with 0. NaNs in other measures become null."""
    dtypes = dict(listings.dtypes)
    fill_exprs = {
        name: f"coalesce({quoted(name)}, '{MISSING_TEXT}')" for name in SENTINEL_COLUMNS
    }
    for name in get_measure_columns(listings):
        value = (
            f"nanvl({quoted(name)}, NULL)"
            if dtypes[name] in ("float", "double")
            else quoted(name)
        )
        fill_exprs[name] = (
            f"coalesce({value}, 0)"
            if any(fragment in name for fragment in zero_fragments)
            else value
        )
    return with_many_columns(listings, fill_exprs)


def derive_row_features(
    listings: DataFrame, cleaner: TextCleaner, flags_before_fill: bool = False
) -> DataFrame:
    """Fill missing values, clean text and add all row-level derived features.

    By default, presence flags are computed after filling to match how stored models were trained, which makes
    ``has_ratings`` and ``has_brand`` constant. Set ``flags_before_fill`` to make them reflect actual missing values.
    """
    if flags_before_fill:
        filled = fill_missing(
            listings.withColumn("_flags", _struct(signals.presence_flags()))
        )
        filled = filled.select("*", "_flags.*").drop("_flags")
    else:
        filled = fill_missing(listings).withColumns(signals.presence_flags())
    filled = filled.withColumn("brand_name", normalize_name("brand_name"))
    cleaned = cleaner.clean(
        filled, {"name_rus": "name_rus", "description": "description"}
    )
    return cleaned.withColumns(
        {
            **signals.name_lengths("name_rus"),
            **signals.keyword_flags("description"),
            "brand_in_name_score": signals.brand_in_name_score(
                "brand_name", "name_rus"
            ),
        }
    )


def derive_features(listings: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Fill and clean the output of :func:`with_price_ratio`, and add the remaining derived features."""
    return derive_row_features(listings.drop("price", "category_median"), cleaner)


def category_medians(listings: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Compute the exact ``category_median`` price per ``category``. ``n_rows`` is an optional row count upper bound."""
    return materialize_for_size_estimate(
        exact_medians(
            _with_category_and_price(listings), "category", "price", n_rows
        ).toDF("category", "category_median")
    )


def approximate_category_medians(
    listings: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Approximate :func:`category_medians` in one pass, shuffling only a small quantile sketch per category."""
    median = percentile_approx("price", 0.5, accuracy).alias("category_median")
    return materialize_for_size_estimate(
        _with_category_and_price(listings).groupBy("category").agg(median)
    )


def with_price_ratio(
    listings: DataFrame,
    medians: DataFrame,
    encoder: TargetEncoder | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add the null-filled ``category`` and ``price``, the ``category_median`` and the price-to-median ratio.

    If an ``encoder`` is given, its target encodings are joined in the same pass. Otherwise, precomputed category
    ``counts`` let the lookup skip an extra scan of the listings.
    """
    if encoder is None:
        joined = lookup(
            _with_category_and_price(listings), medians, "category", counts=counts
        )
    else:
        joined = encoder.transform(
            _with_category_and_price(listings),
            along_with=[Dimension(medians, "category")],
        )
    return joined.withColumn(
        PRICE_RATIO, signals.price_ratio("price", col("category_median"))
    )


def pack_columns(
    df: DataFrame, columns: Sequence[str], element_type: str, fill_value: float
) -> Column:
    """Combine ``columns`` into one array, preserving their order and replacing nulls with ``fill_value``."""
    require_columns(df, columns, "the feature table")
    fill_sql = f"{element_type}('{fill_value}')"
    return expr(
        f"array({', '.join(f'coalesce({element_type}({quoted(name)}), {fill_sql})' for name in columns)})"
    )


def _with_category_and_price(listings: DataFrame) -> DataFrame:
    price = expr(f"coalesce(nanvl({PRICE}, NULL), 0)")
    return listings.withColumns(
        {"category": fill_missing_text(CATEGORY), "price": price}
    )


def _struct(columns: dict[str, Column]) -> Column:
    return struct(*[column.alias(name) for name, column in columns.items()])
