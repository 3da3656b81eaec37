"""DuckDB reference SQL for the :mod:`fakesift.queries.features` queries that use no pixel data or randomness."""

from fakesift.operators.features import DERIVED_FEATURES
from fakesift.plans.preprocessing import NUMERIC_FEATURES, TABULAR_FEATURES
from fakesift.queries.ingestion_sql import (
    ACCEPTED_RECORDS,
    NUMBER,
    unpivot_sql,
    format_each,
    scale,
)
from fakesift.queries.photos_sql import photo_filter_sql
from fakesift.queries.text_sql import (
    CATEGORY,
    FILLED_BRAND,
    score_brand_match,
    clean_text,
    flags,
)
from fakesift.schema import MEASURE_COLUMNS

KEYS = {
    "brand": FILLED_BRAND,
    "seller": "coalesce(seller_id::VARCHAR, 'nan')",
    "category": CATEGORY,
}
_AGE_COLUMNS = ("item_time_alive", "seller_time_alive")
_SCALER_FIT = f"IF(min({{0}}) = max({{0}}), min({{0}}), avg({{0}})) AS {{0}}_mean, {scale('{0}')} AS {{0}}_scale"
_SCALED = "(" + NUMBER + " - {0}_mean) / {0}_scale AS {0}_scaled"


def _fill_missing_sql(listings: str) -> str:
    return f"""
        SELECT * REPLACE (
            {format_each("coalesce({0}, '__MISSING__') AS {0}", ["brand_name", "description", "commercial_type_name4"])},
            {format_each("coalesce(" + NUMBER + ", 0) AS {0}", [name for name in MEASURE_COLUMNS if name not in _AGE_COLUMNS])},
            {format_each(NUMBER + " AS {0}", _AGE_COLUMNS)})
        FROM {listings}"""


def derived_features_sql(listings: str) -> str:
    """Build SQL that imputes and cleans ``listings`` and adds derived features, using medians from the same rows."""
    return f"""
        SELECT *, commercial_type_name4 AS category,
            price_discounted / nullif(median(price_discounted) OVER (PARTITION BY commercial_type_name4) + 1, 0)
                AS price_vs_cat_median,
            length(name_rus)::INT AS name_len, len(regexp_extract_all(name_rus, '[^ ]+'))::INT AS name_word_count,
            {flags("description")}, {score_brand_match("brand_name", "name_rus")} AS brand_in_name_score,
            1 AS has_ratings, 1 AS has_brand, (item_count_fake_returns90 > 0)::INT AS has_fake_returns
        FROM (
            SELECT * REPLACE (
                {clean_text("filled.name_rus")} AS name_rus, {clean_text("filled.description")} AS description,
                {FILLED_BRAND} AS brand_name)
            FROM ({_fill_missing_sql(listings)}) filled)"""


def encodings(labelled_listings: str) -> str:
    """Build SQL that computes smoothed target encodings from ``labelled_listings``."""
    key_structs = ", ".join(
        f"{{'field': '{field}', 'key_value': {key}}}" for field, key in KEYS.items()
    )
    return f"""
        SELECT *, (n_counterfeit + 20 * prior) / (n + 20) AS encoded
        FROM (
            SELECT field, key_value, count(*) AS n, sum(resolution)::BIGINT AS n_counterfeit,
                (SELECT avg(resolution) FROM {labelled_listings}) AS prior
            FROM (SELECT resolution, unnest([{key_structs}], recursive := true) FROM {labelled_listings})
            GROUP BY field, key_value)"""


def _encoded_rate_sql(field: str) -> str:
    return f"(SELECT encoded FROM rates WHERE field = '{field}' AND key_value = {KEYS[field]})"


ENCODED = ", ".join(
    f"coalesce({_encoded_rate_sql(field)}, (SELECT max(prior) FROM rates)) AS {field}_te"
    for field in KEYS
)


def feature_table(fit_table: str, transform_table: str, label_sql: str) -> str:
    """Build SQL that fits scaling and encoding on raw ``fit_table`` and applies them to derived ``transform_table``."""
    return f"""
        WITH training AS MATERIALIZED ({derived_features_sql(fit_table)}),
        rates AS MATERIALIZED ({encodings("training")}),
        fit AS (SELECT {format_each(_SCALER_FIT, NUMERIC_FEATURES)} FROM training)
        SELECT id, name_rus, item_id, {label_sql} description, {format_each(_SCALED, NUMERIC_FEATURES)}, {ENCODED}
        FROM {transform_table}, fit"""


FILTERED_TRAIN = photo_filter_sql("train_listings", "train")
FILTERED_TEST = photo_filter_sql("test_listings", "test")

FILLED_LISTINGS = _fill_missing_sql("train_listings")

PRESENCE_FLAGS = f"""
    SELECT id, ({NUMBER.format("rating_1_count")} IS NOT NULL)::INT AS has_ratings,
        (brand_name IS NOT NULL)::INT AS has_brand,
        coalesce({NUMBER.format("item_count_fake_returns90")} > 0, false)::INT AS has_fake_returns
    FROM train_listings"""

PRICE_RATIOS = f"""
    SELECT *, median(price) OVER (PARTITION BY category) AS category_median,
        price / nullif(category_median + 1, 0) AS price_vs_cat_median
    FROM (SELECT id, commercial_type_name4 AS category, price_discounted AS price FROM ({FILLED_LISTINGS}))"""

RISK_FEATURES = f"""
    SELECT id, name_rus, description, brand_name, category, {", ".join(DERIVED_FEATURES)}
    FROM ({derived_features_sql(FILTERED_TRAIN)})"""

SCALER_STATISTICS = f"""
    SELECT measure, count(value) AS n, avg(value) AS mean, {scale("value")} AS scale
    FROM ({unpivot_sql("train_listings")}) GROUP BY measure"""

STANDARDIZED_MEASURES = f"""
    WITH fit AS (
        SELECT {format_each(_SCALER_FIT, MEASURE_COLUMNS)} FROM (SELECT {format_each(NUMBER + " AS {0}", MEASURE_COLUMNS)} FROM train_listings))
    SELECT id, {format_each(_SCALED, MEASURE_COLUMNS)} FROM test_listings, fit"""

TARGET_ENCODINGS = encodings("train_listings")

ENCODED_TEST_LISTINGS = f"""
    WITH rates AS MATERIALIZED ({TARGET_ENCODINGS})
    SELECT id, {ENCODED}, {", ".join(f"{_encoded_rate_sql(field)} IS NOT NULL AS {field}_seen" for field in KEYS)}
    FROM test_listings"""

TRAIN_FEATURES = feature_table(FILTERED_TRAIN, "training", "resolution,")

TEST_FEATURES = feature_table(
    FILTERED_TRAIN, f"({derived_features_sql(FILTERED_TEST)})", ""
)

EXPORT_FEATURES = feature_table(
    photo_filter_sql(f"({ACCEPTED_RECORDS})", "train"), "training", "resolution,"
)

TABULAR_VECTORS = f"""
    SELECT id, [{format_each("coalesce({0}::FLOAT, 'NaN')", ["item_id", *TABULAR_FEATURES])}] AS tabular,
        resolution::FLOAT AS label
    FROM ({TRAIN_FEATURES})"""
