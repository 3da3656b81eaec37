"""DuckDB reference SQL for the queries with exact results in :mod:`fakesift.queries.reports`."""

from fakesift.functions.signals import KEYWORDS
from fakesift.plans.evidence import SIGNALS
from fakesift.queries.features_sql import (
    FILTERED_TEST,
    FILTERED_TRAIN,
    KEYS,
    derived_features_sql,
    encodings,
)
from fakesift.queries.ingestion_sql import unpivot_sql, format_each, scale

LISTING_EVIDENCE = f"""
    WITH rates AS MATERIALIZED (FROM ({encodings(FILTERED_TRAIN)}) WHERE field = 'seller')
    SELECT id, price_vs_cat_median, {", ".join(SIGNALS)}, coalesce(encoded, (SELECT max(prior) FROM rates)) AS seller_te
    FROM ({derived_features_sql(FILTERED_TEST)}) LEFT JOIN rates ON key_value = {KEYS["seller"]}"""

SELLER_RISKS = f"""
    WITH history AS (
        SELECT {KEYS["seller"]} AS seller, count(*) AS n_labelled, sum(resolution)::BIGINT AS n_counterfeit
        FROM train_listings GROUP BY seller),
    signs AS (
        SELECT {KEYS["seller"]} AS seller, count(*) AS n_unlabelled,
            count(*) FILTER ({" + ".join(KEYWORDS)} > 0) AS n_keyword,
            count(*) FILTER (brand_in_name_score = 0.5) AS n_near_brand, sum(has_fake_returns)::BIGINT AS n_fake_returns
        FROM ({derived_features_sql("test_listings")}) GROUP BY seller)
    SELECT seller, n_labelled, n_counterfeit,
        (n_counterfeit + 20 * (SELECT avg(resolution) FROM train_listings)) / (n_labelled + 20) AS seller_te,
        n_unlabelled, n_keyword, n_near_brand, n_fake_returns
    FROM (SELECT seller, coalesce(COLUMNS('^n_'), 0) FROM history FULL JOIN signs USING (seller))"""

SIGNAL_LIFTS = f"""
    WITH listings AS MATERIALIZED ({derived_features_sql(FILTERED_TRAIN)}),
    signals AS (
        {format_each("SELECT '{0}' AS signal_name, {0}::DOUBLE AS signal_value, * FROM listings", SIGNALS, " UNION ALL ")})
    SELECT signal_name, signal_value, count(*) AS n_listings, sum(resolution)::BIGINT AS n_counterfeit,
        avg(resolution) AS counterfeit_rate,
        counterfeit_rate / (SELECT nullif(avg(resolution), 0) FROM listings) AS lift
    FROM signals GROUP BY signal_name, signal_value"""

MEASURE_DRIFT = f"""
    WITH old AS MATERIALIZED ({unpivot_sql("train_listings")}), new AS MATERIALIZED ({unpivot_sql("test_listings")}),
    gaps AS (
        SELECT measure, abs(
            sum(is_old) OVER up_to / nullif(sum(is_old) OVER whole, 0)
            - sum(1 - is_old) OVER up_to / nullif(sum(1 - is_old) OVER whole, 0)) AS gap
        FROM (SELECT *, 1 AS is_old FROM old UNION ALL SELECT *, 0 FROM new)
        WHERE value IS NOT NULL
        WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY value))
    SELECT measure, train_missing_share, test_missing_share, (test_mean - train_mean) / scale AS mean_shift, max_cdf_gap
    FROM (
        SELECT measure, avg((value IS NULL)::INT) AS train_missing_share, avg(value) AS train_mean,
            {scale("value")} AS scale
        FROM old GROUP BY measure)
    FULL JOIN (
        SELECT measure, avg((value IS NULL)::INT) AS test_missing_share, avg(value) AS test_mean
        FROM new GROUP BY measure) USING (measure)
    LEFT JOIN (SELECT measure, max(gap) AS max_cdf_gap FROM gaps GROUP BY measure) USING (measure)"""
