"""DuckDB SQL equivalents of the final results of :mod:`fakesift.queries.streams`, computed over all input data."""

from fakesift.functions.signals import KEYWORDS
from fakesift.queries.features_sql import (
    ENCODED,
    PRICE_RATIOS,
    TARGET_ENCODINGS,
    derived_features_sql,
    encodings,
)
from fakesift.queries.ingestion_sql import ACCEPTED_RECORDS, RECORD_OUTCOMES
from fakesift.queries.quality_sql import DISTINCT_PREDICTIONS, IS_USABLE, LOSS
from fakesift.queries.runs_sql import EPOCH_RESULTS

_DISTINCT_UPDATES = "(SELECT DISTINCT * FROM listing_updates)"

INGESTED_FILES = f"""
    SELECT file_name, coalesce(sum(n_records) FILTER (outcome = 'accepted'), 0)::BIGINT AS n_accepted,
        coalesce(max(counterfeits), 0)::BIGINT AS n_counterfeit,
        coalesce(sum(n_records) FILTER (outcome != 'accepted'), 0)::BIGINT AS n_rejected
    FROM ({RECORD_OUTCOMES})
    LEFT JOIN (SELECT file_name, sum(resolution) AS counterfeits FROM ({ACCEPTED_RECORDS}) GROUP BY 1) USING (file_name)
    GROUP BY file_name"""

UPDATED_ENCODINGS = f"""
    WITH counted AS MATERIALIZED (
        FROM train_listings UNION ALL SELECT DISTINCT * EXCLUDE (file_name) FROM ({ACCEPTED_RECORDS}))
    {encodings("counted")}"""

EDIT_EVIDENCE = f"""
    WITH rates AS MATERIALIZED ({TARGET_ENCODINGS})
    SELECT update_id, id, price_discounted / nullif(category_median + 1, 0) AS price_vs_cat_median, brand_in_name_score,
        {", ".join(KEYWORDS)}, {ENCODED}
    FROM ({derived_features_sql(_DISTINCT_UPDATES)})
    LEFT JOIN (SELECT DISTINCT category, category_median FROM ({PRICE_RATIOS})) USING (category)"""

PHOTO_READINESS = f"""
    SELECT update_id, id,
        CASE WHEN modified_at <= updated_at THEN 'ready'
            WHEN modified_at <= updated_at + INTERVAL 24 HOUR THEN 'waited' ELSE 'timed_out' END AS status,
        CASE status WHEN 'ready' THEN 0
            WHEN 'waited' THEN (epoch_us(modified_at) - epoch_us(updated_at)) // 1000000 END AS wait_seconds
    FROM {_DISTINCT_UPDATES} LEFT JOIN (FROM image_files WHERE folder = 'test') ON file_name = item_id || '.png'"""

RUN_STATUSES = f"""
    WITH epochs AS MATERIALIZED ({EPOCH_RESULTS}),
    best AS (
        SELECT run_id, first(epoch ORDER BY loss_valid, epoch) AS best_epoch, min(loss_valid) AS best_valid_loss
        FROM epochs WHERE loss_valid IS NOT NULL GROUP BY run_id)
    SELECT run_id, max(epoch) AS last_epoch, best_epoch, best_valid_loss,
        (count(*) FILTER (best_epoch IS NULL OR epoch > best_epoch))::INT AS epochs_since_best,
        epochs_since_best > 10 AS stalled
    FROM epochs LEFT JOIN best USING (run_id)
    GROUP BY run_id, best_epoch, best_valid_loss"""

HOURLY_QUALITY = f"""
    SELECT run_id, to_timestamp(3600 * floor(epoch(scored_at) / 3600)) AS hour_start, count(*) AS n_scored,
        count(*) FILTER (isfinite(logit) AND logit > 0) AS n_flagged, count(*) FILTER ({IS_USABLE}) AS n_judged,
        avg(((logit > 0)::INT = resolution)::INT) FILTER ({IS_USABLE}) AS accuracy,
        avg({LOSS}) FILTER ({IS_USABLE}) AS loss
    FROM {DISTINCT_PREDICTIONS}
    GROUP BY run_id, hour_start"""
