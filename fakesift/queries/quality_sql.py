"""DuckDB reference SQL for :mod:`fakesift.queries.quality`."""

DISTINCT_PREDICTIONS = "(SELECT DISTINCT * FROM run_predictions)"
IS_USABLE = "coalesce(resolution IS NOT NULL AND isfinite(logit), false)"
LOSS = "(greatest(logit, 0) - logit * resolution + ln(1 + exp(-abs(logit))))"
_USABLE_PREDICTIONS = f"(FROM {DISTINCT_PREDICTIONS} WHERE {IS_USABLE})"
_ROUNDED_LOGIT = "IF(abs(logit) < 1e15, round_even(logit, 0), logit)"


def _build_scores_sql(group_keys: str, prediction: str) -> str:
    return f"""
        WITH decided AS (SELECT *, {prediction} AS class, {LOSS} AS row_loss FROM {_USABLE_PREDICTIONS}),
        labels AS (
            SELECT {group_keys}, resolution AS label, count(*) AS support, count(*) FILTER (class = resolution) AS hits,
                sum(row_loss) AS total_loss
            FROM decided GROUP BY ALL),
        classes AS (SELECT {group_keys}, class AS label, count(*) AS predicted FROM decided GROUP BY ALL)
        SELECT {group_keys}, sum(support)::BIGINT AS n_rows, sum(total_loss) / n_rows AS loss,
            sum(hits) / n_rows AS accuracy,
            sum(support * coalesce(hits / predicted, 1)) / n_rows AS weighted_precision,
            sum(support * hits / support) / n_rows AS weighted_recall,
            sum(support * 2 * hits / (support + coalesce(predicted, 0))) / n_rows AS weighted_f1
        FROM labels LEFT JOIN classes USING ({group_keys}, label)
        GROUP BY {group_keys}"""


def _build_batch_means_sql(averaging: str, weight: str, batch_filter: str) -> str:
    metric_names = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
    means = [
        f"sum({name} * {weight}) FILTER ({batch_filter}) / sum({weight}) FILTER ({batch_filter}) AS {name}"
        for name in metric_names
    ]
    return f"""
        SELECT run_id, '{averaging}' AS averaging, count(*) FILTER ({batch_filter}) AS n_batches,
            sum(loss * {weight}) / sum({weight}) AS loss,
            {", ".join(means)}
        FROM batches GROUP BY run_id"""


PREDICTED_CLASSES = f"""
    SELECT run_id, id, TRY_CAST({_ROUNDED_LOGIT} AS BIGINT) AS round_class, (logit > 0)::INT AS threshold_class,
        IF(logit < -709, 0, 1 / (1 + exp(-logit))) AS probability
    FROM (SELECT run_id, id, IF(isfinite(logit), logit, NULL) AS logit FROM {DISTINCT_PREDICTIONS})"""

CLASSIFICATION_SCORES = f"""
    SELECT run_id, 'round' AS rule, * EXCLUDE (run_id, loss) FROM ({_build_scores_sql("run_id", _ROUNDED_LOGIT)})
    UNION ALL
    SELECT run_id, 'threshold', * EXCLUDE (run_id, loss) FROM ({_build_scores_sql("run_id", "(logit > 0)::INT")})"""

LOG_LOSSES = f"""
    SELECT * EXCLUDE (p), CASE WHEN p IN (0, 1) THEN 0 ELSE -p * ln(p) - (1 - p) * ln(1 - p) END AS prior_loss
    FROM (
        SELECT run_id, count(*) FILTER (used) AS n_rows, count(*) FILTER (NOT used) AS n_skipped,
            avg({LOSS}) FILTER (used) AS loss, avg(least({LOSS}, 100)) FILTER (used) AS capped_loss,
            avg(resolution) FILTER (used) AS p
        FROM (SELECT *, {IS_USABLE} AS used FROM {DISTINCT_PREDICTIONS})
        GROUP BY run_id)"""

CALIBRATION_BINS = f"""
    SELECT *, sum(n_rows * abs(accuracy - mean_confidence)) OVER run / sum(n_rows) OVER run AS ece
    FROM (
        SELECT run_id, least(floor(15 * confidence), 14)::INT AS bin, count(*) AS n_rows,
            avg(confidence) AS mean_confidence, avg(((logit > 0)::INT = resolution)::INT) AS accuracy
        FROM (SELECT *, 1 / (1 + exp(-abs(logit))) AS confidence FROM {_USABLE_PREDICTIONS})
        GROUP BY run_id, bin)
    WINDOW run AS (PARTITION BY run_id)"""

BATCH_AVERAGES = f"""
    WITH batches AS MATERIALIZED ({_build_scores_sql("run_id, batch_no", _ROUNDED_LOGIT)})
    {_build_batch_means_sql("validation", "1", "true")}
    UNION ALL {_build_batch_means_sql("evaluation", "n_rows", "true")}
    UNION ALL {_build_batch_means_sql("training", "1", "batch_no % 100 = 0")}"""

THRESHOLD_SCORES = f"""
    WITH counts AS (
        SELECT run_id, k::INT AS cutoff_percent, count(*) FILTER (flagged AND resolution = 1) AS tp,
            count(*) FILTER (flagged AND resolution = 0) AS fp, count(*) FILTER (NOT flagged AND resolution = 1) AS fn
        FROM (SELECT *, logit > ln(k / (100 - k)) AS flagged FROM {_USABLE_PREDICTIONS}, range(1, 100) AS cutoffs(k))
        GROUP BY run_id, k)
    SELECT *, IF(tp + fp = 0, 1, tp / (tp + fp)) AS counterfeit_precision,
        IF(tp + fn = 0, 1, tp / (tp + fn)) AS counterfeit_recall,
        IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS counterfeit_f1,
        row_number() OVER (PARTITION BY run_id ORDER BY counterfeit_f1 DESC, cutoff_percent) = 1 AS is_best
    FROM counts"""

RANKING_SCORES = f"""
    WITH placed AS (
        SELECT *, rank() OVER rising + (count(*) OVER (PARTITION BY run_id, logit) - 1) / 2 AS mid_rank,
            avg(resolution) OVER (PARTITION BY run_id ORDER BY logit DESC) AS precision_so_far
        FROM {_USABLE_PREDICTIONS}
        WINDOW rising AS (PARTITION BY run_id ORDER BY logit))
    SELECT run_id, count(*) FILTER (resolution = 1) AS n_counterfeit, count(*) FILTER (resolution = 0) AS n_genuine,
        (avg(mid_rank) FILTER (resolution = 1) - (n_counterfeit + 1) / 2) / nullif(n_genuine, 0) AS roc_auc,
        avg(precision_so_far) FILTER (resolution = 1) AS average_precision
    FROM placed GROUP BY run_id"""

ERRORS_BY_CATEGORY = f"""
    SELECT run_id, coalesce(listed, '__UNKNOWN__') AS category, count(*) AS n_rows,
        count(*) FILTER (logit > 0 AND resolution = 1) AS tp, count(*) FILTER (logit > 0 AND resolution = 0) AS fp,
        count(*) FILTER (logit <= 0 AND resolution = 1) AS fn, avg({LOSS}) AS loss,
        IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS counterfeit_f1
    FROM {_USABLE_PREDICTIONS}
    LEFT JOIN (SELECT id, coalesce(commercial_type_name4, '__MISSING__') AS listed FROM train_listings) USING (id)
    GROUP BY run_id, category"""
