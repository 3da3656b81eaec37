"""DuckDB reference SQL for :mod:`fakesift.queries.runs`."""

from fakesift.operators.runs import METRICS, PHASES
from fakesift.queries.ingestion_sql import NUMBER

_LATEST_STEPS = """(
    FROM batch_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, phase, metric, step ORDER BY logged_at DESC) = 1)"""


def _build_weighted_mean_sql(predicate: str) -> str:
    filter_clause = f"FILTER (isfinite(metric_value) AND {predicate})"
    return f"fsum(metric_value * n ORDER BY metric_value * n) {filter_clause} / sum(n) {filter_clause}"


_COLUMNS = ", ".join(
    _build_weighted_mean_sql(f"metric = '{metric}' AND phase = '{phase}'")
    + f" AS {metric}_{phase}"
    for metric in METRICS
    for phase in PHASES
)

RUNNING_MEANS = f"""
    SELECT run_id, epoch, phase, metric, step, (sum(n) OVER so_far)::BIGINT AS total_n,
        sum(metric_value * n) OVER so_far / total_n AS running_mean
    FROM {_LATEST_STEPS} WHERE isfinite(metric_value)
    WINDOW so_far AS (PARTITION BY run_id, epoch, phase, metric ORDER BY step)"""

EPOCH_RESULTS = (
    f"SELECT run_id, epoch, {_COLUMNS} FROM {_LATEST_STEPS} GROUP BY run_id, epoch"
)

LATEST_EPOCHS = f"""
    SELECT run_id, epoch, (count(*) OVER (PARTITION BY run_id))::INT AS n_epochs, * EXCLUDE (run_id, epoch)
    FROM ({EPOCH_RESULTS})
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)"""

EPOCH_IMPROVEMENTS = f"""
    WITH monitored AS (
        SELECT DISTINCT run_id, monitor[:3] AS mode, monitor[5:] AS series
        FROM training_runs JOIN batch_metrics USING (run_id)
        WHERE monitor[:4] IN ('min ', 'max ') AND monitor[5:] = metric || '/' || phase),
    scores AS MATERIALIZED (
        SELECT run_id, epoch, coalesce(mode, 'off') AS monitor_mode, {_build_weighted_mean_sql("series = metric || '/' || phase")} AS score
        FROM {_LATEST_STEPS} LEFT JOIN monitored USING (run_id)
        GROUP BY run_id, epoch, mode),
    marked AS MATERIALIZED (
        SELECT *, monitor_mode = 'off' OR (score IS NOT NULL AND NOT EXISTS (
            FROM scores earlier
            WHERE earlier.run_id = this.run_id AND earlier.epoch < this.epoch
                AND IF(this.monitor_mode = 'min', earlier.score <= this.score, earlier.score >= this.score)
        )) AS improved
        FROM scores this)
    SELECT * EXCLUDE (streak),
        (count(*) FILTER (NOT improved) OVER (PARTITION BY run_id, streak ORDER BY epoch))::INT AS stale_epochs
    FROM (SELECT *, sum(improved::INT) OVER (PARTITION BY run_id ORDER BY epoch) AS streak FROM marked)"""

EARLY_STOPS = f"""
    SELECT run_id, early_stop AS patience, stop_epoch,
        max(epoch) FILTER (improved AND (stop_epoch IS NULL OR epoch <= stop_epoch)) AS best_epoch,
        (count(*) FILTER (epoch > stop_epoch))::INT AS epochs_saved
    FROM (
        SELECT *, min(epoch) FILTER (stale_epochs > early_stop) OVER (PARTITION BY run_id) AS stop_epoch
        FROM ({EPOCH_IMPROVEMENTS}) LEFT JOIN training_runs USING (run_id))
    GROUP BY run_id, early_stop, stop_epoch"""

BEST_CHECKPOINTS = f"""
    SELECT run_id, epoch,
        (row_number() OVER (PARTITION BY run_id ORDER BY IF(monitor_mode = 'min', score, -score), epoch))::INT AS place,
        score
    FROM ({EPOCH_IMPROVEMENTS}) JOIN training_runs USING (run_id)
    WHERE score IS NOT NULL
    QUALIFY save_topk IS NULL OR save_topk <= 0 OR place <= save_topk"""

HYPERPARAMETER_RANKING = f"""
    WITH best AS (
        SELECT run_id, epoch, loss_valid FROM ({EPOCH_RESULTS}) WHERE loss_valid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loss_valid, epoch) = 1)
    SELECT learning_rate, coalesce({NUMBER.format("weight_decay")}, 0) AS weight_decay, batch_size, count(*) AS n_runs,
        avg(loss_valid) AS mean_best_loss, min(loss_valid) AS best_loss,
        first(run_id ORDER BY loss_valid, run_id) AS best_run_id, first(epoch ORDER BY loss_valid, run_id) AS best_epoch
    FROM best JOIN training_runs USING (run_id)
    GROUP BY 1, 2, 3"""
