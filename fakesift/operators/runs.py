"""Aggregate the per-batch metric log of many training runs.

The log is reduced to one row per run and epoch before applying any window partitioned by run alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, when

from fakesift.functions.logits import is_finite
from fakesift.operators.ordering import Ordering
from fakesift.operators.partitioning import lookup

METRICS = ("loss", "accuracy", "precision", "recall", "f1")
PHASES = ("train", "valid")
EPOCH_COLUMNS = tuple(f"{metric}_{phase}" for metric in METRICS for phase in PHASES)
SERIES_KEYS = ("run_id", "epoch", "phase", "metric")
IS_VALID_LOSS = "metric = 'loss' AND phase = 'valid'"
PATIENCE = 10


def latest_steps(log: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per step. A resumed run overwrites a step even with an invalid value."""
    return log.groupBy(*SERIES_KEYS, "step").agg(
        expr("max_by(metric_value, logged_at) AS metric_value"),
        expr("max_by(n, logged_at) AS n"),
        expr("max(logged_at) AS logged_at"),
    )


def collapse_other_series(log: DataFrame, condition: str) -> DataFrame:
    """Assign a placeholder series and step to rows that fail ``condition``, as they only show that an epoch exists.

    Map-side aggregation in :func:`latest_steps` then reduces them to one row per epoch, minimizing the shuffle.
    """
    placeholders = {"phase": "''", "metric": "''", "step": "0"}
    return log.withColumns(
        {
            name: expr(f"IF({condition}, {name}, {value})")
            for name, value in placeholders.items()
        }
    )


def running_means(log: DataFrame) -> DataFrame:
    """Compute each metric's cumulative weighted mean within its epoch and phase, at every step with a finite value."""
    finite_steps = latest_steps(log).filter(is_finite("metric_value"))
    # The overall step range bounds the length of every series, regardless of the log size.
    (max_series_length,) = log.agg(
        expr("bigint(least(count(*), double(max(step)) - min(step) + 1))")
    ).first()
    by_step = Ordering.by_value(
        col("step"), log.select("step").distinct(), max_series_length
    )
    totals = by_step.running_totals(
        finite_steps,
        SERIES_KEYS,
        {"total_n": col("n"), "total": expr("metric_value * n")},
    )
    return totals.selectExpr(
        *SERIES_KEYS, "step", "total_n", "total / total_n AS running_mean"
    )


def epoch_means(log: DataFrame) -> DataFrame:
    """Compute the weighted ``mean`` of each series; null if it has no finite values after deduplication."""
    steps = latest_steps(log).withColumn(
        "value", when(is_finite("metric_value"), col("metric_value"))
    )
    return steps.groupBy(*SERIES_KEYS).agg(
        _deterministic_mean("value", "n").alias("mean")
    )


def epoch_results(log: DataFrame) -> DataFrame:
    """Pivot to one row per run and epoch, with a column such as ``loss_valid`` for each metric and phase."""
    columns = [
        expr(
            f"max(IF(metric = '{metric}' AND phase = '{phase}', mean, NULL)) AS {metric}_{phase}"
        )
        for metric in METRICS
        for phase in PHASES
    ]
    return epoch_means(log).groupBy("run_id", "epoch").agg(*columns)


def latest_epochs(results: DataFrame) -> DataFrame:
    """Return each run's latest epoch from :func:`epoch_results`, along with its epoch count."""
    latest_metrics = [
        expr(f"max_by({name}, epoch) AS {name}") for name in EPOCH_COLUMNS
    ]
    return results.groupBy("run_id").agg(
        expr("max(epoch) AS epoch"), expr("int(count(*)) AS n_epochs"), *latest_metrics
    )


def monitored_scores(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Per run and epoch, the ``score`` that the run's ``monitor`` setting names, such as ``min loss/valid``.

    ``monitor_mode`` is ``off`` for a run that monitors nothing, or something it never logged. ``cost`` is the score
    signed so that lower is better. The run's ``early_stop`` and ``save_topk`` settings come along.
    """
    series = "concat(nullif(metric, ''), '/', phase)"
    direction = f"CASE monitor WHEN concat('min ', {series}) THEN 1 WHEN concat('max ', {series}) THEN -1 END"
    settings = settings.select("run_id", "monitor", "early_stop", "save_topk")
    monitored = collapse_other_series(
        lookup(log, settings, "run_id", spread_by="step"), f"{direction} IS NOT NULL"
    )
    epochs = (
        epoch_means(monitored)
        .join(settings, "run_id", "left")
        .withColumn("direction", expr(direction))
        .groupBy("run_id", "epoch", "early_stop", "save_topk")
        .agg(
            expr("max(direction) AS direction"),
            expr("max(IF(direction IS NULL, NULL, mean)) AS score"),
        )
    )
    run_direction = "max(direction) OVER (PARTITION BY run_id)"
    return epochs.selectExpr(
        "* EXCEPT (direction)",
        f"CASE {run_direction} WHEN 1 THEN 'min' WHEN -1 THEN 'max' ELSE 'off' END AS monitor_mode",
        "direction * score AS cost",
    )


def with_improvement(scores: DataFrame) -> DataFrame:
    """Add ``improved`` (strictly better than all earlier epochs) and ``stale_epochs`` since the last improvement."""
    run_window = Window.partitionBy("run_id").orderBy("epoch")
    previous_best = F.min("cost").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    improved = "monitor_mode = 'off' OR coalesce(cost < best_before, cost IS NOT NULL)"
    last_improved = F.max(expr("IF(improved, position, 0)")).over(run_window)
    return (
        scores.withColumns(
            {"best_before": previous_best, "position": row_number().over(run_window)}
        )
        .withColumn("improved", expr(improved))
        .withColumn("stale_epochs", col("position") - last_improved)
        .drop("best_before", "position")
    )


def find_early_stopping_epochs(improvements: DataFrame) -> DataFrame:
    """Find each run's first epoch that exceeds its patience, the best epoch up to it, and the epochs saved."""
    stop_epoch = expr(
        "min(IF(stale_epochs > early_stop, epoch, NULL)) OVER (PARTITION BY run_id)"
    )
    return (
        improvements.withColumn("stop_epoch", stop_epoch)
        .groupBy("run_id", expr("early_stop AS patience"), "stop_epoch")
        .agg(
            expr(
                "max(IF(improved AND coalesce(epoch <= stop_epoch, true), epoch, NULL)) AS best_epoch"
            ),
            expr("int(count_if(epoch > stop_epoch)) AS epochs_saved"),
        )
    )


def checkpoints_to_keep(scores: DataFrame) -> DataFrame:
    """Return each run's best ``save_topk`` epochs from :func:`monitored_scores`, breaking ties by earliest epoch.

    All scored epochs are kept if ``save_topk`` is null or not positive.
    """
    rank = row_number().over(Window.partitionBy("run_id").orderBy("cost", "epoch"))
    ranked = scores.filter("score IS NOT NULL").withColumn("place", rank)
    return ranked.filter("coalesce(save_topk, 0) <= 0 OR place <= save_topk").select(
        "run_id", "epoch", "place", "score"
    )


def validation_losses(log: DataFrame) -> DataFrame:
    """Return the mean validation ``loss`` per run and logged epoch, or null if there is none."""
    return (
        epoch_means(log)
        .groupBy("run_id", "epoch")
        .agg(expr(f"max(IF({IS_VALID_LOSS}, mean, NULL)) AS loss"))
    )


def validation_progress(losses: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Summarize :func:`validation_losses` per run: the best loss, its earliest epoch, and whether the run stalled."""
    best = (
        "min(IF(loss IS NULL, NULL, (loss, epoch))) OVER (PARTITION BY run_id) AS best"
    )
    epochs = losses.selectExpr("*", best)
    progress = epochs.groupBy("run_id").agg(
        expr("max(epoch) AS last_epoch"),
        expr("max(best.epoch) AS best_epoch"),
        expr("max(best.loss) AS best_valid_loss"),
        expr("int(count_if(best IS NULL OR epoch > best.epoch)) AS epochs_since_best"),
    )
    return progress.withColumn("stalled", col("epochs_since_best") > patience)


def compare_settings(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the mean and minimum of the runs' best validation losses by learning rate, weight decay and batch size."""
    losses = epoch_means(log.filter(IS_VALID_LOSS)).filter("mean IS NOT NULL")
    best = expr(
        "min((mean AS best_loss, run_id AS best_run_id, epoch AS best_epoch)) AS best"
    )
    best_per_run = losses.groupBy("run_id").agg(best)
    return (
        best_per_run.join(settings, "run_id")
        .groupBy(
            "learning_rate",
            expr("coalesce(nanvl(weight_decay, NULL), 0) AS weight_decay"),
            "batch_size",
        )
        .agg(
            expr("count(*) AS n_runs"),
            expr("avg(best.best_loss) AS mean_best_loss"),
            expr("min(best) AS best"),
        )
        .selectExpr("* EXCEPT (best)", "best.*")
    )


def _deterministic_mean(value: str, weight: str) -> Column:
    """Compute a weighted mean that is independent of summation order, so epochs with equal values tie exactly.

    Each value is split into three parts of at most 28 significant bits. For typical magnitudes each part sums
    without rounding error; for extreme magnitudes the result is as accurate as a plain sum.
    """
    coarse, fine = (
        f"IF(abs({value}) < 1e15, rint({value} * pow(2, {b})) / pow(2, {b}), {value})"
        for b in (20, 48)
    )
    parts = (f"{value} - {fine}", f"{fine} - {coarse}", coarse)
    weighted_sum = " + ".join(f"sum(({part}) * {weight})" for part in parts)
    return expr(f"({weighted_sum}) / sum(IF({value} IS NULL, NULL, {weight}))")
