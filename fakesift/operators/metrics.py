"""Classification metrics computed from a ``logit`` and a binary label, for arbitrary grouping columns.

All metrics are partially aggregated to a few counters per group before the shuffle, so large groups do not cause
skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, inline, isnotnull, row_number, when

from fakesift.functions import logits
from fakesift.schema import LABEL

SCORES = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
# Cross-entropy computed from probabilities clamps each log term at this magnitude; the logit form is unbounded.
LOSS_CAP = 100
# Interval, in batches, at which the training loop computes its scores.
LOGGING_STEP = 100


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Drop redelivered predictions, keeping one per run and listing."""
    return predictions.dropDuplicates(["run_id", "id"])


def is_evaluable() -> Column:
    """Return a predicate for predictions with a non-null label and a finite logit."""
    return isnotnull(LABEL) & logits.is_finite("logit")


def get_evaluable_predictions(predictions: DataFrame) -> DataFrame:
    """Filter to evaluable predictions and deduplicate them."""
    return deduplicate_predictions(predictions.filter(is_evaluable()))


def with_decisions(predictions: DataFrame) -> DataFrame:
    """Add each decision rule's predicted class and the ``probability``; all are null unless the logit is finite."""
    decisions = {
        "round_class": logits.rounded_class(),
        "threshold_class": logits.threshold_class(),
        "probability": logits.probability(),
    }
    is_finite = logits.is_finite("logit")
    return predictions.withColumns(
        {name: when(is_finite, value) for name, value in decisions.items()}
    )


def classification_scores(
    predictions: DataFrame,
    by: Sequence[str],
    rules: Sequence[str] = ("round", "threshold"),
) -> DataFrame:
    """Compute ``n_rows``, mean ``loss``, accuracy and support-weighted scores per group and decision ``rule``.

    A class that is never predicted has precision 1. The ``round`` rule can predict classes other than 0 and 1, which
    count as misclassifications.
    """
    rule_functions = {
        "round": logits.rounded_class,
        "threshold": logits.threshold_class,
    }
    classified_df = predictions.withColumns(
        {f"_{rule}": rule_functions[rule]() for rule in rules}
    )
    count_exprs = [
        f"""named_struct('rule', '{rule}',
            'predicted_0', count_if(_{rule} = 0), 'hits_0', count_if(_{rule} = 0 AND {LABEL} = 0),
            'predicted_1', count_if(_{rule} = 1), 'hits_1', count_if(_{rule} = 1 AND {LABEL} = 1))"""
        for rule in rules
    ]
    counts_df = classified_df.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        avg(logits.log_loss()).alias("loss"),
        F.expr(f"count_if({LABEL} = 0) AS support_0"),
        F.expr(f"count_if({LABEL} = 1) AS support_1"),
        F.expr(f"array({', '.join(count_exprs)}) AS tallies"),
    )

    def weighted_avg(expr: str) -> str:
        return f"(support_0 * {expr.format(0)} + support_1 * {expr.format(1)}) / n_rows"

    return (
        counts_df.filter("n_rows > 0")
        .select("*", inline("tallies"))
        .select(
            *by,
            "rule",
            "n_rows",
            "loss",
            F.expr("(hits_0 + hits_1) / n_rows AS accuracy"),
            F.expr(
                weighted_avg("coalesce(try_divide(hits_{0}, predicted_{0}), 1)")
                + " AS weighted_precision"
            ),
            F.expr("(hits_0 + hits_1) / n_rows AS weighted_recall"),
            F.expr(
                weighted_avg(
                    "coalesce(try_divide(2 * hits_{0}, support_{0} + predicted_{0}), 0)"
                )
                + " AS weighted_f1"
            ),
        )
    )


def row_weighted_means(batches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average per-batch :func:`classification_scores`, weighted by batch size."""
    mean_exprs = [
        F.expr(f"sum({name} * n_rows) / sum(n_rows) AS {name}")
        for name in ("loss", *SCORES)
    ]
    return batches.groupBy(*by).agg(F.expr("sum(n_rows) AS n_rows"), *mean_exprs)


def average_batch_scores(
    batches: DataFrame, by: Sequence[str], logging_step: int = LOGGING_STEP
) -> DataFrame:
    """Average per-batch :func:`classification_scores` as the validation, evaluation and training loops do.

    ``validation`` weights batches equally and ``evaluation`` weights them by size. ``training`` averages the loss
    over all batches but samples the scores every ``logging_step`` batches.
    """
    weights_expr = f"""stack(3,
        'validation', 1L, 1L,
        'evaluation', n_rows, n_rows,
        'training', 1L, IF(batch_no % {logging_step} = 0, 1L, NULL)) AS (averaging, loss_weight, score_weight)"""
    return (
        batches.selectExpr("*", weights_expr)
        .groupBy(*by, "averaging")
        .agg(
            F.expr("count(score_weight) AS n_batches"),
            F.expr("sum(loss * loss_weight) / sum(loss_weight) AS loss"),
            *[
                F.expr(f"sum({name} * score_weight) / sum(score_weight) AS {name}")
                for name in SCORES
            ],
        )
    )


def loss_summary(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's mean and capped cross-entropy, and the baseline loss of predicting its positive rate."""
    losses_df = predictions.withColumn(
        "row_loss", when(is_evaluable(), logits.log_loss())
    )
    summary_df = losses_df.groupBy(*by).agg(
        F.expr("count(row_loss) AS n_rows"),
        F.expr("count_if(row_loss IS NULL) AS n_skipped"),
        F.expr("avg(row_loss) AS loss"),
        F.expr(f"avg(IF(row_loss > {LOSS_CAP}, {LOSS_CAP}, row_loss)) AS capped_loss"),
        F.expr(f"avg(IF(row_loss IS NULL, NULL, {LABEL})) AS rate"),
    )
    entropy_expr = "IF(rate IN (0, 1), 0, -rate * ln(rate) - (1 - rate) * log1p(-rate))"
    return summary_df.selectExpr("* EXCEPT (rate)", f"{entropy_expr} AS prior_loss")


def counterfeit_confusion_metrics(
    predictions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the mean loss and the counterfeit class's TP, FP, FN and F1 per group."""
    counts_df = predictions.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if(logit > 0 AND {LABEL} = 1) AS tp"),
        F.expr(f"count_if(logit > 0 AND {LABEL} = 0) AS fp"),
        F.expr(f"count_if(logit <= 0 AND {LABEL} = 1) AS fn"),
        avg(logits.log_loss()).alias("loss"),
    )
    return counts_df.withColumn("counterfeit_f1", _counterfeit_f1())


def sweep_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counterfeit precision, recall and F1 per group at each probability threshold from 1 to 99 percent.

    Rows are binned by the highest threshold they exceed. Each group's 99 output rows are derived from that histogram.
    """
    threshold_logits = ", ".join(
        f"{math.log(percent / (100 - percent))!r}D" for percent in range(1, 100)
    )
    nearest_threshold = F.expr(
        "int(least(greatest(rint(100 / (1 + exp(-logit))), 1), 99))"
    )
    bin_index = F.expr(
        f"IF(logit > element_at(array({threshold_logits}), nearest), nearest, nearest - 1) AS passed"
    )
    histograms_df = (
        predictions.withColumn("nearest", nearest_threshold)
        .groupBy(*by, bin_index)
        .agg(
            F.expr(f"count_if({LABEL} = 1) AS counterfeit"),
            F.expr(f"count_if({LABEL} = 0) AS genuine"),
        )
        .groupBy(*by)
        .agg(
            F.expr(
                "map_from_entries(collect_list((passed, (counterfeit, genuine)))) AS bins"
            ),
            F.expr("sum(counterfeit) AS n_counterfeit"),
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy(desc("cutoff_percent"))
    f1_rank_window = Window.partitionBy(*by).orderBy(
        desc("counterfeit_f1"), "cutoff_percent"
    )
    return (
        histograms_df.selectExpr("*", "explode(sequence(1, 99)) AS cutoff_percent")
        .select(
            *by,
            "cutoff_percent",
            "n_counterfeit",
            F.sum(F.expr("zeroifnull(bins[cutoff_percent].counterfeit)"))
            .over(cumulative_window)
            .alias("tp"),
            F.sum(F.expr("zeroifnull(bins[cutoff_percent].genuine)"))
            .over(cumulative_window)
            .alias("fp"),
        )
        .selectExpr(
            "* EXCEPT (n_counterfeit)",
            "n_counterfeit - tp AS fn",
            "coalesce(try_divide(tp, tp + fp), 1) AS counterfeit_precision",
            "coalesce(try_divide(tp, n_counterfeit), 1) AS counterfeit_recall",
        )
        .withColumn("counterfeit_f1", _counterfeit_f1())
        .withColumn("is_best", row_number().over(f1_rank_window) == 1)
    )


def _counterfeit_f1() -> Column:
    return F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)")
