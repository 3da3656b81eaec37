"""Threshold-independent ranking metrics for scored listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from fakesift.operators.ordering import Ordering
from fakesift.schema import LABEL


def ranking_scores(
    predictions: DataFrame,
    group_columns: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Compute exact ROC AUC and average precision per group. Ties count half for AUC and fully for precision.

    Both use cumulative class counts over the distinct logits in descending order, which avoids generating pairs or
    sorting a group in a single task. ``census`` is an optional table with similar logits that is cheaper to scan.
    """
    logit_desc = Ordering.by_value(
        -col("logit"), predictions if census is None else census
    )
    class_counts = predictions.groupBy(*group_columns, "logit").agg(
        expr(f"count_if({LABEL} = 1) AS counterfeit"),
        expr(f"count_if({LABEL} = 0) AS genuine"),
    )
    totals = {
        "counterfeit_so_far": col("counterfeit"),
        "genuine_so_far": col("genuine"),
    }
    cumulative_counts = logit_desc.running_totals(class_counts, group_columns, totals)
    concordant_pairs = "sum(genuine * (counterfeit_so_far - counterfeit / 2))"
    precision_sum = "sum(counterfeit * (counterfeit_so_far / (counterfeit_so_far + genuine_so_far)))"
    return cumulative_counts.groupBy(*group_columns).agg(
        expr("sum(counterfeit) AS n_counterfeit"),
        expr("sum(genuine) AS n_genuine"),
        expr(
            f"try_divide({concordant_pairs}, double(sum(counterfeit)) * sum(genuine)) AS roc_auc"
        ),
        expr(f"try_divide({precision_sum}, sum(counterfeit)) AS average_precision"),
    )


def top_k_by_logit(predictions: DataFrame, group_column: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per group by logit, with their rank in ``place``. Ties are broken by ascending id.

    Spark pushes the limit down to each map task, so even a very large group shuffles only its top rows.
    """
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy(desc("logit"), "id")
    )
    return predictions.withColumn("place", rank).filter(col("place") <= k)
