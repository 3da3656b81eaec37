"""Probability calibration metrics and temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from fakesift.functions import logits
from fakesift.functions.scores import CONFIDENCE_BINS
from fakesift.kernels.arrays import to_matrix
from fakesift.kernels.temperature import INVERSE_TEMPERATURES, find_best_temperatures
from fakesift.schema import LABEL


def calibration_bins(
    predictions: DataFrame, group_cols: Sequence[str], n_bins: int = CONFIDENCE_BINS
) -> DataFrame:
    """Compute mean confidence and accuracy per group and ``bin``, and expected calibration error ``ece`` per group."""
    bins = (
        predictions.withColumn("confidence", expr("1 / (1 + exp(-abs(logit)))"))
        .groupBy(
            *group_cols,
            expr(f"int(least(floor({n_bins} * confidence), {n_bins - 1})) AS bin"),
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(confidence) AS mean_confidence"),
            expr(f"avg(int(int(logit > 0) = {LABEL})) AS accuracy"),
        )
    )
    window = Window.partitionBy(*group_cols)
    weighted_error = F.sum(expr("n_rows * abs(accuracy - mean_confidence)")).over(
        window
    )
    return bins.withColumn("ece", weighted_error / F.sum("n_rows").over(window))


def fit_temperatures(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit the ``temperature`` that minimizes the cross-entropy of ``logit / temperature`` for each group.

    A single aggregation samples each group's full loss curve, so the data is scanned once instead of once per solver
    step, and large groups are pre-aggregated map-side. A group whose logits are all 0 gets temperature 1.
    """

    @arrow_udf("temperature double, loss_before double, loss_after double")
    def minimize_loss(hinge_losses: pa.Array, samples: pa.Array) -> pa.Array:
        results = find_best_temperatures(
            hinge_losses.to_numpy(), to_matrix(samples, len(INVERSE_TEMPERATURES))
        )
        return pa.StructArray.from_arrays(
            results, ["temperature", "loss_before", "loss_after"]
        )

    grid_sql = ", ".join(f"{value!r}D" for value in INVERSE_TEMPERATURES.tolist())
    loss_curves = (
        predictions.select(
            *group_cols,
            logits.margin().alias("margin"),
            expr(f"explode(array({grid_sql})) AS sharpness"),
        )
        .groupBy(*group_cols, "sharpness")
        .agg(
            expr("count(*) AS n_rows"),
            expr("bool_and(margin = 0) AS is_flat"),
            expr("avg(greatest(-margin, 0)) AS wrong_by"),
            expr("avg(log1p(exp(-sharpness * abs(margin)))) AS smooth"),
        )
        .groupBy(*group_cols)
        .agg(
            *[
                expr(f"max({name}) AS {name}")
                for name in ("n_rows", "is_flat", "wrong_by")
            ],
            expr("sort_array(collect_list((sharpness, smooth))).smooth AS samples"),
        )
    )
    return loss_curves.withColumn("best", minimize_loss("wrong_by", "samples")).select(
        *group_cols,
        "n_rows",
        expr("IF(is_flat, 1, best.temperature) AS temperature"),
        "best.loss_before",
        "best.loss_after",
    )
