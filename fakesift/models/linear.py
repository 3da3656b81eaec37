"""L2-regularized logistic regression on dense features, fitted with MLlib and applied as a column expression."""

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fakesift.operators.partitioning import get_iterative_task_count
from fakesift.schema import LABEL
from fakesift.sources import storage
from fakesift.sources.scratch import cached

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 2_000
# A fit has converged once the objective's relative decrease over the latest iterations is below this threshold.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and feature weights, with the L2 penalty and convergence details."""

    intercept: float
    weights: list[float]
    penalty: float
    converged: bool
    iterations: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the model saved at ``path``."""
        return cls(**storage.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        storage.write_json(spark, path, asdict(self))

    def logit(self, features: str = "features") -> Column:
        """Compute the logit for an array column of features."""
        weights_sql = ", ".join(f"{weight!r}D" for weight in self.weights)
        products_sql = f"zip_with({features}, array({weights_sql}), (value, weight) -> value * weight)"
        return expr(
            f"aggregate({products_sql}, {self.intercept!r}D, (total, product) -> total + product)"
        )


def build_logistic_regression(
    penalty: float, tolerance: float = TOLERANCE
) -> LogisticRegression:
    """Build an estimator minimizing mean cross-entropy plus ``penalty / 2 * ||w||^2``; the intercept is unpenalized."""
    return LogisticRegression(
        labelCol=LABEL,
        regParam=penalty,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    )


def report_convergence(model: LogisticRegressionModel) -> bool:
    """Log and return whether a newly fitted model converged before reaching the iteration limit."""
    iterations = model.summary.totalIterations
    converged = iterations < MAX_ITERATIONS
    level, outcome = (
        (logging.INFO, "converged")
        if converged
        else (logging.WARNING, "did not converge")
    )
    logger.log(
        level,
        "Logistic fit with penalty %g %s in %d iterations",
        model.getRegParam(),
        outcome,
        iterations,
    )
    return converged


def fit_logistic(
    examples: DataFrame,
    n_features: int,
    param_grid: Sequence[tuple[range, float]],
    tolerance: float = TOLERANCE,
) -> list[LinearModel]:
    """Fit one model per (feature indices, penalty) pair, in parallel, on the ``features`` and label columns.

    With only one class the loss has no minimum, so every model predicts the smoothed positive rate.
    """

    def fit(indices: range, penalty: float) -> LinearModel:
        vectors = train_df.withColumn(
            "features",
            array_to_vector(F.slice("features", indices.start + 1, len(indices))),
        )
        model = build_logistic_regression(penalty, tolerance).fit(vectors)
        weights = (
            [0.0] * indices.start
            + model.coefficients.toArray().tolist()
            + [0.0] * (n_features - indices.stop)
        )
        return LinearModel(
            model.intercept,
            weights,
            penalty,
            report_convergence(model),
            model.summary.totalIterations,
        )

    n_rows, n_positive = examples.agg(count("*"), F.sum(LABEL)).first()
    if not n_rows:
        raise ValueError("there are no rows to train on")
    if n_positive in (0, n_rows):
        log_odds = math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5))
        return [
            LinearModel(log_odds, [0.0] * n_features, penalty, False, 0)
            for _, penalty in param_grid
        ]
    # Coalesce because fitting takes hundreds of passes, and task launch overhead exceeds compute time on small files.
    coalesced = examples.select("features", LABEL).coalesce(
        get_iterative_task_count(examples, n_rows, 8 * n_features)
    )
    with cached(coalesced) as train_df, ThreadPoolExecutor(len(param_grid)) as pool:
        # Populate the cache in a single job so that its partitions, and all later tasks, are balanced across executors.
        train_df.count()
        return list(pool.map(lambda params: fit(*params), param_grid))
