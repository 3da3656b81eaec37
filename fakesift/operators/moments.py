"""Mergeable per-column statistics computed in a single pass over a table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, split

from fakesift.schema import quoted


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a column's ``n`` non-null, non-NaN values, out of ``n_rows`` rows."""

    n_rows: int = 0
    n: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def centre(self) -> float | None:
        """The mean, or the exact value of a constant column to avoid rounding error."""
        return self.low if self.low == self.high else self.mean

    @property
    def scale(self) -> float | None:
        """The population standard deviation, or 1 for zero variance to avoid division by zero."""
        if self.n == 0:
            return None
        return (
            self.variance**0.5 if self.low != self.high and self.variance > 0 else 1.0
        )

    @property
    def missing_share(self) -> float | None:
        """The fraction of rows that are null or NaN."""
        return (self.n_rows - self.n) / self.n_rows if self.n_rows else None

    def standardized(self) -> "Moments":
        """Return the statistics of the values after subtracting :attr:`centre` and dividing by :attr:`scale`."""
        if self.n == 0:
            return self
        low, high = (
            (value - self.centre) / self.scale for value in (self.low, self.high)
        )
        return replace(
            self, mean=0.0, variance=self.variance / self.scale**2, low=low, high=high
        )

    def merge(self, other: "Moments") -> "Moments":
        """Combine two sets of statistics using the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
        n_rows = self.n_rows + other.n_rows
        n = self.n + other.n
        if self.n == 0 or other.n == 0:
            return replace(self if self.n else other, n_rows=n_rows)
        weight = self.n / n
        other_weight = other.n / n
        delta = other.centre - self.centre
        variance = (
            weight * self.variance
            + other_weight * other.variance
            + weight * other_weight * delta * delta
        )
        low = min(self.low, other.low)
        high = max(self.high, other.high)
        return Moments(
            n_rows, n, self.centre + other_weight * delta, variance, low, high
        )


def unpivot_columns(df: DataFrame, columns: Sequence[str], *id_exprs: str) -> DataFrame:
    """Unpivot ``columns`` to rows of ``id_exprs``, column ``position`` and ``value``, converting NaN to null.

    Aggregating this long format compiles to one small loop, regardless of the number of columns.
    """
    value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        *id_exprs, f"posexplode(array({value_exprs})) AS (position, value)"
    )
    return unpivoted_df.withColumn("value", expr("nanvl(value, NULL)"))


def column_at_position(columns: Sequence[str]) -> Column:
    """Map the ``position`` from :func:`unpivot_columns` back to its column name."""
    return get(split(lit("\n".join(columns)), "\n"), col("position"))


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute :class:`Moments` for each of ``columns``, collecting only one row per column to the driver."""
    agg_exprs = [
        "count(*)",
        "count(value)",
        "avg(value)",
        "var_pop(value)",
        "min(value)",
        "max(value)",
    ]
    rows = (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    moments_by_position = {row[0]: Moments(*row[1:]) for row in rows}
    return {
        name: moments_by_position.get(position, Moments())
        for position, name in enumerate(columns)
    }
