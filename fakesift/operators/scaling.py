"""Standardize numeric columns using statistics fitted on the training rows."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from fakesift.operators.moments import Moments, column_moments
from fakesift.operators.wide_tables import with_many_columns
from fakesift.schema import get_measure_columns, quoted, require_columns
from fakesift.sources import storage
from fakesift.sources.frames import create_small_df

STATE_FILE = "scaler.json"


def scaled_name(column: str) -> str:
    """Return the name of the standardized output column for ``column``."""
    return f"{column}_scaled"


@dataclass(frozen=True)
class Scaler:
    """Standardizes each column by its mean and population standard deviation.

    MLlib's scaler differs in that it uses the sample standard deviation and rejects nulls.
    """

    moments: dict[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> "Scaler":
        """Fit on ``columns``, which defaults to all numeric columns except ids and the label."""
        return cls(
            column_moments(df, get_measure_columns(df) if columns is None else columns)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scaler":
        """Load the scaler saved in ``folder``."""
        state = storage.read_json(spark, f"{folder}/{STATE_FILE}")
        return cls({name: Moments(**fields) for name, fields in state.items()})

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the ordered column list with its statistics."""
        state = {name: asdict(moments) for name, moments in self.moments.items()}
        storage.write_json(spark, f"{folder}/{STATE_FILE}", state)

    def merge(self, other: "Scaler") -> "Scaler":
        """Return a scaler equivalent to one fitted on both scalers' training rows."""
        return Scaler(
            {
                name: moments.merge(other.moments[name])
                for name, moments in self.moments.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled`` for each fitted column; null for missing values or columns with no training data."""
        require_columns(df, self.moments, "the table to standardize")
        scaled_exprs = {
            scaled_name(name): _standardize_sql(name, moments)
            for name, moments in self.moments.items()
        }
        return with_many_columns(df, scaled_exprs, fuse=False)

    def scaled_moments(self) -> dict[str, Moments]:
        """Return the statistics of the training rows after :meth:`transform`, without rescanning them."""
        return {
            scaled_name(name): moments.standardized()
            for name, moments in self.moments.items()
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per fitted column: ``measure``, ``n``, ``mean`` and ``scale``."""
        rows = [
            (name, moments.n, moments.centre, moments.scale)
            for name, moments in self.moments.items()
        ]
        return create_small_df(
            spark, rows, "measure string, n bigint, mean double, scale double"
        )


def _standardize_sql(column: str, moments: Moments) -> str:
    if moments.n == 0:
        return "double(NULL)"
    return f"(nanvl({quoted(column)}, NULL) - double('{moments.centre!r}')) / double('{moments.scale!r}')"
