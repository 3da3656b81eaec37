"""Smoothed target encoding of brand, seller and category (Micci-Barreca, 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, stack

from fakesift.functions.text import normalize_name, fill_missing_text
from fakesift.operators.partitioning import Dimension, lookup_all
from fakesift.schema import CATEGORY, LABEL
from fakesift.sources import storage
from fakesift.sources.scratch import store_table

# Weight of the prior (the overall counterfeit rate), as a pseudo-count of listings.
SMOOTHING = 20.0
COUNTS_SCHEMA = "field string, key_value string, n bigint, n_counterfeit bigint"
FIELDS = ("brand", "seller", "category")
ENCODED_COLUMNS = tuple(f"{field}_te" for field in FIELDS)
_ROW_OVERHEAD_BYTES = 24


def listing_keys() -> dict[str, Column]:
    """Return each field's key expression. Keys match for raw and cleaned listings, and nulls become regular keys."""
    return {
        "brand": normalize_name(fill_missing_text("brand_name")),
        "seller": F.expr("coalesce(string(seller_id), 'nan')"),
        "category": fill_missing_text(CATEGORY),
    }


def count_keys(
    labelled: DataFrame, keys: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count listings and counterfeits per field and key in one pass. Hot keys are pre-aggregated before the shuffle."""
    exprs = [
        expr
        for field, key in (keys or listing_keys()).items()
        for expr in (lit(field), key)
    ]
    stacked = labelled.select(
        LABEL, stack(lit(len(exprs) // 2), *exprs).alias("field", "key_value")
    )
    return stacked.groupBy("field", "key_value").agg(
        F.expr("count(*) AS n"), F.expr(f"sum({LABEL}) AS n_counterfeit")
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum the :func:`count_keys` results of several sets of listings into one row per field and key."""
    totals = [F.expr("sum(n) AS n"), F.expr("sum(n_counterfeit) AS n_counterfeit")]
    return counts.groupBy("field", "key_value").agg(*totals)


def smoothed_rate(
    n_counterfeit_col: str, n_col: str, prior_col: str, smoothing: float = SMOOTHING
) -> Column:
    """Compute a key's counterfeit rate, shrunk towards the prior. Keys with fewer listings are shrunk more."""
    return F.expr(
        f"({n_counterfeit_col} + double({smoothing}) * {prior_col}) / ({n_col} + double({smoothing}))"
    )


@dataclass(frozen=True)
class TargetEncoder:
    """A target encoder that keeps per-key counts in a table, as seller and brand cardinality grows with the data.

    ``field_bytes`` is the estimated size of each field's keys and rates, which determines whether they are broadcast.
    """

    counts: DataFrame
    prior: float | None
    field_bytes: dict[str, int]
    smoothing: float = SMOOTHING

    @classmethod
    def from_counts(
        cls, counts: DataFrame, smoothing: float = SMOOTHING
    ) -> "TargetEncoder":
        """Build an encoder from stored counts. Each field counts every listing once, so all fields share one prior."""
        prior = F.expr("sum(n_counterfeit) / sum(n) AS prior")
        n_bytes = F.expr(
            f"sum(octet_length(key_value) + {_ROW_OVERHEAD_BYTES}) AS n_bytes"
        )
        stats = counts.groupBy("field").agg(prior, n_bytes).collect()
        return cls(
            counts,
            stats[0].prior if stats else None,
            {row.field: row.n_bytes for row in stats},
            smoothing,
        )

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        path: str,
        keys: Mapping[str, Column] | None = None,
        smoothing: float = SMOOTHING,
    ) -> "TargetEncoder":
        """Fit, save to ``path``, and return the saved encoder."""
        cls.from_counts(
            store_table(count_keys(labelled, keys), f"{path}/counts"), smoothing
        )._save_settings(path)
        return cls.load(labelled.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoder":
        """Load the encoder saved at ``path``."""
        settings = storage.read_json(spark, f"{path}/encoder.json")
        return cls(
            spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/counts"), **settings
        )

    def save(self, path: str) -> None:
        """Save a copy to another ``path``."""
        store_table(self.counts, f"{path}/counts")
        self._save_settings(path)

    def encodings(self) -> DataFrame:
        """Return the counts with the ``prior`` and each key's ``encoded`` rate."""
        encoded = smoothed_rate("n_counterfeit", "n", "prior", self.smoothing)
        return self.counts.withColumn("prior", self._prior()).withColumn(
            "encoded", encoded
        )

    def key_counts(self, field: str) -> DataFrame:
        """Return the ``count`` of training listings per key of ``field``, in a key column named after the field."""
        return (
            self.counts.filter(col("field") == field)
            .select("key_value", "n")
            .toDF(field, "count")
        )

    def transform(
        self,
        listings: DataFrame,
        keys: Mapping[str, Column] | None = None,
        along_with: Sequence[Dimension] = (),
    ) -> DataFrame:
        """Add ``<field>_te`` and ``<field>_seen`` for each field. Keys unseen in training fall back to the prior.

        Extra dimensions in ``along_with`` are joined in the same pass over the listings.
        """
        keys = keys or listing_keys()
        encodings = self.encodings()
        dimensions = list(along_with)
        output_cols = {}
        temp_cols = []
        for field in keys:
            key, rate = f"_{field}", f"_{field}_rate"
            rates = encodings.filter(f"field = '{field}'").selectExpr(
                f"key_value AS {key}", f"encoded AS {rate}"
            )
            dimensions.append(Dimension(rates, key, self.field_bytes.get(field, 0)))
            output_cols |= {
                f"{field}_te": coalesce(rate, self._prior()),
                f"{field}_seen": isnotnull(rate),
            }
            temp_cols += [key, rate]
        keyed = listings.withColumns({f"_{field}": key for field, key in keys.items()})
        return lookup_all(keyed, dimensions).withColumns(output_cols).drop(*temp_cols)

    def _save_settings(self, path: str) -> None:
        settings = {
            "prior": self.prior,
            "field_bytes": self.field_bytes,
            "smoothing": self.smoothing,
        }
        storage.write_json(self.counts.sparkSession, f"{path}/encoder.json", settings)

    def _prior(self) -> Column:
        return lit(self.prior).cast("double")
