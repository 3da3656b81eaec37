"""Downcast each numeric column to the narrowest type that fits its value range."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from fakesift.operators.moments import Moments, column_moments
from fakesift.operators.wide_tables import with_many_columns
from fakesift.schema import get_numeric_columns, quoted
from fakesift.sources.frames import create_small_df

logger = logging.getLogger(__name__)

FULL_WIDTH_BYTES = 8


class StorageType(NamedTuple):
    """A numeric type, the SQL template that casts ``{0}`` to it, and the exclusive bounds a column must fit."""

    name: str
    width: int
    conversion: str
    low: float = float("-inf")
    high: float = float("inf")


# Spark has no half-precision type, so float16 values are rounded and stored as floats. Normal values keep 11 of a
# double's 53 significand bits via Veltkamp splitting (Dekker, 1971); subnormal values are multiples of 2**-24.
_SPLIT = "{0} * (pow(2, 42) + 1)"
_NEAREST_HALF = f"IF(abs({{0}}) < pow(2, -14), rint({{0}} * pow(2, 24)) * pow(2, -24), {_SPLIT} - ({_SPLIT} - {{0}}))"
_FLOAT32_MAX = float(np.finfo(np.float32).max)

INTEGER_TYPES = (
    StorageType("int8", 1, "tinyint({0})", -(2**7), 2**7 - 1),
    StorageType("int16", 2, "smallint({0})", -(2**15), 2**15 - 1),
    StorageType("int32", 4, "int({0})", -(2**31), 2**31 - 1),
    StorageType("int64", 8, "bigint({0})"),
)
FLOAT_TYPES = (
    StorageType("float16", 2, f"float(nanvl({_NEAREST_HALF}, NULL))", -65504, 65504),
    StorageType("float32", 4, "float(nanvl({0}, NULL))", -_FLOAT32_MAX, _FLOAT32_MAX),
    StorageType("float64", 8, "double(nanvl({0}, NULL))"),
)


@dataclass(frozen=True)
class StoragePlan:
    """The value range and target storage type of each numeric column in a table."""

    moments: dict[str, Moments]
    types: dict[str, StorageType]

    @classmethod
    def fit(
        cls, df: DataFrame, precomputed: dict[str, Moments] | None = None
    ) -> "StoragePlan":
        """Choose types, profiling columns not in ``precomputed`` in one pass. Integer-valued floats stay floats."""
        precomputed = precomputed or {}
        moments = (
            column_moments(
                df,
                [name for name in get_numeric_columns(df) if name not in precomputed],
            )
            | precomputed
        )
        types = {}
        for name, stats in moments.items():
            candidates = (
                INTEGER_TYPES
                if isinstance(df.schema[name].dataType, IntegralType)
                else FLOAT_TYPES
            )
            valid_types = (
                dtype
                for dtype in candidates
                if stats.n and dtype.low < stats.low and stats.high < dtype.high
            )
            types[name] = next(valid_types, candidates[-1])
        return cls(moments, types)

    def apply(self, df: DataFrame) -> DataFrame:
        """Downcast the numeric columns of ``df`` and log the size reduction. Other columns are unchanged."""
        before, after = self.bytes_before_and_after()
        saved_percent = 100 * (before - after) / max(before, 1)
        logger.info(
            "Narrowed numeric columns from %d to %d bytes (%.1f%% saved)",
            before,
            after,
            saved_percent,
        )
        cast_exprs = {
            name: dtype.conversion.format(quoted(name))
            for name, dtype in self.types.items()
        }
        return with_many_columns(df, cast_exprs, fuse=False)

    def bytes_before_and_after(self) -> tuple[int, int]:
        """Return the size in bytes of the numeric columns at full width and after downcasting."""
        before = sum(FULL_WIDTH_BYTES * stats.n_rows for stats in self.moments.values())
        return before, sum(
            self.types[name].width * stats.n_rows
            for name, stats in self.moments.items()
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its value range, storage type and size reduction."""
        rows = []
        for name, stats in self.moments.items():
            dtype = self.types[name]
            sizes = (
                FULL_WIDTH_BYTES * stats.n_rows,
                dtype.width * stats.n_rows,
                100 * (1 - dtype.width / FULL_WIDTH_BYTES),
            )
            rows.append((name, stats.low, stats.high, dtype.name, *sizes))
        schema = (
            "column_name string, min_value double, max_value double, storage_type string, "
            "bytes_before bigint, bytes_after bigint, saved_percent double"
        )
        return create_small_df(spark, rows, schema)
