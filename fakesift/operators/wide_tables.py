"""Efficient projections for wide tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fakesift.schema import quoted


def with_many_columns(
    df: DataFrame, expressions: Mapping[str, str], fuse: bool = True
) -> DataFrame:
    """Add or replace columns from SQL ``expressions``, like ``withColumns`` but faster to plan for many columns.

    Whole-stage code generation fuses all expressions into one method. Long expressions make that method too large to
    JIT-compile, so it runs several times slower. With ``fuse=False``, Spark generates multiple short methods instead.
    """
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    if expressions and not fuse:
        # An identity lambda excludes the projection from whole-stage code generation.
        first_column = next(iter(expressions))
        columns[first_column] = (
            f"transform(array({columns[first_column]}), same -> same)[0]"
        )
    return df.selectExpr(
        *[f"{expression} AS {quoted(name)}" for name, expression in columns.items()]
    )
