"""Transfer small, bounded tables between the Python driver and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids running a Python job each time it is evaluated."""
    arrow_schema = ddl_to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def collect_small_table(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table expected to be small, such as model weights. Raise ``ValueError`` if it exceeds ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table
