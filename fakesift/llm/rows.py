"""Shared column helpers for the corpus operators: word splitting, sizes, join keys and passthrough columns."""

import json
from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length plus one separator byte, so null and empty texts have a nonzero size."""
    return octet_length(text_or_empty(text)).cast("bigint") + 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build a single array literal of SQL type ``data_type``. ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a key for joining results back to input rows, even if ids are null or reused for different content."""
    # Match the nullability of stored fields. Otherwise a join with stored keys needs a cast and an extra shuffle.
    fields = {"id": col(id_column), "content": xxhash64(*content_columns)}
    return struct(
        *[nullif(field, lit(None)).alias(name) for name, field in fields.items()]
    )


def stash_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols``, prefixing existing columns with their position (e.g. ``0:doc_id``) to avoid collisions."""
    escaped = [quote(name).replace(".", "%2E") for name in df.columns]
    return df.select("*", *temp_cols.values()).toDF(
        *[f"{i}:{name}" for i, name in enumerate(escaped)], *temp_cols
    )


def restore_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Undo :func:`stash_columns` and append ``output_cols``, which replace original columns of the same name."""
    names = {
        column: unquote(column.partition(":")[2])
        for column in df.columns
        if ":" in column
    }
    restored_cols = [
        col(column).alias(name)
        for column, name in names.items()
        if name.lower() not in output_cols
    ]
    return df.select(*restored_cols, *output_cols)


def first_row_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the first row per ``key`` by ``order_by``. Spark keeps one row per key in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
