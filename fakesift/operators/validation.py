"""Validate CSV records against the declared listing schema and cast the valid ones."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fakesift.schema import LABEL, LISTING_TYPES, quoted
from fakesift.sources.frames import create_small_df

ACCEPTED = "accepted"
NO_RECORDS = "no_records"
REQUIRED_COLUMNS = ("id", "item_id", LABEL)
_INTEGER_TYPES = ("int", "bigint")


def _is_integer(field: str) -> str:
    # Spark's casts accept values that are not valid CSV numbers (e.g. 1.5d or 0x1p3), so also check the format.
    return f"({field} RLIKE r'^ *+[+-]?[0-9]++ *+\\z' AND try_cast({field} AS bigint) IS NOT NULL)"


def _is_finite_number(field: str) -> str:
    pattern = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
    return f"({field} RLIKE r'{pattern}' AND abs(try_cast({field} AS double)) < double('inf'))"


def _field_array_sql(
    types: Mapping[str, str], names: Collection[str] = (), kinds: Collection[str] = ()
) -> str:
    """Build SQL for an array of the fields whose column name is in ``names`` or whose data type is in ``kinds``."""
    positions = [
        position
        for position, (name, dtype) in enumerate(types.items())
        if name in names or dtype in kinds
    ]
    return f"array({', '.join(f'fields[{position}]' for position in positions)})"


def validate(records: DataFrame, types: Mapping[str, str] = LISTING_TYPES) -> DataFrame:
    """Add ``outcome``: ``accepted``, ``no_records`` for a file's placeholder row, or the first failed rule.

    The rules are ``field_count``, ``missing_key``, ``bad_number`` and ``bad_label``, in that order.
    """
    required = _field_array_sql(types, names=REQUIRED_COLUMNS)
    integers = _field_array_sql(types, kinds=_INTEGER_TYPES)
    doubles = _field_array_sql(types, kinds=["double"])
    labels = _field_array_sql(types, names=[LABEL])
    outcome = f"""CASE
        WHEN fields IS NULL THEN '{NO_RECORDS}'
        WHEN size(fields) != {len(types)} THEN 'field_count'
        WHEN exists({required}, f -> f IS NULL) THEN 'missing_key'
        WHEN exists({integers}, f -> f IS NOT NULL AND NOT {_is_integer("f")})
          OR exists({doubles}, f -> f IS NOT NULL AND NOT {_is_finite_number("f")}) THEN 'bad_number'
        WHEN exists({labels}, f -> CAST(f AS bigint) NOT IN (0, 1)) THEN 'bad_label'
        ELSE '{ACCEPTED}' END"""
    # explode() blocks predicate pushdown, which would copy the whole parsing expression into every outcome filter.
    return records.selectExpr("*", f"explode(array({outcome})) AS outcome")


def prune_validated_records(validated: DataFrame) -> DataFrame:
    """Halve memory use by nulling the raw text of accepted records and the parsed fields of all others."""
    is_accepted = col("outcome") == ACCEPTED
    return validated.withColumns(
        {
            "record": when(~is_accepted, col("record")),
            "fields": when(is_accepted, col("fields")),
        }
    )


def accepted_rows(
    validated: DataFrame, types: Mapping[str, str] = LISTING_TYPES
) -> DataFrame:
    """Return ``file_name`` and the typed columns of every accepted record."""
    return validated.filter(f"outcome = '{ACCEPTED}'").selectExpr(
        "file_name", *_typed_columns(types)
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``reason`` and raw ``record`` of every rejected record."""
    rejected = validated.filter(f"outcome NOT IN ('{ACCEPTED}', '{NO_RECORDS}')")
    return rejected.selectExpr("file_name", "outcome AS reason", "record")


def cast_or_fail(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast records to typed columns, failing the job on the first invalid record.

    Integers may end in ``.0`` here, since DataFrame libraries write them that way in columns with missing values.
    """
    int_positions = ", ".join(
        str(position)
        for position, dtype in enumerate(types.values())
        if dtype in _INTEGER_TYPES
    )
    has_float_suffix = f"array_contains(CAST(array({int_positions}) AS array<int>), position) AND endswith(f, '.0')"
    fields = expr(
        f"transform(fields, (f, position) -> IF({has_float_suffix}, left(f, length(f) - 2), f))"
    )
    message = "concat('bad record (', outcome, ') in ', file_name, ': ', record)"
    validated = validate(
        records.filter("record IS NOT NULL").withColumn("fields", fields), types
    )
    return validated.filter(
        f"assert_true(outcome = '{ACCEPTED}', {message}) IS NULL"
    ).selectExpr(*_typed_columns(types))


def outcome_counts(validated: DataFrame) -> DataFrame:
    """Count records per file and outcome. ``no_records`` is reported only for files with no other outcome."""
    counts = validated.groupBy("file_name", "outcome").agg(
        expr(f"count_if(outcome != '{NO_RECORDS}') AS n_records")
    )
    file_total = expr("sum(n_records) OVER (PARTITION BY file_name)")
    return (
        counts.withColumn("in_file", file_total)
        .filter("n_records > 0 OR in_file = 0")
        .drop("in_file")
    )


def infer_types(records: DataFrame, names: list[str]) -> DataFrame:
    """Infer column types as a schemaless reader would, using all records with the expected field count.

    A single non-numeric value makes a column a string, and a single missing value widens an integer column to double.
    """
    cells = records.selectExpr(
        f"posexplode(IF(size(fields) = {len(names)}, fields, NULL)) AS (position, f)"
    )
    column_stats = cells.groupBy(expr("position + 1 AS column_no")).agg(
        expr("count_if(f IS NULL) AS n_missing"),
        expr(
            f"count_if(f IS NOT NULL AND NOT {_is_finite_number('f')}) AS n_not_numeric"
        ),
        expr(f"bool_and(f IS NOT NULL AND {_is_integer('f')}) AS all_integers"),
    )
    header = create_small_df(
        records.sparkSession,
        enumerate(names, start=1),
        "column_no int, column_name string",
    )
    return header.join(column_stats, "column_no", "left").selectExpr(
        "column_name",
        "column_no",
        "CASE WHEN n_not_numeric > 0 THEN 'string' WHEN all_integers THEN 'bigint' ELSE 'double' END AS inferred_type",
        "zeroifnull(n_missing) AS n_missing",
        "zeroifnull(n_not_numeric) AS n_not_numeric",
    )


def _typed_columns(types: Mapping[str, str]) -> list[str]:
    return [
        f"try_cast(get(fields, {position}) AS {dtype}) AS {quoted(name)}"
        for position, (name, dtype) in enumerate(types.items())
    ]
