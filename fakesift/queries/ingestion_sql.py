"""DuckDB reference SQL for :mod:`fakesift.queries.ingestion`."""

from fakesift.schema import (
    ID_COLUMNS,
    LABEL,
    LISTING_TYPES,
    MEASURE_COLUMNS,
    TEXT_COLUMNS,
    UNLABELLED_TYPES,
)
from fakesift.sources.csv_files import NULL_MARKERS

# Convert NaN to null in column {0}. Cast via VARCHAR, otherwise DuckDB rules out NaN based on file statistics.
NUMBER = "nullif({0}::VARCHAR::DOUBLE, 'NaN')"


def format_each(template: str, names, separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def unpivot_sql(table: str, columns=MEASURE_COLUMNS) -> str:
    """Build SQL that unpivots ``columns`` of ``table`` into (``measure``, ``value``) rows, converting NaN to null."""
    structs = format_each("{{'measure': '{0}', 'value': " + NUMBER + "}}", columns)
    return f"SELECT unnest([{structs}], recursive := true) FROM {table}"


def scale(column: str) -> str:
    """Build SQL for the population standard deviation of ``column``, or 1 if it is constant."""
    return f"IF(min({column}) = max({column}), 1, stddev_pop({column}))"


_RECORDS = f"""
    WITH lines AS (
        SELECT file_name, unnest(regexp_extract_all(
            regexp_replace(csv_text, '^\\x{{FEFF}}', '') || chr(10), '((?:[^"\\n]|"[^"]*")*?)\\r?\\n', 1
        ).list_filter(lambda line: line != '')[2:]) AS line
        FROM listing_files)
    SELECT file_name, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        .list_transform(lambda f: IF(f[1] = '"', replace(f[2:-2], '""', '"'), f))
        .list_transform(lambda f: IF(f IN {NULL_MARKERS}, NULL, f)) AS fields
    FROM lines"""

_IS_INTEGER = (
    "(regexp_full_match(f, ' *[+-]?[0-9]+ *') AND TRY_CAST(f AS BIGINT) IS NOT NULL)"
)
_IS_NUMBER = """(
    regexp_full_match(f, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
    AND coalesce(isfinite(TRY_CAST(f AS DOUBLE)), false))"""

_OUTCOMES = f"""
    SELECT *, CASE
        WHEN len(fields) != 45 THEN 'field_count'
        WHEN fields[1] IS NULL OR fields[2] IS NULL OR fields[4] IS NULL THEN 'missing_key'
        WHEN len([f FOR f IN fields[1:4] IF f IS NOT NULL AND NOT {_IS_INTEGER}]) > 0 THEN 'bad_number'
        WHEN len([f FOR f IN fields[9:45] IF f IS NOT NULL AND NOT {_IS_NUMBER}]) > 0 THEN 'bad_number'
        WHEN TRY_CAST(fields[4] AS BIGINT) NOT IN (0, 1) THEN 'bad_label'
        ELSE 'accepted' END AS outcome
    FROM ({_RECORDS})"""

_TYPED = ", ".join(
    f"TRY_CAST(fields[{index}] AS {dtype}) AS {name}"
    for index, (name, dtype) in enumerate(LISTING_TYPES.items(), 1)
)

ACCEPTED_RECORDS = (
    f"SELECT file_name, {_TYPED} FROM ({_OUTCOMES}) WHERE outcome = 'accepted'"
)

RECORD_OUTCOMES = f"""
    SELECT file_name, coalesce(found.outcome, 'no_records') AS outcome, count(found.outcome) AS n_records
    FROM listing_files LEFT JOIN ({_OUTCOMES}) found USING (file_name)
    GROUP BY file_name, found.outcome"""

INFERRED_TYPES = f"""
    WITH cells AS (
        SELECT unnest(fields) AS f, generate_subscripts(fields, 1) AS place FROM ({_RECORDS}) WHERE len(fields) = 45),
    tallies AS (
        SELECT column_name, column_no::INT AS column_no, count(place) - count(f) AS n_missing,
            count(f) FILTER (NOT {_IS_NUMBER}) AS n_not_numeric, bool_and(coalesce({_IS_INTEGER}, false)) AS is_whole
        FROM unnest({list(LISTING_TYPES)}) WITH ORDINALITY AS header(column_name, column_no)
        LEFT JOIN cells ON place = column_no
        GROUP BY ALL)
    SELECT column_name, column_no,
        CASE WHEN n_not_numeric > 0 THEN 'string' WHEN is_whole THEN 'bigint' ELSE 'double' END AS inferred_type,
        n_missing, n_not_numeric
    FROM tallies"""

EXPORTED_LISTINGS = f"""
    SELECT id, item_id, seller_id, resolution, {format_each(f"IF({{0}} IN {NULL_MARKERS}, NULL, {{0}}) AS {{0}}", TEXT_COLUMNS)},
        {format_each(NUMBER + " AS {0}", MEASURE_COLUMNS)}
    FROM train_listings"""

STORAGE_TYPES = f"""
    WITH ranges AS (
        SELECT measure AS column_name, min(value) AS min_value, max(value) AS max_value, count(*) AS n_rows,
            IF(measure IN {(*ID_COLUMNS, LABEL)}, 'int', 'float') AS kind, max(abs(value)) AS reach
        FROM ({unpivot_sql("train_listings", (*ID_COLUMNS, LABEL, *MEASURE_COLUMNS))}) GROUP BY measure),
    widths AS (
        SELECT *, CASE
            WHEN kind = 'int' AND min_value > -128 AND max_value < 127 THEN 1
            WHEN kind = 'int' AND min_value > -32768 AND max_value < 32767 THEN 2
            WHEN kind = 'int' AND min_value > -2147483648 AND max_value < 2147483647 THEN 4
            WHEN kind = 'float' AND reach < 65504 THEN 2
            WHEN kind = 'float' AND reach < 3.4028234663852886e38 THEN 4
            ELSE 8 END AS width
        FROM ranges)
    SELECT column_name, min_value, max_value, kind || 8 * width AS storage_type, 8 * n_rows AS bytes_before,
        width * n_rows AS bytes_after, 100 * (1 - width / 8) AS saved_percent
    FROM widths"""

_HALF_SPACING = "pow(2, floor(log2(greatest(abs({0}), pow(2, -14)))) - 10)"
_NARROWED = f"""IF({NUMBER} IS NULL, NULL, CASE (SELECT storage_type FROM types WHERE column_name = '{{0}}')
    WHEN 'float16' THEN round_even({{0}} / {_HALF_SPACING}, 0) * {_HALF_SPACING}
    WHEN 'float32' THEN TRY_CAST({{0}} AS FLOAT)::DOUBLE
    ELSE {{0}} END) AS {{0}}"""

NARROWED_NUMBERS = f"""
    WITH types AS MATERIALIZED ({STORAGE_TYPES})
    SELECT id, item_id, seller_id, resolution, {format_each(_NARROWED, MEASURE_COLUMNS)} FROM train_listings"""

CURRENT_LISTINGS = f"""
    SELECT {", ".join(UNLABELLED_TYPES)},
        CASE WHEN update_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM test_listings) THEN 'updated'
            ELSE 'inserted' END AS outcome,
        update_id, updated_at
    FROM (FROM listing_updates UNION ALL BY NAME FROM test_listings)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1"""

REFRESHED_STATISTICS = f"""
    SELECT measure, count(value) FILTER (is_old) AS n_before, count(value) FILTER (NOT is_old) AS n_added,
        avg(value) AS mean, {scale("value")} AS scale
    FROM (
        SELECT *, true AS is_old FROM ({unpivot_sql("train_listings")})
        UNION ALL SELECT *, false FROM ({unpivot_sql(f"({ACCEPTED_RECORDS})")}))
    GROUP BY measure"""
