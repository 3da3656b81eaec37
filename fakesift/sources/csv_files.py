"""Read and write CSV with a header row: comma-separated UTF-8, inner quotes doubled, multiline quoted fields allowed.

Readers return *records*: ``file_name``, the raw ``record`` and its ``fields`` as strings, with null markers
converted to null. :mod:`fakesift.operators.validation` converts records to typed rows.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    expr,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from fakesift.operators.partitioning import spread
from fakesift.operators.wide_tables import with_many_columns
from fakesift.schema import to_ddl, quoted
from fakesift.sources.file_streams import create_stream_reader
from fakesift.sources.frames import create_small_df
from fakesift.sources.storage import require_safe_overwrite

# Strings that spreadsheets, databases and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    *("NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("NULL", "null", "None"),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_BYTE_ORDER_MARK = "\ufeff"

# Without charToEscapeQuoteEscaping the parser treats NUL as an escape character and drops it.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# As in Spark's reader, a quote opens a quoted field only at the start of the field and is a literal elsewhere.
# Possessive quantifiers keep both patterns linear-time and prevent stack overflows on very long fields.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+")++|\r(?!\n)|")++'
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files with headers. Null and NaN become empty fields; text is never trimmed."""
    require_safe_overwrite(frame.sparkSession, path)
    float_columns = {
        name: dtype for name, dtype in frame.dtypes if dtype in ("float", "double")
    }
    output_df = with_many_columns(
        frame,
        {
            name: f"nanvl({quoted(name)}, {dtype}(NULL))"
            for name, dtype in float_columns.items()
        },
    )
    write_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
    }
    output_df.write.mode("overwrite").options(**_DIALECT, **write_options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`. A record that does not match ``schema`` fails the job."""
    df = (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return with_many_columns(
        df, {name: _null_if_marker(quoted(name)) for name in string_columns}
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse records from a DataFrame that holds one whole file per row, as ``file_name`` and ``csv_text``.

    A file without records yields one row with null ``record`` and ``fields``, so that every file is reported.
    Files are split into records first, so the records of one large file can be parsed in parallel.
    """
    body = expr(
        f"IF(startswith(csv_text, '{_BYTE_ORDER_MARK}'), substring(csv_text, 2), csv_text)"
    )
    lines = spread(files).select(
        "file_name", regexp_extract_all(body, lit(_RECORD_PATTERN), 0).alias("lines")
    )
    records = lines.selectExpr(
        "file_name", "explode_outer(slice(lines, 2, size(lines))) AS record"
    )
    return _parse_fields(spread(records, is_uneven=True))


def read_csv_records(
    spark: SparkSession, path: str, header: Sequence[str], streaming: bool = False
) -> DataFrame:
    """Read records from the CSV files at ``path``, expecting one field per name in ``header``.

    Spark reads each file in a single task regardless of size, since only a sequential scan can tell which line breaks
    are quoted. The records are then repartitioned evenly for the more expensive validation. A record with the wrong
    field count keeps its raw text and gets empty ``fields``. Unless ``streaming``, every file also yields one row with
    null ``record`` and ``fields``, so that every file is reported.
    """
    columns = [quoted(name) for name in header]
    parsed = (
        (create_stream_reader(spark) if streaming else spark.read)
        .schema(to_ddl(dict.fromkeys([*header, "misshapen"], "string")))
        .options(**_DIALECT, multiLine=True, columnNameOfCorruptRecord="misshapen")
        .csv(path)
    )
    fields = when(
        isnull("misshapen"), array(*columns[:-1], _strip_trailing_cr(columns[-1]))
    ).otherwise(array())
    record = coalesce(
        btrim("misshapen", lit("\r\n")), to_csv(struct(*columns), {"escape": '"'})
    )
    content = struct(record.alias("record"), fields.alias("fields"))
    # Use a generator instead of a filter to prevent column pruning: the scan checks field counts only with all columns.
    has_content = expr(r"misshapen IS NULL OR btrim(misshapen, '\r\n') != ''")
    records = parsed.select(
        source_file_name(), inline(when(has_content, array(content)))
    )
    records = _replace_null_markers(spread(records, is_uneven=True), "fields")
    return (
        records
        if streaming
        else records.unionByName(file_names(spark, path), allowMissingColumns=True)
    )


def file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every file that Spark lists at ``path``, including empty files."""
    file_names = [
        (unquote(uri.rpartition("/")[2]),) for uri in spark.read.text(path).inputFiles()
    ]
    return create_small_df(spark, file_names, "file_name string")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column names of the CSV files at ``path``."""
    return spark.read.options(**_DIALECT, multiLine=True).csv(path).columns


def to_snake_case(name: str) -> str:
    """Convert a column name to lower snake case, e.g. ``ItemID`` to ``item_id``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip()).lower()


def source_file_name() -> Column:
    """Return a column with each row's source file name, decoded from the URI-escaped form that Spark reports."""
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name")


def _parse_fields(records: DataFrame) -> DataFrame:
    raw_fields = regexp_extract_all(concat("record", lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted = (
        """IF(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return _replace_null_markers(
        records.withColumn("fields", raw_fields), f"transform(fields, f -> {unquoted})"
    )


def _strip_trailing_cr(column: str) -> Column:
    # Records are split on LF to preserve quoted line breaks, which leaves a trailing CR for CRLF line endings.
    return regexp_replace(column, r"\r\z", "")


def _null_if_marker(value: str) -> str:
    return f"IF({value} IN ({_NULL_MARKERS_SQL}), NULL, {value})"


def _replace_null_markers(records: DataFrame, fields_expr: str) -> DataFrame:
    return records.selectExpr(
        "file_name",
        "record",
        f"transform({fields_expr}, f -> {_null_if_marker('f')}) AS fields",
    )
