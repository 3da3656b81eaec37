"""Write, normalize and read web archives (WARC, ISO 28500).

An archive compressed as a single gzip stream is not splittable, so one task must read it. :func:`normalize_archives`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets.
:func:`read_records` can then read any records selected from the index, in parallel.

Spark builds and parses the records; Python tasks only stream bytes through gzip. Every executor must be able to access
the directories through ``pyarrow.fs``. Files have deterministic names and are committed by rename, so retries are safe.
"""

import math
import posixpath
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    convert_timezone,
    count,
    date_format,
    decode,
    expr,
    format_string,
    instr,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring,
    timestamp_seconds,
    translate,
    unhex,
    when,
    xxhash64,
)

from fakesift.llm.kernels.archives import (
    INDEX_SUFFIX,
    RECORD_END,
    normalize,
    read_members,
    write_stream,
)
from fakesift.llm.rows import let, text_or_empty
from fakesift.operators.partitioning import get_core_count, lookup, spread
from fakesift.sources import storage
from fakesift.sources.frames import ddl_to_arrow_schema
from fakesift.sources.scratch import materialize, store_table

INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, url string, record_id string"
REPORT_SCHEMA = (
    "source string, archive string, n_records bigint, n_bytes bigint, damage string"
)
RECORD_ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Archives are small, so each task processes more than one to amortize its startup cost.
ARCHIVES_PER_TASK = 2

_RECORDS_PER_BATCH = 64


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [
            lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        ]
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    fetched_at: Column | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one binary WARC ``record`` per page, with the UTF-8 HTML as its payload. Null HTML is treated as empty.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest integer id is a response,
    and the rest are revisits that refer to it and keep only their HTTP header. Rows tied for the smallest id are all
    responses, and null ids sort last. If ``fetched_at`` is omitted or null, the date defaults to 1970-01-01.
    Null URLs are written as empty, and control characters are stripped from URLs. Other columns are ignored. Pages
    are never truncated, and empty input produces no records.
    """
    payload = text_or_empty(html_column).cast("binary")
    captures = spread(pages).select(
        col(id_column).cast("bigint").alias("id"),
        regexp_replace(text_or_empty(url_column), r"\p{Cntrl}", "").alias("url"),
        coalesce(lit(fetched_at).cast("timestamp"), timestamp_seconds(lit(0))).alias(
            "fetched_at"
        ),
        payload.alias("payload"),
        # Deduplicate on SHA-256, since the SHA-1 used in WARC headers is vulnerable to collision attacks.
        unhex(sha2(payload, 256)).alias("content"),
    )
    by_content = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_content.agg(
        F.min("id").alias("first_id"), count("*").alias("count")
    ).filter("count > 1")
    duplicates = materialize(duplicates, "payloads")
    joined = lookup(
        captures,
        duplicates.drop("count"),
        "content",
        counts=duplicates.drop("first_id"),
    )
    return joined.select(
        _build_record(expr("if(id <=> first_id, NULL, first_id)")).alias("record")
    )


def write_archives(records: DataFrame, output_dir: str, level: int = 1) -> DataFrame:
    """Write each partition's ``record`` values as one gzip stream in a new directory. Return each file's ``path``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (record.as_py() for batch in batches for record in batch["record"])
        if first := next(contents, None):
            path = posixpath.join(
                output_dir, f"part-{TaskContext.get().partitionId():05}.warc.gz"
            )
            write_stream(path, chain([first], contents), level)
            yield pa.record_batch({"path": [path]})

    return _materialize_reports(
        records.select("record").mapInArrow(write_partition, "path string"), output_dir
    )


def normalize_archives(
    archives: DataFrame, output_dir: str, level: int = 4
) -> DataFrame:
    """Rewrite the archive at each ``path`` to a new directory, with one gzip member per record and a sidecar index.

    Sources may be single-member gzip, multi-member gzip or uncompressed, and of any size: a task buffers one compressed
    record at a time. Returns one row per ``source`` with the new ``archive`` name, ``n_records``, ``n_bytes`` and
    ``damage``, the reason a corrupt source was only partly read. Records before the corruption are kept. Null paths
    are ignored, duplicate paths are processed once, and an empty source produces an empty archive.
    """
    schema = ddl_to_arrow_schema(REPORT_SCHEMA)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, archive in zip(*batch.to_pydict().values(), strict=True):
                report = (
                    source,
                    archive,
                    *normalize(source, posixpath.join(output_dir, archive), level),
                )
                yield pa.record_batch([[value] for value in report], schema=schema)

    stem = regexp_extract("path", r"([^/._][^/]*?)(\.warc)?(\.gz)?$", 1)
    name = format_string("%s-%016x.warc.gz", stem, xxhash64("path"))
    sources = materialize(
        archives.select("path").dropna().distinct().withColumn("archive", name),
        "archives",
    )
    n_tasks = max(
        math.ceil(sources.count() / ARCHIVES_PER_TASK), get_core_count(sources)
    )
    return _materialize_reports(
        sources.repartitionByRange(n_tasks, "path").mapInArrow(
            normalize_partition, REPORT_SCHEMA
        ),
        output_dir,
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the JSON Lines sidecar indexes of normalized archives, with one :data:`INDEX_SCHEMA` row per record."""
    return spark.read.schema(INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records listed in ``index`` and return their main WARC fields, ``http_header`` and ``payload``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in zip(*batch.to_pydict().values(), strict=True)
        )
        for archive, archive_entries in groupby(entries, itemgetter(0)):
            records = read_members(
                posixpath.join(archive_dir, archive),
                map(itemgetter(1, 2), archive_entries),
            )
            for chunk in batched(records, _RECORDS_PER_BATCH):
                split_records = [
                    record.removesuffix(RECORD_END).split(RECORD_END, 1)
                    for record in chunk
                ]
                headers, blocks = zip(*split_records, strict=True)
                yield pa.record_batch({"header": headers, "block": blocks})

    records = index.select("archive", "offset", "length").mapInArrow(
        read_partition, "header binary, block binary"
    )
    header = col("header").cast("string")
    # Latin-1 maps each byte to one character, so string positions match byte positions in the block.
    http_end = instr(decode("block", "ISO-8859-1"), RECORD_END.decode())
    has_http = header_field(header, "Content-Type").startswith("application/http") & (
        http_end > 0
    )
    return records.withColumn(
        "n_http", when(has_http, http_end + len(RECORD_END) - 1).otherwise(0)
    ).select(
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "WARC-Record-ID").alias("record_id"),
        header_field(header, "WARC-Refers-To").alias("refers_to"),
        header_field(header, "WARC-Target-URI").alias("url"),
        header_field(header, "WARC-Date").try_cast("timestamp").alias("fetched_at"),
        header_field(header, "WARC-Payload-Digest").alias("stated_digest"),
        expr("string(substr(block, 1, n_http)) AS http_header"),
        expr("substr(block, n_http + 1) AS payload"),
    )


def header_field(header: Column | str, name: str) -> Column:
    """Return the first value of field ``name`` in a WARC or HTTP header, or null if it is missing or empty."""
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def parse_page_id(record_id: Column | str) -> Column:
    """Parse the page id from a record id written by :func:`build_page_records`. Return null for other ids."""
    return regexp_extract(record_id, rf"^<{RECORD_ID_PREFIX}(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _build_record(original_id: Column) -> Column:
    """Serialize a capture as a response record, or as a revisit record if ``original_id`` is not null."""
    is_revisit = original_id.isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    utc_time = convert_timezone(None, lit("UTC"), "fetched_at")
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            coalesce(col("id").cast("string"), concat(lit("x"), F.hex("content")))
        ),
        "WARC-Date": date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": col("url"),
        "WARC-Refers-To": _record_id(original_id),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest("payload")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _build_header("WARC/1.1", warc_fields), http_header, body, lit(RECORD_END)
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(identifier: Column) -> Column:
    return concat(lit(f"<{RECORD_ID_PREFIX}"), identifier.cast("string"), lit(">"))


def _materialize_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Run the write tasks and store their reports in ``output_dir``, so reading them does not rerun the writes."""
    if storage.exists(reports.sparkSession, output_dir):
        raise FileExistsError(
            f"{output_dir} exists already; archives are written only to a new folder"
        )
    return store_table(reports, posixpath.join(output_dir, "manifest"))
