"""Table-level queries for the corpus operators. Each query takes a SparkSession and the input table directory."""

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    sha2,
    substring_index,
    when,
    xxhash64,
)

from fakesift.llm import (
    conversation_repair,
    exact_dedup,
    extraction,
    jaccard_join,
    mixing,
    near_dedup,
    packing,
    periodic_runs,
    personal_data,
    quality,
    sharding,
    warc,
)
from fakesift.llm.kernels.patterns import PATTERN_KINDS
from fakesift.llm.rows import text_or_empty
from fakesift.sources.scratch import new_scratch_path

N_SHARDS = 8
TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``conversations`` table using its stored schema."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    """Return the URI of the named tokenizer under ``TOKENIZER_DIR``, which may be a URI or a local path."""
    base_dir = os.environ["TOKENIZER_DIR"]
    return posixpath.join(
        base_dir if "://" in base_dir else f"file://{os.path.abspath(base_dir)}", name
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size, ordered by text hash."""
    docs = read_table(spark, data_dir, "documents")
    with_crc = docs.select(
        "doc_id",
        "text",
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        with_crc, N_SHARDS, order_by=xxhash64(text_or_empty("text"))
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a weighted Jaccard threshold of 0.8 on five-word shingles."""
    return near_dedup.mark_near_duplicates(read_table(spark, data_dir, "documents"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"))


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces of at most 2,048 tokens and add ``ids_crc32``, the checksum of ``token_ids``."""
    return packing.tokenize_into_pieces(docs, tokenizer_file()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_pieces(
        pieces_with_checksums(docs).drop("token_ids"), packing.lane_count(docs)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_articles(pages).drop("html")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, normalize the archives, and list their records.

    Size and digest are computed from the payload read back. Revisits have no payload, so their headers are used.
    """
    scratch_dir = new_scratch_path(spark, "warc")
    archives = warc.write_archives(
        warc.build_page_records(read_table(spark, data_dir, "pages")),
        f"{scratch_dir}/whole",
    )
    warc.normalize_archives(archives, f"{scratch_dir}/indexed")
    records = warc.read_records(
        warc.read_index(spark, f"{scratch_dir}/indexed"), f"{scratch_dir}/indexed"
    )
    is_revisit = col("record_type") == "revisit"
    declared_bytes = warc.header_field("http_header", "Content-Length").cast("bigint")
    declared_digest = substring_index("stated_digest", ":", -1)
    return records.select(
        warc.parse_page_id("record_id").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(warc.payload_digest("payload"))
        .alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word, symbol and repetition counts per document, flagging outliers for its language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mixture that weights each source by the square root of its byte size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs))


def personal_data_report(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Report PII per document: pattern match counts by kind, a digest of the matches, and all pattern and model spans.

    The model is fitted on the ``annotated`` passages first.
    """
    detected = personal_data.find_personal_data(
        docs.select("doc_id", "text"), personal_data.fit_span_model(annotated)
    )
    count_template = (
        "bigint(size(filter(by_pattern, span -> span.kind = '{kind}'))) AS n_{kind}"
    )
    return detected.withColumn(
        "by_pattern", expr("filter(spans, span -> span.by_pattern)")
    ).select(
        "doc_id",
        *[expr(count_template.format(kind=kind)) for kind in PATTERN_KINDS],
        sha2(personal_data.format_spans(col("by_pattern")), 256).alias("base_sha256"),
        personal_data.format_spans(col("spans")).alias("spans"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and digests of its runs and collapsed text."""
    with_runs = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return with_runs.withColumn(
        "best", periodic_runs.most_repeated_run("runs")
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def conversation_repair_report(turns: DataFrame, expected_ids: DataFrame) -> DataFrame:
    """Report errors in ``turns``, the minimum-cost repair and its digest for each ``conv_id`` in ``expected_ids``.

    Conversations with no turns are reported as needing no repair.
    """
    repairs = conversation_repair.summarize_repairs(
        conversation_repair.repair_conversations(turns)
    )
    metrics = repairs.unionByName(
        conversation_repair.count_turn_gaps(turns), allowMissingColumns=True
    )
    return (
        metrics.unionByName(
            expected_ids.select("conv_id").distinct(), allowMissingColumns=True
        )
        .groupBy("conv_id")
        .agg(
            *[
                expr(f"zeroifnull(max({name})) AS {name}")
                for name in ("gaps", *conversation_repair.SUMMARY_COLUMNS)
            ],
            expr("coalesce(max(audit), '') AS audit"),
            expr("coalesce(max(repaired_sha256), sha2('', 256)) AS repaired_sha256"),
        )
    )
