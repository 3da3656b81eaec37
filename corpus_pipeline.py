"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the input table directory. Its result is materialized
under ``spark.checkpoint.dir`` before the next stage reads it, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns.

Any column may be null, rows may be duplicated, and the table may be empty or have extra columns. The stage docstrings
summarize how such rows are handled; see the operators in :mod:`fakesift.llm` for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fakesift.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from fakesift.llm.rows import restore_columns, stash_columns
from fakesift.sources.scratch import new_scratch_path, scratch_scope, store_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, and those that are outliers for their language and source."""
    return quality.drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share most of their five-word shingles, keeping the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Null counts as a source; copies keep their id."""
    stashed_df = stash_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    return restore_columns(
        mixing.mix_sources(stashed_df, mixing.compute_source_rates(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces with token ids and positions in 2,048-token sequences."""
    packed_df = packing.pack_pieces(
        queries.pieces_with_checksums(docs), packing.lane_count(docs)
    )
    return packed_df.selectExpr("* EXCEPT (token_ids)", "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all :data:`STAGES` on the ``documents`` table in ``sf_dir``, retaining only each stage's final output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = store_table(stage(spark, docs, sf_dir), result_path)
    return docs
