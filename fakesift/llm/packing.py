"""Pack documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024).

:func:`tokenize_into_pieces` tokenizes texts map-side. :func:`pack_pieces` hash-partitions the pieces into lanes and
streams each lane through a best-fit packer with a fixed number of open sequences, so memory usage is independent of
corpus size. :func:`assemble_sequences` concatenates the token ids of each sequence.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, ready for ``numpy.frombuffer``.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from fakesift.llm.kernels.best_fit import pack_lanes
from fakesift.llm.kernels.tokens import TextEncoder, serialize_token_ids
from fakesift.llm.rows import let, restore_columns, stash_columns, text_or_empty
from fakesift.operators.partitioning import spread
from fakesift.sources import storage

SEQUENCE_TOKENS = 2048
MAX_OPEN_SEQUENCES = 1024
# Each lane ends with some partially filled sequences; with this many documents per lane the waste is negligible.
DOCUMENTS_PER_LANE = 16_384
MAX_TOKENIZER_BYTES = 64 << 20

_ID_BYTES = 4
_TEXTS_PER_BATCH = 256


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int = 0,
    max_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, ``piece`` index, ``start`` in the document, ``length`` and ``token_ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields a single one-token piece. Only
    documents longer than ``max_tokens`` are split, into pieces of that length plus a remainder. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        storage.read_bytes(spark, tokenizer_file, MAX_TOKENIZER_BYTES).decode()
    )

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in map(TextEncoder(tokenizer_broadcast.value).encode, batches):
            yield from (
                encoded[i : i + _TEXTS_PER_BATCH]
                for i in range(0, len(encoded), _TEXTS_PER_BATCH)
            )
            # Workers are reused across tasks and would otherwise retain the memory allocated for the largest batch.
            pa.default_memory_pool().release_unused()

    def split_into_pieces(ids: Column) -> Column:
        piece_bytes = lit(_ID_BYTES * max_tokens)
        return transform(
            sequence(lit(1), length(ids), piece_bytes),
            lambda pos: substr(ids, pos, piece_bytes),
        )

    texts = spread(docs.select(id_column, text_column)).toDF("id", "text")
    encoded = texts.select(
        "id", tokenize(make_valid_utf8(text_or_empty("text"))).alias("ids")
    )
    pieces = let(
        concat("ids", lit(serialize_token_ids([eos_token_id]))), split_into_pieces
    )
    return encoded.select("id", posexplode(pieces).alias("piece", "token_ids")).select(
        col("id").alias(id_column),
        "piece",
        (col("piece").cast("bigint") * max_tokens).alias("start"),
        expr(f"length(token_ids) DIV {_ID_BYTES}").alias("length"),
        "token_ids",
    )


def lane_count(docs: DataFrame) -> int:
    """Return the number of lanes (independently packed partitions) to use for ``docs``."""
    return max(math.ceil(docs.count() / DOCUMENTS_PER_LANE), 1)


def pack_pieces(
    pieces: DataFrame,
    n_lanes: int,
    max_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence, overwriting any columns with those names.

    Requires the id, ``piece`` and ``length`` columns. All other columns are shuffled too, so drop ``token_ids`` first
    if only the layout is needed. The ordering hash includes the input partition id, which spreads the upsampled copies
    of a document across sequences and lanes and is deterministic across task retries.
    """
    sort_key = xxhash64(id_column, "piece", "length", spark_partition_id())
    rows = stash_columns(
        pieces,
        length=col("length"),
        arrival=sort_key,
        lane=pmod(sort_key, n_lanes).cast("int"),
    )
    sorted_pieces = rows.repartitionById(n_lanes, "lane").sortWithinPartitions(
        "lane", "arrival"
    )
    schema = (
        StructType(list(sorted_pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed_pieces = sorted_pieces.mapInArrow(
        lambda batches: pack_lanes(batches, max_tokens, open_sequences), schema
    )
    return restore_columns(packed_pieces, "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Aggregate by ``sequence_id`` into ``n_tokens``, unpadded ``token_ids``, ``document_ids`` and ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.token_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS token_ids",
            "pieces.id AS document_ids",
            "pieces.offset AS offsets",
        )
    )
