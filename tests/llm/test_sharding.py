import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, spark_partition_id

from fakesift.llm import queries, sharding
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_empty_corpus,
    make_edge_case_documents,
    capture_plan,
    read_table_rows,
)


def group_by_shard(rows: list[dict]) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def make_skewed_df(spark, n_rows: int = 6_000):
    """Build rows of increasing size with widely spaced sort keys and one hot key shared by a third of the rows."""
    sort_key_expr = "CASE WHEN id % 3 = 0 THEN 77 WHEN id % 50 = 1 THEN NULL ELSE id * id * id * id * (id % 2 * 2 - 1) END"
    return spark.range(n_rows).selectExpr(
        "id AS doc_id", "repeat('é', int(id / 60)) AS text", f"{sort_key_expr} AS stamp"
    )


def test_shards_are_sorted_with_boundaries_within_tolerance(spark):
    rows = collect_rows(
        sharding.assign_shards(make_skewed_df(spark), 5, col("stamp"), tolerance=0.002)
    )
    shards = group_by_shard(rows)
    target_bytes = sum(row["size"] for row in rows) / 5
    cumulative_bytes = 0
    for shard_id in range(5):
        cumulative_bytes += sum(row["size"] for row in shards[shard_id])
        assert (
            abs(cumulative_bytes - (shard_id + 1) * target_bytes)
            <= 0.002 * target_bytes
        )
    sort_keys = [
        float("-inf") if row["stamp"] is None else row["stamp"]
        for shard in shards.values()
        for row in shard
    ]
    assert sort_keys == sorted(sort_keys) and len(index_by_key(rows, "doc_id")) == 6_000


def test_zero_tolerance_minimizes_boundary_error(spark):
    shards = group_by_shard(
        collect_rows(sharding.assign_shards(make_skewed_df(spark, 500), 3, tolerance=0))
    )
    sizes = [row["size"] for shard in shards.values() for row in shard]
    for boundary in (1, 2):
        errors = [
            abs(sum(sizes[:count]) - boundary * sum(sizes) / 3) for count in range(501)
        ]
        assert errors[
            sum(len(shards[shard_id]) for shard_id in range(boundary))
        ] == min(errors)


def test_more_shuffle_partitions_give_same_result_with_one_balanced_exchange(
    spark, capsys
):
    expected = index_by_key(sharding.assign_shards(make_skewed_df(spark), 2), "doc_id")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 30)
    try:
        sharded = sharding.assign_shards(make_skewed_df(spark), 2)
        plan = capture_plan(sharded, capsys)
        assert plan.count("Exchange") == 1 and "Python" not in plan
        assert index_by_key(sharded, "doc_id") == expected
        partition_bytes = [
            row[1]
            for row in sharded.groupBy(spark_partition_id()).sum("size").collect()
        ]
        assert (
            len(partition_bytes) == 30
            and max(partition_bytes) < 1.6 * sum(partition_bytes) / 30
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_handles_edge_case_rows(spark):
    rows = collect_rows(sharding.assign_shards(make_edge_case_documents(spark), 8))
    group_by_shard(rows)
    assert sorted(row["size"] for row in rows) == sorted(
        len((text or "").encode()) + 1 for _, text, _, _ in EDGE_CASE_ROWS
    )
    assert {row["part"] for row in rows} == {"mine"} and {
        row["shard"] for row in rows
    } <= set(range(8))
    assert sharding.assign_shards(make_empty_corpus(spark), 8).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(make_empty_corpus(spark), 0)


def test_written_files_are_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(make_skewed_df(spark, 900), 2), str(tmp_path / "shards")
    )
    for shard_id in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet"))
        slots = [
            slot
            for path in files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    rows = collect_rows(queries.balanced_shards(spark, small_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    shard_bytes = [
        sum(row["size"] for row in shard) for shard in group_by_shard(rows).values()
    ]
    assert len(shard_bytes) == 8 and max(shard_bytes) <= sum(shard_bytes) / 8 + max(
        row["size"] for row in rows
    )


def test_query_splits_global_sort_into_byte_balanced_shards(spark, small_dir):
    def sort_key(doc: dict) -> tuple[int, int]:
        text_hash = xxhash.xxh64_intdigest(doc["text"].encode(), 42)
        tiebreak_hash = xxhash.xxh64_intdigest(
            doc["doc_id"].to_bytes(8, "little", signed=True), text_hash
        )
        return text_hash ^ (1 << 63), tiebreak_hash

    sorted_docs = sorted(read_table_rows(small_dir, "documents"), key=sort_key)
    shards = group_by_shard(
        collect_rows(queries.balanced_shards(spark, small_dir))
    ).values()
    assert [row["doc_id"] for shard in shards for row in shard] == [
        doc["doc_id"] for doc in sorted_docs
    ]
    cumulative_bytes = [
        0,
        *accumulate(len(doc["text"].encode()) + 1 for doc in sorted_docs),
    ]
    for boundary, n_rows in enumerate(accumulate(map(len, shards)), start=1):
        errors = [
            abs(n_bytes - boundary * cumulative_bytes[-1] / 8)
            for n_bytes in cumulative_bytes
        ]
        assert errors[n_rows] <= max(min(errors), 0.001 * cumulative_bytes[-1] / 8)
