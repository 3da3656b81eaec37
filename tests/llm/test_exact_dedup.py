import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from fakesift.llm import exact_dedup, queries, queries_sql
from tests.comparing import assert_matches_sql, index_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = ["a b", "ab", " a\tb", "a\v\fb", "a\u00a0b", "AB", None, "", "\r\n"]
    rows = index_by_key(
        exact_dedup.mark_exact_duplicates(make_documents(spark, texts)), "doc_id"
    )
    assert [rows[doc_id]["keep_id"] for doc_id in range(9)] == [
        2,
        2,
        2,
        2,
        4,
        5,
        8,
        8,
        8,
    ]
    assert [rows[doc_id]["group_size"] for doc_id in (0, 4, 6)] == [4, 1, 3]
    assert {doc_id for doc_id, row in rows.items() if row["kept"]} == {2, 4, 5, 8}
    assert rows[0]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()


def test_heavy_hitter_candidates_are_bounded_and_include_all_frequent_items(spark):
    # One frequent item appears only at the end, long after all counters are in use.
    item_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 33 = 1 THEN -2 WHEN id > 96500 THEN -3 ELSE id END AS item"
    items = spark.range(100_000, numPartitions=70).selectExpr(item_expr)
    candidates = {
        row.item
        for row in exact_dedup.find_heavy_hitter_candidates(
            items, col("item"), 0.02
        ).collect()
    }
    assert {-1, -2, -3} <= candidates and len(candidates) <= 8 / 0.02


@pytest.mark.parametrize("heavy_share", [0.001, 0.2, 1.0])
def test_heavy_hitter_and_regular_paths_produce_same_groups(spark, heavy_share):
    texts = [
        "hot" + " " * (doc_id % 7) if doc_id % 3 == 0 else f"text {doc_id % 400}"
        for doc_id in range(900)
    ]
    docs = make_documents(spark, texts).repartition(5)
    group_sizes = Counter(text.replace(" ", "") for text in texts)
    sorted_ids = sorted(range(900), key=lambda doc_id: (len(texts[doc_id]), -doc_id))
    keep_ids = {texts[doc_id].replace(" ", ""): doc_id for doc_id in sorted_ids}
    marked = index_by_key(
        exact_dedup.mark_exact_duplicates(docs, heavy_share=heavy_share), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        normalized = text.replace(" ", "")
        expected = (
            keep_ids[normalized],
            group_sizes[normalized],
            keep_ids[normalized] == doc_id,
        )
        assert (
            marked[doc_id]["keep_id"],
            marked[doc_id]["group_size"],
            marked[doc_id]["kept"],
        ) == expected
    deduplicated = exact_dedup.drop_exact_duplicates(docs, heavy_share=heavy_share)
    assert set(index_by_key(deduplicated, "doc_id")) == set(keep_ids.values())


def test_hot_key_duplicates_span_multiple_partitions(spark):
    docs = spark.range(6_000, numPartitions=4).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    marked = exact_dedup.mark_exact_duplicates(docs, heavy_share=0.1).withColumn(
        "task", spark_partition_id()
    )
    assert (
        len({row["task"] for row in collect_rows(marked) if row["group_size"] == 3_000})
        > 1
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    marked = collect_rows(exact_dedup.mark_exact_duplicates(docs))
    deduplicated = collect_rows(exact_dedup.drop_exact_duplicates(docs))
    assert len(marked) == len(EDGE_CASE_ROWS) and list(deduplicated[0]) == docs.columns
    expected = Counter([1, 1, None, None, 5, 6, -7])
    assert (
        Counter(row["doc_id"] for row in marked if row["kept"])
        == Counter(row["doc_id"] for row in deduplicated)
        == expected
    )
    assert {row["text"] for row in deduplicated if row["doc_id"] == 1} == {
        generate_text(1),
        generate_text(2),
    }
    assert exact_dedup.mark_exact_duplicates(make_empty_corpus(spark)).count() == 0
    assert exact_dedup.drop_exact_duplicates(make_empty_corpus(spark)).count() == 0


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries_sql.EXACT_DUPLICATE_GROUPS,
        sample_dir,
    )


def test_query_matches_brute_force(spark, small_dir):
    groups = defaultdict(list)
    for doc in sorted(
        read_table_rows(small_dir, "documents"),
        key=lambda doc: (-len(doc["text"]), doc["doc_id"]),
    ):
        groups[
            hashlib.sha256(b"".join(doc["text"].encode().split())).hexdigest()
        ].append(doc["doc_id"])
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    actual = queries.exact_duplicates(spark, small_dir).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
    assert sorted(actual.collect()) == sorted(expected)
