import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, xxhash64

from fakesift.functions.chance import DEFAULT_SEED, uniform
from fakesift.llm import mixing, queries
from fakesift.sources.frames import create_small_df
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import (
    make_empty_corpus,
    make_edge_case_documents,
    capture_plan,
    read_table_rows,
)


def make_skewed_documents(spark):
    source_expr = "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 = 7 THEN 'small' WHEN id % 10 = 8 THEN 'unwanted' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 9) AS text", f"{source_expr} AS source"
    )


def poisson_quantile(probability: float, mean: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability and mean:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return max(count, 0)


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.3, 0.5, 0.97, 1 - 1e-7)
        for mean in (0.0, 1e-4, 0.7, 3.0, 95.0, 5e3)
    ]
    df = create_small_df(spark, cases, "share double, mean double")
    actual = df.select(mixing.poisson_quantile(col("share"), col("mean"))).collect()
    assert [count for (count,) in actual] == [poisson_quantile(*case) for case in cases]


def test_computes_source_rates(spark):
    weights = {"hot": 1, "small": 2, None: 1, "absent": 5}
    rates = index_by_key(
        mixing.compute_source_rates(make_skewed_documents(spark), weights, epochs=2),
        "source",
    )
    expected = {"hot": 0.5 / 0.7, "small": 10, None: 5, "unwanted": 0}
    assert {source: row["rate"] for source, row in rates.items()} == pytest.approx(
        expected
    )
    tempered_rates = index_by_key(
        mixing.compute_source_rates(make_skewed_documents(spark)), "source"
    )
    assert tempered_rates["hot"]["target_share"] == pytest.approx(
        math.sqrt(7) / (math.sqrt(7) + 3)
    )
    with pytest.raises(ValueError, match="not negative"):
        mixing.compute_source_rates(make_skewed_documents(spark), {"hot": -1})


def test_mixture_has_target_shares_poisson_counts_and_global_shuffle_order(
    spark, either_size
):
    docs = make_skewed_documents(spark)
    rows = collect_rows(
        mixing.mix_sources(
            docs, mixing.compute_source_rates(docs, {"hot": 2, "small": 3, None: 5})
        )
    )
    shares = {
        source: count / len(rows)
        for source, count in Counter(row["source"] for row in rows).items()
    }
    assert shares == pytest.approx({"hot": 0.2, "small": 0.3, None: 0.5}, abs=0.012)
    copy_counts = Counter(row["doc_id"] for row in rows)
    small_source_counts = [copy_counts[doc_id] for doc_id in range(7, 20_000, 10)]
    assert (np.mean(small_source_counts), np.var(small_source_counts)) == pytest.approx(
        (3, 3), rel=0.1
    )
    assert {(row["doc_id"], row["copy"]) for row in rows} == {
        (doc_id, i) for doc_id in copy_counts for i in range(copy_counts[doc_id])
    }
    positions = [row["position"] for row in rows]
    assert positions == sorted(positions)
    assert abs(np.corrcoef(positions, [row["doc_id"] for row in rows])[0, 1]) < 0.03


def test_mixture_depends_on_seed_but_not_partitioning(spark, capsys):
    docs = make_skewed_documents(spark).filter("doc_id < 500")
    rates = mixing.compute_source_rates(docs)
    mixed = mixing.mix_sources(docs, rates)
    plan = capture_plan(mixed, capsys)
    assert plan.count(" Exchange") == 1 and "Python" not in plan
    assert collect_rows(mixed) == collect_rows(
        mixing.mix_sources(docs.repartition(7), rates)
    )
    assert collect_rows(mixed) != collect_rows(mixing.mix_sources(docs, rates, seed=1))


def test_single_document_can_be_upsampled_to_half_of_mixture(spark):
    docs = make_skewed_documents(spark).withColumn(
        "source", expr("if(doc_id = 0, 'rare', 'rest')")
    )
    mixed = mixing.mix_sources(
        docs, mixing.compute_source_rates(docs, {"rare": 1, "rest": 1})
    )
    copy_indices = sorted(row.copy for row in mixed.filter("doc_id = 0").collect())
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(10_000, abs=400)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_rows(
        mixing.mix_sources(
            docs, mixing.compute_source_rates(docs, exponent=1, epochs=12)
        )
    )
    assert {row["doc_id"] for row in rows} == {1, 2, 3, 4, 5, 6, -7, None}
    assert {row["key"] for row in rows} == {"mine"} and [
        row["rate"] for row in rows
    ] == pytest.approx([12] * len(rows))
    assert (
        mixing.mix_sources(docs, mixing.compute_source_rates(docs, {"web": 0})).count()
        == 0
    )
    assert (
        mixing.mix_sources(
            make_empty_corpus(spark),
            mixing.compute_source_rates(make_empty_corpus(spark)),
        ).count()
        == 0
    )


def test_query_replicates_documents_according_to_poisson_draws(spark, small_dir):
    docs = index_by_key(read_table_rows(small_dir, "documents"), "doc_id")
    rows = collect_rows(queries.mixed_sources(spark, small_dir))
    source_bytes = Counter()
    for doc in docs.values():
        source_bytes[doc["source"]] += len(doc["text"].encode()) + 1
    scale = source_bytes.total() / sum(map(math.sqrt, source_bytes.values()))
    draw_col = uniform(DEFAULT_SEED, "copies", xxhash64("text", "doc_id"))
    draws = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "source", draw_col)
        .collect()
    )
    expected = Counter(
        {
            doc_id: poisson_quantile(draw, scale / math.sqrt(source_bytes[source]))
            for doc_id, source, draw in draws
        }
    )
    assert Counter(row["doc_id"] for row in rows) == expected != Counter(docs.keys())
    assert all(docs[row["doc_id"]].items() <= row.items() for row in rows)
