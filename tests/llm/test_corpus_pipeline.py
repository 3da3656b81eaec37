from collections import Counter

import pytest

import corpus_pipeline
from fakesift.llm import sieve
from fakesift.sources.frames import create_small_df
from fakesift.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_empty_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import get_sequence_lengths


def drop_case_conflicting_columns(df):
    """Drop the two columns whose names differ only by case, since Spark cannot write them to Parquet."""
    return df.drop("row")


@pytest.mark.slow
@pytest.mark.parametrize(
    "filter_words", [sieve.MAX_WORDS, -1], ids=["with a Bloom filter", "without"]
)
def test_each_stage_processes_previous_stage_output(spark, monkeypatch, filter_words):
    monkeypatch.setattr(sieve, "MAX_WORDS", filter_words)
    clean = [
        (doc_id, generate_text(doc_id, 200), "en", "web" if doc_id % 5 else "books")
        for doc_id in range(100, 300)
    ]
    low_quality = [
        (400, generate_text(400).replace(" ", " | "), "en", "web"),
        (401, "spam " * 99, "en", "web"),
    ]
    exact_dups = [
        (500, f"{generate_text(100, 200)}\n", "en", "web"),
        (501, generate_text(101, 200), "en", "web"),
    ]
    near_dups = [(600, apply_random_edits(generate_text(102, 200), 2, 1), "en", "web")]
    docs = drop_case_conflicting_columns(
        with_conflicting_columns(
            create_small_df(
                spark,
                clean + low_quality + exact_dups + near_dups + EDGE_CASE_ROWS,
                DOCUMENT_SCHEMA,
            )
        )
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == columns and {
            row["rate"] for row in collect_rows(docs)
        } == {"mine"}
        id_counts[name] = Counter(row["doc_id"] for row in collect_rows(docs))

    assert id_counts["quality_rules"] == Counter(
        [*range(100, 300), 500, 501, 600, 1, 1, 1, 2, 6, None, None]
    )
    assert id_counts["exact_dedup"] == id_counts["quality_rules"] - Counter(
        [100, 501, 1, 2]
    )
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([600])
    assert (
        id_counts["source_mixing"].keys() < id_counts["near_dedup"].keys()
        and max(id_counts["source_mixing"].values()) > 2
    )
    pieces = collect_rows(corpus_pipeline.pack_sequences(spark, docs, ""))
    assert (
        Counter(row["doc_id"] for row in pieces if row["piece"] == 0)
        == id_counts["source_mixing"]
    )
    assert 4 * sum(get_sequence_lengths(pieces).values()) == sum(
        len(row["token_ids"]) for row in pieces
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    drop_case_conflicting_columns(make_empty_corpus(spark)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
