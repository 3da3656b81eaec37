import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fakesift.llm import crowds, jaccard_join, queries
from fakesift.llm.jaccard_join import jaccard_components
from fakesift.llm.kernels import inverted_lists, postings
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.llm.test_near_dedup import find_component_roots


def build_shingles(text: str | None, width: int = 4) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts: dict, percent: int = 85, width: int = 4) -> dict:
    sets = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(set)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    pairs = {
        pair
        for group in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(group), 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = find_component_roots(texts, edges)
    sizes = Counter(roots.values())
    return {
        doc_id: (doc_id, len(sets[doc_id]), root, sizes[root])
        for doc_id, root in roots.items()
    }


def collect_components(df) -> dict:
    return {
        doc_id: tuple(row.values())
        for doc_id, row in index_by_key(df, "doc_id").items()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=14),
    st.integers(1, 9),
    st.data(),
)
def test_index_search_returns_exactly_the_sets_meeting_min_overlap(
    sets, min_overlap, data
):
    candidates = sorted(data.draw(st.sets(st.integers(1, len(sets) - 1))))
    index = inverted_lists.InvertedIndex(
        [np.array(sorted(elements)) for elements in sets]
    )
    expected = [
        (i, len(sets[0] & sets[i]))
        for i in candidates
        if len(sets[0] & sets[i]) >= min_overlap
    ]
    for probe_cost in (0, 0.3, 100):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(inverted_lists, "PROBE_COST", probe_cost)
            assert list(index.search(0, min_overlap, candidates)) == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from("abC"), min_size=1, max_size=9).map(" ".join),
        min_size=1,
        max_size=20,
    )
)
def test_tile_edges_form_spanning_forest_of_similarity_graph(texts):
    tile = pa.table(
        {"node": range(len(texts)), "root": range(len(texts)), "text": texts}
    )
    edges = [
        tuple(edge.values())
        for edge in inverted_lists.find_spanning_edges(
            tile, 2, Fraction(3, 5)
        ).to_pylist()
    ]
    expected = {
        node: row[2]
        for node, row in brute_force_components(dict(enumerate(texts)), 60, 2).items()
    }
    assert find_component_roots(expected, edges) == expected and len(edges) == len(
        texts
    ) - len(set(expected.values()))


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.sets(st.integers(-9, 9) | st.just(2**63 - 1)), max_size=12),
    st.integers(1, 300),
    st.booleans(),
)
def test_postings_round_trip_with_consistent_list_lengths(
    prefixes, n_partitions, has_hot_lists
):
    hot_lengths = pd.Series(
        {3: 70, 2**63 - 1: 50} if has_hot_lists else {}, dtype=np.int64
    )
    columns = {
        "node": pa.array(range(len(prefixes)), pa.int64()),
        "head": pa.array(map(list, prefixes), pa.list_(pa.int64())),
    }
    batches = [pa.record_batch(columns)[:5], pa.record_batch(columns)[5:]]
    packed = pa.Table.from_batches(
        [postings.pack_postings(batch, n_partitions, hot_lengths) for batch in batches]
    )
    partitions = [
        packed.filter(packed["part"].to_numpy() == partition_id)
        for partition_id in set(packed["part"].to_pylist())
    ]
    actual = [
        tuple(row.values())
        for partition in partitions
        for row in postings.unpack_shared_postings(partition, hot_lengths).to_pylist()
    ]
    lengths = {
        **Counter(bucket for prefix in prefixes for bucket in prefix),
        **hot_lengths.to_dict(),
    }
    expected = [
        (node, bucket, lengths[bucket])
        for node, prefix in enumerate(prefixes)
        for bucket in prefix
    ]
    assert sorted(actual) == sorted(posting for posting in expected if posting[2] > 1)


def test_hot_posting_list_is_spread_across_all_partitions():
    prefixes = pa.record_batch({"node": range(800), "head": [[7]] * 800})
    packed = postings.pack_postings(prefixes, 8, pd.Series({7: 800}))
    assert [len(nodes) // 8 for nodes in packed["nodes"].to_pylist()] == [100] * 8


def test_threshold_is_exact_and_components_are_transitive(spark):
    words = generate_text(1, 103).split()
    texts = [" ".join(words[: size + 3]) for size in (100, 85, 73, 62)]
    texts += [
        "Tiny  TEXT",
        "tiny\ntext",
        "tiny text too",
        "É a",
        "é a",
        "x " * 50,
        "x " * 4,
        "x " * 3,
        "",
        "",
        None,
    ]
    actual = collect_components(jaccard_components(make_documents(spark, texts)))
    assert [actual[doc_id][2] for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        13,
        14,
    ]
    assert [actual[doc_id][1] for doc_id in (0, 4, 9, 12, 14)] == [100, 1, 1, 0, 0]
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(make_documents(spark, texts), threshold=0)


@pytest.mark.parametrize(("percent", "width"), [(85, 4), (60, 2)])
def test_large_groups_of_duplicates_and_templates_match_brute_force(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(crowds, "BLOCK_TEXTS", 6)
    rng = random.Random(0)
    template = generate_text(1, 200)
    passage = generate_text(2, 150)
    texts = [template] * 30 + [
        apply_random_edits(generate_text(3, 200), 1 + seed % 5, seed)
        for seed in range(50)
    ]
    for seed in range(30):
        texts += [
            variant := apply_random_edits(template, 5, seed),
            apply_random_edits(variant, 2, -seed),
            f"{passage} {generate_text(seed, 5 + seed)}",
        ]
        texts += [
            " ".join(
                f"{generate_text(slot, 9)} {rng.randrange(2)}" for slot in range(8)
            )
            for _ in range(2)
        ]
        texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 12)))]
    actual = jaccard_components(make_documents(spark, texts), percent / 100, width)
    assert collect_components(actual) == brute_force_components(
        dict(enumerate(texts)), percent, width
    )


def test_passage_shared_by_all_texts_does_not_generate_candidates(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_TEXTS", 4)
    original_links = jaccard_join._SimilaritySearch._links
    tiles = []
    monkeypatch.setattr(
        jaccard_join._SimilaritySearch,
        "_links",
        lambda *args: tiles.append(args[1]) or original_links(*args),
    )
    texts = [
        f"{generate_text('shared', 300)} {generate_text(seed, 100)}"
        for seed in range(200)
    ]
    assert (
        jaccard_components(make_documents(spark, texts))
        .where("component_size > 1")
        .count()
        == 0
    )
    assert sum(tile.count() for tile in tiles) < 20


def test_handles_edge_case_rows(spark):
    rows = collect_rows(jaccard_components(make_edge_case_documents(spark)))
    actual = Counter(
        (row["doc_id"], row["component_id"], row["component_size"]) for row in rows
    )
    singletons = [
        (doc_id, doc_id, 1) for doc_id in (1, None, None, None, 3, 4, 5, 6, -7)
    ]
    assert actual == Counter([(1, 1, 3), (1, 1, 3), (2, 1, 3), *singletons])
    assert max(row["n_shingles"] for row in rows) == 59_997
    assert jaccard_components(make_empty_corpus(spark)).count() == 0


def test_query_matches_brute_force_on_large_table_code_paths(
    spark, sample_dir, as_if_huge
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    assert collect_components(
        queries.jaccard_components(spark, sample_dir)
    ) == brute_force_components(texts)
