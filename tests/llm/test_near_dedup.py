import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fakesift.llm import crowds, near_dedup, queries
from fakesift.llm.components import connected_components
from fakesift.llm.kernels import bags
from fakesift.sources.frames import create_small_df
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def to_list_array(counters) -> pa.Array:
    return pa.array(
        [sorted(counter.elements()) for counter in counters], pa.list_(pa.int64())
    )


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles, inverted_index = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = text.lower().encode().split()
        shingles[doc_id] = Counter(
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].add(doc_id)
    pairs = {
        pair
        for group in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(group), 2)
    }
    return find_component_roots(
        texts, [(a, b) for a, b in pairs if jaccard(shingles[a], shingles[b]) >= 0.8]
    )


def collect_clusters(df) -> dict[int, int]:
    return {
        doc_id: row["class_id"] for doc_id, row in index_by_key(df, "doc_id").items()
    }


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 700, 2: 5}, {1: 1_000, 3: 40}),
        ({1: 6, 2: 1, 3: 2}, {1: 5, 2: 7, 4: 1}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    one, other = Counter(one), Counter(other)
    left_signature, right_signature = bags.signatures(
        to_list_array([one, other]), 20_000
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard(one, other), abs=0.012
    )


def test_band_keys_are_batch_independent_and_similarities_are_exact(monkeypatch):
    rng = random.Random(1)
    counters = [
        Counter(rng.choices(range(-20, 20), k=rng.randint(1, 90))) for _ in range(25)
    ]
    list_array = to_list_array(counters)
    full_batch_keys = bags.band_keys(list_array, 4, 3).to_pylist()
    monkeypatch.setattr(bags, "ELEMENTS_AT_ONCE", 70)
    monkeypatch.setattr(bags, "COLUMNS_AT_ONCE", 7)
    assert bags.band_keys(list_array[5:], 4, 3).to_pylist() == full_batch_keys[5:]
    assert bags.pairwise_similarities(list_array).tolist() == [
        [jaccard(left, right) for right in counters] for left in counters
    ]


def test_connected_components_of_path_star_and_random_graphs(spark, either_size):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(400, 480)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    actual = index_by_key(
        connected_components(
            create_small_df(spark, edges * 2, "node bigint, other bigint")
        ),
        "node",
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert {node: row["root"] for node, row in actual.items()} == {
        n: root for n, root in expected.items() if n != root
    }


def test_similarity_counts_repeated_shingles_and_clusters_are_transitive(spark):
    words = generate_text(1, 204).split()
    phrase = f"{generate_text(2, 10)} "
    texts = [" ".join(words[:size]) for size in (104, 84, 68, 55)]
    texts += [
        phrase * 10,
        phrase * 9,
        phrase * 4,
        "Tiny  text",
        "tiny\ntext",
        "tiny text too",
    ]
    actual = index_by_key(
        near_dedup.mark_near_duplicates(make_documents(spark, texts)), "doc_id"
    )
    assert [actual[doc_id]["class_id"] for doc_id in range(10)] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        7,
        9,
    ]
    assert [actual[doc_id]["class_size"] for doc_id in (2, 3, 8)] == [3, 1, 2]


@pytest.mark.parametrize("plain_blocks", [0, 10**9])
def test_skewed_buckets_match_brute_force(spark, monkeypatch, plain_blocks):
    monkeypatch.setattr(crowds, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(near_dedup, "MAX_PLAIN_BLOCKS", plain_blocks)
    template = generate_text(1, 200)
    passage = generate_text(2, 150)
    texts = [template] * 30 + [
        apply_random_edits(generate_text(3, 200), 1, seed) for seed in range(40)
    ]
    # Near-duplicate pairs within large groups of texts that share most words and so hash to the same buckets.
    for seed in range(30):
        texts += [
            variant := apply_random_edits(template, 6, seed),
            apply_random_edits(variant, 2, -seed),
        ]
        texts += [f"{passage} {generate_text(100 + seed, 10 + seed)}"]
    # A template with low-cardinality slots, so no text has a unique shingle. Repeated phrases add duplicate shingles.
    rng = random.Random(0)
    texts += [
        " ".join(
            f"{generate_text(slot % 20, 16)} {rng.randrange(3)}" for slot in range(24)
        )
        for _ in range(60)
    ]
    actual = collect_clusters(
        near_dedup.mark_near_duplicates(make_documents(spark, texts))
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))


def test_tiles_cover_all_cross_cluster_pairs_in_bucket(spark):
    members = [
        (1, node, root, 0.4)
        for node, root in enumerate([0] * 20 + [20, 20, 22, 23, 24, 25, 26])
    ]
    members += [(2, 0, 0, 0.4), (2, 1, 0, 0.4)]
    df = create_small_df(
        spark, members, "bucket long, node long, root long, load double"
    )
    tiles = defaultdict(set)
    for node, tile in (
        crowds.assign_cross_cluster_tiles(df).select("node", "tile").collect()
    ):
        tiles[tile].add(node)
    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(27), 2) if pair[1] >= 20
    }
    assert max(map(len, tiles.values())) < 12


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    marked = collect_rows(near_dedup.mark_near_duplicates(docs))
    deduplicated = collect_rows(near_dedup.drop_near_duplicates(docs))
    assert len(marked) == len(EDGE_CASE_ROWS) and list(deduplicated[0]) == docs.columns
    expected = Counter([1, 1, None, None, 3, 6, -7])
    assert (
        Counter(row["doc_id"] for row in marked if row["kept"])
        == Counter(row["doc_id"] for row in deduplicated)
        == expected
    )
    assert near_dedup.drop_near_duplicates(make_empty_corpus(spark)).count() == 0


def test_query_matches_brute_force_on_large_table_code_paths(
    spark, sample_dir, as_if_huge
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    assert collect_clusters(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_clusters(texts)
