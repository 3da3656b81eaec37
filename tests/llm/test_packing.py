import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fakesift.llm import packing, queries
from fakesift.llm.kernels.best_fit import OpenBins
from fakesift.llm.kernels.tokens import TextEncoder, serialize_token_ids
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def load(name: str = queries.TOKENIZER_NAME) -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file(name).removeprefix("file://"))


def get_sequence_lengths(
    rows: list[dict], capacity: int = packing.SEQUENCE_TOKENS
) -> dict[int, int]:
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    assert max(lengths.values()) <= capacity
    return lengths


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(sizes, limit):
    bins, free_spaces = OpenBins(20, limit), []
    for size in sizes:
        best = min((free for free in free_spaces if free >= size), default=20)
        if best < 20:
            free_spaces.remove(best)
        free_spaces = sorted(filter(None, [*free_spaces, best - size]))[-limit:]
        assert bins.place(size)[1] == 20 - best and bins.n_open == len(free_spaces)


def test_fullest_bin_closes_first():
    bins = OpenBins(10, limit=2)
    assert [bins.place(size) for size in (9, 6, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = load(name)
    encoder = TextEncoder(tokenizer.to_str())
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\x1c",
            "\x85",
            "\u00a0",
            "\u0301",
            "'s",
            "ΟΣ",
            "İ",
            "<|endoftext|>",
            "a",
        ]
    )
    plain_words = st.from_regex(r" [A-Za-zÀ-ÿЀ-џ]{1,9}[!-/:-@]{0,3} ", fullmatch=True)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(edge_cases | plain_words | st.text(max_size=5), max_size=12).map(
                "".join
            ),
            max_size=3,
        )
    )
    def check_encoding(texts):
        expected = [
            serialize_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert encoder.goes_by_words == name.startswith("word")
    check_encoding()


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [generate_text(seed, seed) for seed in range(60)] + [
        "a " * 31,
        "a " * 32,
        "a " * 63,
    ]
    pieces = packing.tokenize_into_pieces(
        make_documents(spark, texts), queries.tokenizer_file(), max_tokens=32
    )
    packed = packing.pack_pieces(pieces, n_lanes=3, max_tokens=32, open_sequences=4)
    rows, tokenizer = collect_rows(packed), load()
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(packing.assemble_sequences(packed))
    }
    assert {
        key: row["n_tokens"] for key, row in sequences.items()
    } == get_sequence_lengths(rows, 32)
    restored = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["piece"]):
        assert row["start"] == len(restored[row["doc_id"]]) == 32 * row["piece"]
        ids = np.frombuffer(sequences[row["sequence_id"]]["token_ids"], "<u4")
        restored[row["doc_id"]] += ids[
            row["offset"] : row["offset"] + row["length"]
        ].tolist()
    assert restored == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in enumerate(texts)
    }
    assert [
        sum(row["doc_id"] == doc_id for row in rows) for doc_id in (60, 61, 62)
    ] == [1, 2, 2]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    tokenizer = load()
    rows = collect_rows(
        packing.pack_pieces(
            queries.pieces_with_checksums(docs), packing.lane_count(docs)
        )
    )
    n_tokens = sum(
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for _, text, _, _ in EDGE_CASE_ROWS
    )
    assert sum(get_sequence_lengths(rows).values()) == n_tokens
    assert [row["token_ids"] for row in rows if row["doc_id"] in (3, 4, 5)] == [
        bytes(4)
    ] * 3
    empty_docs = make_empty_corpus(spark)
    assert (
        packing.pack_pieces(
            queries.pieces_with_checksums(empty_docs), packing.lane_count(empty_docs)
        ).count()
        == 0
    )


def test_query_packs_all_tokens_with_little_padding(spark, sample_dir):
    rows = collect_rows(queries.packed_sequences(spark, sample_dir))
    tokenizer = load()
    expected = {}
    for doc in read_table_rows(sample_dir, "documents"):
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        expected |= {
            (doc["doc_id"], start): zlib.crc32(
                serialize_token_ids(ids[start : start + 2048])
            )
            for start in range(0, len(ids), 2048)
        }
    assert {
        (row["doc_id"], row["start"]): row["ids_crc32"] for row in rows
    } == expected and len(rows) == len(expected)
    lengths = get_sequence_lengths(rows)
    assert len(lengths) <= 1.02 * math.ceil(sum(lengths.values()) / 2048)
