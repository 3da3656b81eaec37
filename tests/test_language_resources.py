"""Tests for using pretrained model files and a morphological analyser instead of precomputed tables."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from fakesift.plans.catalog import Catalog
from fakesift.plans.dictionary import build_word_parses
from fakesift.plans.fusion import FeatureFusion
from fakesift.sources.frames import create_small_df
from tests import odd_market

PIECES = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "сум", "##ка", "##к", "tv"]


def clean_text(catalog: Catalog, text: str) -> str:
    return (
        catalog.cleaner.clean(
            create_small_df(catalog.spark, [(text,)], "x string"), {"y": "x"}
        )
        .first()
        .y
    )


def test_falls_back_to_spark_stop_words_without_word_tables(spark, caplog):
    assert (
        clean_text(Catalog(spark), "<li><b>Вес</b> 0.5&nbsp;кг<li>для the МФУ")
        == "вес 0 5 кг мфу"
    )
    assert "not reduced to their lemmas" in caplog.text


def test_builds_dictionary_from_distinct_train_and_test_words(spark, tmp_path):
    listings = {
        "train_listings": [
            {"id": 1, "name_rus": "Bags <b>bags</b>", "description": None}
        ],
        "test_listings": [{"id": 2, "name_rus": "", "description": "bags, caps"}],
    }
    folder = odd_market.write(tmp_path, **listings)
    path = f"{tmp_path}/parses"
    parses_df = build_word_parses(
        Catalog(spark, folder), lambda: lambda word: [word.removesuffix("s"), word]
    )
    expected = [
        ("bags", 0, "bag"),
        ("bags", 1, "bags"),
        ("caps", 0, "cap"),
        ("caps", 1, "caps"),
    ]
    assert sorted(parses_df.collect()) == [(*parse, True) for parse in expected]
    parses_df.write.parquet(path)
    assert (
        clean_text(Catalog(spark, folder, word_parses=path), "the CAPS hats")
        == "cap hats"
    )


def test_suffix_rules_rank_longer_suffixes_first_and_preserve_unmatched_words(
    spark, tmp_path
):
    listings = [{"id": 1, "name_rus": "СУМКИ для tv", "description": "был и"}]
    parses_df = build_word_parses(
        Catalog(
            spark, odd_market.write(tmp_path, train_listings=listings, test_listings=[])
        )
    )
    ranked_parses = [
        ("сумки", rank, lemma, True)
        for rank, lemma in enumerate(["сумка", "сумк", "сумкь"])
    ]
    assert sorted(parses_df.collect()) == [
        ("tv", 0, "tv", False),
        ("был", 0, "быть", True),
        *ranked_parses,
    ]


def test_token_ids_from_vocabulary_files_match_original_tokenizer(spark, tmp_path):
    original = Tokenizer(
        models.WordPiece(
            {piece: n for n, piece in enumerate(PIECES)}, unk_token="[UNK]"
        )
    )
    original.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    original.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "vocab.txt").write_bytes("\r\n".join([*PIECES, ""]).encode())
    text = "сумка сумки [SEP] tv"
    for file_name in ("tokenizer.json", "vocab.txt"):
        catalog = Catalog(spark, subword_vocab=f"{tmp_path}/{file_name}")
        token_ids = (
            spark.range(1).select(catalog.tokenizer.unpadded_ids(lit(text))).first()[0]
        )
        assert token_ids == original.encode(f"[CLS] {text} [SEP]").ids
    with pytest.raises(ValueError, match="no embeddings"):
        FeatureFusion(catalog)


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    Tokenizer(models.BPE()).save(f"{tmp_path}/tokenizer.json")
    with pytest.raises(ValueError, match="BPE"):
        FeatureFusion(Catalog(spark, subword_vocab=f"{tmp_path}/tokenizer.json"))
