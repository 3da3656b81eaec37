import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fakesift.functions import signals, text
from fakesift.operators import lookalikes
from fakesift.operators.cleaning import TextCleaner
from fakesift.operators.subwords import SubwordTokenizer
from fakesift.operators.terms import TermWeights, term_counts
from fakesift.sources.frames import create_small_df
from tests.comparing import assert_same_rows, collect_rows


def evaluate_column(spark, column, values):
    return [
        row[0]
        for row in create_small_df(spark, [(value,) for value in values], "x string")
        .select(column)
        .collect()
    ]


def test_normalize_name_returns_canonical_form(spark):
    cases = {
        "ACME.": "acme",
        "Чай,  кофе": "чай кофе",
        "__MISSING__": "missing",
        "***": "",
        None: "",
        "Größe": "gr e",
    }
    assert evaluate_column(spark, text.normalize_name("x"), cases) == list(
        cases.values()
    )
    assert evaluate_column(spark, text.normalize_name("x"), cases.values()) == list(
        cases.values()
    )
    assert evaluate_column(
        spark, text.normalize_name("x", word=r"\p{L}+"), ["Größe!"]
    ) == ["größe"]


def test_strip_markup_replaces_only_tags_and_entities(spark):
    cases = {
        "A<b>B</b>": "A B ",
        "x < 5 > y": "x   y",
        "<> < &amp": "<> < &amp",
        "<i>я&lt;b&gt;": " я b ",
        None: "",
    }
    assert evaluate_column(spark, text.strip_markup("x"), cases) == list(cases.values())


def test_strip_markup_handles_unclosed_brackets_in_linear_time(spark):
    start_time = time.monotonic()
    assert evaluate_column(
        spark, F.length(text.strip_markup("x")), ["<p>" + "<" * 2_000_000]
    ) == [2_000_001]
    assert time.monotonic() - start_time < 30


def test_cleaner_removes_stop_words_then_lemmatizes_once(spark):
    stop_words_df = create_small_df(spark, [("для",), ("быть",)], "word string")
    parses = [
        ("был", 0, "быть"),
        ("копии", 1, "копить"),
        ("копии", 0, "копия"),
        ("копия", 0, "x"),
        ("для", 0, "длить"),
    ]
    word_parses_df = create_small_df(
        spark, parses, "token string, parse_rank int, lemma string"
    )
    texts_df = create_small_df(
        spark, [(1, "<li>Копии ДЛЯ xyz&nbsp;копии был")], "id int, x string"
    )
    assert (
        TextCleaner(stop_words_df, word_parses_df).clean(texts_df, {"y": "x"}).first().y
        == "копия xyz копия быть"
    )
    assert (
        TextCleaner(stop_words_df).clean(texts_df, {"y": "x"}).first().y
        == "копии xyz копии был"
    )


def test_brand_in_name_score(spark):
    cases = [
        ("", "tv", -1),
        ("son", "sonix tv", 1),
        ("sonyks", "sonix tv", 0),
        ("sonyx", "sonix tv", 0.5),
    ]
    cases += [
        ("lg", "sonix tv", 0.5),
        ("lg", "", 0),
        ("missing", "red widget", 0),
        ("кот", "к", 0.5),
    ]
    pairs_df = create_small_df(
        spark, [case[:2] for case in cases], "brand string, name string"
    )
    actual = pairs_df.select(signals.brand_in_name_score("brand", "name")).collect()
    assert [row[0] for row in actual] == [case[2] for case in cases]


def test_subword_tokenization_is_greedy_without_backtracking(spark):
    subwords = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "a", "ab", "##bc", "##d"]
    vocab_df = create_small_df(
        spark,
        [(token, i) for i, token in enumerate(subwords)],
        "piece string, token_id bigint",
    )
    texts_df = create_small_df(
        spark, [("abd [SEP] abc",), ("a " * 9,), ("",), (None,)], "x string"
    )
    rows = (
        SubwordTokenizer(vocab_df, length=7).with_tokens(texts_df, col("x")).collect()
    )
    assert [row.input_ids for row in rows] == [
        [2, 5, 7, 3, 1, 3, 0],
        [2, 4, 4, 4, 4, 4, 3],
        *[[2, 3] + [0] * 5] * 2,
    ]
    assert [row.attention_mask for row in rows] == [
        [1] * n + [0] * (7 - n) for n in (6, 7, 2, 2)
    ]
    with pytest.raises(ValueError, match="UNK"):
        SubwordTokenizer(vocab_df.filter("token_id != 1"))


def test_saved_term_weights_apply_to_new_listings(spark, tmp_path):
    def count_terms(*texts):
        return term_counts(
            create_small_df(spark, enumerate(texts), "id int, x string"),
            text.split_cleaned("x"),
        )

    TermWeights.fit(count_terms("a b a", "a", ""), 3, str(tmp_path))
    weighted_df = TermWeights.load(spark, str(tmp_path)).transform(
        count_terms("new a new")
    )
    assert {(row.term, row.tf, row.df) for row in weighted_df.collect()} == {
        ("new", 2, 0),
        ("a", 1, 2),
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowded_above", [0, 8, 900])
@pytest.mark.parametrize("length, n_brands", [(6, 250), (64, 45), (84, 35)])
def test_lookalikes_match_brute_force_search(
    spark, monkeypatch, length, n_brands, crowded_above
):
    monkeypatch.setattr(lookalikes, "MAX_RIVALS_PER_THIRD", crowded_above)
    rng = random.Random(length)
    names = ["".join(rng.choices("abя", k=length))]
    while len(set(names)) < n_brands:
        name = rng.choice(names)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", "я", " "])
                + name[pos + rng.randint(0, 1) :]
            )
        names.append(name)
    counts = {name: rng.randint(1, 6) for name in names}
    expected = []
    for brand, n in counts.items():
        candidates = [
            (-n_other, edit_distance(brand, other), other)
            for other, n_other in counts.items()
            if n_other > n
        ]
        for neg_count, distance, other in sorted(
            candidate for candidate in candidates if candidate[1] <= 2
        )[:1]:
            brand_stats = {"brand": brand, "n_listings": n, "n_counterfeit": 0}
            expected.append(
                {
                    **brand_stats,
                    "resembles": other,
                    "distance": distance,
                    "resembles_listings": -neg_count,
                }
            )
    rows = [(brand, n, 0) for brand, n in counts.items()]
    brands_df = create_small_df(
        spark, rows, "brand string, n_listings bigint, n_counterfeit bigint"
    )
    assert len(expected) > 10
    assert_same_rows(collect_rows(lookalikes.find_lookalikes(brands_df)), expected)
