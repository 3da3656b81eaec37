"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fakesift.llm import personal_data, queries
from fakesift.llm.kernels import segments, semi_crf
from fakesift.llm.kernels.patterns import passes_luhn, find_pattern_spans
from fakesift.llm.kernels.semi_crf import Lattice, SpanModel
from fakesift.sources.frames import create_small_df
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
)

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"


def find_reference_regex_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub(r"\D", "", value)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def passage(seed: int) -> tuple[str, list[tuple]]:
    rng = random.Random(seed)
    first, second = generate_text(seed, 2).split()
    number = rng.randrange(1_000, 10_000)
    kind, cue, entity = rng.choice(
        [
            ("email", "", f"{first} [at] {second} [dot] org"),
            ("phone", "", f"({number // 10}) 555-{number}"),
            ("name", "Dr. ", f"{first} {second}".title()),
            ("name", "Mrs ", first.title()),
            (None, "pages ", f"{number // 10}-{number}"),
            (None, "the name of ", first.title()),
        ]
    )
    prefix = f"{generate_text(seed + 0.1, rng.randrange(5))} {cue}"
    spans = [(kind, len(prefix), len(prefix) + len(entity))] if kind else []
    return (
        f"{prefix}{entity}{rng.choice(['', ',', '.'])} {generate_text(seed + 0.2, rng.randrange(5))}",
        spans,
    )


@pytest.fixture(scope="module")
def annotated(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("x 1", None),
        ("x 1", [None, (None, 0, 1), ("name", 5, 99)]),
    ]
    return create_small_df(
        spark, [*map(passage, range(600)), *edge_cases], ANNOTATED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(annotated):
    return personal_data.fit_span_model(annotated)


def make_random_model(seed: int) -> SpanModel:
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    transitions[0, 0] = 0
    return SpanModel(
        ("a", "b"), rng.normal(0, 0.3, (1 << segments.FEATURE_BITS, 2)), transitions
    )


def enumerate_segmentations(text: str, model: SpanModel) -> dict[tuple, float]:
    tokens = segments.tokenize([text])
    first_indices, last_indices = segments.candidate_segments(
        tokens, np.arange(len(tokens.start))
    )
    scores = model.weights[
        segments.features([text], tokens, first_indices, last_indices)
    ].sum(axis=1)

    def enumerate_from(pos: int, prev_label: int):
        if pos == len(tokens.start):
            yield (), 0.0
            return
        yield from (
            (spans, model.transitions[prev_label, 0] + suffix_score)
            for spans, suffix_score in enumerate_from(pos + 1, 0)
        )
        for row in np.flatnonzero(first_indices == pos):
            for label, kind in enumerate(model.kinds, 1):
                span = (kind, tokens.start[pos], tokens.end[last_indices[row]])
                score = scores[row, label - 1]
                for spans, suffix_score in enumerate_from(last_indices[row] + 1, label):
                    yield (span, *spans), model.transitions[
                        prev_label, label
                    ] + score + suffix_score

    return dict(enumerate_from(0, 0))


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é0", "25", "256", "1.2.", "b.c", "4111 1111", "1111-1111"]
        ),
        max_size=16,
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert list(find_pattern_spans("".join(fragments))) == find_reference_regex_spans(
        "".join(fragments)
    )


def test_pattern_validation_rejects_invalid_matches():
    text = "4111 1111 1111 1111, 4111111111111112, 0255.0.0.1, 1.2.3.256, +1 234 567, +1 (234) 5678"
    assert [text[start:end] for _, start, end in find_pattern_spans(text)] == [
        "0255.0.0.1",
        text[:19],
        "+1 (234) 5678",
    ]
    assert list(find_pattern_spans(f"{'1' * 300_000}.2.3.4 {'a' * 300_000}@")) == []


@pytest.mark.parametrize("seed", range(8))
def test_dynamic_programming_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(semi_crf, "TOKENS_AT_ONCE", 5)
    text = "to 12 34 or 5 x"
    model = make_random_model(seed)
    scores = enumerate_segmentations(text, model)
    assert tuple(model.find([text])[0]) == max(scores, key=scores.get)
    spans = random.Random(seed).choice(list(scores))
    log_likelihood, _, _ = Lattice([text], [spans], model.kinds).log_likelihood(model)
    assert log_likelihood == pytest.approx(
        scores[spans] - np.logaddexp.reduce(list(scores.values())), abs=1e-4
    )


@given(st.lists(st.text("aZé😀1:.@_ \n\t\u00a0", max_size=40), max_size=4))
@settings(deadline=None)
def test_candidates_include_every_segment_of_full_text(texts):
    tokens = segments.tokenize(texts)
    first, last = segments.candidate_segments(tokens, np.arange(len(tokens.start)))
    expected = []
    for text_index, text in enumerate(texts):
        matches = list(segments._TOKEN_PATTERN.finditer(text))
        for i, match in enumerate(matches):
            expected += [
                (text_index, match.start(), end_match.end())
                for end_match in matches[i : i + segments.MAX_TOKENS]
            ]
    assert (
        list(
            zip(
                tokens.text_no[first],
                tokens.start[first],
                tokens.end[last],
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize("shift", [0, 0.1, 0.2, 0.3])
def test_pruning_and_batching_preserve_segmentation(shift, monkeypatch):
    texts = ["", *(passage(seed)[0] for seed in range(150)), generate_text(1, 500)]
    model = make_random_model(1)
    model.weights[:] -= shift
    with monkeypatch.context() as patch:
        patch.setattr(
            semi_crf,
            "promising",
            lambda tokens, *_: segments.candidate_segments(
                tokens, np.arange(len(tokens.start))
            ),
        )
        expected = model.find(texts)
    monkeypatch.setattr(semi_crf, "TOKENS_AT_ONCE", 97)
    monkeypatch.setattr(semi_crf, "CHARS_AT_ONCE", 1_000)
    assert model.find(texts) == expected


@pytest.mark.parametrize("shift", [0.05, 0.15])
def test_pruning_and_chunking_preserve_segmentation_of_long_numeric_text(
    shift, monkeypatch
):
    rng = random.Random(3)
    model = make_random_model(2)
    model.weights[:] -= shift
    fragments = [
        "4111 1111 1111 1111",
        "10.0.0.1",
        "GB82 WEST 1234 5698 7654 32",
        "7",
        "12,",
        "907\n",
        "x",
        " " * 300,
    ]
    text = " ".join(rng.choices(fragments, k=700))
    with monkeypatch.context() as patch:
        patch.setattr(
            semi_crf,
            "promising",
            lambda tokens, *_: segments.candidate_segments(
                tokens, np.arange(len(tokens.start))
            ),
        )
        expected = model.find([text])
    monkeypatch.setattr(semi_crf, "CHARS_AT_ONCE", 200)
    assert expected[0] and model.find([text]) == expected


def test_vectorized_checksum_validation_matches_scalar_validation():
    rng = random.Random(5)
    numbers = [
        "".join(rng.choices("0123456789 .-", k=rng.randint(14, 28))) + " 7"
        for _ in range(3_000)
    ]
    digit_strings = [re.sub(r"\D", "", number) for number in numbers]
    expected = [
        2 * (13 <= len(digits) <= 19 and passes_luhn(digits))
        for digits in digit_strings
    ]
    assert (
        expected.count(2) > 100
        and segments.validate_checksums(numbers).tolist() == expected
    )
    # The IP addresses, card numbers and IBANs are synthetic test data.
    cases = {
        "10.0.0.1": 1,
        "10.0.0.256": 0,
        "0000.0000.0000.0000": 1,
        "4111 1111 1111 1111": 2,
        "": 0,
    }
    cases |= {
        "4111111111111111\n": 0,
        "٤" * 16: 0,
        "GB82 WEST 1234 5698 7654 32": 3,
        "GB83 WEST 1234 5698 7654 32": 0,
    }
    assert segments.validate_checksums(list(cases)).tolist() == list(cases.values())
    assert segments.validate_checksums([]).tolist() == []


def test_detects_entities_without_nearby_digits_or_cues():
    kind_by_marker = {"Contact ": "name", "Signed, ": "name"}
    kind_by_marker |= dict.fromkeys(
        ["api_key=", "access_token=", "DB_PASSWORD="], "secret"
    )

    def make_example(seed: int, n_words: int) -> tuple[str, list[tuple]]:
        rng = random.Random(seed)
        marker, kind = rng.choice(list(kind_by_marker.items()))
        # The names and credentials are synthetic test data.
        entity = (
            generate_text(seed, 2).title()
            if kind == "name"
            else "".join(rng.choices("abcdefgh", k=24))
        )
        prefix = f"{generate_text(seed + 0.1, n_words)} {marker}"
        return f"{prefix}{entity} {generate_text(seed + 0.2, n_words)}", [
            (kind, len(prefix), len(prefix) + len(entity))
        ]

    model = SpanModel.fit(
        *zip(*(make_example(seed, 4) for seed in range(400)), strict=True), epochs=3
    )
    texts, expected = zip(
        *(make_example(seed, 100) for seed in range(1_000, 1_040)), strict=True
    )
    assert model.find(texts) == list(expected)


def test_segments_with_same_composition_differ_only_in_whole_shape_columns():
    texts = ["call 212-555 / 0100 now", "call 212-555 : 0100 now"]
    tokens = segments.tokenize(texts)
    first = np.flatnonzero(tokens.start == len("call "))
    slash_features, colon_features = segments.features(texts, tokens, first, first + 2)
    assert (
        tuple(np.flatnonzero(slash_features != colon_features))
        == segments.WHOLE_SHAPE_COLUMNS
    )


@pytest.mark.parametrize("hidden", [(), segments.WHOLE_SHAPE_COLUMNS])
def test_log_likelihood_gradients_match_finite_differences(hidden):
    model = make_random_model(0)
    lattice = Lattice(
        ["to 12 34 or 5", "a 7"], [[("a", 3, 5), ("b", 6, 11)], []], model.kinds
    )
    baseline, weight_grads, transition_grads = lattice.log_likelihood(model, hidden)
    cases = [
        (model.weights, (lattice.used[row], row % 2), weight_grads[row, row % 2])
        for row in range(0, 60, 7)
    ]
    cases += [
        (model.transitions, pair, transition_grads[pair])
        for pair in [(0, 1), (1, 2), (1, 0)]
    ]
    for params, index, gradient in cases:
        params[index] += 1e-2
        assert (
            lattice.log_likelihood(model, hidden)[0] - baseline
        ) / 1e-2 == pytest.approx(gradient, abs=0.01)
        params[index] -= 1e-2


def test_reloaded_model_predicts_held_out_entity_boundaries_and_kinds(
    spark, model, tmp_path
):
    personal_data.save_span_model(spark, model, str(tmp_path / "model.npz"))
    texts, expected = zip(*map(passage, range(1_000, 1_300)), strict=True)
    reloaded = personal_data.load_span_model(spark, str(tmp_path / "model.npz"))
    rows = index_by_key(
        personal_data.find_personal_data(make_documents(spark, texts), reloaded),
        "doc_id",
    )
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in rows[doc_id]["spans"]]
        for doc_id in range(len(texts))
    ]
    assert (
        np.mean(
            [
                predicted == gold
                for predicted, gold in zip(actual, expected, strict=True)
            ]
        )
        >= 0.97
    )


def test_report_combines_pattern_and_model_spans(spark, annotated):
    texts = ["😀 10.0.0.1 to Dr. Ana Lind or (212) 555-0100 or a@b.org", None]
    rows = index_by_key(
        queries.personal_data_report(make_documents(spark, texts), annotated), "doc_id"
    )
    assert rows[0] == {
        **{"doc_id": 0, "n_email": 1, "n_ip": 1, "n_card": 0, "n_phone": 0},
        "base_sha256": hashlib.sha256(b"email:48:55,ip:2:10").hexdigest(),
        "spans": "email:48:55,ip:2:10,phone:30:44,name:18:26",
    }
    assert (rows[1]["spans"], rows[1]["base_sha256"]) == (
        "",
        hashlib.sha256().hexdigest(),
    )


def test_handles_edge_case_rows(spark, model):
    rows = collect_rows(
        personal_data.find_personal_data(make_edge_case_documents(spark), model)
    )
    assert [(row["spans"], row["key"]) for row in rows] == [([], "mine")] * len(
        EDGE_CASE_ROWS
    )
    (many_spans_row,) = collect_rows(
        personal_data.find_personal_data(
            make_documents(spark, ["or (212) 555-0100 " * 9_000]), model
        )
    )
    assert [span["start"] for span in many_spans_row["spans"]] == list(
        range(3, 18 * 9_000, 18)
    )
    assert (
        personal_data.find_personal_data(make_empty_corpus(spark), model).count() == 0
    )
    assert personal_data.fit_span_model(
        create_small_df(spark, [], ANNOTATED_SCHEMA)
    ).find(["Dr. Ana 1"]) == [[]]
