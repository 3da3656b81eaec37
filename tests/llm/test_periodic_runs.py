import hashlib
import random
import time
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fakesift.llm import queries
from fakesift.llm.kernels import diagonals
from fakesift.llm.periodic_runs import find_periodic_runs
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def brute_force_runs(
    words: list, min_length: int = 6, min_periods: int = 4
) -> list[tuple]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], word_ids[period:] != word_ids[:-period], [True]])
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, min_periods * period)):
            periods.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def expected_report(doc_id: int, words: list[bytes]) -> dict:
    runs = brute_force_runs(words)
    start, length, period = max(
        runs, key=lambda run: Fraction(*run[1:]), default=(None,) * 3
    )
    dropped_indices = {
        i
        for run_start, run_length, run_period in runs
        for i in range(run_start + run_period, run_start + run_length)
    }
    collapsed_words = [word for i, word in enumerate(words) if i not in dropped_indices]
    return {
        **{
            "doc_id": doc_id,
            "n_runs": len(runs),
            "start": start,
            "length": length,
            "period": period,
        },
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": hashlib.sha256(
            b"".join(b"%d,%d,%d\n" % run for run in runs)
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(b" ".join(collapsed_words)).hexdigest(),
    }


def find_sorted_runs(words, *thresholds) -> list[tuple]:
    return sorted(
        diagonals.periodic_runs(np.array(words, np.int32), *thresholds),
        key=lambda run: run[::2],
    )


def repeated(parts):
    return st.lists(st.tuples(parts, st.integers(1, 5)), max_size=3).map(
        lambda pairs: [word for part, n_repeats in pairs for word in part * n_repeats]
    )


@settings(deadline=None, max_examples=600)
@given(
    st.recursive(st.lists(st.integers(0, 2), max_size=5), repeated, max_leaves=8),
    st.sampled_from([1, 2, 8, 64]),
    st.sampled_from([(6, 4), (3, 3), (12, 5)]),
)
def test_nested_and_overlapping_runs_match_brute_force_for_any_near_lags(
    words, near_lags, thresholds
):
    with patch.object(diagonals, "NEAR_LAGS", near_lags):
        assert find_sorted_runs(words, *thresholds) == brute_force_runs(
            words, *thresholds
        )


@pytest.mark.parametrize("period", [63, 64, 65, 127, 128, 129, 500])
def test_long_period_requires_four_full_repeats_at_any_offset(period):
    rng = random.Random(period)
    for offset in rng.sample(range(700), 12):
        unit = [*rng.choices(range(3), k=period - 1), 3]
        words = [*range(10, 10 + offset), *unit * 4]
        assert (offset, 4 * period, period) in find_sorted_runs(words, 6, 4)
        assert find_sorted_runs(words[:-1], 6, 4) == brute_force_runs(words[:-1])


def test_runs_are_emitted_in_end_position_order():
    nested_run_words = np.array([1, 0, 0, 0, 0, 0, 0] * 4, np.int32)
    assert list(diagonals.periodic_runs(nested_run_words, 6, 4))[:3] == [
        (1, 6, 1),
        (8, 6, 1),
        (15, 6, 1),
    ]


@pytest.mark.slow
def test_runtime_is_subquadratic_on_two_word_vocabulary():
    blocks = ([0] * 50_000 + [1]) * 4
    start_time = time.process_time()
    assert find_sorted_runs(blocks, 6, 4)[:2] == [(0, 50_000, 1), (0, 200_004, 50_001)]
    find_sorted_runs(random.Random(0).choices(range(2), k=200_000), 6, 4)
    assert time.process_time() - start_time < 60


def test_collapses_each_run_to_its_first_period(spark):
    texts = [
        "go  no\tno no\nno no no stop",
        "a b " * 4 + "a",
        "a b " * 3 + "a",
        "x X x x x x",
        "é 😀 é 😀 é 😀 é 😀",
    ]
    rows = index_by_key(find_periodic_runs(make_documents(spark, texts)), "doc_id")
    assert [rows[doc_id]["collapsed"] for doc_id in range(5)] == [
        "go no stop",
        "a b",
        "a b a b a b a",
        "x X x x x x",
        "é 😀",
    ]
    assert rows[1]["runs"] == [{"start": 0, "length": 9, "period": 2}]
    with pytest.raises(ValueError, match="three periods"):
        find_periodic_runs(make_documents(spark, texts), min_periods=2)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "'mine' AS runs", "'mine' AS found"
    )
    rows = collect_rows(find_periodic_runs(docs))
    assert [(row["runs"], row["found"]) for row in rows] == [([], "mine")] * len(
        EDGE_CASE_ROWS
    )
    assert all(
        row["collapsed"].encode() == b" ".join((row["text"] or "").encode().split())
        for row in rows
    )
    assert (
        collect_rows(find_periodic_runs(make_documents(spark, [None])))[0]["collapsed"]
        == ""
    )
    assert queries.periodic_run_report(make_empty_corpus(spark)).count() == 0


def test_report_matches_brute_force_and_breaks_ties_by_first_run(spark, small_dir):
    texts = [doc["text"] for doc in read_table_rows(small_dir, "documents")]
    texts += [
        None,
        "a b " * 6 + "c " * 6,
        "c " * 6 + "a b " * 6 + "a",
        f"{generate_text(1, 300)} " * 5 + "z " * 5,
    ]
    actual = index_by_key(
        queries.periodic_run_report(make_documents(spark, texts)), "doc_id"
    )
    assert actual == {
        doc_id: expected_report(doc_id, (text or "").encode().split())
        for doc_id, text in enumerate(texts)
    }
