"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fakesift.llm import conversation_repair, queries
from fakesift.llm.conversation_repair import (
    DEFAULT_COSTS,
    repair_conversations,
    summarize_repairs,
)
from fakesift.llm.kernels.edit_paths import (
    DONE,
    START,
    EditCosts,
    find_min_cost_repair,
    build_segment_edges,
    find_boundary_states,
)
from fakesift.sources.frames import create_small_df
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import capture_plan, read_table_rows, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=3, delete=3, insert=1, truncated=1)
TURN_STRATEGY = st.tuples(
    st.sampled_from("suuaat"), st.sampled_from([None] * 4 + ["blank", "truncated"])
)
CONVERSATION_STRATEGY = st.lists(TURN_STRATEGY, max_size=8)
COSTS_STRATEGY = st.builds(
    EditCosts,
    st.integers(0, 3),
    st.integers(0, 6),
    st.integers(1, 5),
    st.integers(0, 5),
)


def search_all_edits(rows: list[tuple], costs: EditCosts) -> tuple:
    """Search edit sequences for (role, text, fault) rows in (cost, audit) order and return the first valid repair."""
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, turns = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials) in visited:
            continue
        visited.add((pos, initials))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(turns)
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for original_role, text, fault in rows[pos : pos + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated * bool(fault)
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, step, new_turns in edits:
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + op_code, pos + step, (*turns, *new_turns)),
            )


def expected_report(
    conv_id, turns: list[tuple], costs: EditCosts = DEFAULT_COSTS
) -> dict:
    rows = []
    for _, _, role, text in sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in turns
    ):
        checks = {
            "blank": not text.encode().strip(),
            "duplicate": (role, text) in [row[:2] for row in rows],
            "truncated": not text.encode().strip().endswith((b".", b"!", b"?")),
        }
        rows.append(
            (role, text, next((fault for fault in checks if checks[fault]), None))
        )
    cost, audit, repaired = search_all_edits(rows, costs)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            fault: [row[2] for row in rows].count(fault)
            for fault in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        **{"cost": cost, "audit": audit},
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }


def expected_reports(rows: list[tuple], costs: EditCosts = DEFAULT_COSTS) -> dict:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return {
        conv_id: expected_report(conv_id, turns, costs)
        for conv_id, turns in conversations.items()
    }


def generate_malformed_turns(seed: int, n_rows: int, conv_ids: list) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]

    def random_text() -> str | None:
        n = rng.randrange(40)
        return rng.choice(
            [f"Line {n}."] * 5 + [f"Why {n}? \n", f"Cut {n}", None, "", " \t", "é.\xa0"]
        )

    rows = [
        (*map(rng.choice, (conv_ids, [None, *range(-2, 25)], roles)), random_text())
        for _ in range(n_rows)
    ]
    return rows + rows[::9]


@settings(deadline=None, max_examples=500)
@given(CONVERSATION_STRATEGY, COSTS_STRATEGY)
def test_repair_minimizes_cost_and_breaks_ties_by_audit(conversation, costs):
    expected = search_all_edits(
        [(initial, "", fault) for initial, fault in conversation], costs
    )
    assert find_min_cost_repair(conversation, START, DONE, costs)[:2] == expected[:2]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(CONVERSATION_STRATEGY.filter(len), min_size=1, max_size=4), COSTS_STRATEGY
)
def test_combined_segment_repairs_match_full_repair(segments, costs):
    states = find_boundary_states(
        [build_segment_edges(segment, costs) for segment in segments], costs
    )
    repairs = [
        find_min_cost_repair(rows, *bounds, costs)
        for rows, bounds in zip(segments, pairwise(states), strict=True)
    ]
    full_repair = find_min_cost_repair(
        [row for segment in segments for row in segment], START, DONE, costs
    )
    assert (
        sum(repair[0] for repair in repairs),
        "".join(repair[1] for repair in repairs),
    ) == full_repair[:2]


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be kind."),
        *[("user", text) for text in ("Hi!", "Hi!", "Hello.", " ", "So")],
    ]
    turns = create_small_df(
        spark, [(1, 2 * i, *turn) for i, turn in enumerate(messages)], TURN_SCHEMA
    )
    (repair,) = collect_rows(repair_conversations(turns))
    assert [tuple(turn.values()) for turn in repair["turns"]] == [
        *messages[:2],
        ("assistant", "Hello."),
    ]
    assert [
        repair[name] for name in ("audit", *conversation_repair.SUMMARY_COLUMNS)
    ] == ["KKDRDD", 1, 1, 1, 4, 7]
    (repair,) = collect_rows(repair_conversations(turns, CHEAP_INSERTS))
    assert repair["audit"] == "KKDIKDIKI" and repair["turns"][-1] == {
        "role": "assistant",
        "text": "",
    }
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(turns, EditCosts(insert=0))


def test_handles_edge_case_rows(spark):
    rows = generate_malformed_turns(0, 400, [None, *range(60)]) + [
        (70, None, "user", "long " * 400_000),
        (71, None, None, None),
    ]
    turns = with_conflicting_columns(
        create_small_df(spark, rows, TURN_SCHEMA)
    ).selectExpr("*", "1 AS stretch", "1 AS cost", "1 AS rows")
    expected_ids = turns.select("conv_id").union(spark.range(99, 100))
    actual = index_by_key(
        queries.conversation_repair_report(turns, expected_ids), "conv_id"
    )
    assert actual == {**expected_reports(rows), 99: expected_report(99, [])}
    assert (
        queries.conversation_repair_report(turns.limit(0), turns.limit(0)).count() == 0
    )
    max_gap_turns = create_small_df(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "user", "B.")], TURN_SCHEMA
    )
    assert conversation_repair.count_turn_gaps(max_gap_turns).first().gaps == 2**63 - 1


@pytest.mark.parametrize("costs", [DEFAULT_COSTS, CHEAP_INSERTS])
def test_splitting_skewed_conversation_preserves_repair(
    spark, either_size, monkeypatch, costs
):
    monkeypatch.setattr(conversation_repair, "STRETCH_ROWS", 8)
    rows = (
        generate_malformed_turns(1, 300, [7] * 12 + [None] * 4 + list(range(20)))
        + [(7, 3, "user", "Again.")] * 40
    )
    repairs = repair_conversations(
        create_small_df(spark, rows, TURN_SCHEMA), costs
    ).cache()
    assert max(len(row["audit"].replace("I", "")) for row in collect_rows(repairs)) == 8
    for conv_id, row in index_by_key(summarize_repairs(repairs), "conv_id").items():
        assert (
            row.items()
            < expected_reports([turn for turn in rows if turn[0] == conv_id], costs)[
                conv_id
            ].items()
        )
    repairs.unpersist()


def test_report_matches_brute_force_and_repair_shuffles_once(spark, sample_dir, capsys):
    turns = queries.read_table(spark, sample_dir, "conversations")
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")]
    assert index_by_key(
        queries.conversation_repair_report(turns, turns), "conv_id"
    ) == expected_reports(rows)
    assert capture_plan(repair_conversations(turns), capsys).count("Exchange") == 1
