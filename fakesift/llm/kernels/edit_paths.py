"""Minimum-cost repair of a conversation's role order, solved as a shortest path through a layered graph.

Each node pairs a row with a state of the automaton for the role initials ``(s?(ua)+)?``. A path's weight is one big
integer: the high digits hold the cost, and the low hex digits encode the audit string, right-padded with zeros to a
fixed width. The minimum weight therefore gives the cheapest path, with ties broken by lexicographic audit order.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_STATES = range(DONE)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Digit codes for the edits, in alphabetical order of their initials. Zero is reserved for padding.
_DELETE, _INSERT, _KEEP, _REROLE = _DIGITS = "1234"
_DIGITS_TO_LETTERS = str.maketrans(_DIGITS, "DIKR")

# An input row for the search: its role initial and its fault, if any.
Row = tuple[str, str | None]


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for a truncated row that is not deleted. Keeping a row is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edge(NamedTuple):
    """A state transition that appends at most two ``digits`` to the audit string."""

    source: int
    target: int
    cost: int
    digits: str


def find_shortest_paths(
    layers: Sequence[Sequence[Edge]], goal: int
) -> dict[int, tuple[int, str]]:
    """Return the shortest path's cost and digits for each state that can reach ``goal`` using one edge per layer."""
    n_digits = 2 * len(layers)
    audit_bits = 4 * n_digits
    audit_mask = (1 << audit_bits) - 1
    weights = {goal: 0}
    for edges in reversed(layers):
        suffix_weights, weights = weights, {}
        for source, target, cost, digits in edges:
            if (suffix_weight := suffix_weights.get(target)) is not None:
                audit = (
                    int(digits or "0", 16) << audit_bits | suffix_weight & audit_mask
                ) >> 4 * len(digits)
                weight = (cost + (suffix_weight >> audit_bits)) << audit_bits | audit
                weights[source] = min(weight, weights.get(source, weight))
    return {
        state: (weight >> audit_bits, f"{weight & audit_mask:0{n_digits}x}".rstrip("0"))
        for state, weight in weights.items()
    }


def find_min_cost_repair(
    rows: Sequence[Row], source: int, goal: int, costs: EditCosts
) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string, and each output turn's row index (None if inserted) and new role (None if kept)."""
    layers = [list(_row_edges(*row, costs)) for row in rows]
    cost, digits = find_shortest_paths(
        [*layers, _closing_edges(costs)] if goal == DONE else layers, goal
    )[source]
    turns, state, row_index = [], source, 0
    for digit in digits:
        if digit != _DELETE:
            role = None if digit == _KEEP else _expected_role(state)
            turns.append((None if digit == _INSERT else row_index, role))
            state = _TRANSITIONS[state, role[0] if role else rows[row_index][0]]
        row_index += digit != _INSERT
    return cost, digits.translate(_DIGITS_TO_LETTERS), turns


def build_segment_edges(rows: Sequence[Row], costs: EditCosts) -> list[Edge]:
    """Collapse a segment of rows into one layer: the shortest path per state pair, with its audit rank as the digit.

    Every audit of a segment ends with the edit of its last row, so none is a prefix of another and ranks fully order them.
    """
    layers = [list(_row_edges(*row, costs)) for row in rows]
    by_target = {target: find_shortest_paths(layers, target) for target in _STATES}
    edges = []
    for source in _STATES:
        paths = sorted(
            (*by_source[source][::-1], target)
            for target, by_source in by_target.items()
            if source in by_source
        )
        edges += [
            Edge(source, target, cost, str(rank))
            for rank, (_, cost, target) in enumerate(paths, 1)
        ]
    return edges


def find_boundary_states(
    segments: Sequence[Sequence[Edge]], costs: EditCosts
) -> list[int]:
    """Return the shortest path's entry state for each segment from :func:`build_segment_edges`, followed by ``DONE``."""
    _, digits = find_shortest_paths([*segments, _closing_edges(costs)], DONE)[START]
    states = [START]
    for edges, digit in zip(segments[:-1], digits, strict=False):
        states += [
            edge.target
            for edge in edges
            if (edge.source, edge.digits) == (states[-1], digit)
        ]
    return [*states, DONE]


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _row_edges(
    role_initial: str, fault: str | None, costs: EditCosts
) -> Iterator[Edge]:
    """Yield the edges for one row's edits, with and without a preceding insertion. A second insertion never helps."""
    penalty = costs.truncated if fault == TRUNCATED else 0
    for source in _STATES:
        yield Edge(source, source, costs.delete, _DELETE)
        if fault in (BLANK, DUPLICATE):
            continue
        for state, cost, digits in (
            (source, 0, ""),
            (_TRANSITIONS[source, _expected_role(source)[0]], costs.insert, _INSERT),
        ):
            yield Edge(
                source,
                _TRANSITIONS[state, _expected_role(state)[0]],
                cost + costs.rerole + penalty,
                digits + _REROLE,
            )
            if (state, role_initial) in _TRANSITIONS:
                yield Edge(
                    source,
                    _TRANSITIONS[state, role_initial],
                    cost + penalty,
                    digits + _KEEP,
                )


def _closing_edges(costs: EditCosts) -> list[Edge]:
    n_missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return [
        Edge(state, DONE, count * costs.insert, count * _INSERT)
        for state, count in n_missing_turns.items()
    ]
