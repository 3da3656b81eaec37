"""Find periodic runs in a word sequence by dynamic programming along the diagonals of its match matrix.

Diagonal ``lag`` compares each word with the word ``lag`` positions earlier. Only diagonals that match at the current
word are stored, each with its match length. A match of length ``m`` corresponds to a span of ``m + lag`` words with
period ``lag``.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from fakesift.llm.kernels.hashing import draw

# Diagonals up to this lag (a power of two) are active from their first match. Larger lags are activated only after
# matching for a full period, which avoids quadratic time on long texts with few distinct words.
NEAR_LAGS = 64

_HASH_BASE = np.uint64(0x2545F4914F6CDD1D)


def periodic_runs(
    word_ids: np.ndarray, min_length: int, min_periods: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and smallest period of each maximal run as it ends. Requires ``min_periods >= 3``."""
    words = memoryview(word_ids)
    far_diagonals = (
        _FarDiagonals(word_ids) if len(words) > min_periods * NEAR_LAGS else None
    )
    occurrences = defaultdict(lambda: array("i"))
    active: dict[int, int] = {}
    emitted = set()
    for pos, word in enumerate(chain(words, [None])):
        earlier, next_active = occurrences[word], {}
        for prev_pos in reversed(earlier):
            if (lag := pos - prev_pos) > NEAR_LAGS:
                break
            next_active[lag] = active.pop(lag, 0) + 1
        for lag, match_length in active.items():
            if lag > NEAR_LAGS and words[pos - lag] == word:
                next_active[lag] = match_length + 1
            elif (
                length := match_length + lag
            ) >= min_periods * lag and length >= min_length:
                # Skip multiples of a period, which cover the same span and are visited after it.
                if (pos, length) not in emitted:
                    emitted.add((pos, length))
                    yield pos - length, length, lag
        if far_diagonals and not pos % NEAR_LAGS:
            far_diagonals.take_up(pos, earlier, next_active)
        earlier.append(pos)
        active = next_active


def outside_repeats(n_words: int, runs: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Return a boolean mask that is False for words in any run beyond that run's first period."""
    keep_mask = np.ones(n_words, bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return keep_mask


class _FarDiagonals:
    """Lazily activates diagonals beyond :data:`NEAR_LAGS`, with their exact match lengths.

    In a run of three periods, the match length is at least one period at more than ``lag`` consecutive positions. One
    of these is a multiple of the largest power of two not exceeding ``lag``, so only such positions look that far back.
    """

    def __init__(self, word_ids: np.ndarray):
        self._words = memoryview(word_ids)
        self._powers = np.full(len(word_ids), _HASH_BASE).cumprod()
        self._sums = np.insert(
            (draw(np.uint64(0), word_ids) * self._powers).cumsum(), 0, 0
        )

    def take_up(self, pos: int, earlier: array, active: dict[int, int]) -> None:
        """Add to ``active`` each lag from ``pos`` to an ``earlier`` occurrence that has matched for a full period."""
        end = pos + 1
        max_lag = min(2 * (pos & -pos) - 1, end // 2)
        positions = earlier[
            bisect_left(earlier, pos - max_lag) : bisect_left(earlier, pos - NEAR_LAGS)
        ]
        if not positions:
            return
        lags = pos - np.array(positions)[::-1]
        sums = self._sums
        # Rolling hashes of the last two periods are only a prefilter; matches are verified word by word.
        last_hashes = sums[end] - sums[end - lags]
        prev_hashes = sums[end - lags] - sums[end - 2 * lags]
        for lag in lags[last_hashes == prev_hashes * self._powers[lags - 1]].tolist():
            has_shorter_period = any(
                period <= lag <= match_length for period, match_length in active.items()
            )
            if (
                not has_shorter_period
                and (match_length := self._match_length(pos, lag)) >= lag
            ):
                active[lag] = match_length

    def _match_length(self, pos: int, lag: int) -> int:
        cursor = pos
        while cursor >= lag and self._words[cursor] == self._words[cursor - lag]:
            cursor -= 1
        return pos - cursor
