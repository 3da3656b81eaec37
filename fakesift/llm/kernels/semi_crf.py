"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A segmentation splits the tokens into entities of up to ``MAX_TOKENS`` tokens and single non-entity tokens (label 0).
Its score is the sum of each entity's feature weights for its kind, plus a transition weight for each pair of adjacent
labels. Non-entity tokens and the transitions between them score 0, so plain text adds no cost.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

from fakesift.kernels.arrays import reuse_freed_memory, lengths_to_offsets
from fakesift.llm.kernels.segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    WHOLE_SHAPE_COLUMNS,
    Tokens,
    candidate_segments,
    features,
    promising,
    tokenize,
    sum_feature_weights,
)

Span = tuple[str, int, int]

TEXTS_PER_STEP = 48
LEARNING_RATE = 0.5
# Mask the full-shape features once every this many steps. They fit the training spans so well that the other features
# would be undertrained and fail to generalize to unseen shapes (Sutton, Sindelar and McCallum, 2006).
MASKED_STEP_INTERVAL = 4
# Number of start tokens per candidate scoring batch, regardless of text length.
TOKENS_AT_ONCE = 1 << 14
# Approximate number of characters per tokenization batch: several full texts, or one window of a longer text.
CHARS_AT_ONCE = 1 << 21

# Matches the overlap on each side of a window: more words than any segment feature looks behind or ahead.
_CONTEXT_MARGIN_PATTERN = re.compile(rf"(?:\s*+\S*+){{{MAX_TOKENS + 4}}}")
_LOG_ZERO = -1e9
# Well above the floating-point error caused by summing weights in a different order.
_ROUNDING_TOLERANCE = 0.01


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF for detecting entity spans.

    ``weights`` is indexed by (hashed feature, kind) and ``transitions`` by (previous label, next label).
    """

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]], epochs: int
    ) -> "SpanModel":
        """Maximize the conditional likelihood of ``spans`` with AdaGrad, ignoring spans that match no candidate."""
        kinds = tuple(
            sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        )
        model = cls(
            kinds,
            np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32),
            np.zeros((len(kinds) + 1,) * 2),
        )
        batches = [
            slice(i, i + TEXTS_PER_STEP)
            for i in range(0, len(texts) if kinds else 0, TEXTS_PER_STEP)
        ]
        lattices = [Lattice(texts[batch], spans[batch], kinds) for batch in batches]
        weight_accum = np.full_like(model.weights, 0.1)
        transition_accum = np.full_like(model.transitions, 0.1)
        for epoch, (step, lattice) in product(range(epochs), enumerate(lattices)):
            masked_cols = (
                () if (epoch + step) % MASKED_STEP_INTERVAL else WHOLE_SHAPE_COLUMNS
            )
            _, weight_grad, transition_grad = lattice.log_likelihood(model, masked_cols)
            transition_grad[0, 0] = 0
            weight_accum[lattice.used] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[lattice.used] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_accum[lattice.used])
            )
            model.transitions[:] += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
            )
        return model

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring segmentation of each full text."""
        spans: list[list[Span]] = [[] for _ in texts]
        if not self.kinds:
            return spans
        reuse_freed_memory()
        short_texts = [text if len(text) <= CHARS_AT_ONCE else "" for text in texts]
        _, offsets = np.unique(
            lengths_to_offsets([len(text) for text in short_texts])[:-1]
            // CHARS_AT_ONCE,
            return_index=True,
        )
        for start, end in pairwise([*offsets, len(texts)]):
            tokens = tokenize(batch := short_texts[start:end])
            for first, last, label in viterbi_decode(
                list(self._contenders(batch, tokens)), self.transitions
            ):
                span = (
                    self.kinds[label - 1],
                    int(tokens.start[first]),
                    int(tokens.end[last]),
                )
                spans[start + tokens.text_no[first]].append(span)
        return [
            spans[i] if text is short_texts[i] else self._find_in_windows(text)
            for i, text in enumerate(texts)
        ]

    def _find_in_windows(self, text: str) -> list[Span]:
        """Find entity spans in a long text using overlapping windows, with the same result as a single pass.

        Each window contributes only the segments that start in its core, which excludes the context margins.
        """
        segments = []
        char_spans = {}
        token_offset = 0
        start = 0
        core_start = 0
        while core_start < len(text):
            next_start = _CONTEXT_MARGIN_PATTERN.match(
                text, core_start + CHARS_AT_ONCE
            ).end()
            core_end = _CONTEXT_MARGIN_PATTERN.match(text, next_start).end()
            tokens = tokenize(
                window := [
                    text[start : _CONTEXT_MARGIN_PATTERN.match(text, core_end).end()]
                ]
            )
            in_core = (
                (tokens.text_no >= 0)
                & (tokens.start >= core_start - start)
                & (tokens.start < core_end - start)
            )
            shift = token_offset - int(in_core.argmax())
            for first, last, label, score in self._contenders(window, tokens):
                if in_core[first]:
                    segments.append((first + shift, last + shift, label, score))
                    char_spans[segments[-1][:2]] = start + int(
                        tokens.start[first]
                    ), start + int(tokens.end[last])
            token_offset = token_offset + int(in_core.sum())
            start = next_start
            core_start = core_end
        best_path = viterbi_decode(segments, self.transitions)
        return [
            (self.kinds[label - 1], *char_spans[first, last])
            for first, last, label in best_path
        ]

    def _contenders(
        self, texts: Sequence[str], tokens: Tokens
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield scored segments, pruning those that cannot outscore label 0 for any pair of adjacent labels."""
        max_entry_gain = (self.transitions[:, 1:] - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions[1:] - self.transitions[:1]).max(axis=1)
        # The pruning score omits the size feature, which adds at most the largest weight.
        thresholds = (
            -max_entry_gain
            - max_exit_gain
            - self.weights.max(axis=0)
            - _ROUNDING_TOLERANCE
        )
        for offset in range(0, len(tokens.start), TOKENS_AT_ONCE):
            first, last = promising(
                tokens, range(offset, offset + TOKENS_AT_ONCE), self.weights, thresholds
            )
            scores = sum_feature_weights(
                self.weights, features(texts, tokens, first, last).T
            )
            for row, kind in zip(
                *np.nonzero(scores + max_entry_gain + max_exit_gain > 0), strict=True
            ):
                yield int(first[row]), int(last[row]), int(kind) + 1, float(
                    scores[row, kind]
                )


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple]:
    """Return the Viterbi path through ``(first token, last token, label, score)`` segments, omitting the scores."""
    segments_by_start = defaultdict(list)
    for first, *rest in segments:
        segments_by_start[first].append(rest)
    # Best score and backpointer chain for each boundary, keyed by the label that ends there.
    paths_by_end: dict[int, dict[int, tuple[float, tuple]]] = defaultdict(dict)
    outside_path: tuple[float, tuple] = (0.0, ())

    def find_best_transition(
        paths: dict[int, tuple[float, tuple]], label: int
    ) -> tuple[float, tuple]:
        best_prev = max(
            paths, key=lambda prev: paths[prev][0] + transitions[prev, label]
        )
        return paths[best_prev][0] + transitions[best_prev, label], paths[best_prev][1]

    for boundary in sorted(
        {*segments_by_start, *(last + 1 for _, last, _, _ in segments)}
    ):
        paths = {0: outside_path, **paths_by_end.pop(boundary, {})}
        for last, label, score in segments_by_start.get(boundary, ()):
            prefix_score, backpointer = find_best_transition(paths, label)
            if (
                prefix_score + score
                > paths_by_end[last + 1].get(label, (_LOG_ZERO,))[0]
            ):
                paths_by_end[last + 1][label] = prefix_score + score, (
                    backpointer,
                    (boundary, last, label),
                )
        outside_path = find_best_transition(paths, 0)
    best_path, backpointer = [], outside_path[1]
    while backpointer:
        backpointer, segment = backpointer
        best_path.append(segment)
    return best_path[::-1]


class Lattice:
    """Lattice of all segmentations for a batch of annotated texts, with their ground-truth segmentation."""

    def __init__(
        self,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        kinds: Sequence[str],
    ):
        tokens = tokenize(texts)
        positions = np.arange(len(tokens.start))
        first, last = candidate_segments(tokens, positions)
        self.used, self._features = np.unique(
            features(texts, tokens, first, last), return_inverse=True
        )
        window_start = np.maximum.accumulate(
            np.where(tokens.text_no < 0, positions + 1, 0)
        )[first]
        self._window = np.unique(window_start, return_inverse=True)[1]
        self._start = first - window_start
        self._length = last - first + 1

        labels = {
            (i, *span[1:]): kinds.index(span[0]) + 1
            for i, text_spans in enumerate(spans)
            for span in text_spans
        }
        span_keys = map(
            tuple,
            np.column_stack(
                [tokens.text_no[first], tokens.start[first], tokens.end[last]]
            ).tolist(),
        )
        self._true_segments = np.zeros((len(first), len(kinds) + 1))
        self._true_transitions = np.zeros((len(kinds) + 1,) * 2)
        prev_end = prev_entity_label = 0
        for row, label in enumerate(map(labels.get, span_keys)):
            if label and first[row] >= prev_end:
                prev = prev_entity_label if first[row] == prev_end else 0
                self._true_segments[row, label] = 1
                np.add.at(
                    self._true_transitions,
                    ([prev, prev, label], [0, label, 0]),
                    [-(prev > 0), 1, 1],
                )
                prev_end, prev_entity_label = last[row] + 1, label

    def log_likelihood(
        self, model: SpanModel, masked_cols: tuple[int, ...] = ()
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the ground-truth log-likelihood and its gradients for the :attr:`used` weights and the transitions.

        Feature columns in ``masked_cols`` are excluded.
        """
        exp_transitions = np.exp(model.transitions)
        feature_ids = (
            np.delete(self._features, masked_cols, axis=1)
            if masked_cols
            else self._features
        )
        scores = np.pad(
            model.weights[self.used][feature_ids].sum(axis=1),
            [(0, 0), (1, 0)],
            constant_values=_LOG_ZERO,
        )
        n_tokens = (self._start + self._length).max(initial=0) + 1
        n_windows = self._window.max(initial=0) + 1
        log_potentials = np.full(
            (n_tokens, MAX_TOKENS, n_windows, len(exp_transitions)),
            _LOG_ZERO,
            np.float32,
        )
        log_potentials[self._start, self._length - 1, self._window] = scores
        log_potentials[:, 0, :, 0] = 0

        # Forward (alpha) and backward (beta) log scores at each boundary, by the label that ends or starts there.
        alpha_end = np.full((n_tokens + 1, n_windows, len(exp_transitions)), _LOG_ZERO)
        alpha_start = np.zeros_like(alpha_end)
        beta_start = np.zeros_like(alpha_end)
        beta_end = np.zeros_like(alpha_end)
        alpha_end[0, :, 0] = 0
        for t in range(n_tokens):
            alpha_start[t] = _log_matmul(alpha_end[t], exp_transitions)
            lags = np.arange(min(t + 1, MAX_TOKENS))
            alpha_end[t + 1] = _logsumexp(
                alpha_start[t - lags] + log_potentials[t - lags, lags]
            )
        for t in reversed(range(n_tokens)):
            next_betas = beta_end[t + 1 : t + 1 + MAX_TOKENS]
            beta_start[t] = _logsumexp(
                log_potentials[t, : len(next_betas)] + next_betas
            )
            beta_end[t] = _log_matmul(beta_start[t], exp_transitions.T)
        log_z = alpha_end[-1, :, :1]

        context_scores = (
            alpha_start[self._start, self._window]
            + beta_end[self._start + self._length, self._window]
        )
        errors = (
            self._true_segments - np.exp(context_scores + scores - log_z[self._window])
        )[:, 1:]
        weight_grad = np.zeros((len(self.used), len(model.kinds)))
        for kind, error in enumerate(errors.T):
            weight_grad[:, kind] = np.bincount(
                feature_ids.ravel(),
                np.repeat(error, feature_ids.shape[1]),
                len(self.used),
            )
        log_marginals = (
            (alpha_end[:-1] - log_z)[..., None]
            + model.transitions
            + beta_start[:-1, :, None]
        )
        true_score = (self._true_segments * scores).sum() + (
            self._true_transitions * model.transitions
        ).sum()
        return (
            true_score - log_z.sum(),
            weight_grad,
            self._true_transitions - np.exp(log_marginals).sum(axis=(0, 1)),
        )


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -50)).sum(axis=0))


def _log_matmul(log_rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_rows.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(log_rows - row_max) @ matrix)
