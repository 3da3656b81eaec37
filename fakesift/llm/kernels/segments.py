"""Tokenize texts, enumerate candidate segments and extract segment-level features."""

import re
import zlib
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fakesift.kernels.arrays import lengths_to_offsets
from fakesift.llm.kernels.hashing import draw
from fakesift.llm.kernels.patterns import is_ip_address, rows_passing_luhn

MAX_TOKENS = 12
FEATURE_BITS = 18
# Indices of the :func:`features` columns that encode a segment's full shape.
WHOLE_SHAPE_COLUMNS = (0, 2, 3)

# Cue words for names and credentials in English, German, French and Spanish. These are features, not hard rules.
_TITLES = "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora"
_CUE_GROUPS = (_TITLES, "name nom nombre", "password passwd passwort secret token key")
_CUES = {
    cue: group_id
    for group_id, group in enumerate(_CUE_GROUPS, 1)
    for cue in group.split()
}
_INDICATOR_WORDS = frozenset([*_CUES, "at", "dot"])
_OTHER_WHITESPACE_PATTERN = re.compile(r"[^\S ]")
_WORD_BREAK_PATTERN = re.compile(r"[-._]|(?<=[a-z])(?=[A-Z])")
_TOKEN_PATTERN = re.compile(
    r"(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}\b|\w+(?:[-.%+@/']\w+)*|\S"
)
_IPV4_PATTERN = r"[0-9]+(?:\.[0-9]+){3}"
_MIN_CARD_DIGITS, _MAX_CARD_DIGITS = 13, 19
_CARD_NUMBER_PATTERN = f"[0-9]{{{_MIN_CARD_DIGITS},{_MAX_CARD_DIGITS}}}"
_IBAN_PATTERN = r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"
_DIGITS_TO_ZERO = str.maketrans("123456789", "0" * 9)
# Features look back this many tokens, so texts are separated by the same number of padding tokens.
_CONTEXT_TOKENS = 3
# Odd multiplier used to combine a feature's values into a single hash key.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class Tokens(NamedTuple):
    """Tokens for a batch of texts, stored as parallel arrays. Padding tokens have ``text_no`` -1.

    ``sort`` is a token class ID: tokens in the same class have equal values in all subsequent fields.
    """

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    opens_line: np.ndarray
    word: np.ndarray
    sort: np.ndarray
    shape: np.ndarray
    exact_shape: np.ndarray
    n_digits: np.ndarray
    is_plain: np.ndarray
    is_anchor: np.ndarray
    opens_in_capital: np.ndarray
    cue: np.ndarray


class _Forms(NamedTuple):
    """Shape hashes and composition counts for a batch of segments, stored as parallel arrays."""

    shape: np.ndarray
    exact_shape: np.ndarray
    n_digits: np.ndarray
    n_plain: np.ndarray
    n_anchors: np.ndarray

    @classmethod
    def empty(cls, count: int) -> "_Forms":
        return cls(*np.zeros((2, count), np.uint64), *np.zeros((3, count), np.int64))

    def extended(
        self, rows: np.ndarray, tokens: Tokens, positions: np.ndarray, n_tokens: int
    ) -> "_Forms":
        """Return the forms in ``rows``, each ``n_tokens`` long, extended with the tokens at ``positions``."""
        is_adjacent = _is_adjacent_to_previous(tokens, positions) & (n_tokens > 0)
        return _Forms(
            draw(self.shape[rows], tokens.shape[positions] + is_adjacent),
            draw(self.exact_shape[rows], tokens.exact_shape[positions] + is_adjacent),
            self.n_digits[rows] + tokens.n_digits[positions],
            self.n_plain[rows] + tokens.is_plain[positions],
            self.n_anchors[rows] + tokens.is_anchor[positions],
        )

    def possible_checks(
        self, tokens: Tokens, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the segments eligible for each check in :func:`validate_checksums`, one row per check."""
        is_number = (self.n_digits >= 4) & (self.n_plain == 0)
        has_card_length = (self.n_digits >= _MIN_CARD_DIGITS) & (
            self.n_digits <= _MAX_CARD_DIGITS
        )
        return is_number & np.stack(
            [first == last, has_card_length, tokens.opens_in_capital[first] > 0]
        )


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize ``texts`` in full and compute per-token attributes."""
    joined = " ".join(["", *texts])
    text_start = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    vocab, token_ids, start, end = _split_tokens(joined)
    starts_line = np.frombuffer(joined.encode("utf-32-le"), np.uint32)[
        start - 1
    ] == ord("\n")
    first_token = np.searchsorted(start, text_start)
    text_id = np.repeat(np.arange(len(texts)), np.diff(first_token))

    canonical = pa.array(
        [_canonical_token(token) for token in vocab], pa.large_string()
    ).dictionary_encode()
    attrs = np.array(
        [_token_attributes(token) for token in canonical.dictionary.to_pylist()],
        np.int64,
    ).reshape(-1, 7)
    class_attrs, class_ids = np.unique(attrs, axis=0, return_inverse=True)
    class_ids, hashes = class_ids[canonical.indices.to_numpy()], np.fromiter(
        map(_hash_word, vocab), np.int64, len(vocab)
    )

    pad_idx = np.repeat(first_token, _CONTEXT_TOKENS)
    position_cols = [
        np.insert(col, pad_idx, 0)
        for col in (start - text_start[text_id], end - text_start[text_id], starts_line)
    ]
    rows = np.insert(token_ids, pad_idx, len(vocab))
    attr_cols = [
        np.append(column, 0).take(rows)
        for column in (hashes, class_ids + 1, *class_attrs[class_ids].T)
    ]
    return Tokens(np.insert(text_id, pad_idx, -1), *position_cols, *attr_cols)


def candidate_segments(
    tokens: Tokens, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token indices of all segments starting at ``first``, ordered by (first, last)."""
    last = np.minimum(first[:, None] + np.arange(MAX_TOKENS), len(tokens.start) - 1)
    rows, lengths = np.nonzero(np.minimum.accumulate(tokens.text_no[last], axis=1) >= 0)
    return first[rows], last[rows, lengths]


def promising(
    tokens: Tokens, positions: range, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`candidate_segments` starting at ``positions`` that may exceed any kind's score threshold.

    Pruning uses an upper bound on the score of all features except size, assuming that each segment passes its
    highest-scoring eligible check. Segments with the same token classes share a form, which is scored only once.
    """
    first = np.arange(
        max(positions.start, _CONTEXT_TOKENS),
        min(positions.stop, len(tokens.start) - _CONTEXT_TOKENS),
    )
    if not len(first):
        return first, first
    window = np.minimum(
        np.arange(first[0], first[-1] + MAX_TOKENS), len(tokens.start) - _CONTEXT_TOKENS
    )
    start_margins = sum_feature_weights(
        weights, _start_features(tokens, first)
    ) - thresholds.astype(weights.dtype)
    end_scores = sum_feature_weights(weights, _end_features(tokens, window))
    token_keys = 2 * tokens.sort[window] + _is_adjacent_to_previous(tokens, window)

    form_ids, forms, levels = np.zeros(len(first), np.int64), _Forms.empty(1), []
    for step in range(MAX_TOKENS):
        next_ids, unique_idx = _factorize(
            form_ids << 32 | token_keys[step : step + len(first)]
        )
        form_ids, forms = next_ids, forms.extended(
            form_ids[unique_idx], tokens, window[unique_idx + step], step
        )
        levels.append((form_ids, first[unique_idx], window[unique_idx + step], *forms))
    form_ids_by_step, *columns = zip(*levels, strict=True)
    firsts, lasts, *fields = map(np.concatenate, columns)
    forms = _Forms(*fields)
    form_scores = sum_feature_weights(
        weights, _form_features(tokens, firsts, lasts, forms, np.zeros_like(firsts))
    )
    for checksum, is_eligible in enumerate(
        forms.possible_checks(tokens, firsts, lasts), 1
    ):
        rows = np.flatnonzero(is_eligible)
        feature_args = (
            tokens,
            firsts[rows],
            lasts[rows],
            _Forms(*(field[rows] for field in forms)),
        )
        scores_if_valid = sum_feature_weights(
            weights, _form_features(*feature_args, np.full_like(rows, checksum))
        )
        form_scores[rows] = np.maximum(form_scores[rows], scores_if_valid)

    candidate_ids = []
    for step, offset in enumerate(
        lengths_to_offsets([len(level_firsts) for level_firsts in columns[0]])[:-1]
    ):
        margins = form_scores[offset:].take(form_ids_by_step[step], axis=0)
        margins += start_margins
        margins += end_scores[step : step + len(first)]
        candidate_ids.append(
            np.flatnonzero(margins > 0) // len(thresholds) * MAX_TOKENS + step
        )
    rows, steps = np.divmod(np.unique(np.concatenate(candidate_ids)), MAX_TOKENS)
    first, last = first[rows], window[rows + steps]
    in_same_text = (tokens.text_no[first] == tokens.text_no[last]) & (
        tokens.text_no[first] >= 0
    )
    return first[in_same_text], last[in_same_text]


def sum_feature_weights(
    weights: np.ndarray, columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the weights of the feature indices in ``columns`` for each row and entity kind."""
    return sum(weights.take(column, axis=0) for column in columns)


def features(
    texts: Sequence[str], tokens: Tokens, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return hashed feature indices for each candidate segment, covering shape, composition, checksums and context."""
    forms = _Forms.empty(len(first))
    checksum = np.zeros(len(first), np.int64)
    for step in range((last - first).max(initial=-1) + 1):
        rows = np.flatnonzero(first + step <= last)
        for field, values in zip(
            forms, forms.extended(rows, tokens, first[rows] + step, step), strict=True
        ):
            field[rows] = values
    is_eligible = forms.possible_checks(tokens, first, last)
    rows = np.flatnonzero(is_eligible.any(axis=0))
    spans = np.stack(
        [tokens.text_no[first[rows]], tokens.start[first[rows]], tokens.end[last[rows]]]
    ).tolist()
    checksum[rows] = validate_checksums(
        [texts[text_id][start:end] for text_id, start, end in zip(*spans, strict=True)]
    )
    checksum[rows] *= is_eligible[checksum[rows] - 1, rows]
    columns = _hash_features(
        "size",
        [
            (
                forms.shape.view(np.int64),
                np.frexp(tokens.end[last] - tokens.start[first])[1],
            )
        ],
    )
    columns += _form_features(tokens, first, last, forms, checksum)
    return np.stack(
        columns + _start_features(tokens, first) + _end_features(tokens, last), axis=1
    )


def validate_checksums(segments: Sequence[str]) -> np.ndarray:
    """Return a code for the check each segment passes: 1 for IPv4, 2 for card number, 3 for IBAN, 0 for none.

    The Luhn check is vectorized because nearly every token in a numeric table starts a card-length digit sequence.
    """
    raw = normalized = pa.array(segments, pa.large_string())
    for separator in " .-":
        normalized = pc.replace_substring(normalized, separator, "")
    codes = np.zeros(len(segments), np.int64)
    if len(rows := _matching_indices(normalized, _CARD_NUMBER_PATTERN)):
        *_, padded = pc.ascii_lpad(
            normalized.take(rows), _MAX_CARD_DIGITS, "0"
        ).buffers()
        digits = np.frombuffer(padded, np.uint8, len(rows) * _MAX_CARD_DIGITS).reshape(
            len(rows), -1
        ) - ord("0")
        codes[rows] = 2 * rows_passing_luhn(digits)
    codes[
        [
            row
            for row in _matching_indices(normalized, _IBAN_PATTERN)
            if _is_valid_iban(normalized[row].as_py())
        ]
    ] = 3
    codes[
        [
            row
            for row in _matching_indices(raw, _IPV4_PATTERN)
            if is_ip_address(segments[row])
        ]
    ] = 1
    return codes


def _form_features(
    tokens: Tokens,
    first: np.ndarray,
    last: np.ndarray,
    forms: _Forms,
    checksum: np.ndarray,
) -> list:
    templates = [
        (last - first,),
        (forms.shape,),
        (forms.exact_shape.view(np.int64), checksum),
        (checksum,),
        (forms.n_plain,),
        (np.minimum(forms.n_digits, 24), forms.n_plain > 0),
        (forms.n_anchors > 0, forms.n_plain > 0),
        (tokens.shape[first], tokens.shape[last]),
    ]
    return _hash_features("form", templates)


def _start_features(tokens: Tokens, first: np.ndarray) -> list[np.ndarray]:
    templates = [(tokens.word[first - lag],) for lag in range(_CONTEXT_TOKENS + 1)]
    templates += [
        (
            tokens.shape[first - 1],
            _is_adjacent_to_previous(tokens, first),
            tokens.shape[first],
        ),
        (tokens.opens_line[first], tokens.shape[first]),
        (tokens.cue[first], tokens.cue[first - 1], tokens.shape[first]),
        (tokens.cue[first - 2], tokens.shape[first - 1]),
        (tokens.cue[first - 3], tokens.shape[first - 2], tokens.shape[first - 1]),
    ]
    return _hash_features("opening", templates)


def _end_features(tokens: Tokens, last: np.ndarray) -> list[np.ndarray]:
    templates = [
        (tokens.word[last],),
        (tokens.word[last + 1],),
        (
            tokens.shape[last],
            _is_adjacent_to_previous(tokens, last + 1),
            tokens.shape[last + 1],
        ),
        (
            tokens.shape[last],
            tokens.shape[last + 1],
            tokens.opens_line[last + 1],
            tokens.opens_line[last + 2],
        ),
    ]
    return _hash_features("closing", templates)


def _hash_features(namespace: str, templates: Sequence[tuple]) -> list[np.ndarray]:
    seeds = draw(
        np.full(len(templates), zlib.crc32(namespace.encode()), np.uint64),
        np.arange(len(templates)),
    )
    keys = (
        reduce(lambda acc, value: acc * _HASH_MULTIPLIER + value, values)
        for values in templates
    )
    return [
        (draw(seed, key) >> (64 - FEATURE_BITS)).astype(np.int32)
        for seed, key in zip(seeds, keys, strict=True)
    ]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning zero-based codes and the index of one occurrence of each code."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    unique_idx = np.empty(codes.max() + 1, np.int64)
    unique_idx[codes] = np.arange(len(keys))
    return codes, unique_idx


def _is_adjacent_to_previous(tokens: Tokens, idx: np.ndarray) -> np.ndarray:
    return (tokens.start[idx] == tokens.end[idx - 1]) & (
        tokens.text_no[idx] == tokens.text_no[idx - 1]
    )


def _split_tokens(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``text`` and each token's vocabulary ID, start offset and end offset.

    Tokens fully cover each whitespace-delimited chunk, so each distinct chunk is tokenized only once.
    """
    normalized = pa.array([_OTHER_WHITESPACE_PATTERN.sub(" ", text)], pa.large_string())
    encoded = pc.split_pattern(normalized, " ").flatten().dictionary_encode()
    chunks = encoded.indices.to_numpy()
    chunk_size = pc.utf8_length(encoded.dictionary).to_numpy()
    matches = pa.array(
        _TOKEN_PATTERN.findall(" ".join(encoded.dictionary.to_numpy(False))),
        pa.large_string(),
    )
    tokens = matches.dictionary_encode()
    size = pc.utf8_length(matches).to_numpy()
    match_start = lengths_to_offsets(size)
    chunk_start = lengths_to_offsets(chunk_size)
    first_match = np.searchsorted(match_start, chunk_start)

    counts = np.diff(first_match)[chunks]
    rows = np.repeat(
        first_match[chunks] - lengths_to_offsets(counts)[:-1], counts
    ) + np.arange(counts.sum())
    start = (
        np.repeat(
            lengths_to_offsets(chunk_size[chunks] + 1)[:-1] - chunk_start[chunks],
            counts,
        )
        + match_start[rows]
    )
    return (
        tokens.dictionary.to_numpy(False).tolist(),
        tokens.indices.to_numpy()[rows],
        start,
        start + size[rows],
    )


def _hash_word(token: str) -> int:
    is_code = len(token) > 12 and not token.isalpha() and any(map(str.isdigit, token))
    return zlib.crc32((token[:4] if is_code else token).lower().encode())


def _canonical_token(token: str) -> str:
    """Normalize a token, preserving its :func:`_token_attributes`. Most words and numbers map to a few values."""
    if (
        token.isalpha()
        and token[1:].islower()
        and token.lower() not in _INDICATOR_WORDS
    ):
        return "Word" if token[0].isupper() else "word"
    return token.translate(_DIGITS_TO_ZERO)


def _token_attributes(token: str) -> tuple[int, ...]:
    """Compute a token's values for the :class:`Tokens` fields from ``shape`` onward."""
    word = token.lower()
    classes = "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in token
    )
    exact_shape = re.sub(r"([Aa])\1+", r"\1", classes)
    shape = re.sub(r"9+", "9", exact_shape)
    if "@" in shape[1:]:
        shape = exact_shape = "a@a.a" if "." in shape.partition("@")[2] else "a@a"
    elif re.search(r"[Aa9]{5}", shape):
        # Keys and hashes mix letters and digits at random, so only their punctuation and length are informative.
        shape = "x" + re.sub(r"[Aa9]", "", shape)
        exact_shape = f"{shape}{len(token).bit_length()}"
    elif token.count(":") > 2 or "::" in token:
        shape = exact_shape = "x:"
    n_digits = classes.count("9")
    hashes = [zlib.crc32(form.encode()) for form in (shape, exact_shape)]
    is_plain = shape == "a" and word not in ("at", "dot")
    is_anchor = n_digits > 0 or "@" in word or word == "dot"
    # Use the last word of an identifier such as DB_PASSWORD or accessToken, since it describes the value.
    cue = _CUES.get(_WORD_BREAK_PATTERN.split(token)[-1].lower(), 0)
    return *hashes, n_digits, is_plain, is_anchor, token[0].isupper(), cue


def _matching_indices(strings: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(strings, f"^{pattern}$").to_numpy(False)
    )


def _is_valid_iban(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
