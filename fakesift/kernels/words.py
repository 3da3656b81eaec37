"""Vectorized dictionary lookups and subword tokenization for batches of texts."""

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fakesift.kernels.arrays import list_offsets, lengths_to_offsets, to_lists

# Splitting texts into words takes about eight times their size in memory, so batches are processed in slices of this size.
TEXT_BYTES_PER_SLICE = 1 << 20
MAX_WORDPIECE_CACHE_SIZE = 1 << 16


def replace_words(
    texts: pa.Array, separator_pattern: str, tokens: pa.Array, replacements: pa.Array
) -> pa.Array:
    """Lower-case each text and replace each word using its first match in ``tokens``. An empty replacement drops the word.

    Texts are first split on spaces, so that lower-casing, the ``separator_pattern`` split and the lookup run once per
    distinct part. The remaining words are joined with spaces.
    """

    def replace_slice(text_slice: pa.Array) -> pa.Array:
        parts = pc.split_pattern(text_slice, " ")
        encoded = parts.flatten().dictionary_encode()
        # Arrow maps code points one to one, and this is the only capital letter that lower-cases to two code points.
        lowered = pc.utf8_lower(
            pc.replace_substring(encoded.dictionary, "İ", "İ".lower())
        )
        words = pc.split_pattern_regex(lowered, separator_pattern)
        matches = replacements.take(pc.index_in(words.flatten(), value_set=tokens))
        replaced = _join_non_empty(
            pc.coalesce(matches, words.flatten()), list_offsets(words)
        )
        return _join_non_empty(replaced.take(encoded.indices), list_offsets(parts))

    # Every slice rehashes all tokens, so make the slice size at least that of the tokens to amortize the cost.
    return _map_slices(replace_slice, texts, max(TEXT_BYTES_PER_SLICE, tokens.nbytes))


def tokenize_subwords(texts: pa.Array, wordpiece) -> pa.ListArray:
    """Return the subword token ids of each text, without truncation. Recently seen words are cached within the batch."""
    encode_word = lru_cache(MAX_WORDPIECE_CACHE_SIZE)(
        lambda word: [token.id for token in wordpiece.tokenize(word)]
    )

    def tokenize_slice(text_slice: pa.Array) -> pa.ListArray:
        words = pc.split_pattern(pc.fill_null(text_slice, ""), " ")
        encoded = words.flatten().dictionary_encode()
        ids_per_word = [encode_word(word) for word in encoded.dictionary.to_pylist()]
        token_ids = pa.array(ids_per_word, pa.list_(pa.int32())).take(encoded.indices)
        return to_lists(
            list_offsets(token_ids)[list_offsets(words)], token_ids.flatten()
        )

    return _map_slices(tokenize_slice, texts, TEXT_BYTES_PER_SLICE)


def truncate_and_add_special_tokens(
    token_ids: pa.ListArray, max_length: int, start_id: int, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of the sequences, with start and end tokens, truncated to ``max_length`` in total."""
    truncated = pc.list_slice(token_ids, 0, max_length - 2)
    offsets = lengths_to_offsets(np.diff(list_offsets(truncated)) + 2)
    values = np.full(offsets[-1], -1, np.intp)
    values[offsets[:-1]] = start_id
    values[offsets[1:] - 1] = end_id
    values[values < 0] = truncated.flatten().to_numpy()
    return offsets, values


def mean_embeddings(
    offsets: np.ndarray, token_ids: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Mean-pool the embeddings of each non-empty token sequence, one dimension at a time to limit memory use."""
    sums = [
        np.add.reduceat(dimension[token_ids], offsets[:-1])
        for dimension in np.ascontiguousarray(embeddings.T)
    ]
    return np.stack(sums, axis=1) / np.diff(offsets)[:, None]


def _map_slices(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, slice_bytes: int
) -> pa.Array:
    """Apply ``function`` to slices of whole texts that start within ``slice_bytes`` of each other, then concatenate."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1
    return pa.concat_arrays(
        [
            function(texts[start:end])
            for start, end in pairwise([0, *boundaries, len(texts)])
        ]
    )


def _join_non_empty(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    is_non_empty = pc.not_equal(words, "")
    filtered_offsets = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
        offsets
    ]
    return pc.binary_join(
        to_lists(filtered_offsets, words.filter(is_non_empty).cast(pa.string())), " "
    )
