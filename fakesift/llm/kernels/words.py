"""Split batches of texts into words on ASCII whitespace."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fakesift.kernels.arrays import list_offsets, lengths_to_offsets

# Approximate size of a slice of texts processed together. A text never spans two slices.
BYTES_PER_SLICE = 1 << 21


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a batch, so that memory usage scales with the longest text, not the batch size."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    _, slice_starts = np.unique(
        lengths_to_offsets(byte_lengths)[:-1] // BYTES_PER_SLICE, return_index=True
    )
    return (texts[start:end] for start, end in pairwise([*slice_starts, len(texts)]))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the per-text word offsets and a flat, dictionary-encoded array of all words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return list_offsets(word_lists), word_lists.flatten().dictionary_encode()
