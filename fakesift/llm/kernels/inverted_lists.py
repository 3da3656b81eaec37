"""Shingle sets and T-occurrence similarity search using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fakesift.kernels.arrays import lengths_to_offsets
from fakesift.llm.kernels.hashing import draw
from fakesift.llm.kernels.words import split_words

# Cost of probing relative to merging, from the paper. Determines how many of a query's lists are treated as long.
PROBE_COST = 0.0085


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, with A-Z lowercased.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    offsets, words = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
        words.indices.to_numpy()
    ]
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    starts = np.arange(shingle_offsets[-1]) + np.repeat(
        offsets[:-1] - shingle_offsets[:-1], n_shingles
    )
    text_lengths = np.repeat(n_words, n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = draw(
            hashes, word_hashes.take(starts + step, mode="clip") * (step < text_lengths)
        )
    return [
        _sorted_unique(hashes[start:end].view(np.int64))
        for start, end in pairwise(shingle_offsets)
    ]


class InvertedIndex:
    """Maps each shingle to the sorted ids of the sets that contain it."""

    def __init__(self, sets: list[np.ndarray]):
        self._n_sets = len(sets)
        self._offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        keys = list_ids * len(sets) + np.repeat(
            np.arange(len(sets)), np.diff(self._offsets)
        )
        order = np.argsort(keys)
        # Lists are stored contiguously and postings are keyed by (list, set), so one binary search can probe any list.
        self._keys = keys[order]
        self._postings = memoryview(self._keys % len(sets))
        self._list_no = list_ids
        self._list_end = lengths_to_offsets(lengths)[1:][list_ids]
        self._place = np.empty_like(order)
        self._place[order] = np.arange(len(order))

    def search(
        self, query: int, min_overlap: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(candidate, overlap)`` for each candidate in at least ``min_overlap`` of the ``query`` set's lists.

        ``candidates`` must be ascending and greater than ``query``; the caller may remove entries between results.
        The longest lists are excluded from the merge. A match must still occur in several short lists, so those are
        merged and only the sets found there are looked up in the long lists.
        """
        query_slice = slice(self._offsets[query], self._offsets[query + 1])
        starts = self._place[query_slice] + 1
        ends = self._list_end[query_slice]
        lengths = ends - starts
        if (n_lists := np.count_nonzero(lengths)) < min_overlap:
            return
        n_long = min(
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long, short = np.split(np.argsort(-lengths)[:n_lists], [n_long])
        long_keys = np.sort(self._list_no[query_slice][long]) * self._n_sets
        for candidate, count in self._merge_skip(
            starts[short].tolist(),
            ends[short].tolist(),
            min_overlap - n_long,
            candidates,
        ):
            probes = long_keys + candidate
            count += np.count_nonzero(
                self._keys.take(self._keys.searchsorted(probes), mode="clip") == probes
            )
            if count >= min_overlap:
                yield candidate, int(count)

    def _merge_skip(
        self,
        starts: list[int],
        ends: list[int],
        min_overlap: int,
        candidates: list[int],
    ) -> Iterator[tuple]:
        """Merge lists on a heap, skipping ahead to the ``min_overlap``-th smallest head, as no earlier set can match."""
        postings = self._postings
        heap = [
            (postings[pos], pos, end) for pos, end in zip(starts, ends, strict=True)
        ]
        heapify(heap)
        while len(heap) >= min_overlap:
            heads = [heappop(heap) for _ in range(min_overlap)]
            while heap and heap[0][0] == heads[0][0]:
                heads.append(heappop(heap))
            rank = bisect_left(candidates, heads[-1][0])
            if rank < len(candidates) and candidates[rank] == heads[0][0]:
                yield heads[0][0], len(heads)
                rank = bisect_left(candidates, heads[0][0] + 1)
            if rank == len(candidates):
                return
            for _, pos, end in heads:
                if (pos := bisect_left(postings, candidates[rank], pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))


def find_spanning_edges(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return (``node``, ``other``) edges that form a spanning forest over nodes with similar ``text``.

    Nodes with the same ``root`` are treated as already connected. Each set searches only larger sets outside its own
    component, so a tile of near-duplicates needs one search rather than one per pair.
    """
    sets = shingle_sets(tile["text"].combine_chunks(), width)
    order = np.argsort([len(shingles) for shingles in sets], kind="stable")
    nodes, components = (tile[name].to_numpy()[order] for name in ("node", "root"))
    sizes = [len(sets[i]) for i in order]
    index = InvertedIndex([sets[i] for i in order])
    edges = []
    numerator, denominator = threshold.as_integer_ratio()

    def required_overlap(left: int, right: int) -> int:
        return -(-numerator * (sizes[left] + sizes[right]) // (numerator + denominator))

    def find_candidates(query: int) -> list[int]:
        end = bisect_left(sizes, sizes[query] * denominator // numerator + 1)
        return (
            query + 1 + np.flatnonzero(components[query + 1 : end] != components[query])
        ).tolist()

    for query in range(len(order)):
        if candidates := find_candidates(query):
            for candidate, overlap in index.search(
                query, required_overlap(query, candidates[0]), candidates
            ):
                if overlap >= required_overlap(query, candidate):
                    edges.append((query, candidate))
                    components[components == components[candidate]] = components[query]
                    candidates[:] = find_candidates(query)
    endpoints = nodes[np.array(edges, np.intp).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )
