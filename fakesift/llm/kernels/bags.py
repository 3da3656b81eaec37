"""BagMinHash signatures (Ertl, 2018) and exact overlaps of bags, each a sorted, non-empty list of 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from fakesift.kernels.arrays import from_matrix, list_offsets, reuse_freed_memory
from fakesift.llm.kernels.hashing import draw

# Signatures are computed in batches of about this many elements so that the arrays fit in the CPU cache.
ELEMENTS_AT_ONCE = 1 << 16
# Overlaps are summed over this many shared elements at a time.
COLUMNS_AT_ONCE = 1 << 12


def band_keys(bags: pa.Array, n_bands: int, band_width: int) -> pa.Array:
    """Return one hash per LSH band of each bag's signature."""
    reuse_freed_memory()
    size = n_bands * band_width
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(bags), 1))
    batch_ids = (
        list_offsets(bags)[:-1] + size * np.arange(len(bags))
    ) // ELEMENTS_AT_ONCE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(bags)]
    ):
        # Round to float32 to hide last-bit differences in logarithms across CPUs.
        values = signatures(bags[start:end], size).astype(np.float32).view(np.uint32)
        for band_offset in range(band_width):
            keys[start:end] = draw(keys[start:end], values[:, band_offset::band_width])
    return from_matrix(keys.view(np.int64))


def signatures(bags: pa.Array, size: int) -> np.ndarray:
    """Return ``size`` values per bag. Two bags match in a slot with probability equal to their weighted Jaccard index.

    An element's weight (its multiplicity) is discretized into unit levels, which form a binary hierarchy with nodes
    (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each node the weight reaches runs a Poisson process with a rate equal to
    its width, seeded only by the element and node. Random bits assign each point to one level of the node, and the
    point is accepted if that level is within the weight. It is then mapped to a random signature slot, which keeps the
    minimum arrival time. A process stops once its time exceeds the signature's maximum, usually after a few points.
    """
    elements, bag_ids = _flatten_bags(bags)
    run_starts = np.flatnonzero(_occurrence_indices(elements, bag_ids) == 0)
    weights = np.diff(run_starts, append=len(elements))
    n_nodes = 1 + np.frexp(weights - 1)[1]
    run_ids = np.repeat(np.arange(len(run_starts)), n_nodes)
    node_ids = np.arange(len(run_ids)) - (np.cumsum(n_nodes) - n_nodes)[run_ids]
    levels_below = (1 << node_ids) >> 1
    seeds = draw(elements[run_starts[run_ids]], node_ids)
    node_bags = bag_ids[run_starts[run_ids]]
    widths = np.maximum(levels_below, 1)
    level_limits = weights[run_ids] - levels_below

    signature = np.full((len(bags), size), np.inf)
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        counters = np.arange(n_drawn, n_drawn + max(n_drawn // 2, 1))
        bits = draw(seeds, counters[:, None])
        choices = (draw(bits, 0) >> 1).view(np.int64)
        times = (
            last_times
            - np.cumsum(np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53), axis=0)
            / widths
        )
        is_accepted = (choices & (widths - 1)) < level_limits
        slots = node_bags * size + ((choices >> 31) * size >> 32)
        np.minimum.at(
            signature.ravel(),
            slots.ravel(),
            np.where(is_accepted, times, np.inf).ravel(),
        )
        active = np.flatnonzero(times[-1] < signature.max(axis=1)[node_bags])
        seeds = seeds[active]
        node_bags = node_bags[active]
        widths = widths[active]
        level_limits = level_limits[active]
        last_times = times[-1, active]
        n_drawn = n_drawn + len(counters)
    return signature


def pairwise_similarities(
    bags: pa.Array, true_sizes: np.ndarray | None = None
) -> np.ndarray:
    """Return the exact pairwise weighted Jaccard similarity matrix for a small number of ``bags``.

    If ``true_sizes`` is given, the inputs represent bags of those sizes with the same number of differing elements.
    """
    elements, bag_ids = _flatten_bags(bags)
    # Hashing each element with its occurrence index converts bags to sets with the same overlaps.
    _, inverse, bag_counts = np.unique(
        draw(elements, _occurrence_indices(elements, bag_ids)),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = bag_counts[inverse] > 1
    rows = bag_ids[is_shared]
    columns = (np.cumsum(bag_counts > 1) - 1)[inverse[is_shared]]
    n_columns = np.count_nonzero(bag_counts > 1)
    overlaps = np.zeros((len(bags), len(bags)))
    for start in range(0, n_columns, COLUMNS_AT_ONCE):
        in_batch = (start <= columns) & (columns < start + COLUMNS_AT_ONCE)
        incidence = np.zeros(
            (len(bags), min(n_columns - start, COLUMNS_AT_ONCE)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    sizes = np.diff(list_offsets(bags))
    np.fill_diagonal(overlaps, sizes)
    if true_sizes is not None:
        correction = (true_sizes - sizes) / 2
        sizes = true_sizes
        overlaps += correction[:, None] + correction
    return overlaps / (sizes[:, None] + sizes - overlaps)


def find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each ``node`` in a tile to the smallest node (``other``) in its component, based on ``bag`` similarity."""
    nodes = tile["node"].to_numpy()
    true_sizes = tile["size"].to_numpy() if "size" in tile.column_names else None
    is_similar = (
        pairwise_similarities(tile["bag"].combine_chunks(), true_sizes) >= threshold
    )
    labels = nodes
    while (
        (new_labels := np.where(is_similar, labels, nodes.max()).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return pa.table({"node": nodes[labels < nodes], "other": labels[labels < nodes]})


def _flatten_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all elements as a flat array, along with the bag index of each."""
    return bags.flatten().to_numpy().view(np.uint64), np.repeat(
        np.arange(len(bags)), np.diff(list_offsets(bags))
    )


def _occurrence_indices(elements: np.ndarray, bag_ids: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each element within its bag."""
    positions = np.arange(len(elements))
    is_first = np.concatenate(
        [[True], (elements[1:] != elements[:-1]) | (bag_ids[1:] != bag_ids[:-1])]
    )
    return positions - np.maximum.accumulate(positions * is_first)
