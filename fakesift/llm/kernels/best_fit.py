"""Online best-fit bin packing in bounded space (Csirik and Johnson, 2001)."""

from collections.abc import Iterator

import pyarrow as pa


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``f`` of the bitset is set if any bin has exactly ``f`` units free."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._bins_by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = 0
        self.n_open = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or a new bin if none fits, and return the bin id and offset.

        Full bins close immediately. If a new bin exceeds the limit, the fullest is closed, as it has the least room.
        """
        fit_mask = self._bitset >> size << size
        if fit_mask:
            bin_id, free_space = self._take_fullest(fit_mask)
        else:
            bin_id, free_space = self._next_id, self._capacity
            self._next_id += 1
        if size < free_space:
            self._bins_by_free[free_space - size].append(bin_id)
            self._bitset |= 1 << (free_space - size)
            self.n_open += 1
        if self.n_open > self._limit:
            self._take_fullest(self._bitset)
        return bin_id, self._capacity - free_space

    def _take_fullest(self, mask: int) -> tuple[int, int]:
        """Remove the bin at the lowest set bit of ``mask`` and return its id and free space."""
        free_space = (mask & -mask).bit_length() - 1
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.n_open -= 1
        return bins.pop(), free_space


def pack_lanes(
    batches: Iterator[pa.RecordBatch], capacity: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``. Rows must arrive grouped by ``lane``."""
    current_lane = bins = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for lane, length in zip(
            batch["lane"].to_pylist(), batch["length"].to_pylist(), strict=True
        ):
            if length is None or not 0 < length <= capacity:
                raise ValueError(
                    f"a piece of {length} tokens has no place in sequences of {capacity}"
                )
            if lane != current_lane:
                current_lane = lane
                bins = OpenBins(capacity, limit, first_id=lane << 32)
            sequence_id, offset = bins.place(length)
            sequence_ids.append(sequence_id)
            offsets.append(offset)
        with_sequence_ids = batch.append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield with_sequence_ids.append_column("offset", pa.array(offsets, pa.int64()))
