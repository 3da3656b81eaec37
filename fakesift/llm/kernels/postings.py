"""Pack inverted index postings for a shuffle and compute posting list lengths afterwards.

``hot_lengths`` maps each hot bucket, whose posting list is too long for one partition, to its estimated length.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from fakesift.kernels.arrays import list_offsets


def pack_postings(
    batch: pa.RecordBatch, n_partitions: int, hot_lengths: pd.Series
) -> pa.RecordBatch:
    """Pack ``node`` and ``head`` rows into one row per partition (``part``), with binary ``nodes`` and ``buckets``.

    Postings are partitioned by bucket. Hot buckets are salted with the node ID to spread them across all partitions.
    """
    buckets = batch["head"].flatten().to_numpy()
    nodes = np.repeat(batch["node"].to_numpy(), np.diff(list_offsets(batch["head"])))
    partition_ids = (
        buckets + nodes * (hot_lengths.index.get_indexer(buckets) >= 0)
    ) % n_partitions
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
    )
    offsets = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))

    def pack(values: np.ndarray) -> pa.Array:
        return pa.array(
            [chunk.tobytes() for chunk in np.split(values[order], offsets)[1:]],
            pa.binary(),
        )

    return pa.record_batch(
        {
            "part": partition_ids[order[offsets]],
            "nodes": pack(nodes),
            "buckets": pack(buckets),
        }
    )


def unpack_shared_postings(partition: pa.Table, hot_lengths: pd.Series) -> pa.Table:
    """Unpack a partition into ``node``, ``bucket`` and posting list ``length`` columns, dropping singleton lists."""
    nodes, buckets = (
        np.frombuffer(b"".join(partition[name].to_pylist()), np.int64)
        for name in ("nodes", "buckets")
    )
    bucket_codes, unique_buckets = pd.factorize(buckets)
    estimated_lengths = hot_lengths.reindex(unique_buckets, fill_value=0).to_numpy()
    lengths = np.where(
        estimated_lengths > 0, estimated_lengths, np.bincount(bucket_codes)
    )[bucket_codes]
    return pa.table({"node": nodes, "bucket": buckets, "length": lengths}).filter(
        lengths > 1
    )
