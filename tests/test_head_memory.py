import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from fakesift.kernels.arrays import from_matrix, rowwise_matmul
from fakesift.models.head import StoredHead
from fakesift.sources.frames import create_small_df


def test_head_does_not_materialize_hidden_activations_for_full_batch(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(3, 256))
    features = rng.normal(size=(10_000, 3))
    units = [
        (unit_id, unit_weights, 0.5, 2.0)
        for unit_id, unit_weights in enumerate(weights.T.tolist())
    ]
    head = StoredHead(
        create_small_df(
            spark,
            units,
            "unit_id int, weights array<double>, bias double, out_weight double",
        )
    )
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    vectors = from_matrix(features)
    tracemalloc.start()
    try:
        logits = head.logit(vectors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 << 20
    np.testing.assert_array_equal(
        logits, (np.maximum(rowwise_matmul(features, weights) + 0.5, 0) * 2).sum(axis=1)
    )
