"""Tests for large runs, which train and score on one packed copy of the listings and must match MLlib's estimator."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fakesift.kernels.arrays import rebatch
from fakesift.models.config import TrainingConfig

CONFIG = TrainingConfig(
    epochs=2, hidden_units=(4,), steps_per_epoch=3, batch_size=8, keep_predictions=True
)
SCHEMA = "id bigint, resolution int, split string, features array<double>"


def assert_same_rows(actual, expected, *keys: str) -> None:
    assert actual.dtypes == expected.dtypes
    pd.testing.assert_frame_equal(
        actual.sort(*keys).toPandas(),
        expected.sort(*keys).toPandas(),
        rtol=0,
        atol=1e-9,
    )


def test_rebatch_yields_fixed_size_batches_regardless_of_input_boundaries():
    source = pa.record_batch({"id": range(23)})
    batches = list(rebatch([source[:2], source[2:2], source[2:15], source[15:]], 5))
    assert [len(batch) for batch in batches] == [5, 5, 5, 5, 3] and pa.concat_batches(
        batches
    ) == source
