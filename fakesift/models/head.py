"""An externally trained classifier head, stored as a table with one row per hidden unit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fakesift.kernels.arrays import rowwise_matmul, to_matrix
from fakesift.sources.frames import collect_small_table

MAX_UNITS = 16_384
# Caps the hidden activations a task holds in memory, regardless of batch size and head size.
MAX_VALUES_PER_BATCH = 1 << 16


class StoredHead:
    """A ReLU layer with a linear output, loaded from rows of ``unit_id``, ``weights``, ``bias`` and ``out_weight``."""

    def __init__(self, units: DataFrame):
        table = collect_small_table(units, MAX_UNITS, "the classifier head").sort_by(
            "unit_id"
        )
        if not table.num_rows:
            raise ValueError("the classifier head has no units")
        weights = table["weights"].combine_chunks()
        self.width = len(weights[0])
        layers = (
            to_matrix(weights, self.width).T.copy(),
            table["bias"].to_numpy(),
            table["out_weight"].to_numpy(),
        )
        self._layers = units.sparkSession.sparkContext.broadcast(layers)

    def check_width(self, n_features: int) -> None:
        """Raise ``ValueError`` if ``n_features`` does not match the head's input size."""
        if n_features != self.width:
            raise ValueError(
                f"the classifier head reads {self.width} inputs, but the features have {n_features}"
            )

    def logit(self, features: Column | str = "features") -> Column:
        """Compute the logit for an array column of features."""
        layers, width = self._layers, self.width

        @arrow_udf("double")
        def head_logit(vectors: pa.Array) -> pa.Array:
            weights, bias, out_weight = layers.value
            inputs = to_matrix(vectors, width)
            logits = np.empty(len(vectors))
            chunk_size = MAX_VALUES_PER_BATCH // len(bias)
            for start in range(0, len(inputs), chunk_size):
                hidden = np.maximum(
                    rowwise_matmul(inputs[start : start + chunk_size], weights) + bias,
                    0,
                )
                logits[start : start + chunk_size] = (hidden * out_weight).sum(axis=1)
            return pa.array(logits)

        return head_logit(features)
