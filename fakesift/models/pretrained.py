"""Batch inference with user-supplied pretrained ONNX encoders. Requires ``onnxruntime`` on the executors."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length

from fakesift.kernels import tensors
from fakesift.kernels.arrays import from_matrix, list_offsets
from fakesift.kernels.onnx_models import OnnxModel, build_padded_inputs
from fakesift.kernels.tensors import TensorSpec
from fakesift.operators.photos import MODEL_INPUT, PhotoDescriptor
from fakesift.sources import storage

MAX_MODEL_BYTES = 512 << 20
TEXTS_PER_BATCH = 32
# Attention memory is quadratic in sequence length, so long texts run in smaller batches.
TOKENS_PER_BATCH = 2_048
PHOTOS_PER_BATCH = 4


def load_onnx(spark: SparkSession, path: str) -> OnnxModel:
    """Load and broadcast the model file at ``path``. Fails if it exceeds ``MAX_MODEL_BYTES``."""
    return OnnxModel(
        spark.sparkContext.broadcast(storage.read_bytes(spark, path, MAX_MODEL_BYTES))
    )


def load_onnx_from_table(encoders: DataFrame, name: str) -> OnnxModel:
    """Like :func:`load_onnx`, but read ``onnx_bytes`` from the row whose ``encoder`` is ``name``."""
    matches = encoders.filter(
        (col("encoder") == name) & (length("onnx_bytes") <= MAX_MODEL_BYTES)
    )
    row = matches.select("onnx_bytes").first()
    if row is None:
        raise ValueError(
            f"there is no pretrained encoder {name!r} of at most {MAX_MODEL_BYTES:,} bytes"
        )
    return OnnxModel(
        encoders.sparkSession.sparkContext.broadcast(bytes(row.onnx_bytes))
    )


def first_token_state(model: OnnxModel, token_ids: Column, padding_id: int) -> Column:
    """Compute a transformer's last hidden state at the first token for a column of unpadded token IDs.

    The model takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``. Texts are batched by length
    and padded to the longest in each batch. The attention mask makes this equivalent to full padding.
    """

    def compute_states(inputs: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
        n_texts, seq_length = inputs["input_ids"].shape
        chunk_size = max(TOKENS_PER_BATCH // seq_length, 1)
        for start in range(0, n_texts, chunk_size):
            chunk = {
                name: values[start : start + chunk_size]
                for name, values in inputs.items()
            }
            yield model.run(**chunk)[:, 0].astype(np.float32)

    @arrow_udf("array<float>")
    def encode_texts(ids: pa.Array) -> pa.Array:
        order = np.argsort(np.diff(list_offsets(ids)), kind="stable")
        batches = (
            build_padded_inputs(ids.take(list(rows)), padding_id)
            for rows in batched(order, TEXTS_PER_BATCH)
        )
        states = np.concatenate(
            [
                chunk_states
                for inputs in batches
                for chunk_states in compute_states(inputs)
            ]
        )
        return from_matrix(states[np.argsort(order)])

    return encode_texts(token_ids)


def get_hidden_size(model: OnnxModel, padding_id: int) -> int:
    """Return the length of the vectors produced by :func:`first_token_state`."""
    return model.run(**build_padded_inputs(pa.array([[padding_id]]), padding_id)).shape[
        2
    ]


def pooled_image_features(
    model: OnnxModel, spec: TensorSpec = MODEL_INPUT
) -> PhotoDescriptor:
    """Build an ``image_ok`` and ``image_vector`` descriptor from a model whose only input is a channels-first batch."""

    def encode_photos(files: pa.Array) -> pa.Array:
        rows = []
        for batch in batched(tensors.load(files), PHOTOS_PER_BATCH):
            pooled = model.run(
                np.stack([spec.tensor(pixels) for _, pixels in batch])
            ).astype(np.float32)
            rows += zip([is_ok for is_ok, _ in batch], pooled, strict=True)
        return tensors.to_flagged_vectors(rows, ["image_vector"], rows[0][1].size)

    return PhotoDescriptor("image_ok boolean, image_vector array<float>", encode_photos)
