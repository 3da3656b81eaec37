"""An ONNX model that is loaded lazily in the process that uses it."""

import numpy as np
import pyarrow as pa

from fakesift.kernels.arrays import list_offsets


class OnnxModel:
    """Wraps a broadcast of the model's bytes. Each task creates its own single-threaded session on first use."""

    def __init__(self, content):
        self._content, self._session = content, None

    def __getstate__(self) -> dict:
        return {"_content": self._content, "_session": None}

    @property
    def content(self) -> bytes:
        """The serialized ONNX model."""
        return self._content.value

    def run(
        self, *positional_inputs: np.ndarray, **named_inputs: np.ndarray
    ) -> np.ndarray:
        """Run inference and return the first output. Named inputs that the model does not declare are ignored."""
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = options.inter_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(
                self.content, options, ["CPUExecutionProvider"]
            )
        input_names = [model_input.name for model_input in self._session.get_inputs()]
        inputs = {
            **dict(zip(input_names, positional_inputs, strict=False)),
            **named_inputs,
        }
        return self._session.run(None, {name: inputs[name] for name in input_names})[0]


def build_padded_inputs(token_ids: pa.Array, padding_id: int) -> dict[str, np.ndarray]:
    """Build transformer inputs from lists of token ids, padded to the longest sequence."""
    lengths = np.diff(list_offsets(token_ids))
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.full(mask.shape, padding_id, np.int64)
    ids[mask] = token_ids.flatten().to_numpy()
    return {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
