"""Built-in and pretrained text and image encoders, each with a digest of everything that affects its output."""

import hashlib
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_join, sha2, unhex

from fakesift.kernels.onnx_models import OnnxModel
from fakesift.models import pretrained
from fakesift.operators import photos
from fakesift.operators.recipes import PLAIN_RECIPE, Recipe
from fakesift.operators.subwords import SubwordTokenizer


class TextEncoder:
    """Encodes text as a transformer's first-token hidden state or, without a ``model``, the mean token embedding."""

    modality = "text"

    def __init__(self, tokenizer: SubwordTokenizer, model: OnnxModel | None = None):
        self._tokenizer, self._model = tokenizer, model
        self.width = (
            pretrained.get_hidden_size(model, tokenizer.padding_id)
            if model
            else tokenizer.embeddings.shape[1]
        )

    @cached_property
    def digest(self) -> str:
        """A content hash of the weights, independent of the encoder's name or path."""
        if self._model:
            return _digest(b"first token", self._model.content)
        return _digest(
            b"mean",
            self._tokenizer.token_ids.tobytes(),
            self._tokenizer.embeddings.tobytes(),
        )

    def input_digest(self, text: Column) -> Column:
        """Hash each text's token IDs, which are the encoder's only input."""
        return unhex(sha2(array_join(self._tokenizer.unpadded_ids(text), ","), 256))

    def encode(self, text: Column) -> Column:
        """Return the embedding of each text."""
        if not self._model:
            return self._tokenizer.mean_embedding(text)["text_vector"]
        return pretrained.first_token_state(
            self._model, self._tokenizer.unpadded_ids(text), self._tokenizer.padding_id
        )


class ImageEncoder:
    """Encodes a photo at the ``recipe``'s size as a network's pooled output or, without a ``model``, its grid means.

    ``description`` computes the ``image_vector`` of an unaugmented photo directly from its file.
    """

    modality = "image"

    def __init__(self, model: OnnxModel | None = None, recipe: Recipe = PLAIN_RECIPE):
        if not model and recipe.side % photos.GRID_CELLS:
            raise ValueError(
                f"grid means need a side that {photos.GRID_CELLS} divides, not {recipe.side}"
            )
        self._model, self._recipe = model, recipe
        spec = recipe.spec
        self.description = (
            pretrained.pooled_image_features(model, spec)
            if model
            else photos.grid_features(spec)
        )
        self.width = len(self.description.of_black[0]["image_vector"])

    @cached_property
    def digest(self) -> str:
        """A content hash of the weights, image size and normalization, independent of the encoder's name or path."""
        settings = np.array(
            [self._recipe.side, *self._recipe.means, *self._recipe.deviations], float
        )
        return _digest(
            settings.tobytes(),
            self._model.content if self._model else b"grid of %d" % photos.GRID_CELLS,
        )

    def of_tensor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that embeds a preprocessed, possibly augmented tensor and can be serialized to tasks."""
        model, n_cells = self._model, photos.GRID_CELLS
        if model:
            return lambda tensor: model.run(tensor[None]).ravel()
        cell_size = self._recipe.side // n_cells

        def compute_grid_means(tensor: np.ndarray) -> np.ndarray:
            row_sums = np.einsum("rc->r", tensor.reshape(-1, cell_size))
            return (
                row_sums.reshape(3, n_cells, cell_size, n_cells)
                .sum(axis=2, dtype=float)
                .ravel()
                / cell_size**2
            )

        return compute_grid_means


def _digest(*parts: bytes) -> str:
    return hashlib.sha256(
        b"".join(hashlib.sha256(part).digest() for part in parts)
    ).hexdigest()
