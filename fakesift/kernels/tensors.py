"""Bilinear resizing and normalization of images, and summary statistics of the resulting tensors."""

from collections.abc import Iterator, Sequence
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa

from fakesift.kernels import png
from fakesift.kernels.arrays import from_matrix, reuse_freed_memory, lengths_to_offsets

# Fallback for missing or unreadable images. One pixel resizes to the same tensor as any other black image.
BLACK_PIXEL = np.zeros((1, 1, 3), np.uint8)
# An axis upsampled by at least this factor is computed in bands of BAND_LINES lines, each from a few source lines.
MIN_BANDED_FACTOR = 5
BAND_LINES = 16
MAX_BAND_CACHE_SIZE = 512

_band_cache: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}


def load(files: pa.Array) -> Iterator[tuple[bool, np.ndarray]]:
    """Yield a success flag and the pixels (black on failure) of each image. Consecutive duplicates are decoded once.

    Each input is either the file's bytes, or a struct of the bytes and the image already decoded by Spark's image source.
    """
    reuse_freed_memory()
    contents, decoded = (
        files.flatten()
        if pa.types.is_struct(files.type)
        else (files, pa.nulls(len(files)))
    )
    run_offsets = lengths_to_offsets([len(list(run)) for _, run in groupby(contents)])
    run_starts = run_offsets[:-1].tolist()
    images = png.decode(contents[index].as_py() for index in run_starts)
    for index, run_length, pixels in zip(
        run_starts, np.diff(run_offsets), images, strict=True
    ):
        if image := decoded[index].as_py():
            samples = np.frombuffer(image["data"], np.uint8).reshape(
                image["height"], image["width"], -1
            )
            pixels = samples[:, :, [2, 1, 0] if samples.shape[2] > 1 else [0, 0, 0]]
        yield from repeat(
            (False, BLACK_PIXEL) if pixels is None else (True, pixels), run_length
        )


def to_flagged_vectors(
    rows: Sequence[tuple[bool, np.ndarray]], names: Sequence[str], width: int
) -> pa.StructArray:
    """Build a struct column with ``image_ok`` and one vector of ``width`` values for each of ``names``."""
    values = np.array([vectors for _, vectors in rows]).reshape(
        len(rows), len(names), width
    )
    flags = pa.array([is_ok for is_ok, _ in rows], pa.bool_())
    return pa.StructArray.from_arrays(
        [flags, *map(from_matrix, values.swapaxes(0, 1))], ["image_ok", *names]
    )


def interpolation_taps(
    source_size: int, target_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper source indices around each output pixel's centre, and the weight of the upper one."""
    centres = np.clip(
        (np.arange(target_size) + 0.5) * source_size / target_size - 0.5,
        0,
        source_size - 1,
    )
    lower = centres.astype(np.intp)
    return lower, np.minimum(lower + 1, source_size - 1), centres - lower


def resize(planes: np.ndarray, side: int) -> np.ndarray:
    """Resize channels-first floating-point planes to ``side`` x ``side``."""
    return _resize_axis(_resize_axis(planes, side, axis=2), side, axis=1)


def summarize_tensor(tensor: np.ndarray) -> np.ndarray:
    """Return each channel's mean, mean square, and the value at 1/4 of the height and 3/4 of the width."""
    _, height, width = tensor.shape
    sums = [
        rows.sum(axis=1, dtype=np.float64)
        for rows in (np.einsum("chw->ch", tensor), np.vecdot(tensor, tensor))
    ]
    return np.stack(
        [*np.divide(sums, height * width), tensor[:, height // 4, 3 * width // 4]]
    )


class TensorSpec:
    """A model's image input format: ``side`` x ``side`` pixels, normalized per channel as ``(x / 255 - mean) / deviation``.

    Without ``means`` and ``deviations``, values stay between 0 and 255.
    """

    def __init__(
        self, side: int, means: tuple | None = None, deviations: tuple | None = None
    ):
        self.side = side
        self._offset = (
            255 * np.reshape(means, (3, 1, 1)) if means else np.zeros((3, 1, 1))
        )
        self._gain = (
            1 / (255 * np.reshape(deviations, (3, 1, 1)))
            if deviations
            else np.ones((3, 1, 1))
        )
        self._poolings: dict[tuple[int, int], np.ndarray] = {}

    def normalize(
        self, planes: np.ndarray, channel: int | slice = slice(None)
    ) -> np.ndarray:
        """Normalize channels-first planes of values from 0 to 255, or the plane of one ``channel``, in place."""
        planes -= self._offset[channel].astype(planes.dtype)
        planes *= self._gain[channel].astype(planes.dtype)
        return planes

    def tensor(self, pixels: np.ndarray) -> np.ndarray:
        """Convert an image to its full 3 x side x side float32 tensor."""
        return resize(self.normalize(to_channels_first(pixels, np.float32)), self.side)

    def raw_grid_means(self, pixels: np.ndarray, grid_size: int) -> np.ndarray:
        """Resize and average-pool each channel to a ``grid_size`` x ``grid_size`` grid, as one linear map.

        Pass the result, or a stack of results for many images, to :meth:`normalize` to get the tensor's means.
        """
        height, width, _ = pixels.shape
        return (
            self._pooling(height, grid_size)
            @ to_channels_first(pixels)
            @ self._pooling(width, grid_size).T
        )

    def _pooling(self, source_size: int, grid_size: int) -> np.ndarray:
        """Return the matrix that resizes an axis of ``source_size`` pixels and averages it into ``grid_size`` equal bins."""
        if (source_size, grid_size) not in self._poolings:
            lower, upper, weight = interpolation_taps(source_size, self.side)
            matrix = np.zeros((self.side, source_size))
            output_indices = np.arange(self.side)
            matrix[output_indices, lower] = 1 - weight
            matrix[output_indices, upper] += weight
            self._poolings[source_size, grid_size] = matrix.reshape(
                grid_size, -1, source_size
            ).mean(axis=1)
        return self._poolings[source_size, grid_size]


def to_channels_first(pixels: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Return a channels-first floating-point copy of a height x width x 3 image."""
    return pixels.transpose(2, 0, 1).astype(dtype, order="C")


def _resize_axis(planes: np.ndarray, side: int, axis: int) -> np.ndarray:
    if planes.shape[axis] == side:
        return planes
    if MIN_BANDED_FACTOR * planes.shape[axis] <= side:
        return _enlarge_by_bands(planes, side, axis)
    if planes.shape[axis] < side:
        return _enlarge_by_lines(planes, side, axis)
    lower, upper, weight = interpolation_taps(planes.shape[axis], side)
    resized = planes.take(lower, axis)
    delta = planes.take(upper, axis)
    delta -= resized
    delta *= weight.astype(planes.dtype).reshape((side, 1) if axis == 1 else side)
    resized += delta
    return resized


def _enlarge_by_lines(planes: np.ndarray, side: int, axis: int) -> np.ndarray:
    """Upsample as ``weight * delta + pixel`` by copying whole lines, one plane at a time. Suits small scale factors."""
    lines = np.ascontiguousarray(planes.swapaxes(1, axis))
    lower, _, weight = interpolation_taps(lines.shape[1], side)
    weight = weight.astype(planes.dtype)[:, None]
    enlarged = np.empty((len(lines), side, lines.shape[2]), planes.dtype)
    deltas = np.zeros_like(lines[0])
    for pixels, plane in zip(lines, enlarged, strict=True):
        np.subtract(pixels[1:], pixels[:-1], out=deltas[:-1])
        deltas.take(lower, 0, plane, mode="clip")
        plane *= weight
        plane += pixels.take(lower, 0)
    return np.ascontiguousarray(enlarged.swapaxes(1, axis))


def _enlarge_by_bands(planes: np.ndarray, side: int, axis: int) -> np.ndarray:
    """Upsample as ``weight * delta + pixel`` with one batched matrix multiplication that writes the result in one pass."""
    lines = (
        planes if axis == 1 else planes.reshape(1, -1, planes.shape[2]).swapaxes(1, 2)
    )
    terms = np.zeros((len(lines), 2 * lines.shape[1], lines.shape[2]), planes.dtype)
    terms[:, 1::2] = lines
    np.subtract(lines[:, 1:], lines[:, :-1], out=terms[:, :-2:2])
    term_indices, coefficients = _get_band_matrices(lines.shape[1], side, planes.dtype)
    if axis == 1:
        enlarged = np.matmul(coefficients, terms.take(term_indices, 1)).reshape(
            len(planes), -1, planes.shape[2]
        )
        return np.ascontiguousarray(enlarged[:, :side])
    enlarged = np.empty((lines.shape[2], len(coefficients), BAND_LINES), planes.dtype)
    np.matmul(
        terms[0].take(term_indices, 0).mT, coefficients.mT, out=enlarged.swapaxes(0, 1)
    )
    return np.ascontiguousarray(enlarged.reshape(*planes.shape[:2], -1)[:, :, :side])


def _get_band_matrices(
    source_size: int, side: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's indices into the interleaved deltas and pixels, and the matrix that maps those to its outputs."""
    if (key := (source_size, side, dtype)) not in _band_cache:
        if len(_band_cache) >= MAX_BAND_CACHE_SIZE:
            _band_cache.clear()
        padded = (
            np.pad(values, (0, -side % BAND_LINES), "edge")
            for values in interpolation_taps(source_size, side)
        )
        lower, _, weight = (values.reshape(-1, BAND_LINES, 1) for values in padded)
        term_indices = 2 * lower[:, :1] + np.arange(2 * np.ptp(lower, axis=1).max() + 2)
        coefficients = weight * (term_indices == 2 * lower) + (
            term_indices == 2 * lower + 1
        )
        _band_cache[key] = np.minimum(
            term_indices[:, 0], 2 * source_size - 1
        ), coefficients.astype(dtype)
    return _band_cache[key]
