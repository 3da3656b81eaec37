"""Decode batches of PNG files to RGB. Spark's built-in image source only reads paths, not a binary column."""

import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from fakesift.kernels.arrays import lengths_to_offsets

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# The None, Sub and Up scanline filters, mapped to the axis along which a cumulative sum reverses each.
CUMSUM_AXIS_BY_FILTER = {0: None, 1: 1, 2: 0}
# Limits on the decoded pixel bytes and the number of files buffered at once.
CHUNK_BYTES = 16 << 20
FILES_PER_CHUNK = 2_000


class _FilteredImage(NamedTuple):
    filters: bytes
    samples: np.ndarray
    palette: np.ndarray | None


def decode(files: Iterable[bytes | None]) -> Iterator[np.ndarray | None]:
    """Yield a height x width x 3 uint8 array per file, or ``None`` if it is not a valid 8-bit, non-interlaced PNG."""
    batch = []
    n_bytes = 0
    predictor_table = _prediction_table()
    for content in files:
        try:
            batch.append(_inflate(content or b""))
            n_bytes += batch[-1].samples.size
        except (ValueError, KeyError, struct.error, zlib.error):
            batch.append(None)
        if n_bytes >= CHUNK_BYTES or len(batch) >= FILES_PER_CHUNK:
            yield from _reconstruct_images(batch, predictor_table)
            batch, n_bytes = [], 0
    yield from _reconstruct_images(batch, predictor_table)


def _inflate(content: bytes) -> _FilteredImage:
    if not content.startswith(SIGNATURE) or content[12:16] != b"IHDR":
        raise ValueError("not a PNG file")
    chunks, offset = {}, len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks.setdefault(chunk_type, []).append(content[offset + 8 : end])
        offset = end + 4

    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"][0]
    )
    if (
        bit_depth != 8
        or colour_type not in CHANNELS
        or any(methods)
        or not width * height
    ):
        raise ValueError("damaged or unusual header")
    stride = 1 + width * CHANNELS[colour_type]
    inflater = zlib.decompressobj()
    data = inflater.decompress(
        b"".join(chunks[b"IDAT"]), min(height * stride + 1, sys.maxsize)
    )
    filters = data[::stride]
    if not inflater.eof or len(data) != height * stride or max(filters) > 4:
        raise ValueError("damaged pixel data")
    samples = np.ndarray(
        (height, width, CHANNELS[colour_type]),
        np.uint8,
        data,
        1,
        (stride, CHANNELS[colour_type], 1),
    )
    palette = (
        np.frombuffer(chunks[b"PLTE"][0], np.uint8).reshape(-1, 3)
        if colour_type == 3
        else None
    )
    return _FilteredImage(filters, samples, palette)


def _reconstruct_images(
    batch: list[_FilteredImage | None], predictor_table: np.ndarray
) -> list[np.ndarray | None]:
    """Reverse the scanline filters and convert each image to RGB.

    An image with the same simple filter on every row needs at most a cumulative sum. Others are grouped by size.
    """
    images = [None] * len(batch)
    indices_by_size = defaultdict(list)
    for index, image in enumerate(batch):
        if image is None:
            continue
        height, width, _ = image.samples.shape
        if (
            filter_type := image.filters[0]
        ) in CUMSUM_AXIS_BY_FILTER and image.filters.count(filter_type) == height:
            samples = (
                np.add.accumulate(
                    image.samples, CUMSUM_AXIS_BY_FILTER[filter_type], np.uint8
                )
                if filter_type
                else image.samples.copy()
            )
            images[index] = _to_rgb(samples, image.palette)
        else:
            indices_by_size[height.bit_length(), width.bit_length()].append(index)
    for indices in indices_by_size.values():
        for index, samples in zip(
            indices,
            _unfilter([batch[index] for index in indices], predictor_table),
            strict=True,
        ):
            images[index] = _to_rgb(samples, batch[index].palette)
    return images


def _prediction_table() -> np.ndarray:
    """Build a lookup table of each filter's predictor by left and upper neighbour, relative to the upper-left one."""
    deltas = np.arange(-255, 256, dtype=np.int16)
    left, up = np.meshgrid(deltas, deltas, indexing="ij")
    dist_left = abs(up)
    dist_up = abs(left)
    dist_upper_left = abs(left + up)
    paeth = np.where(
        dist_left <= np.minimum(dist_up, dist_upper_left),
        left,
        up * (dist_up <= dist_upper_left),
    )
    return np.stack([0 * left, left, up, (left + up) >> 1, paeth]).astype(np.uint8)


def _unfilter(
    images: list[_FilteredImage], predictor_table: np.ndarray
) -> list[np.ndarray]:
    """Reverse the scanline filters of many images at once, with one vector lane per channel of each image.

    A pixel depends only on its left, upper and upper-left neighbours, so each step reconstructs a whole anti-diagonal.
    """
    shapes = np.array([image.samples.shape for image in images])
    height, width = shapes[:, :2].max(axis=0).tolist()
    *lane_offsets, n_lanes = lengths_to_offsets(shapes[:, 2]).tolist()
    # With one padding column, the pixels of an anti-diagonal have a stride of exactly ``width``.
    canvas = np.zeros((height, width + 1, n_lanes), np.uint8)
    filters = np.zeros((height, n_lanes), np.int32)
    views = []
    for image, (rows, columns, channels), lane in zip(
        images, shapes.tolist(), lane_offsets, strict=True
    ):
        views.append(canvas[:rows, :columns, lane : lane + channels])
        views[-1][:] = image.samples
        filters[:rows, lane : lane + channels] = np.frombuffer(image.filters, np.uint8)[
            :, None
        ]

    pixels = canvas.reshape(-1, n_lanes)
    n_deltas = predictor_table.shape[2]
    base_indices = (filters * n_deltas + 255) * n_deltas + 255
    is_filtered = (filters > 0).astype(np.uint8)
    prev_diagonal, prev2_diagonal = np.zeros((2, height + 1, n_lanes), np.int32)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        left = prev_diagonal[top + 1 : bottom + 1]
        up = prev_diagonal[top:bottom]
        upper_left = prev2_diagonal[top:bottom]
        decoded = predictor_table.take(
            base_indices[top:bottom]
            + (left - upper_left) * n_deltas
            + (up - upper_left)
        )
        decoded += upper_left.astype(np.uint8) * is_filtered[top:bottom]
        diagonal_view = pixels[
            diagonal + top * width : diagonal + bottom * width : width
        ]
        decoded += diagonal_view
        diagonal_view[:] = prev2_diagonal[top + 1 : bottom + 1] = decoded
        prev_diagonal, prev2_diagonal = prev2_diagonal, prev_diagonal
    return views


def _to_rgb(samples: np.ndarray, palette: np.ndarray | None) -> np.ndarray | None:
    if palette is not None:
        return palette[samples[:, :, 0]] if samples.max() < len(palette) else None
    return (
        samples[:, :, :3]
        if samples.shape[2] >= 3
        else samples[:, :, :1].repeat(3, axis=2)
    )
