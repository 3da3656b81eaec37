"""Slow reference implementations of PNG encoding, decoding and resizing, used to verify the vectorized ones."""

import struct
import zlib

import numpy as np

CHANNEL_MEANS = np.array([0.485, 0.456, 0.406])
CHANNEL_STDS = np.array([0.229, 0.224, 0.225])
# Tensors are float32, so their summary statistics match the float64 reference values only within this tolerance.
FLOAT32_TOLERANCE = 2e-6
CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def make_png_chunk(chunk_type: bytes, data: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _filter_predictor(
    filter_type: int, row: list[int], prev_row: list[int], offset: int, channels: int
) -> int:
    left, up_left = (
        (row[offset - channels], prev_row[offset - channels])
        if offset >= channels
        else (0, 0)
    )
    up = prev_row[offset]
    paeth = (
        min((left, up, up_left), key=lambda value: abs(left + up - up_left - value))
        if filter_type == 4
        else None
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def encode(
    samples: np.ndarray,
    colour: int = 2,
    filters=(0, 1, 2, 3, 4),
    palette: np.ndarray | None = None,
) -> bytes:
    height, width, channels = samples.shape
    data, prev_row = bytearray(), [0] * (width * channels)
    for row_index, row in enumerate(samples.reshape(height, -1).tolist()):
        filter_type = filters[row_index % len(filters)]
        data.append(filter_type)
        data.extend(
            (x - _filter_predictor(filter_type, row, prev_row, i, channels)) % 256
            for i, x in enumerate(row)
        )
        prev_row = row
    compressed = zlib.compress(bytes(data))
    chunks = [
        make_png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
        )
    ]
    chunks += [] if palette is None else [make_png_chunk(b"PLTE", palette.tobytes())]
    return PNG_SIGNATURE + b"".join(
        [
            *chunks,
            make_png_chunk(b"IDAT", compressed[:5]),
            make_png_chunk(b"IDAT", compressed[5:]),
            make_png_chunk(b"IEND"),
        ]
    )


def png_from_scanlines(
    width: int,
    height: int,
    bit_depth: int,
    colour: int,
    interlace: int,
    scanlines: bytes,
) -> bytes:
    header = make_png_chunk(
        b"IHDR",
        struct.pack(">IIBBBBB", width, height, bit_depth, colour, 0, 0, interlace),
    )
    return (
        PNG_SIGNATURE
        + header
        + make_png_chunk(b"IDAT", zlib.compress(scanlines, 1))
        + make_png_chunk(b"IEND")
    )


def make_random_photo(
    rng: np.random.Generator, height: int, width: int, colour: int = 2, **options
) -> bytes:
    samples = rng.integers(
        0, 256, (height, width, CHANNELS_BY_COLOUR_TYPE[colour]), np.uint8
    )
    palette = rng.integers(0, 256, (256, 3), np.uint8) if colour == 3 else None
    return encode(samples, colour, palette=palette, **options)


def decode(content: bytes | None) -> np.ndarray | None:
    if (
        not content
        or not content.startswith(PNG_SIGNATURE)
        or not content.endswith(make_png_chunk(b"IEND"))
    ):
        return None
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = CHANNELS_BY_COLOUR_TYPE[colour]
    rows = [[0] * (width * channels)]
    for filter_type, *row in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        for offset in range(len(row)):
            row[offset] = (
                row[offset]
                + _filter_predictor(filter_type, row, rows[-1], offset, channels)
            ) % 256
        rows.append(row)
    samples = np.array(rows[1:], np.uint8).reshape(height, width, channels)
    if colour == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 1, 2] if channels >= 3 else [0, 0, 0]]


def resize(pixels: np.ndarray, output_size: int) -> np.ndarray:
    def weights(input_size: int) -> np.ndarray:
        centres = np.clip(
            (np.arange(output_size) + 0.5) * input_size / output_size - 0.5,
            0,
            input_size - 1,
        )
        return np.maximum(1 - np.abs(centres[:, None] - np.arange(input_size)), 0)

    return (
        weights(pixels.shape[0])
        @ pixels.transpose(2, 0, 1).astype(float)
        @ weights(pixels.shape[1]).T
    )


def to_model_tensor(content: bytes | None, size: int = 384) -> np.ndarray:
    pixels = decode(content)
    planes = np.zeros((3, size, size)) if pixels is None else resize(pixels, size)
    return (planes / 255 - CHANNEL_MEANS[:, None, None]) / CHANNEL_STDS[:, None, None]


def summary(tensor: np.ndarray) -> dict:
    size = tensor.shape[1]
    return {
        "channel_means": tensor.mean(axis=(1, 2)).tolist(),
        "channel_mean_squares": (tensor**2).mean(axis=(1, 2)).tolist(),
        "probe": tensor[:, size // 4, 3 * size // 4].tolist(),
    }


def compute_grid_means(content: bytes | None) -> list[float]:
    return (
        to_model_tensor(content)
        .reshape(3, 4, 96, 4, 96)
        .mean(axis=(2, 4))
        .ravel()
        .tolist()
    )
