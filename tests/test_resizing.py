import tracemalloc

import numpy as np
import pytest

from fakesift.kernels.tensors import resize, interpolation_taps


@pytest.mark.parametrize(
    "shape", [(1, 1), (2, 7), (31, 23), (150, 383), (384, 9), (5, 500)]
)
def test_upscaling_uses_bilinear_interpolation(shape):
    expected = planes = (
        np.random.default_rng(0).integers(0, 256, (3, *shape)).astype(np.float32)
    )
    for _ in shape:
        lower, upper, weight = interpolation_taps(expected.shape[2], 384)
        expected = (
            expected[:, :, lower] * (1 - weight) + expected[:, :, upper] * weight
        ).swapaxes(1, 2)
    np.testing.assert_allclose(resize(planes, 384), expected, atol=1e-4)


def test_upscaling_allocates_only_one_full_size_array():
    tracemalloc.start()
    try:
        resized = resize(np.ones((3, 20, 30), np.float32), 384)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * resized.nbytes and (resized == 1).all()


@pytest.mark.parametrize("side", [9, 50, 200, 384])
@pytest.mark.parametrize("shape", [(1, 1), (2, 7), (8, 3)])
def test_upscaling_handles_sizes_not_divisible_by_band_size(shape, side):
    expected = planes = np.random.default_rng(0).random((3, *shape), np.float32)
    for _ in shape:
        lower, upper, weight = interpolation_taps(expected.shape[2], side)
        expected = (
            expected[:, :, lower] * (1 - weight) + expected[:, :, upper] * weight
        ).swapaxes(1, 2)
    resized = resize(planes, side)
    assert resized.flags.c_contiguous
    np.testing.assert_allclose(resized, expected, atol=1e-6)


def test_upscaling_by_small_factor_keeps_peak_memory_below_twice_output_size():
    planes = np.ones((3, 300, 384), np.float32)
    tracemalloc.start()
    try:
        resized = resize(planes, 384)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * resized.nbytes and (resized == 1).all()
