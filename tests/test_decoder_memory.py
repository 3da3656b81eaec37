import numpy as np

from fakesift.kernels import png
from tests import pictures


def test_decodes_large_batch_of_small_photos_lazily():
    photo = pictures.make_random_photo(np.random.default_rng(0), 2, 3)
    files = iter([photo] * 10_000)
    np.testing.assert_array_equal(next(png.decode(files)), pictures.decode(photo))
    assert len(list(files)) >= 8_000
