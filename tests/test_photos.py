import hashlib
import math
import resource
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fakesift.functions.file_names import stem
from fakesift.kernels import png
from fakesift.kernels.files import iter_files
from fakesift.operators import photos
from fakesift.operators.photo_files import (
    filter_listings_with_photos,
    filter_photos_for_listings,
)
from fakesift.plans.catalog import Catalog
from fakesift.sources.frames import create_small_df
from tests import pictures
from tests.comparing import run_sql

NO_AUGMENTATION = dict.fromkeys(
    ["crop", "holes", "jitter", "clip_limit", "contrast", "gamma", "grain"]
)


def load_listing_photos(folder: str) -> list[dict]:
    join_sql = "train_listings LEFT JOIN (FROM image_files WHERE folder = 'train') ON file_name = item_id || '.png'"
    return run_sql(
        f"SELECT id, file_name, file_bytes FROM {join_sql}", folder
    ).to_pylist()


@pytest.fixture(params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_stem_strips_last_extension(spark):
    cases = {
        "7.v2.png": "7.v2",
        "7.PNG": "7",
        "7": "7",
        ".7": ".7",
        "..7": "..7",
        ".7.png": ".7",
        "7.": "7",
    }
    cases |= {"...": "...", "a..b": "a.", "a\n.b\n": "a\n"}
    actual = (
        create_small_df(spark, [(name,) for name in cases], "name string")
        .select(stem("name"))
        .collect()
    )
    assert [row[0] for row in actual] == list(cases.values())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.integers(1, 12),
            st.sampled_from([0, 2, 3, 4, 6]),
            st.lists(st.integers(0, 4), min_size=1, max_size=4),
        ),
        max_size=6,
    )
)
def test_batch_decoding_matches_per_file_decoding(shapes):
    rng = np.random.default_rng(0)
    files = [
        pictures.make_random_photo(rng, *shape[:3], filters=shape[3])
        for shape in shapes
    ]
    for actual, content in zip(png.decode(files), files, strict=True):
        np.testing.assert_array_equal(actual, pictures.decode(content))


def test_png_round_trip_preserves_pixels(monkeypatch):
    monkeypatch.setattr(png, "CHUNK_BYTES", 500)
    levels = np.array([0, 1, 2, 255], np.uint8)
    originals = [
        np.random.default_rng(height).choice(levels, (height, 9, 3))
        for height in range(1, 20)
    ]
    for decoded, original in zip(
        png.decode(map(pictures.encode, originals)), originals, strict=True
    ):
        np.testing.assert_array_equal(decoded, original)


def test_corrupt_files_are_unreadable():
    # The corrupt files are synthetic.
    valid_png = pictures.make_random_photo(np.random.default_rng(0), 3, 3)
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    bit_flipped = [
        valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :]
        for i in range(len(valid_png))
    ]
    invalid_idat = [
        valid_png[:33]
        + pictures.make_png_chunk(b"IDAT", data)
        + pictures.make_png_chunk(b"IEND")
        for data in (
            zlib.compress(bytes(29)),
            zlib.compress(bytes([5] * 30)),
            zlib.compress(bytes(30))[:-4],
            b"junk",
        )
    ]
    invalid_palette_index = pictures.encode(
        np.full((1, 1, 1), 2, np.uint8), 3, palette=np.zeros((2, 3), np.uint8)
    )
    assert all(
        pixels is None
        for pixels in png.decode(
            [None, *truncated, *bit_flipped, *invalid_idat, invalid_palette_index]
        )
    )


def test_rgb_pixels_and_image_tensor_match_reference(spark, odd_dir):
    columns = {"pixels": photos.rgb_pixels(), "tensor": photos.image_tensor()}
    table = Catalog(spark, odd_dir).photos("train").withColumns(columns).toArrow()
    for content, pixels, tensor in zip(
        table["file_bytes"].to_pylist(), table["pixels"], table["tensor"], strict=True
    ):
        decoded = pictures.decode(content)
        assert pixels["pixels"].as_py() == (
            bytes(384 * 384 * 3) if decoded is None else decoded.tobytes()
        )
        np.testing.assert_allclose(
            tensor.values.to_numpy(),
            pictures.to_model_tensor(content).ravel(),
            atol=1e-5,
        )


def test_unreferenced_photos_are_not_decoded(spark):
    def fail_on_decode(files: pa.Array) -> pa.Array:
        if files.null_count < len(files):
            raise ValueError("a photo was opened")
        return pa.array([{"image_ok": False}] * len(files))

    files = create_small_df(
        spark, [("1.png", b"unused")], "file_name string, file_bytes binary"
    )
    listings = spark.range(2, 4).selectExpr("id", "id AS item_id")
    metadata_df = photos.describe_photos(
        listings, files, photos.PhotoDescriptor("image_ok boolean", fail_on_decode)
    )
    assert [row.status for row in metadata_df.collect()] == ["missing"] * 2


@pytest.mark.slow
def test_decodes_huge_photo_but_rejects_header_larger_than_data():
    size = 11_600
    (pixels,) = png.decode(
        [
            pictures.png_from_scanlines(
                size, size, 8, 0, 0, (b"\0" + b"\x07" * size) * size
            )
        ]
    )
    assert pixels.shape == (size, size, 3) and (pixels[-1] == 7).all()
    assert list(
        png.decode(
            [pictures.png_from_scanlines(2**31 - 1, 2**31 - 1, 8, 6, 0, bytes(9))]
        )
    ) == [None]


def test_reads_photos_directly_from_folder(spark, tmp_path):
    (tmp_path / "1.png").write_bytes(
        pictures.make_random_photo(np.random.default_rng(0), 4, 5)
    )
    (tmp_path / "2.jpg").write_bytes(b"x")
    (tmp_path / "3 +%.png").write_bytes(b"x")
    for empty_file_name in ("4.png", "_0.png", ".0", "a:b"):
        (tmp_path / empty_file_name).touch()
    files = Catalog(spark, train_photos=str(tmp_path)).photos("train")
    listings = filter_listings_with_photos(
        spark.range(5).selectExpr("id", "id AS item_id"), files
    )
    metadata_df = photos.describe_photos(listings, files, photos.pixel_digest())
    expected = {(1, "ok", 5), (2, "missing", 384), (4, "unreadable", 384)}
    assert {
        (row.id, row.status, row.width) for row in metadata_df.collect()
    } == expected
    assert {row.file_name for row in files.collect()} == {
        path.name for path in tmp_path.iterdir()
    }


def test_folder_listing_uses_bounded_memory(tmp_path):
    (tmp_path / "inner").mkdir()
    for i in range(5_000):
        (tmp_path / f"{i}.png").touch()
    tracemalloc.start()
    try:
        n_files = sum(1 for _ in iter_files(str(tmp_path)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_files == 5_000 and peak_bytes < 50_000


@pytest.mark.usefixtures("either_size")
def test_filters_photos_by_listing_item_ids(spark, odd_dir):
    listings = create_small_df(spark, zip([7, 7, -1, 20, 23, 16]), "item_id bigint")
    actual = filter_photos_for_listings(
        listings, Catalog(spark, odd_dir).photos("test")
    ).collect()
    assert sorted(row.file_name for row in actual) == ["-1.png", "16.png", "7.png"]


def test_missing_photo_folder_keeps_all_listings_unless_strict(spark, tmp_path, caplog):
    files = Catalog(spark, train_photos=f"{tmp_path}/absent").photos("train")
    listings = spark.range(5).selectExpr("id", "id AS item_id")
    assert filter_listings_with_photos(listings, files).count() == 5
    assert "absent or empty" in caplog.text
    with pytest.raises(FileNotFoundError):
        filter_listings_with_photos(listings, files, strict=True)


def make_box(top: int, left: int, height: int, width: int) -> dict:
    return {"top": top, "left": left, "height": height, "width": width}
