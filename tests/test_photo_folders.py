"""Tests for photo folder listing, bucketed ingestion and streaming ingestion. All files are synthetic."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from fakesift import cli
from fakesift.operators import partitioning, photos
from fakesift.operators.photo_files import filter_listings_with_photos
from fakesift.plans.catalog import DATASET_SPLITS, Catalog
from fakesift.plans.photo_ingestion import bucket_photos, ingest_photos, photo_inventory
from fakesift.queries import photos_sql
from fakesift.sources import folder_listing
from fakesift.sources.photo_folders import PhotoFolders
from fakesift.streaming.photos import PhotoArrivals
from tests import odd_market, pictures
from tests.comparing import assert_matches_sql, index_by_key, collect_rows
from tests.physical import get_exchange_schemas, get_physical_plan

TABLES = odd_market.make_tables()
FILES = {
    (row["folder"], row["file_name"]): row["file_bytes"] or b""
    for row in TABLES["image_files"]
}
FILES |= {
    ("train", name): b"x"
    for name in ("a:b", "3 +%20.png", "Фото 😀.png", "Фото 😀.￿", "Фото 😀.😀", "x\ny")
}


class CrashingIngestJob(PhotoArrivals):
    def store(self, batch_df, batch_id):
        super().store(batch_df, batch_id)
        raise RuntimeError("stopped before the progress was saved")


def write_photo_files(root: Path, files) -> dict[str, str]:
    for folder, name in files:
        (root / folder).mkdir(exist_ok=True)
        (root / folder / name).write_bytes(FILES[folder, name])
        os.utime(root / folder / name, (len(name), len(name)))
    return {f"{split}_photos": str(root / split) for split in DATASET_SPLITS}


def n_listings(folder: str, stem: str) -> int:
    return sum(
        str(listing["item_id"]) == stem for listing in TABLES[f"{folder}_listings"]
    )


def load_photo_metadata(catalog: Catalog, split: str = "train") -> dict:
    listings = catalog.listings(split).select("id", "item_id")
    return index_by_key(
        photos.describe_photos(listings, catalog.photos(split), photos.pixel_digest())
    )


def read_partition_file_names(reader, partitions) -> list[list[str]]:
    return [
        [name for batch in reader.read(part) for name in batch["file_name"].to_pylist()]
        for part in partitions
    ]


def test_folder_listing_distributes_files_across_partitions(tmp_path):
    names = [f"{prefix}{i}" for prefix in ("", ".", "_") for i in range(400)]
    for name in names:
        (tmp_path / name).touch()
    (tmp_path / "inner").mkdir()
    reader = folder_listing.FolderListingDataSource(
        {"folders": f'{{"a": "{tmp_path}"}}', "parts": "8"}
    ).reader(None)
    partition_files = read_partition_file_names(reader, reader.partitions())
    assert (
        sorted(name for files in partition_files for name in files) == sorted(names)
        and max(map(len, partition_files)) < 250
    )


def test_stream_offsets_track_folder_and_manifest_changes(tmp_path, monkeypatch):
    write_photo_files(tmp_path, FILES)
    (tmp_path / "lists").mkdir()
    folders = f'{{"train": "{tmp_path}/train", "test": "{tmp_path}/test"}}'
    options = {"folders": folders, "manifests": f'{{"test": "{tmp_path}/lists"}}'}
    reader = folder_listing.FolderListingDataSource(options).streamReader(None)
    monkeypatch.setattr(folder_listing, "CLOCK_TICK_NS", 10**12)
    assert reader.latestOffset() != reader.latestOffset()
    monkeypatch.setattr(folder_listing, "CLOCK_TICK_NS", 0)
    (tmp_path / "lists" / "1.txt").write_text("7.png\n.25\n")
    first_offset = reader.latestOffset()
    assert reader.partitions(first_offset, reader.latestOffset()) == []
    (tmp_path / "lists" / "2.txt").write_text(
        "17.png\nabsent.png\n\n../train/7.png\n_24.png"
    )
    assert read_partition_file_names(
        reader, reader.partitions(first_offset, reader.latestOffset())
    ) == [["17.png", "_24.png"]]
    assert read_partition_file_names(
        reader, reader.partitions(reader.initialOffset(), first_offset)
    )[1:] == [["7.png", ".25"]]


def test_all_files_are_ingested_and_reported_in_inventory(
    spark, odd_dir, tmp_path, caplog
):
    paths = {
        name.removesuffix("_photos"): path
        for name, path in write_photo_files(tmp_path, FILES).items()
    }
    files = ingest_photos(
        PhotoFolders(spark, {**paths, "spare": f"{tmp_path}/absent"}),
        f"{tmp_path}/store",
    )
    source_catalog = Catalog(spark, odd_dir)
    ingested_catalog = Catalog(spark, odd_dir, image_files=f"{tmp_path}/store")
    rows = collect_rows(
        photo_inventory(
            files, {split: source_catalog.listings(split) for split in DATASET_SPLITS}
        )
    )
    assert sorted((row["folder"], row["file_name"]) for row in rows) == sorted(FILES)
    for row in rows:
        content = FILES[row["folder"], row["file_name"]]
        stem = os.path.splitext(row["file_name"])[0]
        pixels = pictures.decode(content)
        metadata = (
            [None] * 3
            if pixels is None
            else [*pixels.shape[:2], hashlib.md5(pixels.tobytes()).hexdigest()]
        )
        assert [*row.values()][2:] == [
            stem,
            len(content),
            pixels is not None,
            *metadata,
            n_listings(row["folder"], stem),
        ]
    assert (
        "absent is absent or empty" in caplog.text and "are unreadable" in caplog.text
    )
    assert load_photo_metadata(ingested_catalog) == load_photo_metadata(source_catalog)


def test_uncommon_png_formats_are_unsupported_until_decoded_by_ingestion(
    spark, tmp_path, caplog
):
    white_black_pngs = {
        "1.png": pictures.png_from_scanlines(2, 1, 1, 0, 0, b"\0\x80"),
        "2.png": pictures.png_from_scanlines(
            2, 1, 8, 2, 1, b"\0\xff\xff\xff" + bytes(4)
        ),
        "3.png": pictures.png_from_scanlines(
            2, 1, 16, 2, 0, b"\0" + b"\xff" * 6 + bytes(6)
        ),
    }
    red_png = pictures.png_from_scanlines(1, 1, 8, 2, 1, b"\0\xff\0\0")
    grey_16bit_png = pictures.png_from_scanlines(1, 1, 16, 0, 0, bytes(3))
    other_pngs = {
        "4.png": red_png,
        "5.png": grey_16bit_png,
        "6.png": red_png[:-9],
        "_1.png": red_png,
    }
    (tmp_path / "photos").mkdir()
    for name, content in (white_black_pngs | other_pngs).items():
        (tmp_path / "photos" / name).write_bytes(content)
    listings = spark.range(1, 7).selectExpr("id", "id AS item_id")

    before = load_photo_metadata(
        Catalog(spark, train_photos=f"{tmp_path}/photos").with_listings(train=listings)
    )
    assert [before[key]["status"] for key in range(1, 7)] == ["unsupported"] * 5 + [
        "unreadable"
    ]
    cli.main(
        [
            "ingest-photos",
            "--train-photos",
            f"{tmp_path}/photos",
            "--output",
            f"{tmp_path}/store",
        ]
    )
    assert "unsupported kind, first train/5.png, train/_1.png" in caplog.text
    catalog = Catalog(spark, image_files=f"{tmp_path}/store").with_listings(
        train=listings
    )
    after = load_photo_metadata(catalog)
    files = catalog.photos("train")
    assert [after[key]["status"] for key in range(1, 7)] == ["ok"] * 4 + [
        "unsupported",
        "unreadable",
    ]
    rows = index_by_key(
        files.withColumn("photo", photos.rgb_pixels(photos.decoder_input(files))),
        "file_name",
    )
    assert {
        name: row["file_bytes"] for name, row in rows.items()
    } == white_black_pngs | other_pngs
    assert [rows[name]["photo"]["pixels"] for name in white_black_pngs] == [
        b"\xff" * 3 + bytes(3)
    ] * 3
    assert rows["4.png"]["photo"]["pixels"] == b"\xff\0\0"


@pytest.mark.usefixtures("as_if_huge")
def test_bucketed_join_shuffles_photos_only_for_hot_keys(
    spark, odd_dir, tmp_path, monkeypatch
):
    cli.main(
        [
            "ingest-photos",
            "--data",
            odd_dir,
            "--buckets",
            "3",
            "--output",
            str(tmp_path),
        ]
    )
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    catalog = Catalog(spark, odd_dir, image_files=str(tmp_path))
    listings = catalog.listings("train")
    files = catalog.photos("train")
    expected = {
        row["id"]: FILES.get(("train", f"{row['item_id']}.png")) or None
        for row in TABLES["train_listings"]
    }
    skew_joined_df = photos.with_photo_bytes(listings, files)
    assert "hot-keys" in "".join(skew_joined_df.inputFiles())

    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 1_000)
    joined_df = photos.with_photo_bytes(listings, files)
    for df in (
        joined_df,
        photos.describe_photos(listings, files, photos.grid_features()),
    ):
        assert "Bucketed: true" in get_physical_plan(
            df
        ) and "file_bytes" not in "".join(get_exchange_schemas(df, "Sort"))
    assert "file_bytes" in "".join(
        get_exchange_schemas(photos.with_photo_bytes(listings, files.drop("item_id")))
    )
    for df in (joined_df, skew_joined_df):
        assert {
            key: row["file_bytes"] or None for key, row in index_by_key(df).items()
        } == expected
    with pytest.raises(ValueError, match="also the input"):
        bucket_photos(catalog.table("image_files"), str(tmp_path))


def test_stream_ingests_files_exactly_once_despite_old_mtimes_and_crashes(
    spark, odd_dir, tmp_path, caplog
):
    job_args = (
        Catalog(spark, odd_dir, **write_photo_files(tmp_path, [])),
        f"{tmp_path}/job",
        f"{tmp_path}/table",
    )
    assert PhotoArrivals(*job_args).catch_up().collect() == []
    write_photo_files(tmp_path, list(FILES)[::2])
    with pytest.raises(StreamingQueryException, match="stopped before"):
        CrashingIngestJob(*job_args).catch_up()
    write_photo_files(tmp_path, list(FILES)[1::2])
    actual = {
        (row["folder"], row["stem"]): [*row.values()][2:]
        for row in collect_rows(PhotoArrivals(*job_args).catch_up())
    }

    assert actual.keys() == {
        (folder, os.path.splitext(name)[0]) for folder, name in FILES
    }
    for (folder, stem), metadata in actual.items():
        names = sorted(
            name
            for split, name in FILES
            if (split, os.path.splitext(name)[0]) == (folder, stem)
        )
        is_ok = pictures.decode(FILES.get((folder, f"{stem}.png"))) is not None
        status = (
            "missing" if f"{stem}.png" not in names else "ok" if is_ok else "unreadable"
        )
        assert metadata == [
            names,
            sum(len(FILES[folder, name]) for name in names),
            status,
            n_listings(folder, stem),
        ]
    assert "arriving photos are unreadable" in caplog.text

    ingested_catalog = Catalog(spark, odd_dir, image_files=job_args[2])
    filtered_df = filter_listings_with_photos(
        ingested_catalog.listings("train").select("id", "item_id", "resolution"),
        ingested_catalog.photos("train"),
    )
    assert_matches_sql(filtered_df, photos_sql.LISTINGS_WITH_PHOTOS, odd_dir)
    assert load_photo_metadata(ingested_catalog, "test") == load_photo_metadata(
        Catalog(spark, odd_dir), "test"
    )
    assert (
        ingested_catalog.photos("test").agg(F.max(year("modified_at"))).first()[0]
        == 1970
    )


def test_stream_decodes_uncommon_png_formats_and_stores_them_once(spark, tmp_path):
    red_png = pictures.png_from_scanlines(1, 1, 8, 2, 1, b"\0\xff\0\0")
    contents = {
        "1.png": pictures.png_from_scanlines(2, 1, 1, 0, 0, b"\0\x80"),
        "2.png": red_png,
        "3.png": pictures.png_from_scanlines(1, 1, 8, 2, 0, b"\0\0\xff\0"),
        "4.png": pictures.png_from_scanlines(1, 1, 16, 0, 0, bytes(3)),
        "5.png": red_png[:-9],
    }
    (tmp_path / "photos").mkdir()
    for name, content in contents.items():
        (tmp_path / "photos" / name).write_bytes(content)
    listings = spark.range(1, 6).selectExpr("id", "id AS item_id")
    catalog = Catalog(spark, train_photos=f"{tmp_path}/photos").with_listings(
        train=listings
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        CrashingIngestJob(catalog, f"{tmp_path}/job", f"{tmp_path}/table").catch_up()

    stem_rows = collect_rows(
        PhotoArrivals(catalog, f"{tmp_path}/job", f"{tmp_path}/table")
        .catch_up()
        .sort("stem")
    )
    assert [row["status"] for row in stem_rows] == [
        "ok",
        "ok",
        "ok",
        "unsupported",
        "unreadable",
    ]
    assert [(*row["file_names"], row["n_bytes"]) for row in stem_rows] == [
        (name, len(contents[name])) for name in contents
    ]
    joined_df = photos.with_photo_bytes(
        listings, Catalog(spark, image_files=f"{tmp_path}/table").photos("train")
    )
    actual = index_by_key(
        joined_df.select(
            "id",
            photos.rgb_pixels(photos.decoder_input(joined_df))["pixels"].alias(
                "pixels"
            ),
        )
    )
    assert [actual[key]["pixels"] for key in (1, 2, 3)] == [
        b"\xff" * 3 + bytes(3),
        b"\xff\0\0",
        b"\0\xff\0",
    ]
