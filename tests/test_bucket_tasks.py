from fakesift.plans.photo_ingestion import ingest_photos
from fakesift.sources.photo_folders import PhotoFolders


def test_small_buckets_share_tasks_and_write_one_file_each(spark, tmp_path):
    (tmp_path / "train").mkdir()
    for item_id in range(300):
        (tmp_path / "train" / f"{item_id}.png").write_bytes(b"%d" % item_id)
    files_df = ingest_photos(
        PhotoFolders(spark, {"train": f"{tmp_path}/train"}),
        f"{tmp_path}/store",
        n_buckets=18,
    )
    assert {row.item_id: bytes(row.file_bytes) for row in files_df.collect()} == {
        n: b"%d" % n for n in range(300)
    }
    task_ids = [path.name.split("-")[1] for path in (tmp_path / "store").glob("part-*")]
    assert (
        len(task_ids) == 18
        and len(set(task_ids)) == spark.sparkContext.defaultParallelism
    )
