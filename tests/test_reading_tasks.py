import pytest

from fakesift.sources.photo_folders import PhotoFolders
from tests.physical import find_plan_nodes


@pytest.mark.parametrize(
    ("n_files", "n_bytes", "n_tasks"),
    [(0, 1, 4), (100_000, 100, 8), (1_000_000, 100, 20), (1_280, 10 << 20, 100)],
)
def test_small_files_are_packed_into_partitions_within_file_and_byte_limits(
    spark, tmp_path, n_files, n_bytes, n_tasks
):
    files_df = spark.range(n_files).selectExpr(
        "'train' AS folder", "string(id) AS file_name", f"{n_bytes}L AS n_bytes"
    )
    (exchange,) = find_plan_nodes(
        PhotoFolders(spark, {"train": str(tmp_path)}).opened(files_df), "Exchange"
    )
    assert exchange.numPartitions() == n_tasks
