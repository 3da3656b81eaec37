from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from fakesift.sources import increments, storage
from fakesift.sources.csv_files import write_csv
from fakesift.sources.frames import collect_if_small, collect_small_table
from fakesift.sources.increments import Increments
from fakesift.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    store_table,
)


def make_totals_table(spark, path, **layout):
    def sum_by_key(df):
        return df.groupBy("key").agg(expr("sum(n) AS n"))

    return Increments(spark, str(path), "key int, n bigint", sum_by_key, **layout)


def make_single_row_df(spark, n):
    return spark.sql(f"SELECT 1 AS key, {n}L AS n")


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = f"{tmp_path}/new/state.json"
    for value in ({"long": "я" * 99}, {"x": 0.1 + 0.2}):
        storage.write_json(spark, path, value)
        assert storage.read_json(spark, path) == value
    assert [file.name for file in (tmp_path / "new").glob("[!.]*")] == ["state.json"]
    with pytest.raises(FileNotFoundError):
        storage.read_bytes(spark, f"{tmp_path}/absent")


def test_scratch_scope_removes_only_its_own_directories(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths and unscoped_df.count() == 3


def test_release_preserves_preexisting_path(spark, tmp_path):
    owned_paths = storage.OwnedPaths(spark)
    owned_paths.release(owned_paths.claim(str(tmp_path)))
    assert tmp_path.exists()


@pytest.mark.parametrize("write", [store_table, write_csv])
def test_write_overwrites_only_previous_output(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(1).coalesce(1), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 1
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_local_mode_defaults_to_per_process_scratch_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    first, second = (
        Path(new_scratch_path(session, "table").removeprefix("file://"))
        for _ in range(2)
    )
    assert first != second and first.parent == second.parent and first.parent.is_dir()


def test_collect_enforces_row_limit(spark):
    assert (
        collect_if_small(spark.range(5), 5).num_rows == 5
        and collect_if_small(spark.range(6), 5) is None
    )
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_small_table(spark.range(6), 5, "the table")


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = make_totals_table(spark, tmp_path / "table")
    assert table.read().collect() == []
    for batch_id, n in [(0, 1), (1, 10), (1, 10)]:
        table.write(make_single_row_df(spark, n), batch_id)
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "1 AS key", "if(id < 3, 100, raise_error('lost')) AS n"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        replace(table, fold=None).write(failing_df, 2)
    assert table.read().first().n == 11 and table.read(before=1).first().n == 1


@pytest.mark.parametrize("only_appends", [False, True])
def test_compaction_preserves_totals_and_allows_last_batch_replay(
    spark, tmp_path, only_appends
):
    def get_total(df):
        return sum(row.n for row in df.collect())

    table = make_totals_table(spark, tmp_path / "table")
    table = replace(table, fold=None) if only_appends else table
    for batch_id in range(4):
        table.write(make_single_row_df(spark, 2**batch_id), batch_id)
    compacted = table.compact(f"{tmp_path}/compacted")
    compacted.write(make_single_row_df(spark, 8), 3)
    assert (
        get_total(compacted.read()) == get_total(table.read()) == 15
        and get_total(compacted.read(before=3)) == 7
    )
    assert {batch_dir.name for batch_dir in tmp_path.glob("compacted/batch=*")} == {
        "batch=2",
        "batch=3",
    }
    with pytest.raises(FileExistsError):
        table.compact(table.path)


@pytest.mark.parametrize("keys_in_filter", [0, 10])
def test_read_keys_prunes_buckets_after_bucket_count_change(
    spark, tmp_path, monkeypatch, keys_in_filter
):
    monkeypatch.setattr(increments, "MAX_KEYS_IN_FILTER", keys_in_filter)
    for batch_id, n_buckets in enumerate([3, 8]):
        table = make_totals_table(
            spark, tmp_path, bucket_key="key", n_buckets=n_buckets
        )
        table.write(spark.range(200).selectExpr("int(id) AS key", "id AS n"), batch_id)
    assert table.read().count() == 200
    target_bucket = (
        spark.read.parquet(f"{tmp_path}/batch=1").filter("key = 7").first().bucket
    )
    other_bucket_files = list(
        tmp_path.glob(f"batch=1/*/bucket=[!{target_bucket}]/part-*")
    )
    for path in other_bucket_files:
        path.write_text("made unreadable for this test")
    assert len(other_bucket_files) == 7 and table.read_keys(
        spark.sql("SELECT 7 AS key")
    ).collect() == [(7, 14)]
