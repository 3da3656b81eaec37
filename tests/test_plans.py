"""Tests for the physical plan properties that queries need to scale to large inputs."""

import pickle
import re
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from fakesift.operators import partitioning
from fakesift.operators.narrowing import StoragePlan
from fakesift.operators.photos import describe_photos, grid_features
from fakesift.operators.scaling import Scaler
from fakesift.plans.catalog import Catalog
from fakesift.queries import classifiers, features, quality, runs, text
from fakesift.sources import scratch
from fakesift.sources.scratch import store_table
from tests.physical import get_physical_plan


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query",
    [features.epoch_batches, quality.ranking_quality, runs.running_metric_means],
)
def test_ordered_windows_over_large_groups_are_partitioned_by_slice(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    ordered_windows = [
        line for line in plan.splitlines() if "Window [" in line and "NULLS" in line
    ]
    assert ordered_windows and all("_slice" in line for line in ordered_windows)
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


def test_cleaning_and_tokenization_do_not_shuffle_multi_partition_input(
    spark, sample_dir
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        plan = get_physical_plan(text.tokenize_listings(spark, sample_dir))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert "ArrowEvalPython" in plan and not re.search("Exchange|BatchEvalPython", plan)


def test_wide_projection_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys
):
    wide_df = store_table(
        spark.range(9).selectExpr(*[f"id / {n} AS x{n}" for n in range(1, 55)]),
        str(tmp_path),
    )
    scaled_df = Scaler.fit(wide_df).transform(wide_df).drop(*wide_df.columns)
    StoragePlan.fit(scaled_df).apply(scaled_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_preserves_column_pruning(spark, odd_dir):
    scans = (
        features.price_vs_category_median(spark, odd_dir)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
    )
    scan_text = scans.mkString()
    assert "price_discounted" in scan_text and "name_rus" not in scan_text


def count_column_shuffles(node, column: str) -> int:
    """Count the shuffles that include `column` in the physical plan subtree rooted at `node`."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    shuffles_column = node.nodeName() == "Exchange" and column in list(
        node.schema().fieldNames()
    )
    return shuffles_column + sum(
        count_column_shuffles(child, column) for child in children
    )


@pytest.mark.parametrize(
    "query", [features.preprocess_train, classifiers.score_test_listings]
)
def test_without_broadcast_text_is_shuffled_twice_and_hot_key_detection_has_no_join(
    spark, odd_dir, monkeypatch, query
):
    find_hot_keys = partitioning._hot_keys
    hot_key_inputs = []
    output_dfs = []
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(partitioning, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(
        partitioning,
        "_hot_keys",
        lambda df, key: hot_key_inputs.append(df) or find_hot_keys(df, key),
    )
    monkeypatch.setattr(
        scratch,
        "store_table",
        lambda df, path: output_dfs.append(df) or store_table(df, path),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        output_dfs.append(query(spark, odd_dir))
        assert hot_key_inputs and not any(
            "Join" in get_physical_plan(df) for df in hot_key_inputs
        )
        plans = [df._jdf.queryExecution().executedPlan() for df in output_dfs]
        adaptive_plans = [
            plan.executedPlan()
            for plan in plans
            if plan.nodeName() == "AdaptiveSparkPlan"
        ]
        assert (
            sum(count_column_shuffles(plan, "description") for plan in adaptive_plans)
            == 2
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_photo_feature_broadcast_depends_on_feature_size_not_file_size(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    small_grid_plan, large_grid_plan = (
        get_physical_plan(
            describe_photos(
                catalog.listings("train"),
                catalog.photos("train"),
                grid_features(cells=cells),
            )
        )
        for cells in (4, 192)
    )
    assert re.search("BroadcastHashJoin.*LeftOuter", small_grid_plan) and not re.search(
        "BroadcastHashJoin.*LeftOuter", large_grid_plan
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    describe = grid_features().describe
    files = pa.array([b"not a photo"])
    script = "import pickle, sys; run, rows = pickle.load(sys.stdin.buffer); pickle.dump(run(rows), sys.stdout.buffer)"
    task = cloudpickle.dumps((describe, files))
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=task,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.returncode == 0, result.stderr
    assert pickle.loads(result.stdout) == describe(files)
