from fakesift.operators.partitioning import (
    MAX_PASS_BYTES,
    get_core_count,
    get_iterative_task_count,
)


def test_iterative_task_count_is_balanced_across_cores(spark):
    df = spark.range(1)
    n_cores = get_core_count(df)
    assert get_iterative_task_count(df, 100, 8, min_task_rows=100) == 1
    assert get_iterative_task_count(df, n_cores, MAX_PASS_BYTES) == n_cores
    assert get_iterative_task_count(df, n_cores + 1, MAX_PASS_BYTES) == 2 * n_cores
