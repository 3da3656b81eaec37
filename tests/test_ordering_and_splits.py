import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from fakesift.operators.ordering import SLICE, Ordering, exact_medians
from fakesift.operators.partitioning import lookup
from fakesift.operators.splitting import StratifiedSplit, allocate_validation_counts
from fakesift.queries import features, features_sql
from fakesift.sources.frames import create_small_df
from tests.comparing import assert_matches_sql


def collect_validation_rows(labelled_df, **options) -> set[tuple[int, int]]:
    split_df = StratifiedSplit.fit(labelled_df, **options).transform(labelled_df)
    return {
        (row.id, row.resolution) for row in split_df.where("split = 'valid'").collect()
    }


@pytest.mark.usefixtures("either_size")
def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "hot": [rng.gauss(0, 9) for _ in range(500)],
        "tied": [1.0] * 60 + [2.0] * 60,
        "one": [-3.0],
    }
    groups |= {
        str(size): [float(rng.randint(0, 4)) for _ in range(size)]
        for size in range(2, 12)
    }
    df = create_small_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_medians(df, "key", "x").collect()) == pytest.approx(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_slices_are_balanced_for_skewed_values(spark):
    df = spark.range(700).selectExpr("IF(id < 600, 1 + id * 1e-12, exp(id - 600)) AS x")
    sliced_df = Ordering.by_value(col("x"), df).with_slices(df)
    sizes = [row[1] for row in sliced_df.groupBy(SLICE).count().collect()]
    assert len(sizes) >= 90 and max(sizes) <= 14


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    df = spark.range(300).selectExpr(
        "CASE WHEN id < 100 THEN 1 WHEN id < 250 THEN id DIV 4 END AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    actual_df = lookup(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_spreads_hot_key_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup(
            spark.range(400).selectExpr("id", "0L AS key"),
            spark.range(3).toDF("key"),
            "key",
        )
        assert (
            max(
                row[1]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 200
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_validation_counts_use_largest_remainder_method():
    assert allocate_validation_counts({0: 900, 1: 100}, 0.1) == {0: 90, 1: 10}
    assert allocate_validation_counts({0: 24, 1: 6}, 0.1) == {0: 2, 1: 1}
    assert allocate_validation_counts({0: 100}, 0.07) == {0: 7}
    assert allocate_validation_counts({}, 0.1) == {}


def test_split_is_exact_and_independent_of_partitioning(spark, request):
    labelled_df = spark.range(1003).selectExpr("id", "int(id % 10 = 0) AS resolution")
    validation_rows = collect_validation_rows(labelled_df)
    assert (
        len(validation_rows) == 101 and sum(label for _, label in validation_rows) == 10
    )
    assert 350 < statistics.mean(row_id for row_id, _ in validation_rows) < 650
    assert (
        collect_validation_rows(labelled_df.orderBy(desc("id")).repartition(7))
        == validation_rows
    )
    reseeded_rows = collect_validation_rows(labelled_df, seed=1)
    assert len(reseeded_rows) == 101 and len(reseeded_rows & validation_rows) < 30
    assert (
        collect_validation_rows(labelled_df.limit(0)) == set()
        and len(collect_validation_rows(labelled_df.limit(1))) == 1
    )
    request.getfixturevalue("as_if_huge")
    assert collect_validation_rows(labelled_df) == validation_rows


def test_listing_split_is_stratified_by_label(spark, odd_dir):
    split_pdf = features.stratified_split(spark, odd_dir).toPandas()
    assert len(split_pdf) == split_pdf.id.nunique() == 130 and set(split_pdf.split) == {
        "train",
        "valid",
    }
    validation_labels = split_pdf.resolution[split_pdf.split == "valid"]
    assert (
        len(validation_labels) == 13
        and abs(validation_labels.sum() - split_pdf.resolution.sum() / 10) <= 0.5
    )


def test_encodings_are_fitted_on_training_split_only(spark, odd_dir):
    encoded_df = features.split_then_encode(spark, odd_dir)
    validation_ids = tuple(
        row.id for row in encoded_df.where("split = 'valid'").collect()
    )
    assert len(validation_ids) == 13
    rates_sql = features_sql.encodings(
        f"(FROM train_listings WHERE id NOT IN {validation_ids})"
    )
    expected_sql = f"WITH rates AS ({rates_sql}) SELECT id, resolution, {features_sql.ENCODED} FROM train_listings"
    assert_matches_sql(encoded_df.drop("split"), expected_sql, odd_dir)


def test_batch_row_numbers_are_contiguous_in_each_epoch(spark, small_dir, request):
    def collect_batches():
        return (
            features.epoch_batches(spark, small_dir)
            .toPandas()
            .sort_values(["epoch", "id"], ignore_index=True)
        )

    batches_pdf = collect_batches()
    permutations = batches_pdf.row_no.to_numpy().reshape(11, -1)
    n = permutations.shape[1]
    assert (permutations[0] == np.arange(n)).all() and (
        np.sort(permutations) == np.arange(n)
    ).all()
    assert (batches_pdf.batch_no == batches_pdf.row_no // 64).all()
    assert np.abs(np.corrcoef(permutations) - np.eye(11)).max() < 5 / math.sqrt(n)
    request.getfixturevalue("as_if_huge")
    assert collect_batches().equals(batches_pdf)
