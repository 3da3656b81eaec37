"""Tests that embeddings, the widest columns, are shuffled as little as possible."""

import pytest

from fakesift.operators import partitioning
from fakesift.operators.photos import describe_photos, grid_features
from fakesift.plans.catalog import Catalog
from tests.comparing import index_by_key
from tests.physical import get_exchange_schemas


def test_shuffles_photos_instead_of_larger_feature_vectors(spark, odd_dir, request):
    catalog = Catalog(spark, odd_dir)
    args = (
        catalog.listings("train").select("id", "item_id"),
        catalog.photos("train"),
        grid_features(cells=32),
    )
    broadcast_df = describe_photos(*args)
    expected = index_by_key(broadcast_df)
    request.getfixturevalue("as_if_huge")
    shuffled_df = describe_photos(*args)
    assert not any(
        "image_vector" in schema for schema in get_exchange_schemas(shuffled_df)
    )
    assert (
        shuffled_df.columns == broadcast_df.columns
        and index_by_key(shuffled_df) == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_approximate_semi_join_keeps_all_matches_without_shuffling_embeddings(spark):
    df = spark.range(5_000).selectExpr(
        "id", "unhex(md5(string(id))) AS key", "array(id) AS embedding"
    )
    filtered_df = partitioning.approximate_semi_join(
        df, df.filter("id % 10 = 0"), "key"
    )
    assert not any(
        "embedding" in schema for schema in get_exchange_schemas(filtered_df)
    )
    ids = [row.id for row in filtered_df.collect()]
    assert set(ids) >= set(range(0, 5_000, 10)) and len(ids) == len(set(ids)) < 510
