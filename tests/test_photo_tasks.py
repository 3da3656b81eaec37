import pytest

from fakesift.operators.photos import with_photo_bytes
from fakesift.plans.catalog import Catalog
from tests.physical import get_exchange_schemas


@pytest.mark.usefixtures("as_if_huge")
def test_photo_join_keeps_full_parallelism_for_small_files(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    joined_df = with_photo_bytes(
        catalog.listings("train").select("id", "item_id"), catalog.photos("train")
    )
    assert (
        sum("file_bytes" in columns for columns in get_exchange_schemas(joined_df)) == 1
    )
    assert joined_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
