import re

import pytest

from fakesift.operators import photos
from fakesift.plans.catalog import Catalog
from fakesift.plans.embeddings import embed_photos
from tests.physical import get_physical_plan


@pytest.mark.usefixtures("as_if_huge")
def test_photo_partition_count_rounds_up_to_multiple_of_cores(
    spark, small_dir, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(photos, "task_count", lambda *_: 2 * n_cores + 1)
    plan = get_physical_plan(embed_photos(Catalog(spark, small_dir)))
    assert set(
        re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)
    ) == {str(3 * n_cores)}
