from fakesift.llm import sieve


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_matches = sieve.split_by_bloom_filter(
        spark.range(30_000), spark.range(0, 30_000, 10), "id"
    )
    assert non_matches.filter("id % 10 = 0").isEmpty() and non_matches.columns == ["id"]
    assert 3_000 <= candidates.count() == 30_000 - non_matches.count() < 3_300


def test_all_rows_pass_when_keys_exceed_filter_capacity(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORDS", 2)
    candidates, non_matches = sieve.split_by_bloom_filter(
        spark.range(1_000), spark.range(100), "id"
    )
    assert (candidates.count(), non_matches.count()) == (1_000, 0)
