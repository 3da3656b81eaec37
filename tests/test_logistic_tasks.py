from pyspark.ml.classification import LogisticRegression

from fakesift.models.linear import fit_logistic
from fakesift.operators.partitioning import get_core_count


def test_fit_coalesces_small_partitions_to_one_per_core(spark, monkeypatch):
    partition_counts = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    ids_df = spark.range(200, numPartitions=40)
    train_df = ids_df.selectExpr(
        "array(double(id % 7)) AS features", "int(id % 7 > 4) AS resolution"
    )
    (model,) = fit_logistic(train_df, 1, [(range(1), 1.0)])
    assert model.converged and model.weights[0] > 0
    assert partition_counts == [get_core_count(train_df)]
