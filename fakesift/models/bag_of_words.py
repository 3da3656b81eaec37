"""A bag-of-words classifier that uses only a listing's cleaned name and description."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, concat_ws

from fakesift.functions.text import split_cleaned
from fakesift.models.linear import build_logistic_regression, report_convergence
from fakesift.operators.terms import TermWeights, term_counts
from fakesift.sources.scratch import materialize

# Feature hashing keeps the model size fixed without dropping any terms.
NUM_HASH_FEATURES = 1 << 18
L2_PENALTY = 0.0003
TOLERANCE = 1e-4


def listing_terms(
    name: str = "name_clean", description: str = "description_clean"
) -> Column:
    """Tokenize the concatenation of the cleaned name and description."""
    return split_cleaned(concat_ws(" ", name, description))


@dataclass(frozen=True)
class TextModel:
    """A logistic regression on hashed TF-IDF vectors, with the full training vocabulary stored as a table."""

    vocabulary: TermWeights
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        path: str,
        penalty: float = L2_PENALTY,
        n_features: int = NUM_HASH_FEATURES,
    ) -> "TextModel":
        """Fit on rows of ``id``, ``terms`` and label, save to ``path``, and return the reloaded model.

        If no row has any terms, the model predicts the base rate.
        """
        n_rows = examples.count()
        if not n_rows:
            raise ValueError("there are no rows to train on")
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="counts",
                numFeatures=n_features,
                binary=True,
            ),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="normalized"),
        ]
        vectorizer = Pipeline(stages=stages).fit(examples)
        # Each iteration sends a dense gradient to the driver, so drop unused hash buckets, whose weights would stay 0.
        active_indices = [
            i for i, doc_freq in enumerate(vectorizer.stages[1].docFreq) if doc_freq
        ]
        slicer = VectorSlicer(
            inputCol="normalized", outputCol="features", indices=active_indices or [0]
        )
        classifier = build_logistic_regression(penalty, TOLERANCE).fit(
            slicer.transform(vectorizer.transform(examples))
        )
        report_convergence(classifier)
        pipeline = PipelineModel([*vectorizer.stages, slicer, classifier])
        pipeline.save(f"{path}/pipeline")
        TermWeights.fit(
            term_counts(examples, col("terms")), n_rows, f"{path}/vocabulary"
        )
        return cls.load(examples.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        """Load the model saved at ``path``."""
        return cls(
            TermWeights.load(spark, f"{path}/vocabulary"),
            PipelineModel.load(f"{path}/pipeline"),
        )

    def probabilities(self, listings: DataFrame) -> DataFrame:
        """Score listings, replacing ``terms`` with the counterfeit ``probability``. ``id`` must be unique.

        Out-of-vocabulary terms are dropped, since hash collisions would give them another term's weight.
        """
        in_vocab = self.vocabulary.transform(
            materialize(term_counts(listings, col("terms")), "terms")
        ).filter("df > 0")
        passthrough = listings.drop("terms")
        with_terms = passthrough.join(
            in_vocab.groupBy("id").agg(collect_list("term").alias("terms")),
            "id",
            "left",
        )
        scored = self.pipeline.transform(
            with_terms.withColumn("terms", coalesce("terms", array()))
        )
        return scored.select(
            *passthrough.columns, vector_to_array("probability")[1].alias("probability")
        )
