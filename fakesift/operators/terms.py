"""Corpus statistics: word frequencies with their lemmas, and TF-IDF weights."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, sort_array

from fakesift.operators.cleaning import select_top_lemmas
from fakesift.operators.partitioning import lookup
from fakesift.sources import storage
from fakesift.sources.scratch import store_table


def term_counts(df: DataFrame, words: Column, key: str = "id") -> DataFrame:
    """Return one row per ``key`` and distinct ``term`` in ``words``, with the term frequency ``tf``.

    Words are sorted and run-length encoded within each row, so counting needs no shuffle.
    """
    run_starts = "filter(transform(words, (word, i) -> IF(word = get(words, i - 1), -1, i)), i -> i >= 0)"
    runs = "transform(starts, (start, i) -> (words[start], bigint(coalesce(get(starts, i + 1), size(words)) - start)))"
    return (
        df.select(key, sort_array(words).alias("words"))
        .withColumn("starts", expr(run_starts))
        .select(key, expr(f"inline({runs}) AS (term, tf)"))
    )


def lemma_table(
    counts: DataFrame, stop_words: DataFrame, word_parses: DataFrame
) -> DataFrame:
    """Return the lemma and frequencies of each distinct word from :func:`term_counts`, excluding stop words.

    Counts are aggregated first, so both joins process each word only once.
    """
    totals = counts.groupBy(expr("term AS token")).agg(
        expr("sum(tf) AS occurrences"), expr("count(*) AS n_listings")
    )
    return (
        totals.join(stop_words.selectExpr("word AS token"), "token", "left_anti")
        .join(select_top_lemmas(word_parses), "token", "left")
        .withColumns(
            {"lemma": coalesce("lemma", "token"), "in_dictionary": isnotnull("lemma")}
        )
        .select("token", "lemma", "in_dictionary", "occurrences", "n_listings")
    )


@dataclass(frozen=True)
class TermWeights:
    """Per-term document frequencies (``df``), stored as a table because the vocabulary grows with the corpus."""

    frequencies: DataFrame
    n_documents: int

    @classmethod
    def fit(cls, counts: DataFrame, n_documents: int, path: str) -> "TermWeights":
        """Fit on the output of :func:`term_counts` and save to ``path``. ``n_documents`` includes empty documents."""
        store_table(
            counts.groupBy("term").agg(expr("count(*) AS df")), f"{path}/frequencies"
        )
        storage.write_json(
            counts.sparkSession, f"{path}/corpus.json", {"n_documents": n_documents}
        )
        return cls.load(counts.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermWeights":
        """Load the vocabulary saved at ``path``."""
        n_documents = storage.read_json(spark, f"{path}/corpus.json")["n_documents"]
        return cls(
            spark.read.schema("term string, df bigint").parquet(f"{path}/frequencies"),
            n_documents,
        )

    def transform(self, counts: DataFrame, key: str = "id") -> DataFrame:
        """Add the document frequency ``df`` (0 for unseen terms) and the smoothed TF-IDF ``weight``."""
        joined = lookup(counts, self.frequencies, "term", spread_by=key).fillna(
            0, ["df"]
        )
        return joined.select(
            key,
            "term",
            "tf",
            "df",
            expr(f"tf * ln({self.n_documents + 1}L / (df + 1)) AS weight"),
        )
