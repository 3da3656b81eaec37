"""Text cleaning for listings: strip markup, tokenize, remove stop words and lemmatize."""

from collections.abc import Callable, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    sha2,
    unhex,
)

from fakesift.functions.text import (
    WORD_DELIMITER_PATTERN,
    strip_markup,
    words_without_markup,
)
from fakesift.kernels.words import replace_words
from fakesift.operators.partitioning import lookup, materialize_for_size_estimate
from fakesift.sources.frames import collect_if_small, collect_small_table
from fakesift.sources.scratch import store_table

# Broadcast threshold for the dictionary, about 50 MB. Larger dictionaries fall back to a join.
MAX_BROADCAST_ENTRIES = 1_000_000
MAX_STOP_WORDS = 100_000


def without_stop_words(words: Column, stop_words: DataFrame) -> Column:
    """Remove the ``stop_words`` of all languages from ``words``, preserving order and duplicates."""
    stoplist = collect_small_table(
        stop_words.select("word"), MAX_STOP_WORDS, "the stop word list"
    )["word"].to_pylist()
    return F.filter(words, lambda word: ~word.isin(sorted(set(stoplist))))


def select_top_lemmas(word_parses: DataFrame) -> DataFrame:
    """Select the ``lemma`` with the lowest ``parse_rank`` for each ``token``."""
    return word_parses.groupBy("token").agg(expr("min_by(lemma, parse_rank) AS lemma"))


class TextCleaner:
    """Cleans text columns with a stop word list and, optionally, a morphological dictionary.

    Both are merged into one dictionary in which a stop word's top-ranked parse is the empty lemma. Stop words are
    therefore matched before lemmatization, and a lemma that happens to be a stop word is kept.
    """

    def __init__(self, stop_words: DataFrame, word_parses: DataFrame | None = None):
        self._parses = stop_words.selectExpr(
            "word AS token", "double('-inf') AS parse_rank", "'' AS lemma"
        )
        if word_parses is not None:
            self._parses = self._parses.unionByName(
                word_parses.select("token", "parse_rank", "lemma")
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextCleaner":
        """Load the cleaner saved at ``path``."""
        parses = spark.read.parquet(path)
        return cls(
            parses.filter("lemma = ''").selectExpr("token AS word"),
            parses.filter("lemma != ''"),
        )

    def save(self, path: str) -> None:
        """Save the stop words and the dictionary as one table."""
        store_table(self._parses, path)

    def clean(self, df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
        """Add cleaned text columns, given a mapping of output name to source text. Nulls become empty strings.

        A dictionary small enough to broadcast is applied to Arrow batches without a shuffle. Arrow is used because
        Spark's native map lookup is a linear search. A larger dictionary is joined to the exploded tokens.
        """
        lemmatize = self._broadcast_lookup
        if lemmatize is not None:
            stripped = {
                name: make_valid_utf8(strip_markup(text))
                for name, text in columns.items()
            }
            return df.withColumns(
                {name: lemmatize(text) for name, text in stripped.items()}
            )
        cleaned = keyed = df.withColumns(
            {f"_digest_{name}": _digest(text) for name, text in columns.items()}
        )
        for name, text in columns.items():
            texts = materialize_for_size_estimate(
                self._clean_by_join(df, text).toDF(f"_digest_{name}", "_cleaned")
            )
            cleaned = lookup(
                cleaned,
                texts,
                f"_digest_{name}",
                counts=keyed.groupBy(f"_digest_{name}").count(),
            )
            cleaned = cleaned.withColumn(name, expr("coalesce(_cleaned, '')")).drop(
                "_cleaned", f"_digest_{name}"
            )
        return cleaned

    @cached_property
    def _broadcast_lookup(self) -> Callable[[Column], Column] | None:
        """A UDF that lemmatizes plain text, or ``None`` if the dictionary is too large to broadcast."""
        parses = collect_if_small(self._parses, MAX_BROADCAST_ENTRIES)
        if parses is None:
            top_lemmas = select_top_lemmas(self._parses).withColumn(
                "parse_rank", lit(0)
            )
            parses = collect_if_small(top_lemmas, MAX_BROADCAST_ENTRIES)
        if parses is None:
            return None
        parses = parses.sort_by("parse_rank")
        entries = (parses["token"].combine_chunks(), parses["lemma"].combine_chunks())
        broadcast_entries = self._parses.sparkSession.sparkContext.broadcast(entries)

        @arrow_udf("string")
        def lemmatize(texts: pa.Array) -> pa.Array:
            return replace_words(
                texts, WORD_DELIMITER_PATTERN, *broadcast_entries.value
            )

        return lemmatize

    def _clean_by_join(self, df: DataFrame, text: Column | str) -> DataFrame:
        """Return the digest and cleaned form of each distinct text. Group size is bounded by one text's length."""
        texts = df.select(text).toDF("text").distinct()
        tokens = texts.select(
            _digest("text").alias("digest"),
            posexplode(words_without_markup("text")).alias("position", "token"),
        )
        joined = lookup(
            tokens, select_top_lemmas(self._parses), "token", spread_by="digest"
        )
        lemmas = joined.selectExpr(
            "digest", "position", "coalesce(lemma, token) AS word"
        ).filter("word != ''")
        return lemmas.groupBy("digest").agg(
            expr("array_join(sort_array(collect_list((position, word))).word, ' ')")
        )


def _digest(text: Column | str) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))
