"""Build the morphological dictionary by lemmatizing each distinct word once, with suffix rules or a custom analyser."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    explode,
    expr,
    isnull,
    length,
    posexplode_outer,
    row_number,
)

from fakesift.functions.text import listing_words
from fakesift.operators.partitioning import spread
from fakesift.plans.catalog import Catalog

# Maps a word to its candidate lemmas, most likely first.
Analyser = Callable[[str], Iterable[str]]


def build_word_parses(
    catalog: Catalog, analyser_factory: Callable[[], Analyser] | None = None
) -> DataFrame:
    """Build a ``word_parses`` table for all words in the labelled and unlabelled listings, excluding stop words.

    ``analyser_factory`` is called once per task, so it may load a large model. If omitted, the catalog's
    ``suffix_rules`` are applied. A word with no lemma maps to itself, with ``by_rule`` set to false.
    """
    train, test = (
        spread(catalog.listings(split)).select(explode(listing_words()))
        for split in ("train", "test")
    )
    tokens = train.union(test).toDF("token").distinct()
    tokens = tokens.join(
        catalog.stop_words.selectExpr("word AS token"), "token", "left_anti"
    )
    if analyser_factory:
        parses = _lemmatize_tokens(tokens, analyser_factory)
    else:
        parses = apply_suffix_rules(tokens, catalog.table("suffix_rules"))
    return parses.selectExpr(
        "token",
        "nvl(parse_rank, 0) AS parse_rank",
        "nvl(lemma, token) AS lemma",
        "lemma IS NOT NULL AS by_rule",
    )


def apply_suffix_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct ``lemma`` values per ``token``, ranked by ``parse_rank``, or a null lemma if no rule matches.

    A rule replaces ``ending`` with ``replacement`` if the stem has at least ``min_stem`` characters. Candidates rank by
    longest suffix, then highest ``frequency``, then lemma. Each word is joined only to the rules for its own suffixes.
    """
    max_suffix_length = rules.agg(F.max(length("ending"))).first()[0] or 1
    suffixes = f"transform(sequence(1, least(length(token), {max_suffix_length})), n -> right(token, n))"
    stem = "left(token, length(token) - length(ending))"
    sort_key = "(-length(ending), frequency IS NULL, ~frequency)"
    lemmas = (
        tokens.withColumn("ending", explode(expr(suffixes)))
        .join(rules, "ending", "left")
        .groupBy(
            "token",
            expr(
                f"if(length({stem}) >= min_stem, {stem} || replacement, NULL) AS lemma"
            ),
        )
        .agg(expr(f"min({sort_key}) AS preference"))
    )
    rank = (
        row_number().over(
            Window.partitionBy("token").orderBy(isnull("lemma"), "preference", "lemma")
        )
        - 1
    )
    return (
        lemmas.withColumn("parse_rank", rank)
        .filter("lemma IS NOT NULL OR parse_rank = 0")
        .drop("preference")
    )


def _lemmatize_tokens(
    tokens: DataFrame, analyser_factory: Callable[[], Analyser]
) -> DataFrame:
    @arrow_udf("array<string>")
    def lemmatize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyse = analyser_factory()
        for words in batches:
            yield pa.array(
                [list(analyse(word)) for word in words.to_pylist()],
                pa.list_(pa.string()),
            )

    lemmas = array_distinct(lemmatize("token"))
    return tokens.select("token", posexplode_outer(lemmas).alias("parse_rank", "lemma"))
