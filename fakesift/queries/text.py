"""Queries on the brands, names and descriptions of the labelled listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fakesift.functions import signals, text
from fakesift.models.bag_of_words import listing_terms
from fakesift.operators.cleaning import without_stop_words
from fakesift.operators.lookalikes import brand_counts, find_lookalikes
from fakesift.operators.partitioning import spread
from fakesift.operators.subwords import truncation_summary
from fakesift.operators.terms import TermWeights, lemma_table, term_counts
from fakesift.plans import dictionary
from fakesift.plans.catalog import Catalog
from fakesift.plans.samples import with_model_text
from fakesift.schema import CATEGORY
from fakesift.sources.scratch import materialize, new_scratch_path, store_table


def normalize_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized brand name of each listing."""
    listings = Catalog(spark, data_dir).listings("train")
    return listings.select("id", text.normalize_name("brand_name").alias("brand_clean"))


def strip_description_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags and entities from each description and count how many of each were removed."""
    return spread(Catalog(spark, data_dir).listings("train")).select(
        "id",
        text.strip_markup("description").alias("plain_text"),
        text.count_tags("description").alias("n_tags"),
        text.count_entities("description").alias("n_entities"),
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each description into words, remove stop words and count how many were dropped."""
    catalog = Catalog(spark, data_dir)
    return (
        spread(catalog.listings("train"))
        .withColumn("all_words", text.words_without_markup("description"))
        .withColumn(
            "words", without_stop_words(col("all_words"), catalog.table("stop_words"))
        )
        .selectExpr("id", "words", "size(all_words) - size(words) AS n_dropped")
    )


def corpus_lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the listings with its lemma and frequency, to show gaps in dictionary coverage."""
    catalog = Catalog(spark, data_dir)
    counts = term_counts(spread(catalog.listings("train")), text.listing_words())
    return lemma_table(
        counts, catalog.table("stop_words"), catalog.table("word_parses")
    )


def build_word_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a lemma dictionary by applying the suffix rules to each distinct word across all listings."""
    return store_table(
        dictionary.build_word_parses(Catalog(spark, data_dir)),
        new_scratch_path(spark, "word-parses"),
    )


def clean_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove markup and stop words from each name and description, then lemmatize them."""
    return _load_cleaned_listings(Catalog(spark, data_dir)).select(
        "id", "name_clean", "description_clean"
    )


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag descriptions that mention a copy, a replica, an analogue or a compatible product."""
    flags = signals.keyword_flags("description_clean")
    return (
        _load_cleaned_listings(Catalog(spark, data_dir))
        .withColumns(flags)
        .select("id", *flags)
    )


def brand_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each listing's name matches its brand."""
    brand = text.normalize_name(text.fill_missing_text("brand_name")).alias(
        "brand_clean"
    )
    names = _load_cleaned_listings(Catalog(spark, data_dir)).select(
        "id", brand, "name_clean"
    )
    return names.withColumn(
        "brand_in_name_score", signals.brand_in_name_score("brand_clean", "name_clean")
    )


def lookalike_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand names that closely resemble a more common brand, with their counterfeit counts."""
    return find_lookalikes(brand_counts(Catalog(spark, data_dir).listings("train")))


def model_input_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input text for each listing."""
    return _load_model_texts(Catalog(spark, data_dir)).select("id", "model_text")


def tokenize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each listing's text into 512 subword ids with an attention mask."""
    catalog = Catalog(spark, data_dir)
    tokenized = catalog.tokenizer.with_tokens(
        _load_model_texts(catalog), col("model_text")
    )
    return tokenized.select("id", "input_ids", "attention_mask", "n_tokens")


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize truncation, unknown tokens and padding per category."""
    catalog = Catalog(spark, data_dir)
    counts = catalog.tokenizer.piece_counts(col("model_text"))
    counts_df = _load_model_texts(catalog).select(
        text.fill_missing_text(CATEGORY).alias("category"), counts.alias("counts")
    )
    return truncation_summary(counts_df.select("category", "counts.*"), "category")


def text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean token embedding of each listing's text."""
    catalog = Catalog(spark, data_dir)
    embedding = catalog.tokenizer.mean_embedding(col("model_text"))
    return (
        _load_model_texts(catalog)
        .withColumn("embedded", embedding)
        .select("id", "embedded.*")
    )


def text_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each listing's terms. The vocabulary is saved for use on new listings."""
    catalog = Catalog(spark, data_dir)
    counts = materialize(
        term_counts(_load_cleaned_listings(catalog), listing_terms()), "terms"
    )
    weights = TermWeights.fit(
        counts, catalog.listings("train").count(), new_scratch_path(spark, "vocabulary")
    )
    return weights.transform(counts)


def _load_cleaned_listings(catalog: Catalog) -> DataFrame:
    text_columns = {"name_clean": "name_rus", "description_clean": "description"}
    return catalog.cleaner.clean(spread(catalog.listings("train")), text_columns)


def _load_model_texts(catalog: Catalog) -> DataFrame:
    return with_model_text(spread(catalog.listings("train")), catalog.cleaner)
