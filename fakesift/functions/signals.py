"""Hand-crafted counterfeit detection features computed from a single listing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    exists,
    expr,
    length,
    levenshtein,
    lit,
    size,
    try_divide,
    when,
)

from fakesift.functions.text import split_cleaned

# Lemmas that sellers use to disclose that a product is not the original, keyed by flag column name.
KEYWORDS = {
    "has_copy": "копия",
    "has_replica": "реплика",
    "has_analog": "аналог",
    "has_compatible": "совместимый",
}

# Maximum edit distance at which a word counts as a misspelling of the brand.
MAX_BRAND_EDITS = 2


def keyword_flags(
    cleaned_text: Column | str, keywords: Mapping[str, str] = KEYWORDS
) -> dict[str, Column]:
    """Return a flag per keyword: 1 if it is a substring of the cleaned text, even inside a word, else 0."""
    return {
        flag: _contains_keyword(cleaned_text, keyword).cast("int")
        for flag, keyword in keywords.items()
    }


def brand_in_name_score(brand: Column | str, name: Column | str) -> Column:
    """Match the cleaned brand against the cleaned name: 1 substring, 0.5 fuzzy match, 0 no match, -1 empty brand."""
    # With a threshold, levenshtein exits early and returns -1 for any larger distance.
    has_fuzzy_match = exists(
        split_cleaned(name), lambda word: levenshtein(brand, word, MAX_BRAND_EDITS) >= 0
    )
    return (
        when(length(brand) == 0, -1.0)
        .when(contains(name, brand), 1.0)
        .when(has_fuzzy_match, 0.5)
        .otherwise(0.0)
    )


def name_lengths(name: Column | str) -> dict[str, Column]:
    """Return the character and word counts of a cleaned name."""
    return {"name_len": length(name), "name_word_count": size(split_cleaned(name))}


def presence_flags() -> dict[str, Column]:
    """Flag whether a listing has ratings, a brand, and counterfeit-related returns in the last 90 days."""
    return {
        "has_ratings": expr("int(nanvl(rating_1_count, NULL) IS NOT NULL)"),
        "has_brand": expr("int(brand_name IS NOT NULL)"),
        "has_fake_returns": expr("IF(nanvl(item_count_fake_returns90, 0) > 0, 1, 0)"),
    }


def price_ratio(price: Column | str, category_median: Column) -> Column:
    """Return ``price / (category_median + 1)``, or null if the divisor is 0 or null."""
    return try_divide(price, category_median + 1)


def _contains_keyword(text: Column | str, keyword: str) -> Column:
    # Substring search checks every position where the first byte matches, and most Cyrillic letters share their UTF-8
    # lead byte. Prefilter from the second byte, which is more selective.
    text_bytes = (col(text) if isinstance(text, str) else text).cast("binary")
    return contains(text_bytes, lit(keyword.encode()[1:])) & contains(
        text, lit(keyword)
    )
