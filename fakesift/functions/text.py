"""Markup removal, word tokenization and construction of the model's input text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from fakesift.schema import MISSING_TEXT

# Patterns for HTML tags, entities and words. Letters outside the Russian and English alphabets act as delimiters.
TAG_PATTERN = "<[^>]+>"
ENTITY_PATTERN = "&[a-zA-Z0-9#]+;"
ALPHABET = "a-zа-яё0-9"
WORD_PATTERN = f"[{ALPHABET}]+"
WORD_DELIMITER_PATTERN = f"[^{ALPHABET}]+"

# The model's input is "<description> [SEP] <name>", and it was trained with "nan" in place of empty text.
SEPARATOR = " [SEP] "
EMPTY_TEXT = "nan"


def fill_missing_text(text: Column | str) -> Column:
    """Replace null text with the missing-value sentinel."""
    return coalesce(text, lit(MISSING_TEXT))


def strip_markup(text: Column | str) -> Column:
    """Replace every tag and entity with one space, leaving the rest unchanged. Null becomes the empty string."""
    untagged = _strip_tags(text)
    return when(
        contains(text, lit("&")), regexp_replace(untagged, ENTITY_PATTERN, " ")
    ).otherwise(untagged)


def count_tags(text: Column | str) -> Column:
    """Count the tags that :func:`strip_markup` replaces."""
    prefix, _ = _split_after_last_tag(text)
    return zeroifnull(regexp_count(prefix, lit(TAG_PATTERN)))


def count_entities(text: Column | str) -> Column:
    """Count the entities that :func:`strip_markup` replaces, which excludes those inside tags."""
    return when(
        contains(text, lit("&")), regexp_count(_strip_tags(text), lit(ENTITY_PATTERN))
    ).otherwise(0)


def words(text: Column | str, word: str = WORD_PATTERN) -> Column:
    """Tokenize plain text into lower-cased words, in order. Null becomes an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(word), 0)


def words_without_markup(text: Column | str) -> Column:
    """Strip any HTML and tokenize the text into lower-cased words."""
    return words(strip_markup(text))


def listing_words() -> Column:
    """Concatenate the lower-cased words of a raw listing's name and description."""
    return concat(words_without_markup("name_rus"), words_without_markup("description"))


def normalize_name(text: Column | str, word: str = WORD_PATTERN) -> Column:
    """Normalize a brand or similar name to its lower-cased words, joined by single spaces."""
    return array_join(words(text, word), " ")


def split_cleaned(text: Column | str) -> Column:
    """Split already cleaned text into words. Unlike with plain ``split``, the empty string becomes an empty array."""
    return array_remove(split(text, " "), "")


def build_model_text(*texts: Column | str, empty_text: str = EMPTY_TEXT) -> Column:
    """Join cleaned texts into a single input string for the tokenizer."""
    return concat_ws(
        SEPARATOR, *[coalesce(nullif(text, lit("")), lit(empty_text)) for text in texts]
    )


def _strip_tags(text: Column | str) -> Column:
    # Most texts contain no markup, and checking for one character is far cheaper than running a regex.
    prefix, suffix = _split_after_last_tag(text)
    untagged = concat(regexp_replace(prefix, TAG_PATTERN, " "), suffix)
    return when(contains(text, lit(">")), untagged).otherwise(coalesce(text, lit("")))


def _split_after_last_tag(text: Column | str) -> tuple[Column, Column]:
    # No tag can start after the last ">". Running the regex there takes quadratic time on a text full of "<".
    text_bytes = (col(text) if isinstance(text, str) else text).cast("binary")
    suffix = substring_index(text, ">", -1)
    return (
        substring(text_bytes, 1, octet_length(text) - octet_length(suffix)).cast(
            "string"
        ),
        suffix,
    )
