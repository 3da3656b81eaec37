import sys

from fakesift.functions.text import normalize_name
from fakesift.operators.cleaning import TextCleaner
from fakesift.sources.frames import create_small_df
from tests.physical import get_physical_plan


def test_cleaner_matches_spark_lowercasing_without_lower_in_plan(spark):
    uppercase_letters = [
        letter
        for letter in map(chr, range(sys.maxunicode + 1))
        if letter != letter.lower()
    ]
    # The last value is deliberately invalid UTF-8.
    contents = [
        *(f"A{letter}я {letter}".encode() for letter in uppercase_letters),
        b"AB\xffCD \xd0",
    ]
    df = (
        create_small_df(spark, zip(contents), "content binary")
        .selectExpr("string(content) AS text")
        .repartition(1)
    )
    cleaned_df = TextCleaner(create_small_df(spark, [("the",)], "word string")).clean(
        df, {"cleaned": "text"}
    )
    assert "lower(" not in get_physical_plan(cleaned_df)
    actual, expected = zip(
        *cleaned_df.select("cleaned", normalize_name("text")).collect(), strict=True
    )
    assert actual == expected and len(actual) == len(contents)
