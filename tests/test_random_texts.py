"""Fuzz text and CSV handling against the Python standard library, using random strings of edge-case fragments."""

import csv
import io
import os.path
import random
import re

import pytest

from fakesift.functions import file_names, text
from fakesift.operators.cleaning import TextCleaner
from fakesift.sources.csv_files import (
    NULL_MARKERS,
    read_csv,
    parse_csv_records,
    write_csv,
)
from fakesift.sources.frames import create_small_df

MARKUP = [
    "<",
    ">",
    "<b>",
    "&",
    ";",
    "&amp;",
    "#",
    " ",
    "\n",
    "\t",
    "a",
    "И",
    "ё",
    "Копии",
    "İ",
    "ß",
    "7",
    "😀",
    "\xa0",
]
PUNCTUATION = [
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "a",
    "я",
    "NA",
    "#",
    "'",
    "\x00",
    "\ufeff",
    "\uffff",
    "😀",
]
NAME_PARTS = ["7", "0", "-", "+", ".", ".png", "x", " ", "\n", "9" * 18]


def generate_random_strings(
    fragments: list[str], count: int = 3000, longest: int = 12
) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def make_indexed_text_df(spark, texts: list[str]):
    return create_small_df(spark, enumerate(texts), "id int, x string")


def plain(markup: str) -> tuple[str, int, int]:
    without_tags, n_tags = re.subn(text.TAG_PATTERN, " ", markup)
    stripped, n_entities = re.subn(text.ENTITY_PATTERN, " ", without_tags)
    return stripped, n_tags, n_entities


def test_markup_stripping_and_counts_match_python_regex(spark):
    texts = generate_random_strings(MARKUP)
    actual_df = make_indexed_text_df(spark, texts).select(
        text.strip_markup("x"), text.count_tags("x"), text.count_entities("x")
    )
    assert actual_df.collect() == [plain(markup) for markup in texts]


@pytest.mark.usefixtures("either_size")
def test_text_cleaner_handles_markup_and_unicode(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *generate_random_strings(MARKUP),
        *["x".join(characters[start::50]) for start in range(50)],
    ]
    stop_words = create_small_df(spark, [("и",), ("a",)], "word string")
    word_parses = create_small_df(
        spark, [("копии", 0, "копия")], "token string, parse_rank int, lemma string"
    )
    actual = dict(
        TextCleaner(stop_words, word_parses)
        .clean(make_indexed_text_df(spark, texts), {"x": "x"})
        .collect()
    )
    for row_id, markup in enumerate(texts):
        words = [
            word
            for word in re.findall(text.WORD_PATTERN, plain(markup)[0].lower())
            if word not in ("и", "a")
        ]
        assert actual[row_id] == " ".join(
            "копия" if word == "копии" else word for word in words
        )


def test_parses_stem_and_item_id_from_file_names(spark):
    names = generate_random_strings(NAME_PARTS, longest=4)
    actual = (
        make_indexed_text_df(spark, names)
        .select(file_names.stem("x"), file_names.parse_item_id("x"))
        .collect()
    )
    for name, row in zip(names, actual, strict=True):
        stem = os.path.splitext(name)[0]
        is_id = (
            re.fullmatch("-?[0-9]+", stem)
            and str(int(stem)) == stem
            and abs(int(stem)) < 2**63
        )
        assert row == (stem, int(stem) if is_id else None)


def test_written_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    texts = generate_random_strings(PUNCTUATION, longest=5)
    df = make_indexed_text_df(spark, texts).selectExpr("id", "x", "x AS last")
    write_csv(df.coalesce(1), str(tmp_path))
    values = [None if value in NULL_MARKERS else value for value in texts]
    assert read_csv(spark, str(tmp_path), df.schema).collect() == [
        (n, x, x) for n, x in enumerate(values)
    ]
    with open(*tmp_path.glob("part-*.csv"), newline="", encoding="utf-8") as file:
        assert list(csv.reader(file))[1:] == [
            [str(n), x, x] for n, x in enumerate(texts)
        ]


def test_parses_csv_from_stdlib_writer(spark):
    texts = generate_random_strings(PUNCTUATION, longest=5)
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["first", "id", "last"], *[[x, n, x] for n, x in enumerate(texts)]]
    )
    records = parse_csv_records(
        create_small_df(
            spark, [("a.csv", buffer.getvalue())], "file_name string, csv_text string"
        )
    )
    values = [None if value in NULL_MARKERS else value for value in texts]
    assert {tuple(row.fields) for row in records.collect()} == {
        (x, str(n), x) for n, x in enumerate(values)
    }
