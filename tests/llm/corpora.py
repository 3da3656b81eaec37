"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

from fakesift.sources.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' intermediate and output columns, plus edge cases such as dots and mixed case.
CONFLICTING_COLUMNS = (
    "row key size shard slot part place rank digest winner group count kept copy rate position length lane node bag "
    "words spans host pattern day n_chars _salt _salts a.b Row"
).split()


def generate_text(seed, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(spark, texts):
    return create_small_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web"),
    (1, generate_text(1), "en", "web"),
    (1, generate_text(2), "en", "web"),
    (2, generate_text(1), None, None),
    (None, generate_text(3), "en", None),
    (None, generate_text(4), None, "web"),
    (3, None, "en", "web"),
    (4, "", "en", "web"),
    (5, " \t\r\n\v\f", "en", "web"),
    (6, generate_text(6, 60_000), "en", "web"),
    (-7, "Größe 😀 中文\u00a0x \x00 \x1f", "de", "books"),
    (None, None, None, None),
]


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def make_edge_case_documents(spark):
    """Build documents with nulls, duplicate rows and IDs, empty and very long texts, and conflicting column names."""
    return with_conflicting_columns(
        create_small_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )


def make_empty_corpus(spark):
    return with_conflicting_columns(create_small_df(spark, [], DOCUMENT_SCHEMA))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def capture_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
