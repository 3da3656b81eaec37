"""Loaders for non-tabular language resources: stop words and tokenizer vocabularies."""

import json

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from fakesift.schema import TABLE_SCHEMAS
from fakesift.sources import storage
from fakesift.sources.frames import create_small_df

VOCABULARY_EXTENSIONS = (".txt", ".json")
_LANGUAGES = {"ru": "russian", "en": "english"}


def load_default_stop_words(spark: SparkSession) -> DataFrame:
    """Load the Russian and English stop words that ship with Spark."""
    rows = [
        (word, code)
        for code, name in _LANGUAGES.items()
        for word in StopWordsRemover.loadDefaultStopWords(name)
    ]
    return create_small_df(spark, rows, TABLE_SCHEMAS["stop_words"])


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """``piece`` and ``token_id`` from a pretrained model's ``vocab.txt`` or WordPiece ``tokenizer.json``."""
    text = storage.read_bytes(spark, path).decode()
    if path.endswith(".json"):
        model = json.loads(text)["model"]
        if model.get("type", "WordPiece") != "WordPiece":
            raise ValueError(
                f"{path} holds a {model['type']} tokenizer, not a WordPiece one"
            )
        token_ids = model["vocab"]
    else:
        token_ids = {
            line.rstrip("\r"): index
            for index, line in enumerate(text.removesuffix("\n").split("\n"))
        }
    return create_small_df(spark, token_ids.items(), "piece string, token_id bigint")
