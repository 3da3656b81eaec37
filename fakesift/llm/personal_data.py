"""Detect personal data (PII) with pattern matching and a semi-Markov conditional random field.

Patterns with validation checks detect plain email and IP addresses, card numbers and international phone numbers. The
model covers what they miss: any entity kinds in its training data, such as obfuscated addresses, local phone numbers,
names and keys. It scores each candidate segment as a whole from its shape, checksums and context words, and dynamic
programming selects boundaries and kinds jointly. Every span of up to twelve tokens in the text is a candidate. Digits,
at signs and cues such as titles are features, and a candidate is pruned only when a bound on its score proves that it
cannot be part of the best segmentation.
"""

import io
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    length,
    transform,
    xxhash64,
)

from fakesift.llm.kernels.patterns import PATTERN_KINDS, find_pattern_spans
from fakesift.llm.kernels.semi_crf import SpanModel
from fakesift.llm.rows import restore_columns, stash_columns, text_or_empty
from fakesift.operators.partitioning import spread
from fakesift.sources import storage
from fakesift.sources.frames import ddl_to_arrow_schema

SPAN_FIELDS = "kind string, start int, end int, by_pattern boolean"

_TEXTS_PER_BATCH = 512


def fit_span_model(
    training_data: DataFrame,
    max_passages: int = 4_000,
    max_chars: int = 1_000,
    epochs: int = 3,
) -> SpanModel:
    """Fit a model on rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` in code points.

    Training uses a hash-based sample of up to ``max_passages`` rows with at most ``max_chars`` characters. Null spans
    mean that a text has no entities; null texts and incomplete spans are ignored. If no entities are annotated, the
    model predicts no spans.
    """
    valid_spans_sql = (
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end)"
    )
    spans_sql = f"transform({valid_spans_sql}, span -> (span.kind, span.start, span.end)) AS spans"
    passages = training_data.selectExpr("text", spans_sql).filter(
        length("text") <= max_chars
    )
    sample = passages.orderBy(xxhash64("text", "spans")).limit(max_passages).collect()
    return SpanModel.fit(
        [row.text for row in sample], [row.spans or [] for row in sample], epochs
    )


def save_span_model(spark: SparkSession, model: SpanModel, path: str) -> None:
    """Save a model as a single compressed NumPy archive."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, kinds=model.kinds, weights=model.weights, transitions=model.transitions
    )
    storage.write_bytes(spark, path, buffer.getvalue())


def load_span_model(spark: SparkSession, path: str) -> SpanModel:
    """Load the model saved at ``path``."""
    archive = np.load(io.BytesIO(storage.read_bytes(spark, path)))
    return SpanModel(
        tuple(archive["kinds"].tolist()), archive["weights"], archive["transitions"]
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add the PII ``spans`` of the full text to every row, including duplicates, overwriting any column of that name.

    Spans have the schema :data:`SPAN_FIELDS`, with code point offsets and an exclusive end. They are sorted by kind
    (pattern kinds first) and then by start. All ``by_pattern`` spans are kept, and model predictions are added only
    if they overlap none of them. A null or empty text has no spans, and empty input produces empty output. Texts are
    processed map-side; very long ones use overlapping windows that give the same spans in bounded memory. The model
    has a fixed size.
    """
    span_type = pa.struct(ddl_to_arrow_schema(SPAN_FIELDS))
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys(PATTERN_KINDS + model.kinds))
    }

    def merge_spans(text: str, model_spans: list[tuple[str, int, int]]) -> list[tuple]:
        spans = [(*span, True) for span in find_pattern_spans(text)]
        if model_spans:
            pattern_mask = np.zeros(len(text), bool)
            for _, start, end, _ in spans:
                pattern_mask[start:end] = True
            spans += [
                (kind, start, end, False)
                for kind, start, end in model_spans
                if not pattern_mask[start:end].any()
            ]
        return sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))

    @arrow_udf(f"array<struct<{SPAN_FIELDS}>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batched(
                (text.as_py().decode(errors="replace") for text in batch),
                _TEXTS_PER_BATCH,
            ):
                yield pa.array(
                    list(map(merge_spans, texts, model.find(texts))),
                    pa.list_(span_type),
                )

    return restore_columns(
        stash_columns(
            spread(docs), spans=find_spans(text_or_empty(text_column).cast("binary"))
        ),
        "spans",
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
