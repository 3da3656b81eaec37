"""The listing columns, their roles, and the declared schemas of all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

LABEL = "resolution"
CATEGORY = "commercial_type_name4"
PRICE = "price_discounted"
ID_COLUMNS = ("id", "item_id", "seller_id")
TEXT_COLUMNS = ("name_rus", "brand_name", "description", CATEGORY)

# Placeholder for a null brand, category or description.
MISSING_TEXT = "__MISSING__"


def _add_period_suffixes(*metrics: str) -> list[str]:
    return [f"{metric}{days}" for metric in metrics for days in (7, 30, 90)]


# The numeric listing columns, in schema order.
MEASURE_COLUMNS = (
    *(f"rating_{stars}_count" for stars in range(1, 6)),
    *(f"{content}_published_count" for content in ("comments", "photos", "videos")),
    PRICE,
    "item_time_alive",
    *_add_period_suffixes(
        "item_count_fake_returns", "item_count_sales", "item_count_returns"
    ),
    *_add_period_suffixes(
        "gmv_total", "exemplar_accepted_count_total", "order_accepted_count_total"
    ),
    *_add_period_suffixes(
        "exemplar_returned_count_total", "exemplar_returned_value_total"
    ),
    "item_variety_count",
    "item_available_count",
    "seller_time_alive",
)

LISTING_TYPES = {
    **dict.fromkeys(ID_COLUMNS, "bigint"),
    LABEL: "int",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
}
UNLABELLED_TYPES = {
    name: dtype for name, dtype in LISTING_TYPES.items() if name != LABEL
}


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


TABLE_SCHEMAS = {
    "listing_updates": f"update_id bigint, updated_at timestamp, {to_ddl(UNLABELLED_TYPES)}",
    "listing_files": "file_name string, received_at timestamp, csv_text string",
    "image_files": "file_name string, folder string, modified_at timestamp, file_bytes binary",
    "stop_words": "word string, lang string",
    "word_parses": "token string, parse_rank int, lemma string",
    "subword_vocab": "piece string, token_id bigint, embedding array<float>",
    "head_weights": "unit_id bigint, weights array<float>, bias double, out_weight double",
    "suffix_rules": "ending string, replacement string, min_stem int, frequency bigint",
    "pretrained_encoders": "encoder string, width int, onnx_bytes binary",
    "training_runs": (
        "run_id bigint, started_at timestamp, epochs int, batch_size int, learning_rate double, "
        "weight_decay double, logging_step int, monitor string, save_topk int, early_stop int"
    ),
    "batch_metrics": (
        "run_id bigint, epoch int, phase string, step bigint, metric string, metric_value double, "
        "n bigint, logged_at timestamp"
    ),
    "run_predictions": "run_id bigint, id bigint, batch_no bigint, resolution int, logit double, scored_at timestamp",
}


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of ``columns``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the id columns and the label."""
    return [
        name for name in get_numeric_columns(df) if name not in (*ID_COLUMNS, LABEL)
    ]
