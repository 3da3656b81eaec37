"""Row-by-row reference implementation of fused features and head logits, using DuckDB and directly decoded photos."""

import numpy as np

from fakesift.plans.preprocessing import TABULAR_FEATURES
from fakesift.queries import text_sql
from tests import pictures
from tests.comparing import index_by_key, run_sql


def compute_fused_features(
    data_dir: str, feature_sql: str, listings_sql: str, split: str
) -> dict[int, list[float]]:
    texts = index_by_key(
        run_sql(
            text_sql.TEXT_VECTORS.replace("train_listings", listings_sql), data_dir
        ).to_pylist()
    )
    images = index_by_key(
        run_sql(f"FROM image_files WHERE folder = '{split}'", data_dir).to_pylist(),
        "file_name",
    )
    return {
        row["id"]: [row[name] or 0.0 for name in TABULAR_FEATURES]
        + texts[row["id"]]["text_vector"]
        + pictures.compute_grid_means(
            images.get(f"{row['item_id']}.png", {}).get("file_bytes")
        )
        for row in run_sql(feature_sql, data_dir).to_pylist()
    }


def compute_head_logits(
    data_dir: str, features: dict[int, list[float]]
) -> dict[int, float]:
    head_params = run_sql("FROM head_weights", data_dir).to_pydict()
    weights, bias, out_weight = (
        np.array(head_params[name]) for name in ("weights", "bias", "out_weight")
    )
    return {
        key: float(out_weight @ np.maximum(weights @ vector + bias, 0))
        for key, vector in features.items()
    }


def logit_to_prediction(logit: float) -> dict:
    return {
        "logit": logit,
        "probability": float(np.exp(-np.logaddexp(0, -logit))),
        "is_counterfeit": int(logit > 0),
    }
