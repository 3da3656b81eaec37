"""Encode listing texts and photos with pretrained models, and incrementally refresh the stored embeddings.

An encoder is identified by its ONNX file or by its row in the catalog's ``pretrained_encoders`` table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, sha2, struct, unhex

from fakesift.models.pretrained import first_token_state, pooled_image_features
from fakesift.operators.partitioning import spread
from fakesift.operators.photos import describe_photos
from fakesift.operators.versions import newest_versions
from fakesift.plans.catalog import Catalog
from fakesift.plans.samples import with_model_text
from fakesift.sources.scratch import materialize, store_table

_STORED_COLUMNS = (
    "id",
    "item_id",
    "image_ok",
    "text_embedding",
    "image_embedding",
    "text_refreshed",
    "image_refreshed",
)
# Source metadata stored with each row for change detection during a refresh.
PROVENANCE_COLUMNS = ("tokens_digest", "updated_at", "update_id")


def embed_texts(
    catalog: Catalog, encoder: str = "text", side: str = "train"
) -> DataFrame:
    """Return each listing's ``id`` and ``embedding``, the first-token hidden state of its cleaned, tokenized text."""
    embedding = first_token_state(
        catalog.encoder(encoder), col("token_ids"), catalog.tokenizer.padding_id
    )
    return _tokenize_listings(catalog, catalog.listings(side)).select(
        "id", embedding.alias("embedding")
    )


def embed_photos(
    catalog: Catalog, encoder: str = "image", side: str = "train"
) -> DataFrame:
    """Return ``id``, ``image_ok`` and ``embedding``, the model's pooled output, computed once per photo file."""
    descriptor = pooled_image_features(catalog.encoder(encoder))
    encoded = describe_photos(
        catalog.listings(side).select("id", "item_id"), catalog.photos(side), descriptor
    )
    return encoded.selectExpr("id", "image_ok", "image_vector AS embedding")


class EmbeddingStore:
    """Text and image embeddings of each unlabelled listing's latest version. Fails fast if an encoder is missing."""

    def __init__(
        self, catalog: Catalog, text_encoder: str = "text", image_encoder: str = "image"
    ):
        self._catalog = catalog
        self._text = first_token_state(
            catalog.encoder(text_encoder),
            col("token_ids"),
            catalog.tokenizer.padding_id,
        )
        self._photo = pooled_image_features(catalog.encoder(image_encoder))

    def build(self, listings: DataFrame, path: str) -> DataFrame:
        """Encode all ``listings`` and overwrite the store at ``path``. These rows count as older than any update."""
        unversioned = listings.selectExpr(
            "*", "timestamp(NULL) AS updated_at", "bigint(NULL) AS update_id"
        )
        inputs = materialize(self._inputs(unversioned), "inputs")
        flagged = inputs.selectExpr(
            "*", "true AS text_refreshed", "true AS image_refreshed"
        )
        encoded = self._with_photos(flagged).withColumn("text_embedding", self._text)
        return store_table(encoded.select(*_STORED_COLUMNS, *PROVENANCE_COLUMNS), path)

    def refresh(self, previous_path: str, updates: DataFrame, path: str) -> DataFrame:
        """Read the store at ``previous_path``, upsert ``updates`` (possibly late or duplicated) and overwrite ``path``.

        Text is re-encoded only if its token ids changed, and a photo only if the listing's ``item_id`` changed.
        """
        stored = self._catalog.spark.read.parquet(previous_path)
        previous = stored.select(
            "id", struct("item_id", *PROVENANCE_COLUMNS).alias("old")
        )
        latest_updates = self._inputs(
            materialize(newest_versions(updates), "edits")
        ).join(previous, "id", "left")
        is_newer = (
            "old IS NULL OR (updated_at, update_id) > (old.updated_at, old.update_id)"
        )
        changes = latest_updates.filter(is_newer).selectExpr(
            "* EXCEPT (old)",
            "NOT tokens_digest <=> old.tokens_digest AS text_refreshed",
            "NOT item_id <=> old.item_id AS image_refreshed",
        )
        changes = materialize(changes, "changes")
        texts = spread(changes.filter("text_refreshed")).select(
            "id", self._text.alias("text_embedding")
        )
        items = changes.filter("image_refreshed").select("id", "item_id")
        upserts = changes.join(texts, "id", "left").join(
            self._with_photos(items).drop("item_id"), "id", "left"
        )

        existing = stored.withColumns(
            dict.fromkeys(["text_refreshed", "image_refreshed"], lit(False))
        )
        joined = existing.alias("old").join(upserts.alias("new"), "id", "full")
        merge_exprs = [
            f"coalesce(new.{name}, old.{name}) AS {name}"
            for name in (*_STORED_COLUMNS[1:], *PROVENANCE_COLUMNS)
        ]
        return store_table(joined.selectExpr("id", *merge_exprs), path)

    def _inputs(self, versions: DataFrame) -> DataFrame:
        digest = unhex(sha2(array_join("token_ids", ","), 256))
        tokenized = _tokenize_listings(self._catalog, versions).withColumn(
            "tokens_digest", digest
        )
        return tokenized.select("id", "item_id", "token_ids", *PROVENANCE_COLUMNS)

    def _with_photos(self, df: DataFrame) -> DataFrame:
        encoded = describe_photos(df, self._catalog.photos("test"), self._photo)
        return encoded.withColumnRenamed("image_vector", "image_embedding")


def _tokenize_listings(catalog: Catalog, listings: DataFrame) -> DataFrame:
    with_text = with_model_text(spread(listings), catalog.cleaner)
    return with_text.withColumn(
        "token_ids", catalog.tokenizer.unpadded_ids(col("model_text"))
    )
