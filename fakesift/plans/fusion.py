"""Classifier input: the concatenation of each listing's tabular features, text vector and image vector."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat

from fakesift.models.config import DEFAULT_CONFIG, MODALITIES, TrainingConfig
from fakesift.models.encoders import ImageEncoder, TextEncoder
from fakesift.operators import photos
from fakesift.operators.features import pack_columns
from fakesift.plans.catalog import Catalog
from fakesift.plans.embedding_cache import EmbeddingCache
from fakesift.plans.preprocessing import TABULAR_FEATURES


class FeatureFusion:
    """Concatenates the configured modalities into one vector. Tabular columns default to ``TABULAR_FEATURES``.

    Unless pretrained encoders are configured, text is encoded as its mean token embedding and photos as grid means.
    With a ``cache`` or a configured ``embedding_store``, stored embeddings are reused and only new inputs are encoded.
    ``positions`` maps each modality to its index range in the fused vector of length ``width``.
    """

    def __init__(
        self,
        catalog: Catalog,
        config: TrainingConfig = DEFAULT_CONFIG,
        cache: EmbeddingCache | None = None,
    ):
        self.config = config = config.resolved(TABULAR_FEATURES)
        self.positions: dict[str, range] = {}
        self.width = 0
        self.text_encoder = self.image_encoder = None
        self._cache = cache or (
            config.embedding_store
            and EmbeddingCache(catalog.spark, config.embedding_store)
        )
        if "tabular" in config.modalities:
            self._reserve("tabular", len(config.tabular))
        if "text" in config.modalities:
            self.text_encoder = TextEncoder(
                catalog.tokenizer, catalog.encoder(config.text_encoder)
            )
            self._reserve("text", self.text_encoder.width)
        if "image" in config.modalities:
            self.image_encoder = ImageEncoder(
                catalog.encoder(config.image_encoder), config.recipe
            )
            self._reserve("image", self.image_encoder.width)

    @property
    def encoders(self) -> list[TextEncoder | ImageEncoder]:
        """The encoders for the configured modalities."""
        return [
            encoder for encoder in (self.text_encoder, self.image_encoder) if encoder
        ]

    @property
    def n_singles(self) -> int:
        """The number of trailing values from pretrained encoders, which are exactly representable as float32."""
        trailing = takewhile(
            lambda encoder: getattr(self.config, f"{encoder.modality}_encoder"),
            reversed(self.encoders),
        )
        return sum(encoder.width for encoder in trailing)

    def transform(
        self,
        features: DataFrame,
        files: DataFrame,
        *keep_cols: str,
        items: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``keep_cols`` and the fused ``features`` vector, which has no missing values.

        Pass the ``items`` required by :func:`describe_photos` unless the feature table is materialized. With cached
        embeddings, ``keep_cols`` may also include ``text_run`` and ``image_run``.
        """
        columns = [
            name
            for name in dict.fromkeys(["id", "item_id", *keep_cols])
            if name in features.columns
        ]
        if "tabular" in self.positions:
            columns.append(tabular_vector(features, self.config))
        if self._cache:
            text_cols = (
                [self.config.roles.text().alias("text")] if self.text_encoder else []
            )
            df = features.select(*columns, *text_cols)
            df = self._cache.with_vectors(
                df, files, self.text_encoder, self.image_encoder, items
            )
        else:
            # Transformer embeddings are larger than the raw text, so encode the text after the photo join.
            defer_text_encoding = self.text_encoder and self.config.text_encoder
            if defer_text_encoding:
                columns.append(self.config.roles.text().alias("_text"))
            elif self.text_encoder:
                columns.append(
                    self.text_encoder.encode(self.config.roles.text()).alias(
                        "text_vector"
                    )
                )
            df = features.select(*columns)
            if self.image_encoder:
                df = photos.describe_photos(
                    df, files, self.image_encoder.description, items
                )
            if defer_text_encoding:
                df = df.withColumn(
                    "text_vector", self.text_encoder.encode(col("_text"))
                )
        return df.select(*keep_cols, fused_vector(self.config))

    def _reserve(self, modality: str, width: int) -> None:
        self.positions[modality] = range(self.width, self.width + width)
        self.width += width


def tabular_vector(features: DataFrame, config: TrainingConfig) -> Column:
    """Pack the configured tabular columns into ``tabular_vector``, filling missing values with 0."""
    return pack_columns(features, config.tabular, "double", 0.0).alias("tabular_vector")


def fused_vector(config: TrainingConfig) -> Column:
    """Concatenate the ``<modality>_vector`` columns of the configured modalities into ``features``."""
    vector_cols = [
        f"{modality}_vector" for modality in MODALITIES if modality in config.modalities
    ]
    return concat(*vector_cols).alias("features")
