"""Configuration for a training run."""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

from fakesift.functions.chance import DEFAULT_SEED
from fakesift.operators.recipes import TRAINING_RECIPE, Recipe
from fakesift.operators.roles import DEFAULT_ROLES, ColumnRoles
from fakesift.operators.runs import METRICS, PATIENCE, PHASES
from fakesift.operators.splitting import BATCH_SIZE, VALID_SHARE

MODALITIES = ("tabular", "text", "image")
_MONITOR = re.compile(rf"(min|max) (\w+)/({'|'.join(PHASES)})")

# A resumed run may change optimizer settings. Model settings are fixed by a checkpoint's examples, weights and history.
INPUT_SETTINGS = (
    "label",
    "item",
    "texts",
    "tabular",
    "modalities",
    "text_encoder",
    "image_encoder",
    "recipe",
)
MODEL_SETTINGS = (
    "seed",
    "valid_share",
    *INPUT_SETTINGS,
    "augment",
    "hidden_units",
    "metrics",
)
OPTIMIZER_SETTINGS = ("batch_size", "steps_per_epoch")


@dataclass(frozen=True)
class TrainingConfig:
    """Input, model and optimizer settings for a training run.

    Attributes:
        label, item: the label column and the product ID column (used to look up photos) of a saved feature table.
        texts, tabular: the model's input columns, in order. ``tabular`` defaults to all scaled and encoded columns.
        text_encoder, image_encoder: pretrained encoders that replace the built-in ones, each given as an ONNX file
            path or an encoder name in ``pretrained_encoders``.
        embedding_store: a directory of cached embeddings to read and append to. Can be shared across runs.
        recipe: the photo size and normalization, and the random transforms that ``augment`` applies.
        augment: whether to re-augment training photos in every epoch. Validation photos are never augmented.
        hidden_units: the sizes of the network's hidden layers.
        steps_per_epoch: the number of full-batch optimizer steps between checkpoints.
        metrics: the metrics logged per epoch and phase in addition to the loss; see :mod:`fakesift.functions.scores`.
        monitor: the criterion for selecting the best epoch, such as ``min ece/valid``, or ``off``.
        keep_predictions: whether to store each listing's logit after every epoch.
        save_topk: the number of best checkpoints to retain. Zero or a negative value retains all of them.
        early_stop: the early stopping patience, in epochs without improvement.
    """

    seed: int = DEFAULT_SEED
    valid_share: float = VALID_SHARE
    label: str = DEFAULT_ROLES.label
    item: str = DEFAULT_ROLES.item
    texts: tuple[str, ...] = DEFAULT_ROLES.texts
    tabular: tuple[str, ...] = ()
    modalities: tuple[str, ...] = MODALITIES
    text_encoder: str = ""
    image_encoder: str = ""
    embedding_store: str = ""
    recipe: Recipe = TRAINING_RECIPE
    augment: bool = False
    hidden_units: tuple[int, ...] = (32,)
    epochs: int = 10
    steps_per_epoch: int = 6
    batch_size: int = BATCH_SIZE
    metrics: tuple[str, ...] = METRICS[1:]
    monitor: str = "min loss/valid"
    keep_predictions: bool = False
    save_topk: int = 7
    early_stop: int = PATIENCE

    def __post_init__(self):
        if self.monitor != "off" and not _MONITOR.fullmatch(self.monitor):
            raise ValueError(
                f"monitor must be 'off' or read like 'min loss/valid', not {self.monitor!r}"
            )
        if not self.modalities or not set(self.modalities) <= set(MODALITIES):
            raise ValueError(f"modalities must be some of {', '.join(MODALITIES)}")
        if self.augment and "image" not in self.modalities:
            raise ValueError("augment needs the image modality")
        if not 0 < self.valid_share < 1:
            raise ValueError("valid_share must be a proper fraction")
        if (
            min(self.epochs, self.steps_per_epoch, self.batch_size, *self.hidden_units)
            < 1
        ):
            raise ValueError(
                "epochs, steps_per_epoch, batch_size and layer sizes must be positive"
            )

    @property
    def roles(self) -> ColumnRoles:
        """The column roles defined by this configuration."""
        return ColumnRoles(
            item=self.item, label=self.label, texts=self.texts, tabular=self.tabular
        )

    @property
    def monitored(self) -> tuple[int, str, str] | None:
        """The monitor as ``(sign, metric, phase)``, or ``None`` if off. The sign is 1 for min and -1 for max."""
        if match := _MONITOR.fullmatch(self.monitor):
            return 1 if match[1] == "min" else -1, match[2], match[3]
        return None

    def resolved(self, available_columns: Iterable[str]) -> "TrainingConfig":
        """Return a copy in which an empty ``tabular`` defaults to ``available_columns``."""
        return replace(self, tabular=self.tabular or tuple(available_columns))

    def updated(self, settings: Mapping[str, Any]) -> "TrainingConfig":
        """Return a copy with ``settings`` applied. Raises ``ValueError`` for unknown setting names."""
        unknown = sorted(set(settings) - {field.name for field in fields(self)})
        if unknown:
            raise ValueError(f"unknown training setting(s): {', '.join(unknown)}")
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if isinstance(values.get("recipe"), Mapping):
            values["recipe"] = Recipe(**values["recipe"])
        return replace(self, **values)

    def overridden(self, overrides: Iterable[str]) -> "TrainingConfig":
        """Return a copy with command-line overrides applied, such as ``epochs=3`` or ``hidden_units=[64,32]``."""
        settings = {}
        for override in overrides:
            name, _, raw_value = override.partition("=")
            settings[name] = (
                raw_value
                if isinstance(getattr(self, name, ""), str)
                else json.loads(raw_value)
            )
        return self.updated(settings)

    def differences(self, other: "TrainingConfig", names: Iterable[str]) -> list[str]:
        """Return the settings in ``names`` whose values differ between the two configurations."""
        return [name for name in names if getattr(self, name) != getattr(other, name)]


DEFAULT_CONFIG = TrainingConfig()
