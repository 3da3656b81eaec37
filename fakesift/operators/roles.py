"""Map feature table columns to model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fakesift.functions.text import build_model_text
from fakesift.operators.encoding import ENCODED_COLUMNS
from fakesift.operators.features import pack_columns
from fakesift.operators.scaling import scaled_name
from fakesift.schema import LABEL, require_columns


def feature_columns(columns: Sequence[str]) -> list[str]:
    """Return the preprocessed features in ``columns``: scaled columns in input order, then encoded columns."""
    scaled_columns = [name for name in columns if name.endswith(scaled_name(""))]
    return [*scaled_columns, *(name for name in ENCODED_COLUMNS if name in columns)]


@dataclass(frozen=True)
class ColumnRoles:
    """The columns that make up a sample. Text and tabular columns are used in the order given.

    ``tabular`` defaults to the ``item`` column followed by all :func:`feature_columns`.
    """

    key: str = "id"
    item: str = "item_id"
    label: str | None = LABEL
    texts: Sequence[str] = ("description", "name_rus")
    tabular: Sequence[str] | None = None

    def check(self, features: DataFrame) -> None:
        """Validate that ``features`` contains every configured column."""
        required_columns = [
            self.key,
            self.item,
            self.label,
            *self.texts,
            *(self.tabular or ()),
        ]
        require_columns(features, filter(None, required_columns), "the feature table")

    def tabular_vector(self, features: DataFrame) -> Column:
        """Pack the tabular columns into a single-precision vector, with NaN for missing values."""
        columns = (
            [self.item, *feature_columns(features.columns)]
            if self.tabular is None
            else self.tabular
        )
        return pack_columns(features, columns, "float", float("nan")).alias("tabular")

    def label_value(self) -> Column:
        """Return the label as a float, or null for unlabelled listings."""
        return (
            (col(self.label) if self.label else lit(None)).cast("float").alias("label")
        )

    def text(self) -> Column:
        """Combine the text columns into the model's input text."""
        return build_model_text(*self.texts)


DEFAULT_ROLES = ColumnRoles()
