"""Resolve and load job inputs."""

import logging
import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fakesift.kernels.onnx_models import OnnxModel
from fakesift.models.pretrained import load_onnx, load_onnx_from_table
from fakesift.operators.cleaning import TextCleaner
from fakesift.operators.subwords import SubwordTokenizer
from fakesift.operators.validation import infer_types, cast_or_fail
from fakesift.schema import LISTING_TYPES, TABLE_SCHEMAS
from fakesift.sources import csv_files, word_lists
from fakesift.sources.file_streams import create_stream_reader
from fakesift.sources.photo_folders import PhotoFolders
from fakesift.sources.photo_store import IngestedFileStore, PhotoStore
from fakesift.sources.scratch import materialize

logger = logging.getLogger(__name__)

DATASET_SPLITS = ("train", "test")
INPUT_NAMES = (
    *(
        f"{split}_{kind}"
        for kind in ("listings", "photos", "manifests")
        for split in DATASET_SPLITS
    ),
    "exports",
    *TABLE_SCHEMAS,
)


class Catalog:
    """Resolves each input to ``<folder>/<name>.parquet``, unless its location is set explicitly.

    ``train_listings`` and ``test_listings`` may point to CSV files (a path ending in ``.csv``), in which case the
    types of any extra columns are inferred.
    ``image_files`` may be a bucketed :class:`PhotoStore`. ``train_photos`` and ``test_photos`` override it with plain
    photo folders, and ``train_manifests`` and ``test_manifests`` point to their optional file manifests.
    ``exports`` overrides the ``listing_files`` table with a folder of CSV files. ``subword_vocab`` may point to a
    pretrained model's ``vocab.txt`` or ``tokenizer.json``.

    A catalog is scoped to one job: listings, file names and language resources are loaded once and reused by all steps.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str
    ):
        unknown = sorted(set(locations) - set(INPUT_NAMES))
        if unknown:
            raise ValueError(f"unknown input(s): {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._locations = locations
        self._listings: dict[str, DataFrame] = {}
        self._photo_folders: dict[str, DataFrame] = {}

    def with_listings(self, **listings_by_split: DataFrame) -> "Catalog":
        """Return a new catalog with the same locations, optionally overriding the ``train`` or ``test`` listings."""
        catalog = Catalog(self.spark, self._folder, **self._locations)
        catalog._listings = dict(listings_by_split)
        return catalog

    def location(self, name: str) -> str:
        """Return the path of the input called ``name``."""
        if not self._is_given(name):
            raise ValueError(f"no location is given for {name}")
        return self._locations.get(name) or posixpath.join(
            self._folder, f"{name}.parquet"
        )

    def table(self, name: str, streaming: bool = False) -> DataFrame:
        """Read a Parquet table with its declared schema, as a batch or a file stream."""
        path = self.location(name)
        if not streaming:
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        # A file stream treats a plain path as a directory. A glob pattern can also match a single file.
        parent, leaf = posixpath.split(path.rstrip("/"))
        return (
            create_stream_reader(self.spark)
            .schema(TABLE_SCHEMAS[name])
            .parquet(posixpath.join(parent, f"{{{leaf}}}"))
        )

    def listings(self, split: str) -> DataFrame:
        """Read the ``train`` or ``test`` listings with their source columns, so missing columns can be detected."""
        if split not in self._listings:
            self._listings[split] = self._read_listings(
                self.location(f"{split}_listings")
            )
        return self._listings[split]

    def photos(self, split: str, streaming: bool = False) -> DataFrame:
        """Read the files in the ``train`` or ``test`` photo folder."""
        if f"{split}_photos" in self._locations:
            if streaming:
                return self.photo_folders(split).stream().drop("folder")
            if split not in self._photo_folders:
                self._photo_folders[split] = (
                    self.photo_folders(split).read().drop("folder")
                )
            return self._photo_folders[split]
        files = (
            self.table("image_files", streaming=True)
            if streaming
            else self._image_files
        )
        return files.filter(col("folder") == split).drop("folder")

    def photo_folders(self, *splits: str) -> PhotoFolders:
        """Return the plain photo folders for ``splits``, defaulting to all configured splits."""

        def get_paths(kind: str) -> dict[str, str]:
            return {
                split: path
                for split in splits or DATASET_SPLITS
                if (path := self._locations.get(f"{split}_{kind}"))
            }

        if not get_paths("photos"):
            raise ValueError("no location is given for train_photos or test_photos")
        return PhotoFolders(self.spark, get_paths("photos"), get_paths("manifests"))

    def exports(self, streaming: bool = False) -> DataFrame:
        """Read the records of the labelled CSV exports."""
        if "exports" in self._locations:
            return csv_files.read_csv_records(
                self.spark, self.location("exports"), list(LISTING_TYPES), streaming
            )
        return csv_files.parse_csv_records(self.table("listing_files", streaming))

    def export_names(self) -> DataFrame | None:
        """Return every ``file_name`` in the ``exports`` folder, or ``None`` if that folder is not configured."""
        return (
            csv_files.file_names(self.spark, self.location("exports"))
            if "exports" in self._locations
            else None
        )

    def encoder(self, name: str) -> OnnxModel | None:
        """A pretrained network, if one is named: an ``.onnx`` file, or else a row of ``pretrained_encoders``."""
        if not name:
            return None
        if name.endswith(".onnx"):
            return load_onnx(self.spark, name)
        return load_onnx_from_table(self.table("pretrained_encoders"), name)

    @cached_property
    def stop_words(self) -> DataFrame:
        """The configured stop words, falling back to Spark's built-in lists."""
        return (
            self.table("stop_words")
            if self._is_given("stop_words")
            else word_lists.load_default_stop_words(self.spark)
        )

    @cached_property
    def cleaner(self) -> TextCleaner:
        """The text cleaner. Lemmatization is skipped if no dictionary is configured."""
        if self._is_given("word_parses"):
            return TextCleaner(self.stop_words, self.table("word_parses"))
        logger.warning(
            "No dictionary is given, so words are not reduced to their lemmas"
        )
        return TextCleaner(self.stop_words)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The subword vocabulary."""
        path = self.location("subword_vocab")
        if path.endswith(word_lists.VOCABULARY_EXTENSIONS):
            return word_lists.read_vocabulary_file(self.spark, path)
        return self.table("subword_vocab")

    @cached_property
    def tokenizer(self) -> SubwordTokenizer:
        """The tokenizer for the subword vocabulary."""
        return SubwordTokenizer(self.vocabulary)

    @cached_property
    def _image_files(self) -> DataFrame:
        path = self.location("image_files")
        if store := PhotoStore.open(self.spark, path):
            return store.read()
        ingested = IngestedFileStore(self.spark, path).with_pixels()
        return self.table("image_files") if ingested is None else ingested

    def _is_given(self, name: str) -> bool:
        return name in self._locations or self._folder is not None

    def _read_listings(self, path: str) -> DataFrame:
        if not path.rstrip("/").endswith(".csv"):
            return self.spark.read.parquet(path)
        # Jobs scan the listings several times, so parse the CSV once and materialize it in a columnar format.
        header = csv_files.read_header(self.spark, path)
        names = [csv_files.to_snake_case(name) for name in header]
        records = csv_files.read_csv_records(self.spark, path, header)
        types = LISTING_TYPES
        if not set(names) <= set(types):
            types = (
                dict(
                    infer_types(records, names)
                    .select("column_name", "inferred_type")
                    .collect()
                )
                | types
            )
        return materialize(
            cast_or_fail(records, {name: types[name] for name in names}), "listings"
        )
