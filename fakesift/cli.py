"""Command-line entry points for the batch and streaming jobs."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fakesift.models.checkpoints import RunFolder
from fakesift.models.config import DEFAULT_CONFIG
from fakesift.operators.augmentation import PhotoTransform
from fakesift.operators.photos import report_failed_photos
from fakesift.operators.recipes import PLAIN_RECIPE, TRAINING_RECIPE, Recipe
from fakesift.operators.roles import ColumnRoles
from fakesift.plans import (
    dictionary,
    embeddings,
    ingestion,
    ml_pipeline,
    photo_ingestion,
    preprocessing,
    samples,
    scoring,
    training,
)
from fakesift.plans.catalog import INPUT_NAMES, Catalog
from fakesift.plans.embedding_cache import EmbeddingCache
from fakesift.plans.fusion import FeatureFusion
from fakesift.session import create_cluster_session
from fakesift.sources import storage
from fakesift.sources.increments import BUCKETS
from fakesift.sources.scratch import scratch_scope, store_table
from fakesift.streaming import edits, exports, monitoring, photos

PREPROCESSING_JOBS = {
    "both": preprocessing.preprocess_both,
    "train": preprocessing.preprocess_labelled,
    "test": preprocessing.preprocess_unlabelled,
    "exports": preprocessing.preprocess_exports,
}
STREAMING_JOBS = {"exports": exports.ExportIngest, "quality": monitoring.HourlyQuality}
BUCKETED_STREAMING_JOBS = {
    "photo-readiness": edits.PhotoReadiness,
    "runs": monitoring.RunMonitor,
}
STREAMING_JOBS_WITH_STATE = {
    "encoder": exports.EncoderUpdate,
    "evidence": edits.EditEvidence,
}
_BATCH_SETTINGS = {"valid_share": float, "batch_size": int, "epochs": int, "seed": int}
_ENCODER_HELP = "an ONNX file, or the name of a row of pretrained_encoders"
_PATH_OPTIONS = {
    "state": "folder of the saved preprocessor",
    "run": "folder of the training run",
    "checkpoint": "a checkpoint of the run; by default its best",
    "model": "folder of the saved PipelineModel",
    "output": "folder for the result; earlier output is replaced",
    "folder": "folder for the stream's progress and tables",
}


def ingest(catalog: Catalog, options: argparse.Namespace) -> None:
    """Validate CSV exports into a typed table and a quarantine."""
    ingestion.ingest_exports(catalog.exports(), options.output)


def ingest_photos(catalog: Catalog, options: argparse.Namespace) -> None:
    """Store everything in the photo folders, or else an image_files table, bucketed by product."""
    if options.train_photos or options.test_photos:
        photo_ingestion.ingest_photos(
            catalog.photo_folders(), options.output, options.buckets
        )
    else:
        photo_ingestion.bucket_photos(
            catalog.table("image_files"), options.output, options.buckets
        )


def build_dictionary(catalog: Catalog, options: argparse.Namespace) -> None:
    """Write a word_parses table for the listings' distinct words, by suffix rules or a morphological analyser."""
    make_analyser = options.analyser and pkgutil.resolve_name(options.analyser)
    store_table(dictionary.build_word_parses(catalog, make_analyser), options.output)


def preprocess(catalog: Catalog, options: argparse.Namespace) -> None:
    """Turn listings into feature tables, fitting the preprocessor on the labelled ones."""
    PREPROCESSING_JOBS[options.source](catalog, options.state, options.output)


def export_samples(catalog: Catalog, options: argparse.Namespace) -> None:
    """Write full model samples, image tensors included, for training elsewhere."""
    transform = _load_transform(catalog, options, PLAIN_RECIPE)
    assembled = samples.samples_of(
        catalog,
        options.state,
        options.side,
        _load_column_roles(catalog, options),
        transform,
    )
    report_failed_photos(assembled, options.output)


def export_batches(catalog: Catalog, options: argparse.Namespace) -> None:
    """Write plain validation samples and augmented training samples by epoch and batch, for training elsewhere."""
    preprocessor = preprocessing.Preprocessor.load(catalog.spark, options.state)
    features = preprocessing.build_features(catalog, "train", preprocessor)
    settings = {name: getattr(options, name) for name in _BATCH_SETTINGS}
    settings["transform"] = _load_transform(catalog, options, TRAINING_RECIPE)
    samples.export_batches(
        catalog,
        features,
        options.output,
        _load_column_roles(catalog, options),
        **settings,
    )


def embed(catalog: Catalog, options: argparse.Namespace) -> None:
    """Encode every listing's text or photo with a pretrained ONNX model."""
    job = (
        embeddings.embed_texts
        if options.modality == "text"
        else embeddings.embed_photos
    )
    store_table(
        job(catalog, options.model or options.modality, options.side), options.output
    )


def store_embeddings(catalog: Catalog, options: argparse.Namespace) -> None:
    """Store both embeddings of the unlabelled listings, or bring an earlier store up to date with their edits."""
    store = embeddings.EmbeddingStore(
        catalog, options.text_encoder, options.image_encoder
    )
    if options.earlier:
        store.refresh(options.earlier, catalog.table("listing_updates"), options.output)
    else:
        store.build(catalog.listings("test"), options.output)


def compact_embeddings(catalog: Catalog, options: argparse.Namespace) -> None:
    """Report what each encoder takes up in a training embedding_store, and copy the part that some runs still use."""
    spark = catalog.spark
    configs = [
        DEFAULT_CONFIG.updated(storage.read_json(spark, RunFolder(spark, run).config))
        for run in options.runs
    ]
    encoders = [
        encoder
        for config in configs
        for encoder in FeatureFusion(catalog, config).encoders
    ]
    store = EmbeddingCache(spark, options.store)
    store.usage(encoders).show()
    if options.into:
        store.compact(options.into, encoders)


def train(catalog: Catalog, options: argparse.Namespace) -> None:
    """Train the multimodal classifier, or resume a stopped run."""
    saved = storage.read_json(catalog.spark, options.config) if options.config else {}
    config = DEFAULT_CONFIG.updated(saved).overridden(options.overrides)
    training.train(
        catalog, options.run, config, options.resume, feature_table=options.features
    )


def export_model(catalog: Catalog, options: argparse.Namespace) -> None:
    """Save a training run's model, with all that it needs, as one Spark PipelineModel."""
    ml_pipeline.model_of_run(
        catalog, options.run, options.checkpoint, options.state
    ).save(options.model)


def predict(catalog: Catalog, options: argparse.Namespace) -> None:
    """Write a training run's verdicts on its held-out listings and on the unlabelled ones."""
    training.score_with_run(catalog, options.run, options.output)


def evaluate(catalog: Catalog, options: argparse.Namespace) -> None:
    """Report a model's loss and scores on the labelled listings."""
    scoring.evaluate_labelled(catalog, _scorer(catalog, options)).show()


def score(catalog: Catalog, options: argparse.Namespace) -> None:
    """Write a model's verdicts on the unlabelled listings."""
    if options.model:
        verdicts = ml_pipeline.score_with_model(catalog, options.model)
    else:
        verdicts = scoring.score_unlabelled(catalog, _scorer(catalog, options))
    store_table(verdicts, options.output)


def stream(catalog: Catalog, options: argparse.Namespace) -> None:
    """Run a streaming job, going on from its saved progress."""
    if options.job in STREAMING_JOBS:
        job = STREAMING_JOBS[options.job](catalog, options.folder)
    elif options.job in BUCKETED_STREAMING_JOBS:
        job = BUCKETED_STREAMING_JOBS[options.job](
            catalog, options.folder, n_buckets=options.buckets
        )
    elif options.job == "photos":
        job = photos.PhotoArrivals(
            catalog, options.folder, options.output or f"{options.folder}/image_files"
        )
    elif options.job == "verdicts":
        job = edits.EditVerdicts(catalog, options.folder, _scorer(catalog, options))
    elif options.state:
        job = STREAMING_JOBS_WITH_STATE[options.job](
            catalog, options.folder, options.state
        )
    else:
        raise SystemExit(f"the {options.job} stream needs --state")
    job.start(options.interval).awaitTermination()
    if options.compact_into:
        job.compact(options.compact_into)


def query(catalog: Catalog, options: argparse.Namespace) -> None:
    """Write the result of a ready-made query on the tables in the data folder."""
    if not options.data:
        raise SystemExit("a ready-made query needs --data")
    store_table(
        pkgutil.resolve_name(f"fakesift.queries.{options.name}")(
            catalog.spark, options.data
        ),
        options.output,
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="fakesift", description="Find counterfeit marketplace listings."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable, *locations: str, takes_model: bool = False
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_PATH_OPTIONS[location]
            )
        if takes_model:
            model = command.add_argument_group(
                "model", "Either a training run, or a preprocessor and head_weights."
            )
            for location in ("run", "checkpoint", "state"):
                model.add_argument(f"--{location}", help=_PATH_OPTIONS[location])
        inputs = command.add_argument_group(
            "inputs", "Each is read from DATA/<name>.parquet unless it is given here."
        )
        inputs.add_argument("--data")
        for table in INPUT_NAMES:
            inputs.add_argument(f"--{table.replace('_', '-')}", metavar="PATH")
        return command

    add(ingest, "output")
    add(ingest_photos, "output").add_argument(
        "--buckets", type=int, help="by default, one for each task's worth"
    )
    command = add(build_dictionary, "output")
    command.add_argument(
        "--analyser", metavar="MODULE:FUNCTION", help="returns the analyser"
    )
    command = add(preprocess, "state", "output")
    command.add_argument("--source", choices=PREPROCESSING_JOBS, default="both")
    command = add(export_samples, "state", "output")
    command.add_argument("--side", choices=["train", "test"], default="train")
    _add_sample_options(command)
    command = add(export_batches, "state", "output")
    _add_sample_options(command)
    for name, kind in _BATCH_SETTINGS.items():
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=kind,
            default=getattr(DEFAULT_CONFIG, name),
        )
    command = add(store_embeddings, "output")
    command.add_argument("--earlier", help="folder of the store to start from")
    for modality in ("text", "image"):
        command.add_argument(
            f"--{modality}-encoder", default=modality, help=_ENCODER_HELP
        )
    command = add(compact_embeddings)
    command.add_argument(
        "runs",
        nargs="+",
        metavar="RUN",
        help="folder of a training run whose encoders stay",
    )
    command.add_argument("--store", required=True, help="folder of the embedding_store")
    command.add_argument(
        "--into", help="a new folder for the compacted store; without it, only report"
    )
    command = add(embed, "output")
    command.add_argument("modality", choices=["text", "image"])
    command.add_argument("--model", help=_ENCODER_HELP)
    command.add_argument("--side", choices=["train", "test"], default="train")
    command = add(train, "run")
    command.add_argument("overrides", nargs="*", metavar="SETTING=VALUE")
    command.add_argument("--config", help="JSON file of training settings")
    command.add_argument(
        "--features",
        help="folder of a feature table that preprocess saved, to train on",
    )
    command.add_argument("--resume", metavar="CHECKPOINT")
    command = add(export_model, "run", "model")
    for location in ("checkpoint", "state"):
        command.add_argument(f"--{location}", help=_PATH_OPTIONS[location])
    add(predict, "run", "output")
    add(evaluate, takes_model=True)
    add(score, "output", takes_model=True).add_argument(
        "--model", help=_PATH_OPTIONS["model"]
    )
    command = add(stream, "folder", takes_model=True)
    command.add_argument(
        "job",
        choices=[
            *STREAMING_JOBS,
            *BUCKETED_STREAMING_JOBS,
            *STREAMING_JOBS_WITH_STATE,
            "photos",
            "verdicts",
        ],
    )
    command.add_argument("--output", help="folder for the file table of the photos job")
    command.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="for the tables that are looked up by key",
    )
    command.add_argument(
        "--compact-into",
        help="folder for compacted copies of the tables, once the job has caught up",
    )
    command.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    add(query, "output").add_argument("name", help="such as quality.ranking_quality")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and remove its intermediate tables afterwards."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fakesift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_cluster_session()
    locations = {
        name: getattr(options, name) for name in INPUT_NAMES if getattr(options, name)
    }
    with scratch_scope(spark):
        options.action(Catalog(spark, options.data, **locations), options)


def _add_sample_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--roles",
        help="JSON file that names the key, item, label, texts and tabular columns",
    )
    image = command.add_mutually_exclusive_group()
    image.add_argument(
        "--recipe",
        help="JSON file of a photo's size, normalization, chances and ranges",
    )
    image.add_argument(
        "--transform",
        metavar="MODULE:FUNCTION",
        help="your own image transform, or 'none'",
    )


def _load_transform(
    catalog: Catalog, options: argparse.Namespace, default: Recipe
) -> PhotoTransform:
    if options.transform:
        return (
            None
            if options.transform == "none"
            else pkgutil.resolve_name(options.transform)
        )
    return (
        Recipe(**storage.read_json(catalog.spark, options.recipe))
        if options.recipe
        else default
    )


def _load_column_roles(catalog: Catalog, options: argparse.Namespace) -> ColumnRoles:
    return ColumnRoles(
        **(storage.read_json(catalog.spark, options.roles) if options.roles else {})
    )


def _scorer(catalog: Catalog, options: argparse.Namespace) -> scoring.Scorer:
    if options.run:
        return scoring.Scorer.from_run(
            catalog, options.run, options.checkpoint, options.state
        )
    if options.state:
        return scoring.Scorer.from_head(catalog, options.state)
    raise SystemExit("name the model with --run or --state")
