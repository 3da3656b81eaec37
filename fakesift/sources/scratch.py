"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fakesift.sources.frames import create_small_df
from fakesift.sources.storage import OwnedPaths, exists, require_safe_overwrite

_scope: ContextVar[OwnedPaths | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``."""
    path = f"{_get_shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    owned_paths = _scope.get()
    return owned_paths.claim(path) if owned_paths else path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created within the block on exit. DataFrames backed by them become invalid."""
    owned_paths = OwnedPaths(spark)
    token = _scope.set(owned_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        owned_paths.release_all()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def store_table(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any previous output, and read it back."""
    require_safe_overwrite(frame.sparkSession, path)
    frame.write.parquet(path, "overwrite", partition_by, codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def overwrite_partitions(frame: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``frame`` to a partitioned Parquet table, overwriting only the partitions it has rows for."""
    frame.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def materialize(frame: DataFrame, label: str = "table") -> DataFrame:
    """Compute ``frame`` once and truncate its lineage. Subsequent reads benefit from column pruning."""
    return store_table(frame, new_scratch_path(frame.sparkSession, label))


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_local_root().name}"


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback used when no checkpoint directory is set. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="fakesift-", ignore_cleanup_errors=True)
