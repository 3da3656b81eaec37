"""Read and write small files (settings, model weights, reports) on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

MAX_FILE_BYTES = 1 << 30


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so it resolves to the same location on executors."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but previous Spark output, so a mistyped path cannot cause data loss."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        spark_output_files = (
            fs.globStatus(hadoop_path.suffix("/{part-*,_*,.*.crc}")) or []
        )
        if len(fs.listStatus(hadoop_path)) > len(spark_output_files):
            raise FileExistsError(
                f"{path} holds files that are no earlier output, so it is not replaced"
            )


def require_not_input_path(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``, since overwriting it would destroy the input."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    output_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    for input_uri in map(urlsplit, df.inputFiles()):
        if input_uri.netloc == output_uri.netloc and f"{input_uri.path}/".startswith(
            f"{output_uri.path}/"
        ):
            raise ValueError(f"{path} is also the input, so it is not replaced")


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    fs, pattern = resolve_hadoop_path(spark, f"{parent}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = MAX_FILE_BYTES
) -> bytes:
    """Read a small file into memory. Raise if it is missing or larger than ``max_bytes``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"nothing is saved at {path}")
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} has more than {max_bytes:,} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so a crash never leaves a partial file at ``path``."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename_option, 1)
    overwrite[0] = rename_option.OVERWRITE
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        fs, temp_path, target_path, overwrite
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value saved by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as pretty-printed JSON, preserving full float precision."""
    write_bytes(spark, path, json.dumps(value, indent=2, ensure_ascii=False).encode())


class OwnedPaths:
    """Tracks the paths created by this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Register ``path`` for cleanup unless it already exists. Call this before writing to it."""
        if not exists(self._spark, path):
            self._paths.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete ``path`` if this run created it."""
        if path in self._paths:
            fs, hadoop_path = resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)

    def release_all(self) -> None:
        """Delete all paths created by this run."""
        for path in list(self._paths):
            self.release(path)
