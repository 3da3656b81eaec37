"""A batch and streaming Spark data source that lists every file in flat folders.

Spark's file sources skip empty files and names that start with a dot or an underscore, list on the driver, and ignore
files with an old modification time when streaming. This source lists on the executors and includes every file.

Two options are JSON objects keyed by folder name: ``folders`` gives the path, and ``manifests`` optionally gives a
folder of text files with one file name per line, such as a storage inventory. A folder with manifests gets one
partition per manifest. A local or mounted folder is hash-partitioned by file name into ``parts`` partitions. Any other
store can only be listed in full by a single task, so provide manifests for large folders.
"""

import io
import json
import os
import sys
import time
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from fakesift.kernels.files import iter_files, resolve_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES_PER_BATCH = 2_000
# Worst-case file system timestamp resolution. A folder can change again within this window and keep its timestamp.
CLOCK_TICK_NS = 2 * 10**9

_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "n_bytes": pa.int64(),
    }
)


@dataclass
class NameHashPartition(InputPartition):
    """The files in a folder whose names hash to ``part`` of ``n_parts``. Metadata is fetched only for those files."""

    folder: str
    path: str
    part: int
    n_parts: int

    def files(self) -> Iterator[fs.FileInfo]:
        """Iterate over the files in this partition."""
        return iter_files(
            self.path,
            lambda name: zlib.crc32(os.fsencode(name)) % self.n_parts == self.part,
        )


@dataclass
class ManifestPartition(InputPartition):
    """The files in a folder that are listed in one ``manifest``."""

    folder: str
    path: str
    manifest: str

    def files(self) -> Iterator[fs.FileInfo]:
        """Iterate over the files in the manifest, skipping any that do not exist."""
        (file_system, folder_path), (manifest_fs, manifest_path) = resolve_filesystem(
            self.path
        ), resolve_filesystem(self.manifest)
        with io.TextIOWrapper(
            manifest_fs.open_input_stream(manifest_path), "utf-8"
        ) as lines:
            names = (line.removesuffix("\n") for line in lines if "/" not in line)
            for batch in batched(names, NAMES_PER_BATCH):
                entries = file_system.get_file_info(
                    [f"{folder_path}/{name}" for name in batch]
                )
                yield from (entry for entry in entries if entry.is_file)


class _Reader:
    def __init__(self, options: dict):
        self._folders: dict[str, str] = json.loads(options["folders"])
        self._manifests: dict[str, str] = json.loads(options.get("manifests", "{}"))
        self._n_parts = int(options.get("parts", 1))

    def read(
        self, partition: NameHashPartition | ManifestPartition | None
    ) -> Iterator[pa.RecordBatch]:
        for batch in batched(partition.files() if partition else (), NAMES_PER_BATCH):
            metadata_columns = [
                [getattr(entry, attr) for entry in batch]
                for attr in ("base_name", "mtime", "size")
            ]
            yield pa.record_batch(
                [[partition.folder] * len(batch), *metadata_columns], schema=_SCHEMA
            )

    def _partitions_of(
        self, folder: str, start_offset: str = "", end_offset: str | None = None
    ) -> list[InputPartition]:
        path = self._folders[folder]
        if folder in self._manifests:
            names = [
                name
                for name in self._manifest_names(folder)
                if start_offset < name <= (end_offset or name)
            ]
            return [
                ManifestPartition(folder, path, f"{self._manifests[folder]}/{name}")
                for name in names
            ]
        n_parts = (
            self._n_parts if resolve_filesystem(path)[0].type_name == "local" else 1
        )
        return [
            NameHashPartition(folder, path, part, n_parts) for part in range(n_parts)
        ]

    def _manifest_names(self, folder: str) -> list[str]:
        return [
            entry.base_name
            for entry in iter_files(
                self._manifests[folder], lambda name: name[0] not in "._"
            )
        ]


class _BatchReader(_Reader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return [
            partition
            for folder in self._folders
            for partition in self._partitions_of(folder)
        ]


class _StreamReader(_Reader, DataSourceStreamReader):
    """Stream reader whose offset holds each folder's latest manifest name or, without manifests, its last change time.

    A micro-batch reads only new manifests, so their names must sort in arrival order, and relists any other folder
    that has changed. A file may therefore be emitted more than once and needs stateful deduplication downstream.
    """

    def initialOffset(self) -> dict:
        return dict.fromkeys(self._folders, "")

    def latestOffset(self) -> dict:
        return {folder: self._position(folder) for folder in self._folders}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        offset_ranges = [
            (folder, start.get(folder, ""), end[folder])
            for folder in end
            if start.get(folder, "") != end[folder]
        ]
        return [
            partition
            for offset_range in offset_ranges
            for partition in self._partitions_of(*offset_range)
        ]

    def _position(self, folder: str) -> str:
        if folder in self._manifests:
            return max(self._manifest_names(folder), default="")
        file_system, folder_path = resolve_filesystem(self._folders[folder])
        now = time.time_ns()
        is_local = file_system.type_name == "local" and os.path.isdir(folder_path)
        # Use ctime because copy tools can reset a folder's mtime, but not its ctime.
        changed_at = os.stat(folder_path).st_ctime_ns if is_local else now
        return str(changed_at if now - changed_at > CLOCK_TICK_NS else now)


class FolderListingDataSource(DataSource):
    """One row per file: ``folder``, ``file_name``, ``modified_at`` and ``n_bytes``. A missing folder yields no rows."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return "folder string, file_name string, modified_at timestamp, n_bytes bigint"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)
