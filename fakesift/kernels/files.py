"""File access from inside a task, on any file system that PyArrow supports."""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Spark-style URI to a PyArrow file system and a path within it."""
    local = re.fullmatch(r"(?s)(?:file:(?://)?)?(/.*)", path)
    return (
        (fs.LocalFileSystem(), local[1])
        if local
        else fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    )


def iter_files(
    path: str, name_filter: Callable[[str], bool] = bool
) -> Iterator[fs.FileInfo]:
    """Yield a directory's files whose names pass ``name_filter``, non-recursively. A missing directory yields nothing.

    A local or mounted directory is scanned lazily. For any other store, PyArrow only returns the full listing at once.
    """
    file_system, fs_path = resolve_filesystem(path)
    if file_system.type_name != "local":
        entries = file_system.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
        yield from (
            entry for entry in entries if entry.is_file and name_filter(entry.base_name)
        )
    elif file_system.get_file_info(fs_path).type != fs.FileType.NotFound:
        with os.scandir(fs_path) as dir_entries:
            entries = (
                file_system.get_file_info(entry.path)
                for entry in dir_entries
                if name_filter(entry.name)
            )
            yield from (entry for entry in entries if entry.is_file)


@contextmanager
def published(path: str) -> Iterator[BinaryIO]:
    """Write to a unique temporary file and then rename it, so a failed task leaves no partial file at ``path``."""
    file_system, fs_path = resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.draft")
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
