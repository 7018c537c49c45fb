"""Task-side I/O for flat binary files on shared storage, using Arrow filesystems (file, hdfs, s3, gs, abfs)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), (
            f"/{rest.lstrip('/')}" if separator else os.path.abspath(path)
        )
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that is committed to `path` on success, so a lost task leaves no partial file there.

    Data is written to a hidden temporary file, which is renamed on success and deleted on failure.
    """
    filesystem, target = resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{uuid.uuid4().hex}.{name}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reads, decompressing it based on its extension."""
    filesystem, source = resolve_filesystem(path)
    return filesystem.open_input_stream(source)


def open_seekable(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, source = resolve_filesystem(path)
    return filesystem.open_input_file(source)
