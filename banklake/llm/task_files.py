"""File I/O from within Spark tasks, on any filesystem Arrow supports: local mounts, HDFS, S3 or GCS."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def _resolve(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow filesystem and path."""
    scheme, _, location = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that concurrent attempts of a task cannot interleave their output."""
    filesystem, path = _resolve(address)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> io.BufferedReader:
    filesystem, path = _resolve(address)
    return io.BufferedReader(filesystem.open_input_file(path))


def map_file(address: str) -> pa.MemoryMappedFile:
    """Memory-map an immutable file.

    Local files are mapped in place. Remote files are first downloaded and cached in the executor's
    SparkFiles directory; a replacement executor simply downloads them again.
    """
    filesystem, path = _resolve(address)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    cache_path = Path(
        SparkFiles.getRootDirectory(), sha256(address.encode()).hexdigest()
    ).resolve()
    if not cache_path.exists():
        with filesystem.open_input_file(path) as remote, create_file(
            f"file:{cache_path}"
        ) as local:
            local.upload(remote)
    return pa.memory_map(str(cache_path))
