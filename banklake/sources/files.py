"""File utilities built on the Hadoop FileSystem API to support local paths, HDFS and object stores."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name."""
    return name.startswith(("_", "."))


class FileSystemClient:
    """Client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = sc._jsc.hadoopConfiguration()
        self._system = self._path(root).getFileSystem(self._configuration)
        self.root: str = (
            self._system.makeQualified(self._path(root)).toString().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not is_hidden(name))

    def has_data(self, path: str) -> bool:
        """Return whether the path is a non-hidden file or a directory containing one at any depth."""
        if not self.exists(path):
            return False
        entries = self._system.listStatusIterator(self._path(path))
        while entries.hasNext():
            entry = entries.next()
            if is_hidden(entry.getPath().getName()):
                continue
            if entry.isFile() or self.has_data(entry.getPath().toString()):
                return True
        return False

    def size(self, path: str) -> int:
        """Return the size in bytes of a file on any file system, given its URI as in ``DataFrame.inputFiles``."""
        file_path = self._path(unquote(path))
        return (
            file_path.getFileSystem(self._configuration)
            .getFileStatus(file_path)
            .getLen()
        )

    def signature(self, path: str) -> str:
        """Return a fingerprint that changes when files at the path are added, removed or replaced."""
        summary = self._system.getContentSummary(self._path(path))
        modified_at = self._system.getFileStatus(self._path(path)).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        self.write_new(path, text.encode("utf-8"))

    def write_new(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def copy_file(self, source: str, target: str) -> None:
        """Copy a file from any file system to ``target``, overwriting any existing file."""
        if self._system.isDirectory(self._path(target)):
            raise IsADirectoryError(target)
        source_path = self._path(source)
        source_fs = source_path.getFileSystem(self._configuration)
        self._hadoop.FileUtil.copy(
            source_fs,
            source_path,
            self._system,
            self._path(target),
            False,
            True,
            self._configuration,
        )

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
