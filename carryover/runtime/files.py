"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory returned by a listing."""

    path: str
    size: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]


class FileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's configuration.

    On a local disk, Hadoop writes a checksum file next to each file and fails to read a file that
    was modified externally. With `checksums=False`, moving a file does not move its checksum file.
    """

    def __init__(
        self, spark: SparkSession | SparkContext, root: str, *, checksums: bool = True
    ):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        if not checksums and self._fs.getScheme() == "file":
            self._fs = self._fs.getRawFileSystem()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[FileEntry]:
        """Return the files and directories that match a glob pattern, sorted by path."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        entries = (
            FileEntry(status.getPath().toString(), status.getLen())
            for status in statuses
        )
        return sorted(entries, key=lambda entry: entry.path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named directory under `parent` and delete it when the block exits."""
        path = f"{parent}/{uuid4().hex}"
        self.make_folder(path)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
