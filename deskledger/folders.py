"""Lightweight file operations on any file system that Spark supports (HDFS, object stores, local disks)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_not_hidden(path: str) -> None:
    """Raise `ValueError` for a hidden file, which Spark's readers would silently skip."""
    if path.rstrip("/").rpartition("/")[2].startswith(("_", ".")):
        raise ValueError(
            f"Spark doesn't read files whose name starts with '_' or '.'; rename {path}"
        )


class Folder:
    """Hadoop FileSystem wrapper for listings and small metadata files. Never reads or writes table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the folder's normalized, fully qualified URI."""
        return self._fs.makeQualified(self._root).toString()

    def encoded_path(self) -> str:
        """Return the percent-encoded path as it appears in Spark's file URIs, without scheme and host."""
        return self._fs.makeQualified(self._root).toUri().getRawPath()

    def covers(self, file_uris: Iterable[str]) -> bool:
        """Return whether any URI from `DataFrame.inputFiles` equals this path or is nested under it."""
        root_uri = urlsplit(self._fs.makeQualified(self._root).toUri().toString())
        return any(
            (uri.scheme, uri.netloc) == (root_uri.scheme, root_uri.netloc)
            and f"{uri.path}/".startswith(f"{root_uri.path}/")
            for uri in map(urlsplit, file_uris)
        )

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            raise FileNotFoundError(f"No such folder: {self.path}")
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name, in sort order, that matches a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def move(self, name: str, destination: str) -> None:
        """Move an entry within the same file system. The destination must not already exist."""
        target = self._hadoop_path(destination)
        if self._fs.exists(target):
            raise FileExistsError(destination)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(self / name), target):
            raise OSError(f"Could not move {self / name} to {destination}")

    def swap(self, name: str, other_name: str) -> None:
        """Swap two entries using a temporary name."""
        temp_name = f".swapping-{uuid.uuid4().hex}"
        self.move(name, self / temp_name)
        self.move(other_name, self / name)
        self.move(temp_name, self / other_name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent` that is deleted by `remove` or when the application exits.

    This is the only class that deletes anything, and it deletes only the folder it created.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(
            spark, f"{str(parent).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
