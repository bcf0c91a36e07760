"""Paths on any Spark-accessible file system, for directories and small marker files only."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Directory for obsolete table files. The library only deletes them inside a `ManagedDirectory`.
RETIRED = "_retired"


class StoragePath:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return StoragePath(self.spark, self._text.rpartition("/")[0] or ".")

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as "file", "hdfs" or "s3a"."""
        return self._hadoop[0].getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system's scheme and host."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toUri().toASCIIString()

    @cached_property
    def _hadoop(self):
        """The Hadoop `FileSystem` and `Path` objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._hadoop
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        fs, path = self._hadoop
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength()

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the paths under this directory that match `pattern`, sorted lexicographically."""
        fs, path = (self / pattern)._hadoop
        matches = sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )
        return [StoragePath(self.spark, path_str) for path_str in matches]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._hadoop
        fs.mkdirs(path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        fs, path = self._hadoop
        if not fs.rename(path, target._hadoop[1]):
            raise OSError(f"could not move {self} to {target}")

    def write_json(self, content: dict) -> None:
        """Create this JSON file atomically by writing and renaming a temporary file."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        fs, path = temp_file._hadoop
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> dict:
        """Read and parse a file written by `write_json`."""
        fs, path = self._hadoop
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class ManagedDirectory(StoragePath):
    """A directory with a new, unique name. This is the only kind of path the library deletes."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}{uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._hadoop
        fs.delete(path, True)

    def discard_retired(self) -> None:
        """Delete the obsolete files of the tables in this directory."""
        fs, _ = self._hadoop
        for retired_dir in self.glob(f"{{{RETIRED},*/{RETIRED},*/*/{RETIRED}}}"):
            fs.delete(retired_dir._hadoop[1], True)

    @contextmanager
    def discarded_on_failure(self) -> Iterator[None]:
        """Delete the directory if the `with` block raises an exception."""
        try:
            yield
        except Exception:
            self.discard()
            raise
