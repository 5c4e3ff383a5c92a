"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def mounted_folder(self) -> str | None:
        """Return the OS path, or None if this is not a directory on the local file system."""
        if self._fs.getUri().getScheme() != "file" or not self._fs.isDirectory(
            self._path
        ):
            return None
        return self._fs.makeQualified(self._path).toUri().getPath()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern of one or more levels."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match, if any, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def move_to(self, target: SharedPath) -> None:
        """Move this path to `target` with a single rename. Fails if `target` exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. Fails if the file exists."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus((self / pattern)._path) or []


class TemporaryFolder(SharedPath):
    """A new, randomly named directory that is deleted on application exit or by `remove`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/viewledger-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
