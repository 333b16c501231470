"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including its scheme, for use outside Spark."""
        return (
            self._system.makeQualified(self._path_class(self.location))
            .toUri()
            .toASCIIString()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    @contextmanager
    def replacing(self, name: str) -> Iterator[Folder]:
        """Yield a staging subfolder that replaces `name` only if the block succeeds.

        The previous contents are moved to `_replaced/`.
        """
        unique_name = f"{name}-{uuid.uuid4().hex[:12]}"
        yield Folder(self.spark, self.path(f"_pending/{unique_name}"))
        if self.exists(name):
            self._system.mkdirs(self._at("_replaced"))
            self.rename(name, f"_replaced/{unique_name}")
        self.rename(f"_pending/{unique_name}", name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        if self.exists(new_name) or not self._system.rename(
            self._at(old_name), self._at(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def _at(self, name: str):
        return self._path_class(self.path(name))


class ScratchFolder(Folder):
    """A per-process scratch folder inside a shared location, deleted when the JVM exits.

    The library never deletes files outside its own scratch space.
    """

    _NAME = f"flightloom-{uuid.uuid4().hex}"

    def __init__(self, spark: SparkSession, shared_location: str) -> None:
        super().__init__(spark, f"{shared_location.rstrip('/')}/{self._NAME}")
        self._system.mkdirs(self._at(""))
        self._system.deleteOnExit(self._at(""))

    def new_path(self, label: str) -> str:
        return self.path(f"{label}-{uuid.uuid4().hex}")

    @contextmanager
    def temporary_path(self) -> Iterator[str]:
        """Yield a unique path that is deleted recursively when the block exits."""
        path = self.new_path("temporary")
        try:
            yield path
        finally:
            self._system.delete(self._path_class(path), True)
