"""Directory operations and versioning on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, encoded the way Spark reports input file paths."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        file_system, path = self._hadoop()
        file_system.delete(path, True)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self._hadoop()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        file_system, path = self._hadoop()
        return file_system.getContentSummary(path).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def latest_version(self) -> tuple[int, Folder] | None:
        """Return the number and folder of the latest committed version, or None if there is none."""
        for name in sorted(self.names(), reverse=True):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and (self / name / _COMPLETE).exists():
                return int(match[1]), self / name
        return None

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[Folder]:
        """Yield a new version folder and commit it if the block exits without an error.

        Nothing is overwritten, so the previous version stays intact for concurrent readers and if the write fails.
        """
        if version is None:
            latest = self.latest_version()
            version = latest[0] + 1 if latest else 0
        version_folder = self / f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield version_folder
        version_folder.write_text(_COMPLETE, "")
