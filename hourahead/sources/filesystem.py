"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def n_bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, path: str, text: str) -> None:
        """Atomically create a small file by writing and renaming a dot-prefixed temporary file."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(path)

    def remove_at_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(self.absolute(path)))

    def remove_early(self, path: str) -> None:
        """Delete a directory now, but only if it was registered with ``remove_at_exit``."""
        if self._fs.cancelDeleteOnExit(self._path(self.absolute(path))):
            self._fs.delete(self._path(path), True)
