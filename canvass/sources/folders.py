"""Small text file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, which also supports HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for code that opens files without Hadoop."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in this directory."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        dir_path = self._hadoop_path(self.path)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(self.child(f".{name}.draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(self.child(name))):
            raise OSError(f"Could not put {self.child(name)} in place")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        dir_path = self._hadoop_path(self.child(name))
        self._files.mkdirs(dir_path)
        self._files.deleteOnExit(dir_path)
        return self.child(name)

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a subdirectory that is deleted when the ``with`` block exits."""
        path = self.create_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)
