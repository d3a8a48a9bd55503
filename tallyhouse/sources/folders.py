"""File system operations on top of the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A path accessed through the session's Hadoop file system. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a path is required")
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._location.toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self}/{name}")

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")
