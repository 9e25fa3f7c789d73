"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """File system client that uses the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def children(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return self.absolute(path)

    @contextmanager
    def short_lived_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the context exits."""
        path = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        fs, hadoop_path = self.locate(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
