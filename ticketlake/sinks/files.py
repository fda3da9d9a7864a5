"""File operations needed to commit tables on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for lightweight metadata operations on the file system of ``root``. Never reads or writes table data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path on any file system."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._configuration)
            .makeQualified(hadoop_path)
            .toString()
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of a path on any file system."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._configuration)
            .getContentSummary(hadoop_path)
            .getLength()
        )

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
