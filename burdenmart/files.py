"""File operations that Spark's readers and writers don't provide.

They use the session's Hadoop FileSystem API, so they work on any storage Spark can read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a directory created by this application."""
        self._system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self.absolute())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
