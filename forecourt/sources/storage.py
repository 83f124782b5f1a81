"""Helpers for paths and small metadata files on any file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a dataset directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path(str(location))
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def holds(self, name: str = "") -> bool:
        """Return whether the named entry exists. Checks the directory itself by default."""
        return self._files.exists(self._child(name))

    def entries_of(self, name: str) -> list[str]:
        """Return the sorted paths in a subdirectory, or an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._child(name)) if self.holds(name) else []
        return sorted(
            f"{self.uri}/{name}/{status.getPath().getName()}" for status in statuses
        )

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the directory."""
        return self._files.getContentSummary(self._child("")).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f"_drafts/{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target_path.getParent()):
            self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")
