"""Basic file operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._handle)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system and can be opened without Hadoop."""
        return self._system.getUri().getScheme() == "file"

    def children(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        ]

    def size(self) -> int:
        return self._system.getContentSummary(self._handle).getLength()

    def stamp(self) -> str:
        """Return a fingerprint that changes when files at this path are added, removed or rewritten."""
        summary = self._system.getContentSummary(self._handle)
        modified_at = self._system.getFileStatus(self._handle).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self._system.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        if not self._system.rename(temp_file._handle, self._handle):
            raise OSError(f"could not create {self.path}")
