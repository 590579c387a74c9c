"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of this folder's entries that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().getName() for match in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names` without fetching the others from the JVM."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )


class TemporaryFolder(Location):
    """A new, randomly named folder that is deleted on application exit or by `remove`."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
