"""Lightweight file operations on any Hadoop file system configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Use for metadata files only, not data files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_type(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the URI scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        return len(self._files.globStatus(self._child(pattern)) or ())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def _child(self, name: str):
        return self._path_type(self._path, name)


def require_folders(spark: SparkSession, *locations: str) -> None:
    """Check that every location exists. Raises FileNotFoundError listing all missing locations."""
    missing = [
        str(location) for location in locations if not Folder(spark, location).exists()
    ]
    if missing:
        raise FileNotFoundError(f"not found: {', '.join(missing)}")
