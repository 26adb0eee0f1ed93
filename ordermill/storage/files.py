"""Lightweight file operations on any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared storage, used for metadata only. Table data always goes through Spark."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._system.isFile(self._path)

    def ensure_folder(self) -> SharedPath:
        """Create this folder if it does not exist."""
        self._system.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self.draft()
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self)

    def draft(self) -> SharedPath:
        """Return a unique temporary sibling path that Spark's readers ignore."""
        return SharedPath(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )

    def publish_as(self, target: SharedPath) -> None:
        """Commit this temporary path by renaming it to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target} exists already")


class TemporaryFolder(SharedPath):
    """A uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.ensure_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
