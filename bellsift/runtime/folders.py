"""Directory operations on any Hadoop-compatible file system configured for Spark."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._child()).toString()

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists. If no name is given, check the directory itself."""
        return self._file_system.exists(self._child(name))

    def names(self, subfolder: str = "", pattern: str = "*") -> Iterator[str]:
        """Yield the entry names that match a glob pattern in this directory or in `subfolder`."""
        if self.has(subfolder):
            glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
            for file_status in self._file_system.listStatus(
                self._child(subfolder), glob_filter
            ):
                yield file_status.getPath().getName()

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry, or 0 if it doesn't exist."""
        return (
            self._file_system.getContentSummary(self._child(name)).getLength()
            if self.has(name)
            else 0
        )

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory. The destination must not already exist."""
        self._file_system.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._file_system.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._file_system.createNewFile(self._child(name))


class TemporaryFolder(Folder):
    """A new, randomly named directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._child())
        self._file_system.deleteOnExit(self._child())

    def remove(self) -> None:
        """Delete the directory and all of its contents immediately."""
        self._file_system.delete(self._child(), True)
        self._file_system.cancelDeleteOnExit(self._child())
