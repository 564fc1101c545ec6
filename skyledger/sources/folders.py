"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """File system operations that Spark's readers and writers do not provide. Names are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(root))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of a file or subdirectory."""
        return f"{self.root}/{name}"

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._listing(name))

    def count(self, name: str) -> int:
        """Return the number of entries in a subdirectory."""
        return len(self._listing(name))

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._system.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._system.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staged_name: str, name: str) -> bool:
        """Atomically rename a staged file or directory to ``name``. Return False if the target already exists."""
        target = self._entry(name)
        self._system.mkdirs(target.getParent())
        if not self.exists(name) and self._system.rename(
            self._entry(staged_name), target
        ):
            return True
        if not self.exists(name):
            raise OSError(
                f"Could not rename {self.path(staged_name)} to {self.path(name)}."
            )
        return False

    def remove(self) -> None:
        """Recursively delete the directory. Use only on a directory that the current run named and created."""
        self._system.delete(self._hadoop_path(self.root), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

    def _listing(self, name: str):
        return self._system.listStatus(self._entry(name)) if self.exists(name) else []
