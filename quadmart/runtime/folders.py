"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._child(pattern)) or ())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        final_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by someone else")

    def move_to(self, target: "Folder") -> None:
        """Move this folder to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if self._files.exists(target._path) or not self._files.rename(
            self._path, target._path
        ):
            raise OSError(f"{self.uri} could not be moved to {target.uri}")

    def change_suffix(self, old: str, new: str) -> None:
        """Rename files with the suffix ``old`` to use the suffix ``new``."""
        for status in self._files.globStatus(self._child(f"*{old}")) or ():
            name = status.getPath().getName()
            if not self._files.rename(
                status.getPath(), self._child(name.removesuffix(old) + new)
            ):
                raise OSError(f"{self.uri}/{name} could not be renamed")

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A randomly named folder under ``parent``, deleted when Spark exits if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
