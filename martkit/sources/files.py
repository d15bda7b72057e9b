"""Small-file operations using the session's Hadoop configuration, so any path Spark can read is supported."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local, HDFS or object-store file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._root)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        ]

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def stamp(self, name: str) -> tuple[int, int]:
        """Return the modification time and size of a file or folder."""
        status = self._fs.getFileStatus(self._child(name))
        return status.getModificationTime(), status.getLen()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder if it exists. Never overwrites the destination."""
        source_path = self._child(name)
        target_path = self._child(new_name)
        if self._fs.exists(source_path):
            self._fs.mkdirs(target_path.getParent())
            if self._fs.exists(target_path) or not self._fs.rename(
                source_path, target_path
            ):
                raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._root)
