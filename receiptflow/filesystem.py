"""Small-file operations using the Hadoop FileSystem API, for any path Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        entries = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a file atomically by renaming a temp file. Return False if ``path`` exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.exists(path) and self._files.rename(temp_path, self._path(path))

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)
