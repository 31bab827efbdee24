"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read."""

from __future__ import annotations

import copy
import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A file or directory on any file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        unqualified_path = self._hadoop_path(path)
        self._system = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._path = self._hadoop_path(self._path, name)
        return child

    def pattern(self) -> str:
        return escape_glob(str(self))

    def arrow_uri(self) -> str:
        """Return an Arrow-compatible URI for accessing this path from Python tasks."""
        if str(self).startswith("file:"):
            return "/" + str(self).removeprefix("file:").lstrip("/")
        return re.sub(r"^s3[an]:", "s3:", str(self)).rstrip("/")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._path.depth()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory. Use only on a directory that the caller has just created."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, so that readers see either all of ``text`` or no file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"Could not create {self}")
