"""File and directory operations on any Hadoop file system (HDFS, object stores, local disk)."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path to a directory or file that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._made_here = False
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make(self) -> "Folder":
        """Create the directory if it does not exist."""
        if not self.exists():
            self._made_here = self._fs.mkdirs(self._path)
        return self

    def statuses(self):
        """Glob this path and return the Java `FileStatus` array, or a falsy value if no match."""
        return self._fs.globStatus(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = (
            Folder(self.spark, f"{escape_glob(self.path)}/{pattern}").statuses() or []
        )
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self._fs.createNewFile(self._make_path(self._path, name))

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at this path."""
        temp_file = Folder(self.spark, f"{self.path}.draft")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete the directory recursively, but only if this instance created it."""
        if self._made_here:
            self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Delete the directory on application exit, but only if this instance created it."""
        if self._made_here:
            self._fs.deleteOnExit(self._path)
