"""Path and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession, name: str) -> str | None:
    """Return a Hadoop configuration value, whether set via `spark.hadoop.<name>` or in Hadoop's config files."""
    return spark._jsc.hadoopConfiguration().get(name)


class Location:
    """A file or directory path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    @staticmethod
    def from_uri(spark: SparkSession, uri: str) -> Location:
        """Create a path from a percent-encoded URI."""
        return Location(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.qualified().rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped so that readers match it literally."""
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)

    def scheme(self) -> str:
        """Return the URI scheme. Raise ValueError if the session has no file system configured for it."""
        try:
            return self.qualified().partition(":")[0]
        except Py4JJavaError as error:
            raise ValueError(
                f"the session has no file system for {self}: {error.java_exception}"
            ) from error

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[Location]:
        """List the directory's entries sorted by name, or return an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return [
            self / name
            for name in sorted(
                status.getPath().getName() for status in fs.listStatus(path)
            )
        ]

    def size(self) -> int:
        """Return the size in bytes of a file, or the recursive total for a directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory. Raise FileExistsError if the target already exists."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class RunOwnedDirectory(Location):
    """A uniquely named directory owned by the current run. This is the only kind of path the library can delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
