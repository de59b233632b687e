"""File system access for Python tasks. The module is pickled by value and shipped to executors with the tasks."""

from __future__ import annotations

import posixpath
import re
import shutil
import sys
import uuid
from dataclasses import dataclass, field
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from starloom.filesystem import Location, get_hadoop_conf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
S3_SCHEMES = ("s3", "s3a", "s3n")
SUPPORTED_SCHEMES = ("file", "hdfs", "gs", *S3_SCHEMES)
# The session's S3 settings that are propagated to tasks, mapped to their Arrow option names.
S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.assumed.role.arn": "role_arn",
}


@dataclass(frozen=True)
class TaskFileSystem:
    """Gives tasks access to fully qualified Hadoop paths through Arrow file systems."""

    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    def open(self, path: str) -> BinaryIO:
        filesystem, fs_path = self.resolve(path)
        return filesystem.open_input_stream(
            fs_path, compression=None, buffer_size=CHUNK_BYTES
        )

    def read(self, path: str, start: int, end: int) -> bytes:
        filesystem, fs_path = self.resolve(path)
        with filesystem.open_input_file(fs_path) as file:
            return file.read_at(end - start, start)

    def exists(self, path: str) -> bool:
        filesystem, fs_path = self.resolve(path)
        return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound

    def create(self, path: str) -> BinaryIO:
        filesystem, fs_path = self.resolve(path)
        filesystem.create_dir(posixpath.dirname(fs_path))
        return filesystem.open_output_stream(fs_path, compression=None)

    def move(self, path: str, target: str) -> None:
        filesystem, fs_path = self.resolve(target)
        filesystem.create_dir(posixpath.dirname(fs_path))
        filesystem.move(self.resolve(path)[1], fs_path)

    def put(self, path: str, content: BinaryIO) -> None:
        """Write to a hidden temporary file and rename it, so failed or retried tasks leave no partial output."""
        temp_path = f"{posixpath.dirname(path)}/_pending-{uuid.uuid4().hex}"
        with self.create(temp_path) as output:
            shutil.copyfileobj(content, output, CHUNK_BYTES)
        self.move(temp_path, path)

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, uri_path = split_uri(path)
        if scheme == "file":
            return fs.LocalFileSystem(), uri_path
        if scheme in S3_SCHEMES:
            return fs.S3FileSystem(**self.s3_options), authority + uri_path
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return filesystem, root.rstrip("/") + uri_path


def split_uri(path: str) -> tuple[str, str, str]:
    """Split a fully qualified path into its scheme, authority and path components."""
    return re.fullmatch(r"([\w+.-]+):(?://([^/]*))?(/.*)", path, re.DOTALL).groups("")


def require_supported_filesystem(location: Location) -> None:
    """Fail fast, before any task starts, if tasks do not support the location's scheme."""
    if location.scheme() not in SUPPORTED_SCHEMES:
        raise ValueError(
            f"tasks cannot open {location}: its scheme is not one of {', '.join(SUPPORTED_SCHEMES)}"
        )


def task_files(spark: SparkSession) -> TaskFileSystem:
    """Create a `TaskFileSystem` with the session's S3 settings."""
    options = {
        option: get_hadoop_conf(spark, conf_key)
        for conf_key, option in S3_OPTIONS.items()
    }
    return TaskFileSystem({option: value for option, value in options.items() if value})
