"""Write-once output directories that become visible to readers only when committed."""

from __future__ import annotations

import hashlib
import json
import logging
import re
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.filesystem import RunOwnedDirectory, Location

SUCCESS_MARKER = "_SUCCESS"
SCHEMA_FILE = "_schema.json"
EDITIONS, EDITION_FILE = "_editions", "_edition"
MAX_CLEANUP_ATTEMPTS = 20
RETRY_DELAY_SECONDS = 0.3
SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]{0,200}"

log = logging.getLogger(__name__)


def folder_name(file_name: str) -> str:
    """Return the directory name for a JSON file's part files: the file name if filesystem-safe, otherwise its hash."""
    hashed_name = f"{hashlib.sha256(file_name.encode()).hexdigest()}.json"
    return file_name if re.fullmatch(SAFE_NAME_PATTERN, file_name) else hashed_name


def folder_name_column(file_name: Column) -> Column:
    """Return the column expression equivalent of `folder_name`."""
    hashed_name = F.concat(F.sha2(file_name, 256), F.lit(".json"))
    return F.when(file_name.rlike(rf"\A{SAFE_NAME_PATTERN}\z"), file_name).otherwise(
        hashed_name
    )


def is_finished(folder: Location) -> bool:
    return (folder / SUCCESS_MARKER).exists()


def write_once(target: Location, write_fn: Callable[[Location], None]) -> bool:
    """Write to a hidden staging directory, then rename it to `target`. Return False if `target` is already committed.

    The commit is atomic on any filesystem with atomic directory renames.
    """
    if is_finished(target):
        log.warning("%s is already finished; skipping it", target)
        return False
    if target.exists():
        raise FileExistsError(
            f"{target} exists but is not a finished output; it is left as it is"
        )
    staging_dir = RunOwnedDirectory(target.parent, "_pending")
    _fill(staging_dir, write_fn)
    staging_dir.rename_to(target)
    return True


def save_schema(folder: Location, schema: StructType) -> None:
    """Write the schema to a sidecar file so readers can skip schema inference."""
    (folder / SCHEMA_FILE).write_text(schema.json())


def load_schema(folder: Location) -> StructType | None:
    schema_file = folder / SCHEMA_FILE
    return (
        StructType.fromJson(json.loads(schema_file.read_text()))
        if schema_file.exists()
        else None
    )


class VersionedTable:
    """A Parquet table stored as one directory per version. Reads use the latest committed version.

    Commits need no renames, so they are also safe on object stores. Older versions are retained for active readers.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def current(self) -> Location | None:
        return next(filter(self._counts, reversed(self.attempts())), None)

    def publish(
        self, write_fn: Callable[[Location], None], edition: Location | None = None
    ) -> RunOwnedDirectory:
        """Write the next version using `write_fn`. With an `edition`, it is visible only once that edition commits."""
        versions = self.attempts()
        if versions and not self._counts(versions[-1]):
            log.warning(
                "%s is unfinished and is not read; remove it unless its run is still going",
                versions[-1],
            )
        version_number = int(versions[-1].name[1:9]) + 1 if versions else 1
        version = RunOwnedDirectory(self.folder, f"v{version_number:08d}")
        if edition:
            (version / EDITION_FILE).write_text(edition.name)
        _fill(version, write_fn)
        return version

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"{self.folder} has no finished version")
        return self.folder.spark.read.parquet(version.path)

    def attempts(self) -> list[Location]:
        """List all version directories, oldest first, including uncommitted ones."""
        return [
            child
            for child in self.folder.children()
            if re.fullmatch(r"v[0-9]{8}-[0-9a-f]+", child.name)
        ]

    def _counts(self, version: Location) -> bool:
        if not is_finished(version):
            return False
        edition_file = version / EDITION_FILE
        return not edition_file.exists() or is_finished(
            self.folder.parent / EDITIONS / edition_file.read_text()
        )


def _fill(folder: RunOwnedDirectory, write_fn: Callable[[Location], None]) -> None:
    """Run `write_fn` on a new directory and add the success marker. Delete partial output on failure."""
    try:
        write_fn(folder)
        if not is_finished(folder):
            (folder / SUCCESS_MARKER).write_text("")
    except BaseException:
        # Retry the delete: the failed job's remaining tasks are still being cancelled and may recreate the directory.
        for _ in range(MAX_CLEANUP_ATTEMPTS):
            folder.remove()
            time.sleep(RETRY_DELAY_SECONDS)
            if not folder.exists():
                break
        raise
