"""Scratch storage in the cluster's shared checkpoint directory, so intermediate data survives executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.filesystem import RunOwnedDirectory, Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class _Workspace:
    """An application's directory under the shared scratch root, together with its cleanup callbacks."""

    def __init__(self, scratch_root: Location) -> None:
        self.folder = RunOwnedDirectory(scratch_root, "starloom")
        self.cleanup = ExitStack()
        self.cleanup.callback(self.folder.remove)


_workspaces: dict[tuple[str, str], _Workspace] = {}
_workspaces_lock = threading.Lock()


def scratch_folder(spark: SparkSession, label: str) -> RunOwnedDirectory:
    """Return a unique scratch directory path. Its files are retained until `release_scratch` is called."""
    return RunOwnedDirectory(Location(spark, _get_workspace(spark).folder.path), label)


def register_cleanup(spark: SparkSession, callback: Callable[[], object]) -> None:
    """Register a callback to run before `release_scratch` deletes files, e.g. to drop a scratch table."""
    _get_workspace(spark).cleanup.callback(callback)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[RunOwnedDirectory]:
    """Yield a scratch directory and delete it on exit, even if the block raises."""
    folder = scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch files. Results that were not written elsewhere become unreadable."""
    with _workspaces_lock:
        for key in [
            key for key in _workspaces if key[0] == spark.sparkContext.applicationId
        ]:
            _workspaces.pop(key).cleanup.close()


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = (folder or scratch_folder(df.sparkSession, "rows")).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, folder: Location | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the given aggregate metrics, without running an extra job.

    Metrics are observed in the write stage, where Spark counts each task once even if it is retried.
    """
    if not metrics:
        return materialize(df, folder), {}
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()]),
        folder,
    )
    return materialized, observation.get


class IterationCheckpoint:
    """A rolling checkpoint for a DataFrame in an iterative job. Only the latest iteration is kept on disk."""

    def __init__(self) -> None:
        self.metrics: dict = {}
        self._folder: RunOwnedDirectory | None = None

    def advance(self, df: DataFrame, **metrics: Column) -> DataFrame:
        folder = scratch_folder(df.sparkSession, "state")
        materialized, self.metrics = materialize_with_metrics(df, folder, **metrics)
        self.close()
        self._folder = folder
        return materialized

    def close(self) -> None:
        if self._folder:
            self._folder.remove()


def _get_workspace(spark: SparkSession) -> _Workspace:
    scratch_root = _get_scratch_root(spark)
    with _workspaces_lock:
        return _workspaces.setdefault(
            (spark.sparkContext.applicationId, scratch_root),
            _Workspace(Location(spark, scratch_root)),
        )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starloom-", ignore_cleanup_errors=True)
