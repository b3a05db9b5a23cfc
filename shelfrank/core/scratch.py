"""Scratch storage in the cluster's shared checkpoint directory, for results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.folders import TemporaryFolder
from shelfrank.session import overridden

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the application or enclosing :func:`scratch_scope` ends."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.uri}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_shared_root(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table with the given Parquet ``options`` and read it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size statistics, so downstream
    joins broadcast the result only if it is small and shuffle it otherwise.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "table"), **options)


def frees_scratch[**P](
    step: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        path = scratch_path(rows.sparkSession, "result")
        with scratch_scope(rows.sparkSession):
            return _write_and_reload(step(rows, *args, **kwargs), path)

    return wrapper


def frees_shuffles[**P, R](
    step: Callable[Concatenate[DataFrame, P], R],
) -> Callable[Concatenate[DataFrame, P], R]:
    """Decorate a step so Spark deletes shuffle files after each of its actions instead of at garbage collection."""

    @wraps(step)
    def wrapper(rows: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> R:
        with overridden(
            rows.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return step(rows, *args, **kwargs)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached result.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, root)
    return _application_folders[key]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
