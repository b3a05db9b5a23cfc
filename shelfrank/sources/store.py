"""Versioned storage with atomic commits, so interrupted or retried jobs cannot corrupt results.

Every write goes to a new subfolder and is committed by creating a marker of the same name in ``_commits``. Readers
therefore never see a partial write, and nothing is ever overwritten or deleted. A write may include a load id;
later writes with that id are skipped, which makes retried loads and replayed micro-batches idempotent. Each folder
assumes a single writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.core.folders import Folder
from shelfrank.core.joins import filter_by_keys
from shelfrank.core.ordering import last_per_key

logger = logging.getLogger(__name__)

MAX_PARTS = 16

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_COMMIT_MARKER_PATTERN = re.compile(
    rf"([0-9]{{8}})-(full|part|from[0-9]{{8}})-([0-9a-f]{{8}})(?:-({_LOAD_ID_PATTERN.pattern}))?"
)


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    load_id: str | None

    @property
    def name(self) -> str:
        return "-".join(filter(None, self))


class VersionedFolder:
    """A folder whose current snapshot is the latest ``full`` commit plus the ``part`` commits after it.

    A ``from<number>`` commit supersedes the earlier commits from that number onward.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_commits")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def has_load(self, load_id: str) -> bool:
        """Return whether a write with this load id has been committed."""
        return any(commit.load_id == load_id for commit in self._commits())

    def current_paths(self) -> list[str]:
        """Return the subfolders in the current snapshot, oldest first."""
        if not (active_commits := self._live()):
            raise FileNotFoundError(f"nothing has been saved in {self.path}")
        return [f"{self.path}/{commit.name}" for commit in active_commits]

    def superseded_paths(self) -> list[str]:
        """Return the subfolders that new readers no longer need, for external retention cleanup."""
        active_paths = set(self.current_paths())
        return [
            path
            for commit in self._commits()
            if (path := f"{self.path}/{commit.name}") not in active_paths
        ]

    def version(self) -> str:
        """Return the name of the latest commit, or an empty string if there is none."""
        return "".join(commit.name for commit in self._commits()[-1:])

    def commit(
        self,
        write_fn: Callable[[str], None],
        kind: str = "full",
        load_id: str | None = None,
    ) -> None:
        """Write a new subfolder with ``write_fn`` and commit it, unless ``load_id`` is already committed."""
        if load_id is not None and not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"a load id consists of letters, digits, '-' and '_': {load_id!r}"
            )
        commits = self._commits()
        if load_id is not None and load_id in [commit.load_id for commit in commits]:
            logger.info("%s already holds load %s", self.path, load_id)
            return
        commit = _Commit(
            f"{len(commits) + 1:08d}", kind, uuid.uuid4().hex[:8], load_id or ""
        )
        write_fn(f"{self.path}/{commit.name}")
        self._markers.touch(commit.name)
        logger.info("saved %s/%s", self.path, commit.name)

    def _live(self) -> list[_Commit]:
        active_commits = []
        for commit in self._commits():
            if commit.kind != "part":
                first_superseded = (
                    "" if commit.kind == "full" else commit.kind.removeprefix("from")
                )
                active_commits = [
                    earlier
                    for earlier in active_commits
                    if earlier.number < first_superseded
                ]
            active_commits.append(commit)
        return active_commits

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*marker.groups())
            for marker in map(_COMMIT_MARKER_PATTERN.fullmatch, self._markers.names())
            if marker
        ]


class Table(VersionedFolder):
    """A Parquet table with atomic replace and append."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._schema: StructType | None = None

    def replace(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back."""
        self._write(rows, "full", load_id, partition_by)
        return self.read()

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append rows to an unpartitioned table."""
        self._write(rows, "part", load_id)

    def compact(self, max_parts: int = MAX_PARTS, order: Sequence[str] = ()) -> None:
        """Compact the latest commits into one, sorted by ``order``, if more than ``max_parts`` follow the base commit.

        An older commit is included only if it is no larger than the data already being compacted. This limits write
        amplification: a row is rewritten roughly once each time the data written after it doubles.
        """
        active_commits = self._live()
        if len(active_commits) <= max_parts + 1:
            return
        paths = [f"{self.path}/{commit.name}" for commit in active_commits]
        sizes = [Folder(self.spark, path).size() for path in paths]
        start = len(active_commits) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        merged = self._fold(paths[start:])
        self._write(
            merged.orderBy(*order) if order else merged,
            f"from{active_commits[start].number}",
            None,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        return self._scan(self.current_paths())

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by a committed load."""
        return self._scan(
            [
                f"{self.path}/{commit.name}"
                for commit in self._commits()
                if commit.load_id == load_id
            ]
        )

    def _fold(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        load_id: str | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.commit(
            lambda path: rows.write.parquet(
                path, partitionBy=list(partition_by) or None
            ),
            kind,
            load_id,
        )
        self._schema = rows.schema

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key, where an upsert writes only the changed rows.

    Reads merge the deltas into the base commit. With more than ``max_changes`` deltas, the latest are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = MAX_PARTS,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_changes = max_changes

    def upsert(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Keys must be unique within ``rows``."""
        self.append(rows, load_id)
        self.compact(self.max_changes)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._fold(self.current_paths())

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``lookup_keys``, which should be materialized."""
        paths = self.current_paths()
        if len(paths) == 1:
            return filter_by_keys(self._scan(paths), lookup_keys, self.key)
        return self._newest(filter_by_keys(self._history(paths), lookup_keys, self.key))

    def _fold(self, paths: Sequence[str]) -> DataFrame:
        base_path, *delta_paths = paths
        base = self._scan([base_path])
        if not delta_paths:
            return base
        unchanged = filter_by_keys(base, self._scan(delta_paths), self.key, "left_anti")
        changed = (
            self._scan(delta_paths)
            if len(delta_paths) == 1
            else self._newest(self._history(delta_paths))
        )
        return unchanged.unionByName(changed).select(*base.columns)

    def _history(self, paths: Sequence[str]) -> DataFrame:
        commit_dfs = [
            self._scan([path]).withColumn("_write", F.lit(index))
            for index, path in enumerate(paths)
        ]
        return reduce(DataFrame.unionByName, commit_dfs)

    def _newest(self, history: DataFrame) -> DataFrame:
        return last_per_key(history, self.key, ["_write"]).drop("_write")
