"""File system operations used by the jobs, for any Hadoop-compatible storage."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    @property
    def arrow_uri(self) -> str:
        """The PyArrow-compatible URI, for tasks that write to the directory directly."""
        return quote(self.uri, safe="/:@").replace("s3a://", "s3://", 1)

    def names(self) -> list[str]:
        """Return the sorted names of the files and subdirectories, without recursing."""
        if not self._files.exists(self._path):
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return sorted(
            path.rpartition("/")[2] for path in joined.split(f",{self.uri}") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def stamp(self) -> str:
        """Return a metadata fingerprint that changes when the directory or file at this path is modified."""
        summary = self._files.getContentSummary(self._path)
        status = self._files.getFileStatus(self._path)
        return f"{self.uri} {summary.getFileCount()} {summary.getLength()} {status.getModificationTime()}"

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._new_path(self._path, name), False).close()

    def concatenate(
        self,
        name: str,
        parts: Sequence[str],
        header: bytes,
        footer: bytes,
        skip: int = 0,
    ) -> None:
        """Stream ``header``, the concatenated ``parts`` minus the first ``skip`` bytes, and ``footer`` to a new file."""
        io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
        with closing(
            self._files.create(self._new_path(self._path, name), False)
        ) as target:
            target.write(header)
            for path in (self._new_path(self._path, part) for part in parts):
                skipped_bytes = min(skip, self._files.getFileStatus(path).getLen())
                skip -= skipped_bytes
                with closing(self._files.open(path)) as source:
                    io_utils.skipFully(source, skipped_bytes)
                    io_utils.copyBytes(source, target, 2**16, False)
            target.write(footer)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file; both names are relative to the directory."""
        if not self._files.rename(
            self._new_path(self._path, name), self._new_path(self._path, new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/shelfrank-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
