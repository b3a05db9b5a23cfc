"""Unpack a table of file contents into a delivery folder with a manifest of file ids."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from shelfrank.core.folders import Folder
from shelfrank.core.scratch import materialize

_SUBFOLDER = "nested"


class Delivery(NamedTuple):
    """A folder of review files.

    Attributes:
        folder: Path of the folder containing the files.
        manifest: Maps each ``file_name`` to a ``file_id``, which defines the file order. Defaults to name order.
    """

    folder: str
    manifest: DataFrame | None = None


def unpack_delivery(files: DataFrame, folder: str) -> Delivery:
    """Write each row's ``file_text`` from the executors to a file in a shared folder.

    Input paths are untrusted. Each file is named with its id and a sanitized suffix of its path, and all paths with a
    directory component map to a single subfolder. Files are moved to their final names only when complete, and task
    retries are idempotent.
    """
    subfolder = Folder(files.sparkSession, f"{folder}/{_SUBFOLDER}")
    subfolder.create()
    uri = subfolder.arrow_uri.removesuffix(f"/{_SUBFOLDER}")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_text"]
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_id", "file_path", "file_name"])

    name_expr = f"""concat(if(contains(file_path, '/'), '{_SUBFOLDER}/', ''), file_id, '_',
                           right(regexp_replace(file_path, '[^A-Za-z0-9._-]', '_'), 100))"""
    named_files = files.selectExpr(
        "file_id", "file_path", f"{name_expr} AS file_name", "file_text"
    )
    manifest = named_files.mapInArrow(
        write_files, "file_id bigint, file_path string, file_name string"
    )
    return Delivery(folder, materialize(manifest))
