"""Write web pages to WARC archives and read archives back as a DataFrame of payload chunks.

For both reads and writes, payloads are split into rows of at most ``chunk_bytes``, numbered within each record. The
writer streams these rows into gzip members. The reader emits each chunk with the running SHA-1 of the payload, so a
record of any size can be read and verified without loading it fully into memory.
"""

import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.core.folders import Folder
from shelfrank.core.joins import join_lookup
from shelfrank.core.matrices import Batches
from shelfrank.core.ordering import first_per_key
from shelfrank.core.scratch import materialize
from shelfrank.llm.columns import null_to_empty, materialize_with_row_ids
from shelfrank.llm.exact_dedup import split_duplicate_candidates
from shelfrank.llm.warc_records import (
    RECORD_END,
    IDENTICAL_PAYLOAD_PROFILE,
    VERSION,
    encode_base32,
    build_header_block,
    iter_record_chunks,
)

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**28

CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no bigint, is_last boolean, data binary, bytes_so_far bigint, "
    "digest_so_far string, headers map<string, string>, http_headers map<string, string>"
)

_BATCH_BYTES = 2**24
_PAYLOAD_TYPE = "text/html; charset=utf-8"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each ``archive`` with its ``n_records``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated, including across duplicate rows: the one with the smallest ID (nulls last)
    is stored as a response, and the rest as revisit records that refer to it. A null ID is omitted from the header,
    and a null URL becomes ``about:blank``. Other columns are ignored, and empty input produces no archives.

    The folder must be empty and on a filesystem PyArrow can write to. Archives are renamed to their final name only
    when complete, and a retried task overwrites its own output. Tasks roll over to a new archive after
    ``archive_bytes``.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    target.create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks = _split_payloads(_plan_records(pages, min_revisit_bytes), chunk_bytes)
    write = partial(
        _write_partition,
        folder=target.arrow_uri,
        date=date,
        archive_bytes=archive_bytes,
    )
    return materialize(chunks.mapInArrow(write, "archive string, n_records bigint"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI of each uncompressed or gzipped ``archive`` in a folder."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select(F.col("_metadata.file_path").alias("archive"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all record payloads from each ``archive`` as ``CHUNK_SCHEMA`` rows. A corrupt archive raises an error.

    An empty payload yields one empty chunk. The last chunk of a record includes its headers, keyed by lowercase name.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    read = partial(
        _read_partition, chunk_bytes=chunk_bytes, schema=to_arrow_schema(schema)
    )
    return (
        archives.select("archive")
        .repartitionByRange(max(1, archives.count()), "archive")
        .mapInArrow(read, schema)
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its page, full payload size and digest, record type and referenced page.

    For stored payloads, the size and digest are computed on read, and ``intact`` indicates whether the digest matches
    the declared one. Revisit records store no payload, so their values come from the headers.
    """
    is_revisit = F.expr("headers['warc-type'] = 'revisit'")
    declared_digest = F.expr(
        "upper(substring_index(headers['warc-payload-digest'], ':', -1))"
    )
    revisit_size = F.when(
        is_revisit, F.expr("try_cast(http_headers['content-length'] AS bigint)")
    )
    return chunks.where("is_last").select(
        F.expr("try_cast(headers['page-id'] AS bigint) AS page_id"),
        revisit_size.otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        F.expr("headers['warc-type'] AS record_type"),
        F.expr("try_cast(headers['refers-to-page-id'] AS bigint) AS refers_to"),
        F.expr("headers['warc-target-uri'] AS url"),
        F.expr("chunk_no + 1 AS n_chunks"),
        (is_revisit | (declared_digest == F.col("digest_so_far"))).alias("intact"),
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build responses with a ``payload`` and revisits with an ``original``, without shuffling unique payloads."""
    records = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {"size": F.octet_length("payload"), "sha1": F.unhex(F.sha1("payload"))}
    )
    unique, candidates = split_duplicate_candidates(
        records.where(F.col("size") >= min_revisit_bytes), F.col("payload")
    )
    if min_revisit_bytes > 0:
        unique = unique.union(records.where(F.col("size") < min_revisit_bytes))

    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    candidates = candidates.withColumn("content", F.sha2("payload", 256))
    responses = first_per_key(candidates, ["content"], _page_order())
    metadata = materialize_with_row_ids(candidates.drop("payload"))
    originals = metadata.groupBy("content").agg(
        F.min(F.struct(*_page_order(), "serial")).alias("original")
    )
    revisits = join_lookup(metadata, materialize(originals), ["content"]).where(
        "serial <> original.serial"
    )
    revisits = revisits.drop("serial").withColumn("payload", F.lit(b""))
    return unique.unionByName(responses, True).unionByName(revisits, True)


def _page_order() -> list[Column]:
    return [F.isnull("page_id"), F.col("page_id"), F.col("url")]


def _split_payloads(records: DataFrame, chunk_bytes: int) -> DataFrame:
    counted = records.withColumn(
        "last_chunk", F.expr(f"int(greatest(length(payload) - 1, 0) div {chunk_bytes})")
    )
    exploded = counted.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk"))
    )
    data = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return exploded.withColumn("data", data).drop("payload")


def _write_partition(
    batches: Batches, folder: str, date: str, archive_bytes: int
) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    chunks = chain.from_iterable(batch.to_pylist() for batch in batches)
    for archive_no, first_chunk in enumerate(chunks):
        name = f"part-{TaskContext.get().partitionId():06d}-{archive_no:04d}.warc.gz"
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            n_records = _fill_archive(
                archive, chain([first_chunk], chunks), name, date, archive_bytes
            )
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {"archive": [f"{folder}/{name}"], "n_records": [n_records]}
        )


def _fill_archive(
    archive: pa.NativeFile,
    chunks: Iterator[dict],
    name: str,
    date: str,
    archive_bytes: int,
) -> int:
    """Write complete records, one gzip member each, until ``archive_bytes`` is reached. Return the record count."""
    n_records = 0
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
            archive.write(
                compressor.compress(
                    _build_record_headers(chunk, f"{name}/{n_records}", date)
                )
            )
        archive.write(compressor.compress(chunk["data"]))
        if chunk["chunk_no"] == chunk["last_chunk"]:
            archive.write(compressor.compress(RECORD_END) + compressor.flush())
            n_records += 1
            if archive.tell() >= archive_bytes:
                break
    return n_records


def _build_record_headers(record: dict, location: str, date: str) -> bytes:
    """Build the WARC and HTTP headers. Responses that revisits may refer to derive their ID from the content hash."""

    def build_record_id(name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}').urn}>"

    original = record["original"]
    http_block = build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": _PAYLOAD_TYPE, "Content-Length": record["size"]},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(
            location if original else record["content"] or location
        ),
        "WARC-Date": date,
        "WARC-Target-URI": record["url"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(record['sha1'])}",
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_block) + (0 if original else record["size"]),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(record["content"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return build_header_block(VERSION, fields) + http_block


def _read_partition(batches: Batches, chunk_bytes: int, schema: pa.Schema) -> Batches:
    batch_rows = max(1, min(1024, _BATCH_BYTES // chunk_bytes))
    for uri in chain.from_iterable(batch["archive"].to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(uri)
        with io.BufferedReader(
            fs.open_input_stream(path, compression="detect"), CHUNK_BYTES
        ) as stream:
            for chunks in batched(iter_record_chunks(stream, chunk_bytes), batch_rows):
                yield pa.RecordBatch.from_pylist(
                    [{"archive": uri, **chunk} for chunk in chunks], schema
                )
