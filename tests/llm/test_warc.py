import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter

import pytest

from shelfrank.core.frames import create_small_df
from shelfrank.llm import warc
from shelfrank.llm.warc_records import CorruptArchiveError, iter_record_chunks
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

# Synthetic pages; one payload looks like a WARC record, and one URL attempts header injection.
PAGES = [
    (5, "http://a.test/5", "<p>same é</p>"),
    (3, "http://a.test/3", "<p>same é</p>"),
    (3, "http://a.test/3", "<p>same é</p>"),
    (None, "http://a.test/none", "<p>same é</p>"),
    (1, None, None),
    (2, "http://a.test/\r\nWARC-Type: revisit", ""),
    (4, "http://a.test/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (6, "http://a.test/long", generate_text(1, 40_000)),
    (7, "http://a.test/even", "x" * 2000),
]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def pages(spark):
    return with_conflicting_columns(
        create_small_df(
            spark, PAGES, "page_id bigint, url string, html string"
        ).repartition(3)
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trip(spark, tmp_path, min_revisit_bytes):
    expected, first_id_by_payload = Counter(), {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected[page_id, len(payload), digest(payload), *type_and_reference, True] += 1
        first_id_by_payload.setdefault(payload, page_id)

    output_dir = str(tmp_path / "with space+%20")
    archives_df = warc.write_archives(
        pages(spark), output_dir, min_revisit_bytes, chunk_bytes=500, archive_bytes=600
    )
    assert sum(row.n_records for row in archives_df.collect()) == len(PAGES)
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, output_dir), chunk_bytes=1000
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
    assert to_multiset(warc.describe_records(chunks_df), *columns) == expected

    payloads, headers = {}, {}
    for chunk in chunks_df.orderBy("record_id", "chunk_no").collect():
        payload_prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 1000 and (
            chunk.bytes_so_far,
            chunk.digest_so_far,
        ) == (len(payload_prefix), digest(payload_prefix))
        headers[chunk.record_id] = chunk.headers
    restored = Counter(
        payloads[fields.get("warc-refers-to", record_id)]
        for record_id, fields in headers.items()
    )
    assert restored == Counter((html or "").encode() for _, _, html in PAGES)


def test_writes_standard_warc_format_and_rejects_non_empty_directory(spark, tmp_path):
    warc.write_archives(pages(spark).where("page_id = 7"), str(tmp_path))
    (archive,) = tmp_path.iterdir()
    header, _, block = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n" + b"x" * 2000 + b"\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark), str(tmp_path))


def test_reads_large_record_with_bounded_memory(tmp_path):
    size = 2**25
    (tmp_path / "large.warc").write_bytes(
        b"WARC/1.0\r\ncontent-length: %d\r\n\r\n" % size + bytes(size)
    )
    with (tmp_path / "large.warc").open("rb") as stream:
        tracemalloc.start()
        n_bytes = sum(len(chunk["data"]) for chunk in iter_record_chunks(stream, 2**16))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert n_bytes == size and peak < 2**20


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "data",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", b"WARC/1.1\r\nA: b\r\n\r\n", b"junk"],
)
def test_corrupt_archive_raises_error(data):
    with pytest.raises(CorruptArchiveError):
        list(iter_record_chunks(io.BytesIO(data), 4))
