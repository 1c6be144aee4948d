"""Archives as other programs write them: any record ids and header case, damaged and very large records."""

from __future__ import annotations

import gzip
import os
import random
import tempfile
import time

from ridelake.llm.queries import archived_pages
from ridelake.llm.warc import read_warc

BODY = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n"


def record(name: str, payload: bytes, kind: str = "application/http; msgtype=response") -> bytes:
    block = BODY + payload if kind.startswith("application/http") else payload
    head = f"WARC/1.0\r\nwarc-type: response\r\nWARC-RECORD-ID: <{name}>\r\ncontent-type: {kind}\r\ncontent-length:{len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1)


def archive(content: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="ridelake-warc-")
    with open(f"{folder}/made.warc.gz", "wb") as f:
        f.write(content)
    return folder


def test_foreign_and_damaged_records(spark):
    noise = random.Random(1).randbytes(3000)
    whole = [record(f"urn:uuid:{i}", noise + bytes([i])) for i in range(5)]
    broken = bytearray(whole[1])
    broken[1500] ^= 255  # inside the payload
    short = record("urn:uuid:8", b"made up")[:-12]
    plain = record("urn:uuid:9", b"just\r\n\r\ntext", "text/plain")
    folder = archive(whole[0] + bytes(broken) + whole[2] + plain + whole[3][:2000] + whole[4] + short)
    for split in (700, 64 << 20):
        found = {r.record_id: r for r in read_warc(spark, folder, split).collect()}
        assert {k: r.damaged for k, r in found.items()} == {
            f"urn:uuid:{i}": i in (1, 3, 8) for i in (0, 1, 2, 3, 4, 8, 9)
        }
        assert all(found[f"urn:uuid:{i}"].payload == noise + bytes([i]) for i in (0, 2, 4))
        assert found["urn:uuid:9"].payload == b"just\r\n\r\ntext"


def test_a_large_record_is_read_in_linear_time(spark):
    folder = archive(record("urn:uuid:1", os.urandom(1 << 20) * 100))
    start = time.monotonic()
    assert read_warc(spark, folder).select("payload_bytes", "damaged").first() == (100 << 20, False)
    assert time.monotonic() - start < 30


def test_pages_come_back_under_their_ids(spark):
    folder = tempfile.mkdtemp(prefix="ridelake-pages-")
    long = "made up " * 20
    rows = [(-5, "u", long), (3, None, long), (7, "u", None), (8, "u", "short"), (9, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, folder).collect())
    assert found == [
        (-5, 160, "response", None),
        (3, 160, "revisit", -5),
        (7, 0, "response", None),
        (8, 5, "response", None),
        (9, 5, "response", None),
    ]
