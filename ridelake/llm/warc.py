"""WARC archives: gzip members written by tasks, and a reader that splits large files.

Archives hold one gzip member per record, as the format asks, so a reader can
start in the middle of a file. Tasks reach files through ``pyarrow.fs``, which
opens local and mounted paths, S3, GCS and HDFS (the last needs libhdfs).
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.workspace import materialize

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
# Payload bytes handed to Spark at a time.
BATCH_BYTES = 8 << 20
DATE = "1970-01-01T00:00:00Z"
# Record ids that are no URI of their own are written after this.
RECORD = "urn:record:"
# Signs that may stand in a URI as they are; others are percent-encoded.
URI_SIGNS = ":/?#[]@!$&'()*+,;=%-._~"
READ_SCHEMA = (
    "file string, offset long, record_id string, record_type string, uri string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string, damaged boolean"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there; Spark writes local URIs as ``file:/``."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``record_id, uri, payload`` with digest, length and, for repeated payloads, the record they refer to.

    Of records with equal payloads of at least ``min_bytes``, all but the one with
    the smallest id refer to it. A null payload counts as empty.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b"").cast("binary"))
    rows = pages.select(
        "record_id",
        "uri",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    first = (
        rows.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload_digest", "first_id")
    )
    return rows.join(first, "payload_digest", "left").select(
        "record_id",
        "uri",
        "payload",
        "payload_digest",
        "payload_bytes",
        F.when(F.col("first_id") != F.col("record_id"), F.col("first_id")).alias("refers_to"),
    )


def _name(record_id: str | None) -> str:
    return f"<{RECORD}{'' if pd.isna(record_id) else record_id}>"


def _record(row) -> bytes:
    revisit = not pd.isna(row.refers_to)
    head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" f"Content-Length: {row.payload_bytes}\r\n\r\n"
    ).encode()
    block = head if revisit else head + row.payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(row.record_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha256:{row.payload_digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row.uri is not None:
        fields.append(f"WARC-Target-URI: {quote(row.uri, safe=URI_SIGNS)}")
    if revisit:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: {_name(row.refers_to)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str) -> int:
    """Write the rows of ``mark_revisits`` as archives in a new ``folder``; returns the number of files.

    Each task writes one file under a name of its own attempt. Only files whose
    task was recorded as done move into ``folder``, so a task that ran twice or
    was lost leaves no second copy of its records.
    """
    attempts = f"{folder}/attempts-{uuid.uuid4().hex}"

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open(attempts)
        store.create_dir(path, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(_record(row))
        if out:
            out.close()
            yield pd.DataFrame({"name": [name]})

    typed = records.withColumn("refers_to", F.col("refers_to").cast("string")).withColumn(
        "record_id", F.col("record_id").cast("string")
    )
    names = [r["name"] for r in materialize(typed.mapInPandas(written, "name string")).collect()]
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    for name in names:
        store.move(f"{_open(attempts)[1]}/{name}", f"{path}/{name}")
    if store.get_file_info(_open(attempts)[1]).type == fs.FileType.Directory:
        store.delete_dir(_open(attempts)[1])
    return len(names)


class _Window:
    """A file read forwards, of which one piece is held at a time."""

    def __init__(self, file, at: int) -> None:
        self.file = file
        self.restart(at)

    def restart(self, at: int) -> None:
        self.file.seek(at)
        self.at, self.data = at, b""

    def more(self) -> bool:
        piece = self.file.read(READ_BYTES)
        self.data += piece
        return bool(piece)

    def drop(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _readable(unpacker, data: bytes) -> bytes:
    """What can be unpacked before the first byte that can't."""
    out = bytearray()
    try:
        for i in range(len(data)):
            out += unpacker.decompress(data[i : i + 1])
    except zlib.error:
        pass
    return bytes(out)


def _member(window: _Window) -> tuple[bytes, bool] | None:
    """Decode the gzip member at the window's start and move past it: its bytes, and whether it is whole.

    None, with the window one byte further, if it doesn't begin like a WARC record.
    """
    start, unpacker, out = window.at, zlib.decompressobj(31), bytearray()
    whole = True
    while whole and not unpacker.eof:
        whole, before = bool(window.data) or window.more(), unpacker.copy()
        try:
            out += unpacker.decompress(window.data)
        except zlib.error:
            whole = False
            out += _readable(before, window.data)
        if len(out) >= 5 and not out.startswith(b"WARC/"):
            break
        window.drop(len(window.data) - len(unpacker.unused_data))
    if out.startswith(b"WARC/"):
        if not whole:
            window.restart(start + 1)  # the next record may begin inside what was read
        return bytes(out), whole
    window.restart(start + 1)
    return None


def members(file, start: int, end: int) -> Iterator[tuple[int, bytes, bool]]:
    """The records whose gzip member starts in ``[start, end)``: that position, the bytes, and whether they are whole.

    Looks for the gzip magic; bytes inside a compressed member can look the same,
    so a candidate counts only if it decodes to a WARC header. After a record the
    next one starts where it ended.
    """
    window = _Window(file, start)
    while window.at < end:
        found = window.data.find(MAGIC)
        if found < 0:
            window.drop(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        window.drop(found)
        at = window.at
        if at < end and (record := _member(window)) is not None:
            yield at, *record


def _parsed(file: str, offset: int, record: bytes, whole: bool) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    size = fields.get("content-length", "")
    whole = whole and size.isdecimal() and int(size) <= len(rest)
    block = rest[: int(size)] if whole else rest
    http, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    full = re.search(rb"(?im)^content-length: *(\d+)", http)
    ids = [fields.get(k, "").strip("<>").removeprefix(RECORD) or None for k in ("warc-record-id", "warc-refers-to")]
    revisit = fields.get("warc-type") == "revisit"
    return (
        file,
        offset,
        ids[0],
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        ids[1],
        None if revisit else payload,
        int(full[1]) if revisit and full else len(payload),
        fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else sha256(payload).hexdigest(),
        not whole,
    )


def read_warc(spark: SparkSession, folder: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Every record of a folder's archives, read in byte ranges of ``split_bytes``.

    Returns ``file, offset, record_id, record_type, uri, refers_to, payload,
    payload_bytes, payload_digest, damaged``. A task reads the records that start in its
    range, the last of them to its end, so each record is read once however the
    files are cut. Length and SHA-256 are those of the full payload; a revisit
    has no payload and takes both from its headers.

    Record ids come as in the archive, without brackets; ids that ``write_warc``
    wrote come back as the text it was given. The payload of an HTTP record is its
    body, that of others the whole block.

    A record that is cut off or can't be unpacked to its end is ``damaged``; its
    payload is what could be read. Bytes between records that are no record are
    skipped. A folder without archives gives an empty table.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    ranges = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist()):
                store, at = _open(path)
                held, size = [], 0
                with store.open_input_file(at) as file:
                    for offset, record, whole in members(file, start, start + split_bytes):
                        held.append(_parsed(path, offset, record, whole))
                        size += len(record)
                        if size > BATCH_BYTES:
                            yield pd.DataFrame(held, columns=columns)
                            held, size = [], 0
                yield pd.DataFrame(held, columns=columns)

    # Each range is a key of its own, so that tasks get a few each.
    return ranges.repartition("path", "start").mapInPandas(read, READ_SCHEMA)
