"""Web archives: a writer and a splittable reader for gzipped WARC files.

Each record is a gzip member of its own, so an archive can be read from any
member on. The reader gives every task a byte range. The task looks for gzip
magic bytes, accepts a place only if a WARC header decodes from it, and then
follows member after member; it owns the records that start inside its range,
also where they end beyond it. Large archives are thus read by many tasks, each
holding one record at a time.

Files are opened through ``pyarrow.fs``, so archives may lie in any store it
knows. The writer's tasks each write files under names of their own and report
them in a table that Spark commits; files of failed or repeated attempts are
never in that table and so never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import staged
from corpuslens.session import scratch_path

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
# Tasks that read at once; with more byte ranges, a task reads several.
MAX_TASKS = 10_000
SPLIT_BYTES = 64 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_CHUNK = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_ID = "<urn:page:{}>"
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if urlsplit(uri).scheme else f"file://{uri}")


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload, digest, refers_to`` to ``pages (page_id, url, html)``.

    Of pages with the same payload of at least ``min_bytes`` bytes, those with
    the smallest page_id are kept whole; ``refers_to`` names that page in the
    others. A page without a page_id refers to it like any other.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = staged(
        digests.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null")
        .select("digest", "first_id"),
        "shared-payloads",
    )
    other = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return digests.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(other, F.col("first_id")).alias("refers_to")
    )


def _member(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, with the length, but no payload."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _ID.format("" if pd.isna(page_id) else int(page_id)),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
    if revisit:
        fields["WARC-Refers-To"] = _ID.format(int(refers_to))
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def write_warc(
    pages: DataFrame, folder: str | None = None, min_bytes: int = MIN_REVISIT_BYTES, date: str = UNKNOWN_DATE
) -> DataFrame:
    """Archive ``pages (page_id, url, html)``; return the table of files ``file, bytes, records``.

    ``folder`` must be reachable by all executors; it defaults to a fresh one
    below the checkpoint folder. NULL pages are archived with an empty payload.
    Repeated rows give repeated records. An empty table gives no file.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "warc")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _open(folder)
        fs.create_dir(root)
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        row = next(rows, None)
        while row is not None:
            name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and size < FILE_BYTES:
                    member = _member(*row, date)
                    out.write(member)
                    size, records, row = size + len(member), records + 1, next(rows, None)
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    # Ids travel as text: pandas would turn longs beside NULLs into doubles.
    marked = mark_revisits(pages, min_bytes).withColumns(
        {"page_id": F.col("page_id").cast("string"), "refers_to": F.col("refers_to").cast("string")}
    )
    return staged(marked.mapInPandas(write, "file string, bytes long, records long"), "warc-files")


class _Source:
    """Bytes of an open file from a position on, read in chunks."""

    def __init__(self, file, at: int):
        file.seek(at)
        self.file, self.at, self.data = file, at, b""

    def more(self) -> bool:
        chunk = self.file.read(_CHUNK)
        self.data += chunk
        return bool(chunk)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n

    def find_member(self, end: int) -> bool:
        """Move to the next place before ``end`` from which a WARC header decodes."""
        while True:
            spot = self.data.find(_MAGIC)
            if spot < 0:
                self.skip(max(0, len(self.data) - len(_MAGIC) + 1))
                if self.at >= end or not self.more():
                    return False
                continue
            self.skip(spot)
            if self.at >= end:
                return False
            if self._header_decodes():
                return True
            self.skip(1)

    def _header_decodes(self) -> bool:
        unpacker, start, fed = zlib.decompressobj(31), b"", 0
        while len(start) < len(_VERSION):
            if fed == len(self.data) and not self.more():
                return False
            try:
                start += unpacker.decompress(self.data[fed : fed + 4096], 4096)
            except zlib.error:
                return False
            fed = min(fed + 4096, len(self.data))
            if unpacker.eof:
                break
        return start.startswith(_VERSION)

    def member(self) -> bytes | None:
        """Decode the member here and move past it; None if it is damaged."""
        unpacker, parts = zlib.decompressobj(31), []
        data, used = self.data, 0
        while not unpacker.eof:
            if not data:
                data = self.file.read(_CHUNK)
                if not data:
                    return None
                self.data += data
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error:
                return None
            used += len(data) - len(unpacker.unused_data)
            data = b""
        self.skip(used)
        return b"".join(parts)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[: int(fields.get("Content-Length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = fields.get("WARC-Type") == "revisit"
    return {
        "record_type": fields.get("WARC-Type"),
        "record_id": fields.get("WARC-Record-ID"),
        "refers_to": fields.get("WARC-Refers-To"),
        "target_uri": fields.get("WARC-Target-URI"),
        "payload_digest": fields.get("WARC-Payload-Digest"),
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "payload": None if revisit else payload,
    }


def read_split(uri: str, start: int, end: int) -> Iterator[dict]:
    """The records of an archive that start in ``[start, end)``; damaged ones are passed over."""
    fs, path = _open(uri)
    with fs.open_input_file(path) as file:
        source = _Source(file, start)
        while source.at < end and source.find_member(end):
            offset = source.at
            record = source.member()
            if record is None:
                source.skip(1)
            else:
                yield {"file": uri, "offset": offset, **_parse(record)}


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records (``RECORD_SCHEMA``) of ``archives (file, bytes)``, one task for each byte range.

    ``payload`` is NULL for revisits, whose length and digest are those of the
    page they refer to. The order of records is not defined.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for uri, start, end in frame.itertuples(index=False, name=None):
                batch, size = [], 0
                for record in read_split(uri, start, end):
                    batch.append(record)
                    size += len(record["payload"] or b"")
                    if size > _CHUNK:
                        yield pd.DataFrame(batch)
                        batch, size = [], 0
                if batch:
                    yield pd.DataFrame(batch)

    splits = archives.where("bytes > 0").select(
        "file", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"), "bytes"
    ).select("file", "start", F.least("bytes", F.col("start") + split_bytes).alias("end"))
    # The table of ranges is tiny, whatever the archives hold. Without a number it would be dealt to one task.
    tasks = min(max(1, splits.count()), MAX_TASKS)
    return splits.repartition(tasks, "file", "start").mapInPandas(read, RECORD_SCHEMA)


def archive_index(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of archived pages.

    Digests of response records are computed from the payload that was read.
    """
    page = lambda c: F.regexp_extract(F.coalesce(c, F.lit("")), r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
