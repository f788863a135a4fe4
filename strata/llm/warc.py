"""WARC archives written from and read to a chunked record table.

A record is carried as rows of (record id, chunk number, data), so no step holds a whole
oversized payload as one value beyond the cell it came from. Digests are built up chunk by
chunk. Records whose payload already stands in another record become revisit records that
name it.

Each task writes its own ``.warc.gz`` file, one gzip member for each record. A file counts
only if its task's report reached the manifest, so files of lost or repeated tasks are ignored.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.memory import bound_batches
from strata.llm.ranks import saved
from strata.operators.joins import broadcast_if_small

CHUNK_BYTES = 1 << 20
REVISIT_FROM_BYTES = 100
DIGEST_SHARES = 16
# Up to so many revisits (some 20 MB) are sent to where the payloads lie.
SHIPPED_REVISITS = 200_000
GZIP_LEVEL = 4
NEWLINE = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The archive has no crawl times; this date stands in for them, so equal pages give equal archives.
RECORD_DATE = "1970-01-01T00:00:00Z"

CHUNKS = (
    "record_id long, chunk_no int, record_type string, refers_to long, payload_digest string, payload_bytes long, data binary"
)
CHUNK_SCHEMA = pa.schema(
    [
        ("record_id", pa.int64()), ("chunk_no", pa.int32()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("data", pa.binary()),
    ]
)


def plan_records(pages: DataFrame) -> DataFrame:
    """Decide for each page whether it is a response or revisits an equal payload.

    Reads ``page_id``, ``url`` and ``html``; a null html is an empty payload. Of pages with
    equal payloads of at least ``REVISIT_FROM_BYTES``, the one with the smallest page id is
    the response. Every row becomes a record: rows that repeat an id are judged by their own payloads, those
    with the smallest id all being responses, and pages without an id are responses.

    Revisits are found from ids and digests alone and sent to the payloads; only if they are many do payloads
    move, dealt by page, so that a payload on many pages never lands in one task.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    digests = pages.where(F.octet_length("payload") >= REVISIT_FROM_BYTES).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    # Pages with one digest are dealt over several tasks.
    firsts = firsts.select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(DIGEST_SHARES - 1))).alias("share"))
    shares = digests.withColumn("share", F.pmod(F.hash("page_id"), F.lit(DIGEST_SHARES)))
    revisits = shares.join(firsts, ["digest", "share"]).where("refers_to != page_id").select("page_id", "digest", "refers_to")
    revisits = broadcast_if_small(saved(revisits.distinct(), "revisits"), SHIPPED_REVISITS)
    return pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")


def _record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _headers(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """WARC and HTTP header lines; a revisit keeps the HTTP headers but no payload."""
    http = NEWLINE.join(
        [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % size, b"", b""]
    )
    target = "".join(c for c in url or "" if c.isprintable())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_uri(page_id)}",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_uri(refers_to)}"]
    return "\r\n".join([*lines, "", ""]).encode() + http


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records as WARC files under ``folder`` and return the saved manifest (path, records).

    ``folder`` is a URI or path that all executors reach; it must not exist yet.
    """
    bound_batches(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name = f"archives/{uuid.uuid4().hex}.warc.gz"
        system.create_dir(f"{path}/archives", recursive=True)
        count = 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                    data = memoryview(payload.as_buffer())
                    packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
                    refers = refers_to.as_py()
                    out.write(packer.compress(_headers(page_id.as_py(), url.as_py(), digest.as_py(), len(data), refers)))
                    for start in range(0, len(data) if refers is None else 0, CHUNK_BYTES):
                        out.write(packer.compress(data[start : start + CHUNK_BYTES]))
                    out.write(packer.compress(NEWLINE * 2) + packer.flush())
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    written = records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string, records long")
    written.write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.parquet(f"{folder}/manifest")


class _Unzipped:
    """Reads a file of gzip members as one stream, a bounded amount at a time."""

    def __init__(self, source):
        self._source, self._packed, self._held = source, b"", b""
        self._unpacker = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self._unpacker.eof:
            self._packed, self._unpacker = self._unpacker.unused_data or self._packed, zlib.decompressobj(31)
        self._packed = self._packed or self._source.read(CHUNK_BYTES)
        if not self._packed:
            rest = self._unpacker.flush()
            self._held += rest
            return bool(rest)
        self._held += self._unpacker.decompress(self._packed, CHUNK_BYTES)
        self._packed = self._unpacker.unconsumed_tail
        return True

    def line(self) -> bytes:
        """The next line without its end; empty at the end of the file too."""
        while NEWLINE not in self._held:
            if not self._more():
                return b""
        line, self._held = self._held.split(NEWLINE, 1)
        return line

    def read(self, most: int) -> bytes:
        while not self._held and self._more():
            pass
        data, self._held = self._held[:most], self._held[most:]
        return data

    def headers(self) -> dict[str, str]:
        found = {}
        while line := self.line().decode():
            name, _, value = line.partition(": ")
            found[name] = value
        return found


def _chunks(stream: _Unzipped, chunk_bytes: int) -> Iterator[dict]:
    """Rows of every record of one archive; the last row of a record carries its digest and size."""
    while start := stream.line():
        if start != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {start[:40]!r}")
        warc = stream.headers()
        stream.line()
        left = int(stream.headers()["Content-Length"])
        row = {
            "record_id": _page_id(warc["WARC-Record-ID"]), "record_type": warc["WARC-Type"],
            "refers_to": _page_id(warc.get("WARC-Refers-To")),
        }
        stated = warc["WARC-Payload-Digest"].removeprefix("sha256:")
        if warc["WARC-Type"] == "revisit":
            yield row | {"chunk_no": 0, "payload_digest": stated, "payload_bytes": left, "data": b""}
        else:
            digest, number, size = hashlib.sha256(), 0, left
            while True:
                data = stream.read(min(left, chunk_bytes)) if left else b""
                if left and not data:
                    raise ValueError("an archive ends within a payload")
                digest.update(data)
                left -= len(data)
                ended = {} if left else {"payload_digest": digest.hexdigest(), "payload_bytes": size}
                yield row | {"chunk_no": number, "data": data} | ended
                number += 1
                if not left:
                    break
            if digest.hexdigest() != stated:
                raise ValueError(f"the payload of {warc['WARC-Record-ID']} does not have the stated digest")
        stream.line()
        stream.line()


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of all archives in the manifest of ``folder``.

    One row for each payload chunk: ``record_id``, ``chunk_no`` (from 0), ``record_type``,
    ``refers_to`` and ``data``. The last chunk of a record also has ``payload_digest`` and
    ``payload_bytes`` of the full payload; a revisit has one chunk, without data. A payload
    that does not match its stated digest is an error.
    """
    bound_batches(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("path").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                    rows, size = [], 0
                    for row in _chunks(_Unzipped(source), chunk_bytes):
                        rows.append(row)
                        size += len(row["data"])
                        if size >= CHUNK_BYTES or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=CHUNK_SCHEMA)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=CHUNK_SCHEMA)

    manifest = spark.read.parquet(f"{folder}/manifest").select("path")
    spread = manifest.repartition(max(1, min(manifest.count(), 10 * spark.sparkContext.defaultParallelism)), "path")
    return spread.mapInArrow(read, CHUNKS)
