"""WARC archives of web pages: writing, splitting monolithic gzip files into records, reading by offset.

Some archives are compressed as one gzip stream for the whole file, which can
only be read from its start. :func:`normalise` inflates such a stream once,
writes every record as a gzip member of its own and lists each record's offset
beside the archive, so that single records can be read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualedger.sources.shared import shared_path

CHUNK = 1 << 20
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING = "none"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record with its HTTP response.

    A revisit (``refers_to`` given) keeps the HTTP head, which states the full
    payload's length, and leaves out the payload.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_ID}{MISSING if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Named fields of a WARC or HTTP head, names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def inflated(source) -> Iterator[bytes]:
    """Content of a gzip file with one or more members, in chunks."""
    inflate = zlib.decompressobj(31)
    waiting = source.read(CHUNK)
    while waiting:
        if content := inflate.decompress(waiting, CHUNK):
            yield content
        waiting = inflate.unconsumed_tail
        if inflate.eof:
            waiting, inflate = inflate.unused_data.lstrip(b"\0"), zlib.decompressobj(31)
        waiting = waiting or source.read(CHUNK)


def records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and bytes of every record in a stream; holds one record at a time."""
    chunks, held = iter(chunks), bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            if not (more := next(chunks, b"")):
                return False
            held.extend(more)
        return True

    while held or fill(1):
        start = 0
        while (end := held.find(b"\r\n\r\n", start)) < 0:
            start = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                if not held.strip():
                    return
                raise ValueError("the archive ends inside a record's head")
        named = fields(bytes(held[:end]))
        size = end + 4 + int(named["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends inside a record")
        yield named, bytes(held[:size])
        del held[:size]


def normalise(source, sink, level: int = 6) -> Iterator[dict]:
    """Copy the archive ``source`` to ``sink`` with every record as its own gzip member.

    Yields one index entry per record: its id, type, offset and compressed length.
    """
    at = 0
    for named, content in records(inflated(source)):
        deflate = zlib.compressobj(level, zlib.DEFLATED, 31)
        member = deflate.compress(content) + deflate.flush()
        sink.write(member)
        yield {"id": named["warc-record-id"], "type": named["warc-type"], "offset": at, "length": len(member)}
        at += len(member)


def read_record(source, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record of a normalised archive, by its index entry."""
    source.seek(offset)
    return next(records([zlib.decompress(source.read(length), 31)]))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` as UTF-8 (null: empty) and ``refers_to``, spread evenly by page.

    Of pages with equal payloads the largest ``page_id`` keeps the payload and the
    others refer to it. Rows that repeat that ``page_id`` and pages without an id
    keep theirs too.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html")).withColumn("digest", F.sha1("html"))
    ids = rows.select("page_id", "digest")
    kept = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to")
    revisits = ids.join(kept.select("digest", "refers_to"), "digest").filter("page_id < refers_to").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write every page as a WARC record, one monolithic gzip file per task; returns the files' ``path``."""
    target = shared_path(pages.sparkSession, "warc-monolithic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, deflate = None, zlib.compressobj(1, zlib.DEFLATED, 31)
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                if sink is None:
                    where, name = _new_file(target, ".warc.gz")
                    sink = where.open_output_stream(name, compression=None)
                sink.write(deflate.compress(record(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py())))
        if sink:
            sink.write(deflate.flush())
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{target}/{name.rpartition('/')[2]}"]})

    return _listed(with_revisits(pages).mapInArrow(run, "path string"))


def normalise_archives(archives: DataFrame, level: int = 6) -> DataFrame:
    """Normalise the gzip archives named by ``path``, each with a JSON-lines index beside it; returns the new files' ``path``."""
    target = shared_path(archives.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            origin, old = fs.FileSystem.from_uri(path)
            where, name = _new_file(target, f"-{path.rpartition('/')[2]}")
            with origin.open_input_stream(old, compression=None) as source, where.open_output_stream(name, compression=None) as sink, \
                    where.open_output_stream(f"{name}.index", compression=None) as index:
                for entry in normalise(source, sink, level):
                    index.write(json.dumps(entry).encode() + b"\n")
            yield pa.RecordBatch.from_pydict({"path": [f"{target}/{name.rpartition('/')[2]}"]})

    return _listed(archives.select("path").mapInArrow(run, "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, found by their indexes.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``record_type`` and ``refers_to``. Raises when a stored payload
    doesn't match its record's digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            where, name = fs.FileSystem.from_uri(path)
            with where.open_input_stream(f"{name}.index", compression=None) as lines, where.open_input_file(name) as source:
                rows = []
                for line in _lines(lines):
                    entry = json.loads(line)
                    rows.append(_page(*read_record(source, entry["offset"], entry["length"])))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, _PAGE)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _PAGE)

    return archives.select("path").mapInArrow(
        run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _page(named: dict[str, str], content: bytes) -> dict:
    _, _, block = content[:-4].partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = named["warc-payload-digest"].removeprefix("sha1:")
    if named["warc-type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {named['warc-record-id']} is damaged")
    return {"page_id": _page_id(named["warc-record-id"]), "url": named.get("warc-target-uri"),
            "payload_bytes": int(fields(http)["content-length"]), "payload_digest": digest,
            "record_type": named["warc-type"], "refers_to": _page_id(named.get("warc-refers-to"))}


def _page_id(uri: str | None) -> int | None:
    text = (uri or MISSING).strip("<>").removeprefix(RECORD_ID)
    return None if text == MISSING else int(text)


def _lines(source) -> Iterator[bytes]:
    held = b""
    while chunk := source.read(CHUNK):
        *whole, held = (held + chunk).split(b"\n")
        yield from whole


def _new_file(folder: str, ending: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file that no other attempt of this task writes."""
    context = TaskContext.get()
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path, recursive=True)
    return where, f"{path}/{context.partitionId():06d}-{context.taskAttemptId()}{ending}"


def _listed(paths: DataFrame) -> DataFrame:
    """Run the writing tasks once and spread the files they report, one per task."""
    spark: SparkSession = paths.sparkSession
    found = sorted(row.path for row in paths.collect())
    return spark.createDataFrame([(path,) for path in found], "path string").repartition(max(1, len(found)))
