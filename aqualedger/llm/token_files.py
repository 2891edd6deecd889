"""Token ids of documents in seekable zstandard files.

A file holds, in this order:

* independent zstandard frames with the ids of consecutive documents, as
  little-endian unsigned integers of 2 or 4 bytes, at most ``FRAME_IDS`` ids each;
* a skippable frame with the document index: the width of an id, then a
  zstandard frame with one (doc_id, number of ids) pair of 64-bit integers per
  document, a missing ``doc_id`` being the lowest such integer;
* the seek table of the public "zstd seekable format": compressed size,
  decompressed size and checksum (lower half of the XXH64 of the content) of
  every data frame, so that any zstandard reader can decompress the file and a
  seekable one reads single frames.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqualedger.llm.text_encoder import text_encoder
from aqualedger.sources.shared import shared_path

FRAME_IDS = 1 << 16
INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_DOC = -(1 << 63)


class TokenFileWriter:
    """Appends documents to one file; holds at most one frame of ids and the document index."""

    def __init__(self, sink, id_bytes: int, level: int = 3):
        self.sink, self.id_bytes = sink, id_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int]] = []
        self.waiting = bytearray()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Add a document's ids, given as little-endian integers of ``id_bytes`` bytes."""
        self.docs.append((NO_DOC if doc_id is None else doc_id, len(ids) // self.id_bytes))
        self.waiting += ids
        size = FRAME_IDS * self.id_bytes
        if len(self.waiting) >= size:
            whole = len(self.waiting) // size * size
            for at in range(0, whole, size):
                self._frame(bytes(self.waiting[at:at + size]))
            del self.waiting[:whole]

    def close(self) -> None:
        if self.waiting:
            self._frame(bytes(self.waiting))
        index = struct.pack("<I", self.id_bytes) + self.compressor.compress(np.array(self.docs, "<i8").tobytes())
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, FOOTER_MAGIC)
        self.sink.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)
        self.sink.close()

    def _frame(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.sink.write(packed)


class TokenFileReader:
    """Reads single documents, or all of them in file order, frame by frame."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != FOOTER_MAGIC:
            raise ValueError("the file has no seek table")
        table = size - 9 - 12 * count
        self.frames = np.frombuffer(self._bytes(table, 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.contents = np.concatenate([[0], np.cumsum(self.frames[:, 1])])
        index = self._bytes(int(self.starts[-1]) + 8, table - 16 - int(self.starts[-1]))
        self.id_bytes = struct.unpack_from("<I", index)[0]
        docs = np.frombuffer(zstandard.ZstdDecompressor().decompress(index[4:]), "<i8").reshape(-1, 2)
        self.doc_ids, self.counts = docs[:, 0], docs[:, 1]
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])
        self.held: tuple[int, bytes] = (-1, b"")

    def ids(self, row: int) -> np.ndarray:
        """The ids of the file's document number ``row``; decompresses only the frames that hold them."""
        first, end = int(self.offsets[row]) * self.id_bytes, int(self.offsets[row + 1]) * self.id_bytes
        parts = []
        frame = int(np.searchsorted(self.contents, first, "right")) - 1
        while first < end:
            content, start = self._frame(frame), int(self.contents[frame])
            parts.append(content[first - start:end - start])
            first, frame = start + len(content), frame + 1
        return np.frombuffer(b"".join(parts), f"<u{self.id_bytes}")

    def _frame(self, number: int) -> bytes:
        if self.held[0] != number:
            packed, size, checksum = map(int, self.frames[number])
            content = zstandard.ZstdDecompressor().decompress(self._bytes(int(self.starts[number]), packed), size)
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {number} is damaged")
            self.held = (number, content)
        return self.held[1]

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> list[tuple[str, int]]:
    """Encode every whole text and write the ids in ascending ``doc_id`` order, one file per range of ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty and is stored as the end id alone; rows without a ``doc_id``
    come first; rows that share one keep their own entries, ordered by text.
    Returns the files in order, each with its number of ids; a table without rows
    gives no file. A task that is repeated writes a new file, and only files of
    successful tasks are listed.
    """
    target = shared_path(docs.sparkSession, "token-files")
    id_bytes = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context, writer = text_encoder(tokenizer_file), TaskContext.get(), None
        where, folder = fs.FileSystem.from_uri(target)
        name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}.ids.zst"
        for batch in batches:
            if writer is None and len(batch):
                where.create_dir(folder, recursive=True)
                writer = TokenFileWriter(where.open_output_stream(f"{folder}/{name}", compression=None), id_bytes)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                writer.add(doc_id, np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes())
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [context.partitionId()], "path": [f"{target}/{name}"],
                                              "n_ids": [sum(n for _, n in writer.docs)]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    listed = ordered.mapInArrow(run, "part bigint, path string, n_ids bigint").collect()  # one row per file
    return [(row.path, row.n_ids) for row in sorted(listed)]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Every document of ``files``, read back in order.

    Returns ``doc_id``, ``start`` (number of ids in all documents before it),
    ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned
    32-bit integers).
    """
    starts = accumulate((n for _, n in files), initial=0)
    listed = spark.createDataFrame([(path, start) for (path, _), start in zip(files, starts)], "path string, start bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            where, name = fs.FileSystem.from_uri(path)
            with where.open_input_file(name) as source:
                reader = TokenFileReader(source)
                sums = [zlib.crc32(reader.ids(row).astype("<u4").tobytes()) for row in range(len(reader.counts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reader.doc_ids, mask=reader.doc_ids == NO_DOC), pa.array(reader.offsets[:-1] + start),
                     pa.array(reader.counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return listed.repartition(max(1, len(files))).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
