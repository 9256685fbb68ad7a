"""Whole rate documents: decode, split into NDJSON lines, fetch.

A rate document is one JSON object whose two big members are arrays:
``in_network`` (priced items) and ``provider_references`` (provider groups).
Splitting turns it into one row per array element plus one ``root`` row that
holds every other top-level member, which is the shape the rest of the
package reads (headers, item lines, provider lines).

Splitting streams: each document is read in chunks (and gunzipped in
chunks), and only the element being scanned is held in memory, so memory per
task is bounded by the largest element, not the document. The scan copies
element text byte for byte (numbers are never re-rendered) and drops raw
line breaks. It runs inside ``mapInArrow`` tasks, one document at a time per
task, so documents split in parallel across the cluster; a single gzip
document cannot be split further because gzip has no random access.

A document that is not one complete JSON object (cut off, trailing junk,
unbalanced brackets, bad UTF-8) yields no element rows; its status row
carries the error instead, and callers keep only the rows of documents whose
status is clean.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.session import arrow_uri
from ratelake.sources.folders import list_files

SECTIONS = (b"in_network", b"provider_references")
ROOT_SECTION = "root"
CHUNK_BYTES = 8 << 20
BATCH_BYTES = 16 << 20
BATCH_ROWS = 20_000

SPLIT_SCHEMA = "source_id string, section string, ordinal bigint, json string, error string"

_STRUCT = re.compile(rb'["{}\[\]]')
_IN_STRING = re.compile(rb'["\\]')
_SCALAR_END = re.compile(rb"[,}\]\s]")
_WS = b" \t\r\n"


class SplitError(ValueError):
    """The document is not one complete JSON object."""


class _Reader:
    """A growing window over a stream of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self.buf = bytearray()
        self.pos = 0
        self.eof = False

    def more(self) -> bool:
        """Append the next chunk, dropping bytes before ``pos``; False at the end."""
        if self.eof:
            return False
        for chunk in self._chunks:
            if chunk:
                if self.pos:
                    del self.buf[: self.pos]
                    self.pos = 0
                self.buf += chunk
                return True
        self.eof = True
        return False

    def skip_ws(self) -> None:
        while True:
            n = len(self.buf)
            while self.pos < n and self.buf[self.pos] in _WS:
                self.pos += 1
            if self.pos < n or not self.more():
                return

    def peek(self) -> int:
        self.skip_ws()
        if self.pos >= len(self.buf):
            raise SplitError("document ends early")
        return self.buf[self.pos]

    def expect(self, char: bytes) -> None:
        if self.peek() != char[0]:
            raise SplitError(f"expected {char.decode()} at byte offset {self.pos}")
        self.pos += 1

    def take_value(self) -> bytes:
        """The raw bytes of the JSON value at ``pos``; reads more chunks as needed."""
        self.skip_ws()
        scan = _ValueScan()
        while True:
            end = scan.end(self.buf, self.pos)
            if end >= 0:
                value = bytes(self.buf[self.pos : end])
                self.pos = end
                return value
            if not self.more():
                raise SplitError("document ends inside a value")


_CLOSE = {0x7D: 0x7B, 0x5D: 0x5B}


class _ValueScan:
    """Looks for the end of one value, and goes on where it stopped when more bytes have come."""

    def __init__(self):
        self.done = 0  # bytes of the value that are scanned
        self.open: list[int] = []  # brackets not yet closed
        self.quoted = False

    def end(self, buf: bytearray, start: int) -> int:
        """End offset of the value starting at ``start``, or -1 if the buffer ends first."""
        if start >= len(buf):
            return -1
        first = buf[start]
        if first in b"}],:":
            raise SplitError(f"unexpected {chr(first)} at byte offset {start}")
        if first not in b'"{[':
            found = _SCALAR_END.search(buf, start + self.done)
            self.done = len(buf) - start
            return found.start() if found else -1
        at = start + self.done
        while found := (_IN_STRING if self.quoted else _STRUCT).search(buf, at):
            char, at = found.group()[0], found.end()
            if char == 0x5C:
                if at == len(buf):
                    # The escaped character is still to come.
                    self.done = at - 1 - start
                    return -1
                at += 1
            elif char == 0x22:
                self.quoted = not self.quoted
            elif char in b"{[":
                self.open.append(char)
            elif not self.open or self.open.pop() != _CLOSE[char]:
                raise SplitError(f"unbalanced bracket at byte offset {at - 1}")
            if not self.quoted and not self.open:
                return at
        self.done = len(buf) - start
        return -1


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _clean(raw: bytes) -> str:
    """The text of a JSON value without raw line breaks; raises unless it is valid."""
    try:
        text = raw.replace(b"\r", b"").replace(b"\n", b"").decode("utf-8")
        json.loads(text, parse_constant=_no_constant, parse_int=str, parse_float=str)
    except UnicodeDecodeError as err:
        raise SplitError(f"invalid UTF-8: {err}") from None
    except (ValueError, RecursionError) as err:
        raise SplitError(f"invalid JSON: {err}") from None
    return text


def split_stream(chunks: Iterable[bytes]) -> Iterator[tuple[str, int, str]]:
    """(section, ordinal, json) for each element of the two arrays, then the root.

    Raises :class:`SplitError` when the stream is not one complete JSON object;
    rows already produced must then be discarded by the caller.
    """
    r = _Reader(chunks)
    r.expect(b"{")
    members: list[bytes] = []
    ordinals = {s: 0 for s in SECTIONS}
    if r.peek() == 0x7D:
        r.pos += 1
    else:
        while True:
            if r.peek() != 0x22:
                raise SplitError(f"expected a member name at byte offset {r.pos}")
            key_raw = r.take_value()
            try:
                key = json.loads(key_raw).encode("utf-8")
            except ValueError:
                raise SplitError("bad member name") from None
            r.expect(b":")
            if key in SECTIONS and r.peek() == 0x5B:
                section = key.decode()
                r.pos += 1
                if r.peek() == 0x5D:
                    r.pos += 1
                else:
                    while True:
                        element = r.take_value()
                        yield section, ordinals[key], _clean(element)
                        ordinals[key] += 1
                        nxt = r.peek()
                        r.pos += 1
                        if nxt == 0x5D:
                            break
                        if nxt != 0x2C:
                            raise SplitError(f"expected , or ] at byte offset {r.pos - 1}")
            else:
                members.append(key_raw + b":" + r.take_value())
            nxt = r.peek()
            r.pos += 1
            if nxt == 0x7D:
                break
            if nxt != 0x2C:
                raise SplitError(f"expected , or }} at byte offset {r.pos - 1}")
    r.skip_ws()
    if r.pos < len(r.buf):
        raise SplitError(f"trailing content at byte offset {r.pos}")
    yield ROOT_SECTION, 0, _clean(b"{" + b",".join(members) + b"}")


def _inflated(blocks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """The text of one or more gzip streams in a row, at most ``size`` bytes at a time."""
    inflater = zlib.decompressobj(wbits=31)
    try:
        for block in blocks:
            while block:
                if inflater.eof:
                    inflater = zlib.decompressobj(wbits=31)
                out = inflater.decompress(block, size)
                if out:
                    yield out
                block = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        while not inflater.eof and (out := inflater.decompress(b"", size)):
            yield out
    except zlib.error as err:
        raise SplitError(f"gzip: {err}") from None
    if not inflater.eof:
        raise SplitError("gzip stream ends early")


def _decoded(blocks: Iterable[bytes], content_encoding: str | None, size: int) -> Iterator[bytes]:
    return _inflated(blocks, size) if (content_encoding or "identity").lower() == "gzip" else iter(blocks)


def body_chunks(body: bytes, content_encoding: str | None, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The decoded bytes of a stored body, in chunks."""
    return _decoded((body[start : start + size] for start in range(0, len(body), size)), content_encoding, size)


def stream_chunks(uri: str, content_encoding: str | None = None, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Decoded chunks of a document stored at ``uri`` (any pyarrow file system)."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(arrow_uri(uri))
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from _decoded(iter(lambda: stream.read(size), b""), content_encoding, size)


_SPLIT_ARROW = pa.schema(
    [("source_id", pa.string()), ("section", pa.string()), ("ordinal", pa.int64()), ("json", pa.string()), ("error", pa.string())]
)


def _splitter(chunks_of: Callable[[dict], Iterator[bytes]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that splits each document row, whose bytes ``chunks_of`` gives, into batches of bounded size."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0

        def batch_of_rows() -> pa.RecordBatch:
            columns = zip(*out, strict=True)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SPLIT_ARROW, strict=True)], schema=_SPLIT_ARROW)

        for batch in batches:
            for row in batch.to_pylist():
                error = None
                try:
                    for section, ordinal, text in split_stream(chunks_of(row)):
                        out.append((row["source_id"], section, ordinal, text, None))
                        size += len(text)
                        if size >= BATCH_BYTES or len(out) >= BATCH_ROWS:
                            yield batch_of_rows()
                            out, size = [], 0
                except (SplitError, OSError) as err:
                    error = str(err) or type(err).__name__
                # One status row per document: section NULL, error NULL when clean.
                out.append((row["source_id"], None, None, None, error))
        if out:
            yield batch_of_rows()

    return split


def split_with_status(raw_documents: DataFrame) -> DataFrame:
    """Element, root and status rows of every document (see :data:`SPLIT_SCHEMA`).

    Documents are spread over tasks by hashing their id, so many documents
    split in parallel; each task streams its documents one at a time.
    """
    docs = raw_documents.select("source_id", "content_encoding", "body")
    n = docs.sparkSession.sparkContext.defaultParallelism
    split = _splitter(lambda row: body_chunks(row["body"] or b"", row["content_encoding"]))
    return docs.repartition(n, "source_id").mapInArrow(split, SPLIT_SCHEMA)


def document_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents (source_id, uri, size_bytes) in a folder of ``.json`` and ``.json.gz`` files, found by listing it.

    A document's id is its file name without these endings. Other files are ignored.
    """
    files = list_files(spark, folder).withColumn("name", F.substring_index("path", "/", -1)).where("name rlike '[.]json([.]gz)?$'")
    return files.select(
        F.regexp_replace("name", "[.]json([.]gz)?$", "").alias("source_id"), F.col("uri"), "size_bytes"
    )


def split_files_with_status(files: DataFrame) -> DataFrame:
    """Like :func:`split_with_status`, for documents given by address (source_id, uri).

    Tasks open the files and stream them, so a document may be larger than any
    row or any worker's memory. Each task takes one file.
    """
    docs = files.select("source_id", "uri")
    split = _splitter(lambda row: stream_chunks(row["uri"], "gzip" if row["uri"].endswith(".gz") else None))
    return docs.repartition(max(1, docs.count())).mapInArrow(split, SPLIT_SCHEMA)


def split_documents(split: DataFrame) -> DataFrame:
    """Rows of the documents that split cleanly: (source_id, section, ordinal, json)."""
    clean = split.where(F.col("section").isNull() & F.col("error").isNull()).select("source_id")
    rows = split.where(F.col("section").isNotNull())
    return rows.join(clean, "source_id", "left_semi").select("source_id", "section", "ordinal", "json")


def split_errors(split: DataFrame) -> DataFrame:
    """Documents that are not one complete JSON object, with the error."""
    return split.where(F.col("section").isNull() & F.col("error").isNotNull()).select("source_id", "error")


def split_documents_query(spark, tables_dir: str) -> DataFrame:
    """Split the stored whole documents of a run into header and element lines."""
    from ratelake.sources.tables import read_table

    split = split_with_status(read_table(spark, tables_dir, "raw_documents")).persist()
    return split_documents(split)
