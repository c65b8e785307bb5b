"""Web archives (WARC) with a two-level capture index.

Archives hold one gzip member per record, so that a record can be read alone. The index
sorts captures by reversed-host URL key into compressed blocks, each index file ends with a
directory of its blocks' first keys, and a lookup goes by binary search from the list of
index files to a directory, to one block, and to the record's bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.batches import map_batches
from cinespark.operators.joins import join_by_key

ARCHIVE_BYTES = 64_000_000
BLOCK_LINES = 500
READ_AT_ONCE = 16_000_000
SMALLEST_REVISIT = 1000
CAPTURE = "url_key string, page_id bigint, file string, position bigint, size bigint"
RECORD = (
    "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)


def url_key(url):
    """A URL's sort key: host labels reversed, then port, path and query; lower case, no scheme or www.

    Captures of one site stand together under it: ``http://www.a.example.com/x`` gives
    ``com,example,a)/x``. A null URL has the empty key.
    """
    parts = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)", 1)
    rest = F.regexp_replace(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?[^/?#:]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(parts, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) with their payload's bytes, digest and the capture it repeats.

    Of equal payloads of at least SMALLEST_REVISIT bytes, that with the largest page_id is
    kept whole and the others refer to it. Smaller payloads refer to none. Null html is empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = pages.select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    large = digests.where(F.col("payload_bytes") >= SMALLEST_REVISIT)
    kept = large.groupBy("payload_digest").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("rows_of_key"))
    repeated = kept.where("rows_of_key > 1")
    marked = join_by_key(large, repeated, ["payload_digest"], large.count())
    refers = marked.where("page_id <> kept_id").select("page_id", F.col("kept_id").alias("refers_to"))
    return pages.join(refers, "page_id", "left").select(
        url_key(F.col("url")).alias("url_key"), "page_id", F.coalesce("url", F.lit("")).alias("url"), "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "refers_to",
    )


def record_bytes(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, written: str) -> bytes:
    """One WARC record as a gzip member; ``written`` is its time, in UTC. A revisit has the response's header without its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {written}",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple:
    """A record's fields, in the order of RECORD. A response's bytes and digest come from its payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_id = int(fields["WARC-Record-ID"][10:-1])
    if fields["WARC-Type"] == "response":
        return page_id, "response", None, len(payload), hashlib.sha1(payload).hexdigest(), payload
    length = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return page_id, "revisit", int(fields["WARC-Refers-To"][10:-1]), length, digest, None


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or a URI, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (as ``with_revisits`` gives them) to archives in ``folder``; return the captures.

    Every attempt of a task writes files with names of their own, and only the captures of
    attempts that succeeded are kept, as a table in ``folder``; a file of a lost attempt is
    never referred to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(f"{path}/archives", recursive=True)
        out, name, position = None, "", 0
        for batch in batches:
            captures = []
            for key, *record in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if out is None or position > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, position = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = record_bytes(*record, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
                out.write(member)
                captures.append((key, record[0], name, position, len(member)))
                position += len(member)
            yield _batch(captures, CAPTURE)
        if out:
            out.close()

    records = pages.select("url_key", "page_id", "url", "payload", "payload_digest", "refers_to")
    map_batches(records, run, CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [part.split() for part in ddl.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    arrays = [pa.array(c, type=_TYPES[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures' index to ``folder``; return its files with their first and last keys.

    A file holds compressed blocks of BLOCK_LINES captures, then their directory (first key,
    position and size of each block) and the directory's size. Keys are (url_key, page_id).
    """
    ddl = "first_key string, first_id bigint, last_key string, last_id bigint, file string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(f"{path}/index", recursive=True)
        name, directory, position, first, last = f"index/{uuid.uuid4().hex}.idx", [], 0, None, None
        out = None
        for batch in batches:
            rows = list(zip(*[c.to_pylist() for c in batch.columns], strict=True))
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            for i in range(0, len(rows), BLOCK_LINES):
                lines = rows[i : i + BLOCK_LINES]
                block = zlib.compress(json.dumps(lines, ensure_ascii=False).encode())
                directory.append((*lines[0][:2], position, len(block)))
                out.write(block)
                position += len(block)
                first, last = first or lines[0][:2], lines[-1][:2]
        if out:
            footer = zlib.compress(json.dumps(directory, ensure_ascii=False).encode())
            out.write(footer + struct.pack("<Q", len(footer)))
            out.close()
            yield _batch([(*first, *last, name)], ddl)

    ordered = captures.select("url_key", "page_id", "file", "position", "size")
    ordered = ordered.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    map_batches(ordered, run, ddl).write.parquet(f"{folder}/index_files")
    return captures.sparkSession.read.parquet(f"{folder}/index_files")


class CaptureIndex:
    """Looks up captures in an index; it keeps the last directory and block that it read."""

    def __init__(self, folder: str, files: list[tuple]):
        self.store, self.path = open_store(folder)
        self.files = sorted(files)
        self.firsts = [file[:2] for file in self.files]
        self.directory = lru_cache(maxsize=2)(self._directory)
        self.block = lru_cache(maxsize=2)(self._block)

    def _read(self, name: str, position: int, size: int) -> list:
        with self.store.open_input_file(f"{self.path}/{name}") as source:
            return json.loads(zlib.decompress(source.read_at(size, position)))

    def _directory(self, name: str) -> tuple[list, list]:
        with self.store.open_input_file(f"{self.path}/{name}") as source:
            end = source.size() - 8
            size = struct.unpack("<Q", source.read_at(8, end))[0]
        blocks = self._read(name, end - size, size)
        return [tuple(block[:2]) for block in blocks], blocks

    def _block(self, name: str, position: int, size: int) -> dict:
        return {tuple(line[:2]): line[2:] for line in self._read(name, position, size)}

    def find(self, key: str, page_id: int) -> tuple | None:
        """File, position and size of a capture's record, or None."""
        at = bisect_right(self.firsts, (key, page_id)) - 1
        if at < 0:
            return None
        name = self.files[at][4]
        firsts, blocks = self.directory(name)
        at = bisect_right(firsts, (key, page_id)) - 1
        return self.block(name, *blocks[at][2:]).get((key, page_id)) if at >= 0 else None


def find_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """Look up (url_key, page_id) in the index of ``folder``: the captures found, as CAPTURE.

    The list of index files, one row per task that wrote one, goes to every task. Requests
    are sorted like the index, so that a task reads each block once.
    """
    session = wanted.sparkSession
    files = session.read.parquet(f"{folder}/index_files").collect()
    shared = session.sparkContext.broadcast([tuple(file) for file in files])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, shared.value)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            yield _batch([(*row, *found) for row in rows if (found := index.find(*row))], CAPTURE)

    wanted = wanted.select("url_key", "page_id").repartitionByRange("url_key", "page_id")
    return map_batches(wanted.sortWithinPartitions("url_key", "page_id"), run, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the captures' records by byte range, each archive from front to back: rows of RECORD.

    Payloads are handed on as soon as they make up READ_AT_ONCE bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        source, opened = None, ""
        for batch in batches:
            records, held = [], 0
            for name, position, size in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if name != opened:
                    source, opened = store.open_input_file(f"{path}/{name}"), name
                records.append(parse_record(source.read_at(size, position)))
                held += len(records[-1][5] or b"")
                if held > READ_AT_ONCE:
                    yield _batch(records, RECORD)
                    records, held = [], 0
            yield _batch(records, RECORD)

    places = captures.select("file", "position", "size").repartitionByRange("file", "position")
    return map_batches(places.sortWithinPartitions("file", "position"), run, RECORD)
