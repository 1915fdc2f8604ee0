"""WARC archives with a two-level capture index.

Tasks write records as members of compressed archives.  A payload that occurs
more than once is stored with the smallest key only; the others become revisit
records that refer to it.  The captures are then sorted by reversed host and
path and written as compressed blocks.  The first key of each block goes to a
directory at the end of its file, and the first key of each file to a short list.

A lookup searches the list, then the directory, reads one block of the index by
its byte range, and then one record of an archive by its byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import written
from revlens.storage import fresh_path

BLOCK_CAPTURES = 1000
DATE = "2000-01-01T00:00:00Z"
CAPTURE = "key string, line string"


def url_key(url: str | None) -> str:
    """``http://www.example.net/a?b`` as ``net,example,www)/a?b``."""
    rest = (url or "").partition("://")[2] or (url or "")
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    key = ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:].partition("#")[0]
    return " ".join(key.split())


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(url: str, capture_id: str, refers_to: str | None, payload: bytes) -> bytes:
    """One WARC record: a response, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, body = ("response", http + payload) if refers_to is None else ("revisit", http)
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:capture:{capture_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:capture:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda lines: dict(x.decode().split(": ", 1) for x in lines.split(b"\r\n")[1:] if b": " in x)
    headers = fields(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per row below ``folder`` and return the captures.

    Of rows with equal payloads of at least ``least_bytes`` bytes, those with the
    smallest key are responses and the others revisit it.  A null payload is
    empty; a row with a null key never stands for others unless all keys of its
    payload are null, and then all are responses.  Every task writes new files,
    and only those of tasks that finished are in the result.
    """
    rows = pages.select(F.col(key).alias("id"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copied = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    placed = rows.join(copied.drop("n"), "digest", "left").select("id", "url", "payload", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, at, out = f"{path}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            keys, lines = [], []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(name, compression=None)
                body = row["payload"].encode()
                again = row["first"] is not None and row["first"] != row["id"] and len(body) >= least_bytes
                packed = gzip.compress(record(row["url"], row["id"], row["first"] if again else None, body), 4, mtime=0)
                out.write(packed)
                keys.append(f"{url_key(row['url'])} {row['id']} {hashlib.sha1(body).hexdigest()}")
                lines.append(json.dumps([name, at, len(packed)]))
                at += len(packed)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(lines, pa.string())], names=["key", "line"])
        if out is not None:
            out.close()

    return written(placed.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted capture index below ``folder``.  The result has the first
    key and the name of each index file: one entry per Spark partition."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, directory, waiting, at = f"{path}/captures-{uuid.uuid4().hex}.idx", [], [], 0
        out = None

        def flush(least: int) -> None:
            nonlocal at, out, waiting
            while len(waiting) > least:
                out = out or store.open_output_stream(name, compression=None)
                block, waiting = waiting[:BLOCK_CAPTURES], waiting[BLOCK_CAPTURES:]
                packed = zlib.compress("\n".join(f"{k}\t{v}" for k, v in block).encode())
                out.write(packed)
                directory.append([block[0][0], at, len(packed)])
                at += len(packed)

        for batch in batches:
            waiting += zip(batch["key"].to_pylist(), batch["line"].to_pylist(), strict=True)
            flush(BLOCK_CAPTURES)
        flush(0)
        if out is not None:
            footer = zlib.compress(json.dumps(directory).encode())
            out.write(footer + len(footer).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], names=["key", "line"])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    files = written(captures.repartitionByRange("key", "line").sortWithinPartitions("key", "line").mapInArrow(write, CAPTURE), "index-files")
    return sorted((r.key, r.line) for r in files.collect())


class Archive:
    """Lookups by capture key in the archives below a folder."""

    def __init__(self, folder: str, files: list[tuple[str, str]]):
        self.store, _ = fs.FileSystem.from_uri(folder)
        self.firsts, self.names = [k for k, _ in files], [n for _, n in files]
        self.open = lru_cache(32)(self.store.open_input_file)
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)

    def _directory(self, name: str) -> tuple[list[str], list[list]]:
        file = self.open(name)
        size = int.from_bytes(file.read_at(8, file.size() - 8), "little")
        entries = json.loads(zlib.decompress(file.read_at(size, file.size() - 8 - size)))
        return [e[0] for e in entries], entries

    def _block(self, name: str, at: int, size: int) -> dict[str, str]:
        return dict(line.split("\t") for line in zlib.decompress(self.open(name).read_at(size, at)).decode().split("\n"))

    def record(self, key: str) -> bytes | None:
        """The record of a capture, or None."""
        file = bisect_right(self.firsts, key) - 1
        if file < 0:
            return None
        keys, entries = self.directory(self.names[file])
        line = self.block(self.names[file], *entries[bisect_right(keys, key) - 1][1:]).get(key)
        if line is None:
            return None
        name, at, size = json.loads(line)
        return gzip.decompress(self.open(name).read_at(size, at))


def read_captures(keys: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """Look up every ``key`` and read its record.

    Keys are sorted first, so that a task reads neighbouring blocks.  Rows have
    ``id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``payload`` (null for a revisit).  A key without a capture gives no row.
    """
    schema = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = Archive(folder, files)
        name = lambda urn: urn and urn.removeprefix("<urn:capture:").removesuffix(">")
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                rows = []
                for key in batch["key"].slice(lo, 256).to_pylist():
                    if (data := archive.record(key)) is not None:
                        headers, http, payload = parse_record(data)
                        whole = headers["WARC-Type"] == "response"
                        digest = payload_digest(payload) if whole else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        length = len(payload) if whole else int(http["Content-Length"])
                        rows.append((name(headers["WARC-Record-ID"]), length, digest, headers["WARC-Type"], name(headers.get("WARC-Refers-To")), payload if whole else None))
                kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                    names=["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"],
                )

    return keys.select("key").repartitionByRange("key").sortWithinPartitions("key").mapInArrow(read, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the session's shared folder."""
    return fresh_path(spark, "llm", "archives")
