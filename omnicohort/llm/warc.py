"""Web archives with a two-level capture index.

Pages are written as WARC files, one compressed member per record. Pages with equal payloads
are stored once: the one with the largest id is a response, the others are revisits that refer
to it. Each capture has a line in the index, under its address with the host's labels reversed,
so captures of a site stand together.

The index is sorted and cut into compressed blocks of some thousand lines, and a sparse
directory holds each block's first key and its place in the index files. To find captures, the
directory is searched by bisection, one block is read for all keys in it, and the records are
read from the archives by range, in the order in which they lie there.

Files go to the cluster's shared folder under new names; only files that a finished task
reported are read, so retried tasks leave nothing wrong behind. Null payloads are empty. Pages
without an address are indexed under an empty key. Rows that repeat an id are captures of their
own; if they are the largest with their payload, each is a response. A page without an id is a
revisit of a page with one, or else a response.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from itertools import groupby

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm.tables import materialise, read_table
from omnicohort.llm.url_rules import host_and_path, reversed_host
from omnicohort.session import fresh_dir

#: Smallest payload that a revisit may stand for.
LEAST_REVISIT_BYTES = 0
BLOCK_LINES = 3000
#: Compressed records that a task reads.
TASK_BYTES = 8 << 20
#: Directory entries that a lookup holds in memory; beyond them, an entry covers several blocks.
DIRECTORY_ENTRIES = 200_000
LEVEL = 3
CAPTURED = "2024-01-01T00:00:00Z"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _gunzip(data: bytes) -> bytes:
    """All members of a gzip file's part."""
    parts = []
    while data:
        unpacker = zlib.decompressobj(31)
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
    return b"".join(parts)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id, url: str | None, payload: bytes, original, captured: str = CAPTURED) -> bytes:
    """A WARC record: a response, or a revisit of page ``original`` if that is given."""
    revisit = original is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": captured,
        # A line end in an address would end the header.
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
        "Page-ID": page_id,
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = _record_id(original)
        headers["Refers-To-Page-ID"] = original
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda block: dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
    headers = fields(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _write_archive(frames, folder: str):
    """Writes a task's pages to one archive and lists where each capture lies."""
    files, path = _open(folder)
    name, at, stream = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
    for frame in frames:
        stream = stream or files.open_output_stream(f"{path}/{name}", compression=None)
        sizes = []
        for row in frame.itertuples(index=False):
            packed = _gzip(record(row.page_id or "", row.url, row.payload or b"", row.original))
            stream.write(packed)
            sizes.append(len(packed))
        ends = at + pd.Series(sizes, dtype="int64").cumsum()
        yield pd.DataFrame({"key": frame.key, "file": name, "offset": ends - sizes, "length": sizes})
        at = int(ends.iloc[-1]) if sizes else at
    if stream:
        stream.close()


def _write_index(frames, folder: str):
    """Writes a task's sorted captures as compressed blocks and lists the blocks."""
    files, path = _open(folder)
    name, at, stream, waiting = f"index-{uuid.uuid4().hex}.cdx.gz", 0, None, []

    def blocks(least: int):
        nonlocal at, waiting, stream
        while len(waiting) >= least:
            lines, waiting = waiting[:BLOCK_LINES], waiting[BLOCK_LINES:]
            stream = stream or files.open_output_stream(f"{path}/{name}", compression=None)
            packed = _gzip("".join(json.dumps(x) + "\n" for x in lines).encode())
            stream.write(packed)
            yield lines[0][0], lines[-1][0], name, at, len(packed)
            at += len(packed)

    columns = ["first_key", "last_key", "file", "offset", "length"]
    for frame in frames:
        waiting += frame[["key", "file", "offset", "length"]].values.tolist()
        yield pd.DataFrame(list(blocks(BLOCK_LINES)), columns=columns)
    yield pd.DataFrame(list(blocks(1)), columns=columns)
    if stream:
        stream.close()


class Directory:
    """The sparse upper level of the index: first and last key of each block, and where it lies."""

    def __init__(self, blocks: list):
        self.blocks = sorted(blocks)
        self.firsts = [b[0] for b in self.blocks]
        self.lasts = [b[1] for b in self.blocks]

    def find(self, key: str) -> list:
        """The blocks that can hold ``key``; several if equal keys run over their ends."""
        return self.blocks[bisect_left(self.lasts, key) : bisect_right(self.firsts, key)]


def _thinned(blocks: DataFrame) -> list[tuple]:
    """The directory, with neighbouring blocks of a file as one entry where it would grow too large."""
    several = -(-blocks.count() // DIRECTORY_ENTRIES)
    if several > 1:
        span = several * blocks.agg(F.max("length")).first()[0]
        blocks = blocks.withColumn("group", F.floor(F.col("offset") / span)).groupBy("file", "group").agg(
            F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"), F.min("offset").alias("offset"), F.sum("length").alias("length")
        )
    return [tuple(r) for r in blocks.select("first_key", "last_key", "file", "offset", "length").collect()]


def _find_blocks(frames, shared):
    directory = shared.value
    for frame in frames:
        found = [(key, *block[2:]) for key in frame.key for block in directory.find(key)]
        yield pd.DataFrame(found, columns=["key", "file", "offset", "length"])


def _read_blocks(frames, folder: str):
    """Rows sorted by block: each block is read once, for all the keys wanted from it."""
    files, path = _open(folder)
    block, lines = None, {}
    for frame in frames:
        found = []
        for key, file, offset, length in frame[["key", "file", "offset", "length"]].itertuples(index=False):
            if (file, offset) != block:
                block, lines = (file, offset), {}
                with files.open_input_file(f"{path}/{file}") as source:
                    text = _gunzip(source.read_at(length, offset))
                for line in text.decode().splitlines():
                    name, *place = json.loads(line)
                    lines.setdefault(name, []).append(place)
            found += lines.get(key, [])
        yield pd.DataFrame(found, columns=["file", "offset", "length"])


def _read_records(frames, folder: str):
    """Rows sorted by place: records that touch are read as one range."""
    files, path = _open(folder)
    for frame in frames:
        found = []
        for file, rows in groupby(frame.itertuples(index=False), key=lambda r: r.file):
            with files.open_input_file(f"{path}/{file}") as source:
                for first, sizes in _touching(rows):
                    data, at = source.read_at(sum(sizes), first), 0
                    for size in sizes:
                        found.append(_describe(_gunzip(data[at : at + size])))
                        at += size
        yield pd.DataFrame(found, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def _touching(rows, most: int = 8 << 20):
    first, sizes = 0, []
    for row in rows:
        if sizes and (row.offset != first + sum(sizes) or sum(sizes) > most):
            yield first, sizes
            sizes = []
        first = first if sizes else row.offset
        sizes.append(row.length)
    if sizes:
        yield first, sizes


def _describe(data: bytes) -> tuple:
    headers, http, payload = parse(data)
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http["Content-Length"])
    if kind == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record of page {headers['Page-ID']}")
    return headers["Page-ID"] or None, headers["WARC-Target-URI"], size, digest, kind, headers.get("Refers-To-Page-ID")


def capture_key(url: Column, page_id: Column) -> Column:
    """The index key of a capture: reversed host, path and the page's id."""
    host, path = host_and_path(url)
    return F.concat_ws(" ", F.concat(reversed_host(host), path), page_id.cast("string"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes archives and index files into ``folder`` and returns the index's directory."""
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.encode(F.col(payload_col).cast("string"), "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    originals = rows.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("sha1").agg(F.max("page_id").alias("largest"), F.count("*").alias("n"))
    # Only payloads that occur more than once need their original looked up. They are written
    # first, so that the join can split the rows of a payload that is served very often.
    repeated = materialise(originals.where("n > 1").select("sha1", "largest"), "captures")
    # Ids go to pandas as text: among missing ones it would round them.
    original = F.when(~F.col("largest").eqNullSafe(F.col("page_id")), F.col("largest"))
    linked = rows.join(repeated, "sha1", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", capture_key(F.col("url"), F.col("page_id")).alias("key"),
        original.cast("string").alias("original"),
    )
    place = "file string, offset long, length long"
    captures = materialise(linked.mapInPandas(functools.partial(_write_archive, folder=folder), f"key string, {place}"), "captures")
    in_order = captures.repartitionByRange("key").sortWithinPartitions("key")
    index = in_order.mapInPandas(functools.partial(_write_index, folder=folder), f"first_key string, last_key string, {place}")
    return materialise(index, "captures")


def read_captures(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Finds the captures with the given distinct ``key`` values and reads their records."""
    shared = keys.sparkSession.sparkContext.broadcast(Directory(_thinned(directory)))
    place = "file string, offset long, length long"
    blocks = keys.mapInPandas(functools.partial(_find_blocks, shared=shared), f"key string, {place}")
    lines = blocks.repartition("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(functools.partial(_read_blocks, folder=folder), place)
    lines = materialise(lines, "captures")
    # The rows are few bytes each, but stand for records to read.
    tasks = (lines.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    near = F.floor(F.col("offset") / (4 << 20))
    records = lines.repartition(tasks, F.col("file"), near).sortWithinPartitions("file", "offset").mapInPandas(
        functools.partial(_read_records, folder=folder),
        "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string",
    )
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages, then reads every capture back through the index."""
    pages = read_table(spark, source_dir, "pages")
    folder = fresh_dir(spark, "archive")
    directory = write_archive(pages, folder)
    keys = pages.select(capture_key(F.col("url").cast("string"), F.col("page_id")).alias("key")).distinct()
    return read_captures(keys, directory, folder).drop("url")
