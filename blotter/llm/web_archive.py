"""Web archives in WARC files with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so any record
can be read by its byte range. Index entries are sorted by URL with the host
reversed (com,example)/path), so captures of one site lie together, and are cut
into compressed blocks. A sparse directory holds the first key and byte range of
each block: a lookup searches it by bisection and reads the blocks it points to.

Files are opened through pyarrow, on any storage that it reaches from the
executors. Every task attempt writes files of its own, and only those of
attempts that succeeded are in the index.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.tables import full_uri

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
BLOCK_ENTRIES = 3000
#: Records of one file are read by several tasks, each a stretch of this size.
READ_BYTES = 64 << 20
#: Payloads that a task returns at once.
BATCH_BYTES = 32 << 20

CAPTURE = "key string, url string, page_id bigint, file string, offset bigint, length bigint"
RECORD = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """The URL in lower case with its host reversed and without scheme, user, port and fragment; null gives ''."""
    parts = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.regexp_extract(url, parts, 1), r"\.")), ",")
    return F.coalesce(F.lower(F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))), F.lit(""))


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder)


def _record(page: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to one."""
    revisit, payload = page["refers_to"] is not None, page["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "") or None,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _read_record(member: bytes) -> dict:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if revisit else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def _write_records(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.string()), ("url", pa.string()), ("page_id", pa.int64()),
                        ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    files, root = _open(folder)
    name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        captures = []
        for page in batch.to_pylist():
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            member = gzip.compress(_record(page, date), mtime=0)
            out.write(member)
            captures.append({"key": page["key"], "url": page["url"], "page_id": page["page_id"],
                             "file": name, "offset": at, "length": len(member)})
            at += len(member)
        yield pa.RecordBatch.from_pylist(captures, schema)
    if out:
        out.close()


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Sorted captures as one shard: compressed blocks in one file, their directory in another."""
    files, root = _open(folder)
    name, entries, directory, at = uuid.uuid4().hex, [], [], 0
    out = None

    def flush() -> None:
        nonlocal at
        block = gzip.compress("\n".join(map(json.dumps, entries)).encode(), mtime=0)
        out.write(block)
        directory.append((entries[0]["key"], at, len(block)))
        at += len(block)
        entries.clear()

    for batch in batches:
        for capture in batch.to_pylist():
            out = out or files.open_output_stream(f"{root}/{name}.blocks", compression=None)
            entries.append(capture)
            if len(entries) == BLOCK_ENTRIES:
                flush()
    if out:
        if entries:
            flush()
        out.close()
        with files.open_output_stream(f"{root}/{name}.directory", compression=None) as file:
            file.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "file": [name]})


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id: str = "page_id",
                  url: str = "url", html: str = "html") -> None:
    """Write every page to WARC files in the new ``folder``, with their index.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is a response and the others are revisits that refer to it; all
    other pages are responses. The payload is the page in UTF-8; null is empty.
    Pages without id are revisits if a page with an id has the same payload.
    Pages without URL are filed under an empty key. ``date`` is put down as the
    time of capture.
    """
    spark = pages.sparkSession
    folder = full_uri(spark, folder)
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(id).cast("bigint").alias("page_id"), F.col(url).alias("url"), url_key(F.col(url)).alias("key"),
                        payload.cast("binary").alias("payload"), F.sha1(payload).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    typed = (rows.join(shared, "digest", "left")
             .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first"))
    typed.mapInArrow(lambda batches: _write_records(batches, folder, date), CAPTURE).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    # The page id parts captures of one URL, so that a much captured one has no task to itself.
    (captures.repartitionByRange("key", "page_id", "file", "offset").sortWithinPartitions("key", "page_id", "file", "offset")
     .mapInArrow(lambda batches: _write_index(batches, folder), "first_key string, file string")
     .write.parquet(f"{folder}/shards"))


def _span(firsts: list[str], key: str) -> range:
    """The sorted stretches that can hold ``key``, from the first key of each."""
    return range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key))


def _search(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Captures for sorted rows of shard file, key and url."""
    files, root = _open(folder)
    shard, firsts, directory, blocks, open_block = None, [], [], None, (None, {})
    for batch in batches:
        found = []
        for query in batch.to_pylist():
            if query["file"] != shard:
                shard, open_block = query["file"], (None, {})
                with files.open_input_stream(f"{root}/{shard}.directory", compression=None) as file:
                    directory = json.loads(file.read())
                firsts, blocks = [d[0] for d in directory], files.open_input_file(f"{root}/{shard}.blocks")
            for i in _span(firsts, query["key"]):
                if open_block[0] != i:
                    _, offset, length = directory[i]
                    blocks.seek(offset)
                    by_url: dict = {}
                    for line in gzip.decompress(blocks.read(length)).split(b"\n"):
                        entry = json.loads(line)
                        by_url.setdefault(entry["url"], []).append(entry)
                    open_block = i, by_url
                found += open_block[1].get(query["url"], [])
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("key", pa.string()), ("url", pa.string()), ("page_id", pa.int64()),
            ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))


def find_captures(urls: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """All captures in the archive of each distinct URL of ``urls``; a null URL finds pages without one.

    The first keys of the index's shards, one for each task that wrote it, are
    held in memory; each shard's own directory is read where its keys are looked up.
    """
    folder = full_uri(urls.sparkSession, folder)
    shards = sorted((r.first_key, r.file) for r in urls.sparkSession.read.parquet(f"{folder}/shards").collect())
    firsts = [s[0] for s in shards]

    def route(batches):
        for batch in batches:
            rows = [{"file": shards[i][1], **query} for query in batch.to_pylist() for i in _span(firsts, query["key"])]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("key", pa.string()), ("url", pa.string())]))

    return (urls.select(url_key(F.col(url)).alias("key"), F.col(url).alias("url")).distinct()
            .mapInArrow(route, "file string, key string, url string")
            .repartition("file").sortWithinPartitions("file", "key")
            .mapInArrow(lambda batches: _search(batches, folder), CAPTURE))


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The archived record of each capture; a response's size and digest are taken from the payload read."""
    folder = full_uri(captures.sparkSession, folder)
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches):
        files, root = _open(folder)
        name, source = None, None
        for batch in batches:
            records, held = [], 0
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    name = capture["file"]
                    source = files.open_input_file(f"{root}/{name}")
                source.seek(capture["offset"])
                records.append(_read_record(source.read(capture["length"])))
                held += len(records[-1]["payload"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, held = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    stretch = F.floor(F.col("offset") / READ_BYTES)
    return (captures.select("file", "offset", "length").repartition("file", stretch).sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD))
