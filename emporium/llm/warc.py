"""WARC archives of web pages, with a two-level index of their captures.

Pages are written as compressed records, several thousand to an archive file. A
payload that was stored before becomes a revisit record that refers to the first one. The
index sorts captures by URL with the host reversed, so that a site's pages are
neighbours, and stores them in compressed blocks. A sparse directory of the
blocks' first keys is small enough for every task: a lookup searches it for the
block, reads that block, and then only the record's own bytes of the archive.

Files are read and written by ranges through ``pyarrow.fs``, in a folder that all
executors share; on S3 it takes keys and region from the AWS environment, not from Spark's settings. A task that runs twice writes a second file that no index names.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.tables import materialize

BLOCK_CAPTURES = 3000
MAX_BLOCKS = 100_000
KEY_CHARS = 200
MIN_REVISIT_BYTES = 100
READ_BYTES = 16 << 20
_HEADER_END = b"\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    """Where an archive's captures are, and the first key of every index block."""

    captures: DataFrame
    folder: str
    directory: list[tuple]  # (first key, file, offset, length) in order


def url_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: host labels in reverse, path and query, then the page.

    Long keys are cut and end in a hash, so a key has a bounded length.
    """
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^#]*)", 1)
    key = F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))
    short = F.when(F.length(key) <= KEY_CHARS, key).otherwise(
        F.concat(F.substring(key, 1, KEY_CHARS - 20), F.hex(F.xxhash64(key))))
    return F.concat(short, F.lit(" "), F.lpad(page_id.cast("string"), 20, "0"))


def _record(page_id, url, payload, digest, refers_to, date) -> bytes:
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _HEADER_END + block + _HEADER_END


def storage_uri(folder: str) -> str:
    """The folder's address as ``pyarrow.fs`` writes it: Hadoop's names for S3 become ``s3``."""
    scheme, found, rest = folder.partition("://")
    return f"s3://{rest}" if found and scheme in ("s3a", "s3n") else folder


def _pack(data: bytes) -> bytes:
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)  # a gzip member of its own
    return packer.compress(data) + packer.flush()


def parse_record(data: bytes) -> dict:
    """Fields of one uncompressed record."""
    head, _, rest = data.partition(_HEADER_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    refers_to = fields.get("WARC-Refers-To")
    return {
        "page_id": int(fields["WARC-Record-ID"][10:-1]), "record_type": fields["WARC-Type"],
        "refers_to": None if refers_to is None else int(refers_to[10:-1]),
        "payload": block.partition(_HEADER_END)[2] if refers_to is None else None}


def write_archive(pages: DataFrame, folder: str, date: str = "2027-01-01T00:00:00Z") -> Archive:
    """Write one record per page (page_id, url, html) into archives in ``folder`` and index them.

    The payload is the html in UTF-8, empty for NULL. Of pages with equal payloads of at
    least 100 bytes the one with the smallest id is stored, the others refer to
    it. Ids must be unique; rows without one are left out.
    """
    rows = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    digests = materialize(
        rows.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")), "digests")
    firsts = digests.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = digests.join(firsts, "digest").filter("page_id != refers_to").select("page_id", "refers_to")
    marked = rows.join(revisits, "page_id", "left").select(
        "page_id", "url", "payload", F.sha2("payload", 256).alias("digest"), "refers_to",
        url_key(F.col("url"), F.col("page_id")).alias("key"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(storage_uri(folder))
        store.create_dir(root, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for at in range(batch.num_rows):  # one payload at a time, as pages may be large
                    row = batch.slice(at, 1).to_pylist()[0]
                    key = row.pop("key")
                    record = _pack(_record(**row, date=date))
                    out.write(record)
                    found.append({"key": key, "page_id": row["page_id"], "file": name, "offset": offset, "length": len(record)})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(found, _CAPTURE)

    captures = materialize(marked.mapInArrow(write, "key string, page_id long, file string, offset long, length long"), "captures")
    return Archive(captures, folder, _write_index(captures, folder))


_CAPTURE = pa.schema([
    ("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _write_index(captures: DataFrame, folder: str) -> list[tuple]:
    """Store captures in order of their keys; return the directory of at most about MAX_BLOCKS blocks."""
    per_block = max(BLOCK_CAPTURES, captures.count() // MAX_BLOCKS + 1)

    def write(batches):
        store, root = fs.FileSystem.from_uri(storage_uri(folder))
        name, offset, held = f"{uuid.uuid4().hex}.index.gz", 0, []

        def flush(out):
            nonlocal offset, held
            block = _pack("".join(f"{line}\n" for _, line in held).encode())
            out.write(block)
            entry = {"key": held[0][0], "file": name, "offset": offset, "length": len(block)}
            offset, held = offset + len(block), []
            return pa.RecordBatch.from_pylist([entry], schema)

        schema = pa.schema([f for f in _CAPTURE if f.name != "page_id"])
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    held.append((row["key"], json.dumps([row["key"], row["file"], row["offset"], row["length"]])))
                    if len(held) >= per_block:
                        yield flush(out)
            if held:
                yield flush(out)

    blocks = captures.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        write, "key string, file string, offset long, length long")
    return sorted(tuple(row) for row in materialize(blocks, "directory").collect())


def _read_ranges(batches, folder: str, schema: pa.Schema, use):
    """For runs of rows with the same (file, offset, length), read that range once and pass both to ``use``.

    Results are handed on whenever they stem from ``READ_BYTES``, so memory does not grow with the size of pages.
    """
    store, root = fs.FileSystem.from_uri(storage_uri(folder))
    name, file, place, data = None, None, None, b""
    for batch in batches:
        out, held = [], 0
        for row in batch.to_pylist():
            if row["file"] != name:
                if file is not None:
                    file.close()
                name = row["file"]
                file = store.open_input_file(f"{root}/{name}")
            if (name, row["offset"]) != place:
                place = name, row["offset"]
                data = zlib.decompress(file.read_at(row["length"], row["offset"]), 31)
                parsed = None
                held += len(data)
            parsed, found = use(row, data, parsed)
            out += found
            if held >= READ_BYTES:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, held = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)
    if file is not None:
        file.close()


def read_archive(wanted: DataFrame, archive: Archive) -> DataFrame:
    """Look up pages (page_id, url) and read their records.

    Returns (page_id, record_type, refers_to, payload), the payload NULL for
    revisits. Pages the archive lacks have no row.
    """
    spark: SparkSession = wanted.sparkSession
    directory = spark.sparkContext.broadcast(archive.directory)
    folder = archive.folder
    in_block = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def find_block(batches):
        firsts = [entry[0] for entry in directory.value]
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                at = bisect_right(firsts, key) - 1
                if at >= 0:
                    found.append(dict(zip(("file", "offset", "length"), directory.value[at][1:])) | {"key": key})
            yield pa.RecordBatch.from_pylist(found, in_block)

    def find_capture(row, data, captures):
        if captures is None:
            captures = {key: place for key, *place in map(json.loads, data.decode().splitlines())}
        place = captures.get(row["key"])
        return captures, [] if place is None else [dict(zip(("file", "offset", "length"), place)) | {"key": row["key"]}]

    record = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    places = "key string, file string, offset long, length long"
    keys = wanted.filter(F.col("page_id").isNotNull()).select(url_key(F.col("url"), F.col("page_id")).alias("key"))
    blocks = keys.mapInArrow(find_block, places).repartition("file", "offset").sortWithinPartitions("file", "offset")
    captures = blocks.mapInArrow(lambda b: _read_ranges(b, folder, in_block, find_capture), places)
    # Records of a file are read in order, a stretch of it in each task.
    stretch = F.floor(F.col("offset") / (16 << 20))
    return captures.repartition(F.col("file"), stretch).sortWithinPartitions("file", "offset").mapInArrow(
        lambda b: _read_ranges(b, folder, record, lambda row, data, _: (None, [parse_record(data)])),
        "page_id long, record_type string, refers_to long, payload binary")
