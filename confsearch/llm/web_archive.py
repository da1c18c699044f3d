"""Write pages to Zstandard-compressed WARC archives, and read such archives.

An archive starts with a skippable frame that holds the compression dictionary; after it comes one
frame per record. The reader loads the dictionary, decodes record by record, and checks the
headers, lengths and digests of each.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.llm.tables import read, written
from confsearch.storage import work_dir

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Uncompressed bytes per archive, payload bytes that are handed on at a time, and bytes read at a time.
ARCHIVE, BATCH, CHUNK = 256 << 20, 16 << 20, 1 << 20
#: Payloads below this are stored each time, since a revisit record would save nothing.
LEAST_REVISIT = 100
#: Pages (of at most so many characters) that the dictionary is trained on, and its size in bytes.
TRAINING_PAGES, TRAINING_CHARS, DICTIONARY = 500, 50_000, 64 << 10

RECORDS = pa.schema([
    ("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ("problem", pa.string())])
RECORDS_SQL = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes long, payload binary, problem string")


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of ``html``; empty if there are too few pages."""
    short = pages.where(F.length("html").between(1, TRAINING_CHARS)).select("html", F.xxhash64("html").alias("hash"))
    last = short.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).agg(F.max("hash")).first()[0]
    sample = short.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("html").alias("html")).orderBy("hash")
    texts = [row[0].encode() for row in sample.select("html").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A WARC 1.1 record with an HTTP response; a revisit leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
             f"Content-Length: {len(block)}"]
    if uri:
        lines.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def frames(source, chunk: int = CHUNK) -> Iterator[bytes]:
    """The decoded frames of an archive, one record each, using the dictionary at its start."""
    held, dictionary = source.read(8), None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        stored = source.read(struct.unpack("<I", held[4:])[0])
        if stored[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
            stored = zstandard.ZstdDecompressor().decompressobj().decompress(stored)
        held, dictionary = b"", zstandard.ZstdCompressionDict(stored)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held or (held := source.read(chunk)):
        frame, parts = decoder.decompressobj(), []
        while True:
            parts.append(frame.decompress(held))
            if frame.eof:
                held = frame.unused_data
                break
            held = source.read(chunk)
            if not held:
                raise EOFError("the archive ends within a frame")
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """Fields of a record; ``problem`` tells what is wrong with it, or is null."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    kind, digest, length = fields.get("warc-type"), fields.get("warc-payload-digest", ""), fields.get("content-length", "")
    found = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
             "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
             "payload_digest": digest.removeprefix("sha256:") or None, "payload_bytes": None, "payload": None, "problem": None}
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if name not in fields]
    if not version.startswith("WARC/"):
        return found | {"problem": "no WARC version line"}
    if missing or not length.isdigit():
        return found | {"problem": "missing or malformed: " + ", ".join(missing or ["content-length"])}
    if len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return found | {"problem": f"content-length is {length}, the block has {max(0, len(rest) - 4)} bytes"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    size = int(stated[0]) if stated and stated[0].isdigit() else len(payload)
    if kind == "revisit":
        return found | {"payload_bytes": size}
    found |= {"payload_bytes": len(payload), "payload": payload}
    if size != len(payload):
        return found | {"problem": f"the response should have {size} bytes and has {len(payload)}"}
    if digest.startswith("sha256:") and hashlib.sha256(payload).hexdigest() != digest.removeprefix("sha256:"):
        return found | {"problem": "the payload doesn't match its digest"}
    return found


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; a null html is empty.

    Of equal payloads of at least 100 bytes the one with the smallest page_id is stored, the others
    are revisits of it. Returns the manifest: ``archive``, ``records``. A task that runs again writes
    new archives, and only those in the manifest count."""
    dictionary = train_dictionary(pages)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        store, base = fs.FileSystem.from_uri(folder)
        out, done, size, records = None, [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    store.create_dir(base, recursive=True)
                    out, size, records = store.open_output_stream(f"{base}/{name}", compression=None), 0, 0
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                named = lambda page: f"urn:page:{'' if page is None else page}"
                original = None if row["first"] in (None, row["page_id"]) else named(row["first"])
                data = record(named(row["page_id"]), row["url"], row["payload"], row["digest"], original, date)
                out.write(encoder.compress(data))
                size, records = size + len(data), records + 1
                if size >= ARCHIVE:
                    out.close()
                    out = done.append((f"{folder}/{name}", records))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                         ["archive", "records"])

    return written(rows.mapInArrow(write, "archive string, records long"), "manifest")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the files named in the column ``archive``, a file per task at a time.

    A record that fails a check is returned with its ``problem``; a truncated archive is an error."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None) as source:
                    rows, size = [], 0
                    for data in frames(source):
                        rows.append({"archive": archive} | parse(data))
                        size += len(data)
                        if size >= BATCH:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return archives.select("archive").mapInArrow(load, RECORDS_SQL)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every crawled page to archives, read them back, and describe each page's record."""
    manifest = write_archives(read(spark, data_dir, "pages"), work_dir(spark, "archives"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(manifest).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")
