"""Web archives: a sharded WARC writer whose files are the same on every run, and a reader.

Records are sorted by page and dealt into ranges. Each range is written to files of its own, which
end at a given compressed size. A file is written under a temporary name and moved to its own when it
is complete, so a task that is run again replaces equal files. The manifest, written last, lists the
files; what it doesn't list is no part of the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import ranges
from plinth.llm.components import join_uneven
from plinth.sources.files import qualified

#: Payload that one task writes. It fills several files.
RANGE_BYTES = 2**28
#: Compressed size from which a file ends.
FILE_BYTES = 2**25
MANIFEST = "manifest.parquet"
_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = _DATE) -> bytes:
    """One WARC record: a response, or a revisit of the page ``refers_to`` that has the same payload.

    A revisit keeps the payload's length and digest, not the payload. ``Page-Id`` headers hold ids.
    """
    digest = _digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id, digest)),
               ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s+", "%20", (url or "urn:none").strip())),
               ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(refers_to, digest)),
                    ("Refers-To-Page-Id", refers_to)]
    if page_id is not None:
        headers.append(("Page-Id", page_id))
    headers += [("WARC-Block-Digest", f"sha1:{_digest(block)}"), ("Content-Type", "application/http; msgtype=response"),
                ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


class _File:
    """An archive file under its temporary name."""

    def __init__(self, folder: str, name: str) -> None:
        self.system, root = fs.FileSystem.from_uri(folder)
        self.name, self.path = name, posixpath.join(root, name)
        self.temporary = posixpath.join(root, f"_temporary-{uuid.uuid4().hex}-{name}")
        self.stream = self.system.open_output_stream(self.temporary)
        self.bytes = self.records = 0

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(data) + packer.flush()
        self.stream.write(data)
        self.bytes += len(data)
        self.records += 1

    def finish(self) -> dict:
        self.stream.close()
        self.system.move(self.temporary, self.path)
        return {"file": self.name, "records": self.records, "bytes": self.bytes}


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the manifest.

    Of rows with equal payloads, the one with the largest ``page_id`` is a response and the others
    revisit it. A null html is an empty payload. Rows without an id are responses. ``folder`` must be
    new and one that all executors reach.
    """
    spark = pages.sparkSession
    folder = qualified(spark, folder)
    if folder.startswith("file:"):
        fs.LocalFileSystem().create_dir(folder.removeprefix("file://"), recursive=True)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"), F.sum("size").alias("size"))
    total = groups.agg(F.sum("size").alias("size"), F.sum("n").alias("n")).first()
    revisits = (join_uneven(digests, groups.where("n > 1").drop("size"), "digest", total.n or 0)
                .where("page_id < refers_to").select("page_id", "digest", "refers_to"))
    splits = ranges.split_keys(rows, "page_id", math.ceil((total.size or 0) / range_bytes))
    both = (rows.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")})
            .unionByName(revisits.distinct(), allowMissingColumns=True)
            .withColumn("range", ranges.range_of(F.coalesce("page_id", F.lit(-2**63)), splits)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, area, number = [], None, None, 0
        page, known = object(), {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, known = row["page_id"], {}
                if row["payload"] is None:
                    known[row["digest"]] = row["refers_to"]
                    continue
                if out and (row["range"] != area or out.bytes >= file_bytes):
                    done.append(out.finish())
                    out = None
                if row["range"] != area:
                    area, number = row["range"], 0
                if out is None:
                    out, number = _File(folder, f"pages-{area:05d}-{number:05d}.warc.gz"), number + 1
                digest = hashlib.sha1(row["payload"]).hexdigest()
                out.add(record(page, row["url"], row["payload"], known.get(digest)))
                if page is not None:
                    known.setdefault(digest, page)
        if out:
            done.append(out.finish())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    # The rows that say what a page revisits come before the page's own.
    placed = both.repartitionById(len(splits) + 1, F.col("range")).sortWithinPartitions("range", "page_id", F.col("payload").isNotNull(), "url", F.sha1("payload"))
    manifest = f"{folder}/{MANIFEST}"
    placed.mapInArrow(write, "file string, records long, bytes long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an unpacked archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:20]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of an archive: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits, and if not asked for).

    A response's length and digest are those of the payload read; if they aren't what its headers
    say, the archive is damaged and the job fails.
    """
    folder = qualified(spark, folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, held = [], 0
            with system.open_input_stream(posixpath.join(root, name)) as packed, gzip.GzipFile(fileobj=packed) as stream:
                for headers, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if response and (len(payload), _digest(payload)) != (size, digest):
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {name}")
                    number = {k: int(headers[k]) if k in headers else None for k in ("Page-Id", "Refers-To-Page-Id")}
                    rows.append((number["Page-Id"], headers["WARC-Target-URI"], size, digest, headers["WARC-Type"],
                                 number["Refers-To-Page-Id"], payload if response and payloads else None))
                    held += len(payload) * payloads + 200
                    if held > 2**23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    # A given number keeps adaptive execution from merging the few names into one task.
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
