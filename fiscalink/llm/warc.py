"""Write web pages as WARC archives and read them back in byte ranges.

Each record is a gzip member of its own, so a task can start anywhere in a file: it looks
for gzip's magic bytes, takes a place for a member's start only if a WARC header decodes
there, and reads the records that start in its range, past the range's end if need be.
Files are opened with pyarrow, which knows local paths, HDFS and object stores."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalink.llm.shared import open_store, stored
from fiscalink.session import shared_scratch

MAGIC = b"\x1f\x8b\x08"
REVISIT_BYTES = 1000
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

PAGES = "path string, bytes bigint, records bigint"
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary, path string, offset bigint")


def record(row_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzipped record: the page's response, or a revisit that names another's record."""
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{row_id}>", "WARC-Date": DATE,
              "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url) if url is not None else None,
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": str(len(payload)),
              "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>", "WARC-Profile": refers_to and REVISIT_PROFILE,
              "Content-Type": "application/http; msgtype=response"}
    block = HTTP_HEAD.format(len(payload)).encode() + (b"" if refers_to else payload)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    name = lambda k: re.sub(r"^<urn:page:|>$", "", fields[k]) if k in fields else None
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return {"record_id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
            "refers_to": name("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(fields["WARC-Payload-Length"]), "payload": payload}


def write_archives(pages: DataFrame, folder: str | None = None, revisit_bytes: int = REVISIT_BYTES,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """(path, bytes, records) of the archives written to ``folder``, by default a new one in
    the shared checkpoint folder.

    The payload is ``payload_col`` in UTF-8, empty if null. Of rows whose payloads are equal
    and have ``revisit_bytes`` or more, that with the largest id holds the payload and the
    others refer to it. Rows that repeat such an id and payload each hold it, as do rows
    without an id, which are named ``none``. The listed files are whole: a task that runs
    again writes new ones, and only those of the attempt that counts are listed."""
    folder = folder or shared_scratch(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    kept = stored(rows.where((F.length("payload") >= revisit_bytes) & F.col("id").isNotNull())
                  .groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("n"))
                  .where("n > 1").select("digest", "keeper"), "repeated-payloads")
    marked = rows.join(kept, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("none")).alias("id"), "url", "payload", "digest",
        F.when(F.col("keeper") != F.col("id"), F.col("keeper").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        size = count = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for x in batch.itertuples(index=False):
                    data = record(x.id, x.url, x.payload, x.digest, x.refers_to)
                    out.write(data)
                    size, count = size + len(data), count + 1
        if count:
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{name}"], "bytes": [size], "records": [count]})

    return stored(marked.mapInPandas(write, PAGES), "archives")


def _members(read, size: int, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of the members that start from ``start`` up to ``end``; ``read``
    gives so many bytes from an offset."""
    def content(at: int, most: int | None = None) -> tuple[bytes, int]:
        """The member at an offset, or its first bytes, and where it ends."""
        opened, parts, pos = zlib.decompressobj(31), [], at
        while not opened.eof:
            data = read(pos, READ_BYTES)
            if not data:
                raise zlib.error("the member is cut short")
            pos += len(data)
            parts.append(opened.decompress(data, most or 0))
            if most:
                break
        return b"".join(parts), pos - len(opened.unused_data)

    at, known = start, False
    while at < min(end, size):
        if not known:  # look for a member's start
            data = read(at, READ_BYTES + len(MAGIC) - 1)
            found = data.find(MAGIC)
            if found < 0:
                at += READ_BYTES
                continue
            at += found
            if at >= end:
                return
            try:
                known = content(at, 8)[0].startswith(b"WARC/1.")
            except zlib.error:
                pass
            if not known:
                at += 1
                continue
        data, stop = content(at)
        if data.startswith(b"WARC/"):
            yield at, data
        at = stop
        known = read(at, len(MAGIC)) == MAGIC


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each record of the listed files (columns path and bytes), each file read in
    ranges of ``range_bytes``.

    A revisit has the digest and length of the payload that it refers to, and no payload. An
    empty list gives no rows; a file that is cut short raises an error."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.where("path is not null and bytes > 0").select("path", "bytes", F.explode(starts).alias("start"))
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples(index=False):
                store, path = open_store(x.path)
                with store.open_input_file(path) as file:
                    out, held = [], 0
                    for offset, data in _members(lambda at, n: file.read_at(min(n, max(0, x.bytes - at)), at), x.bytes, x.start, x.start + range_bytes):
                        out.append(parse_record(data) | {"path": x.path, "offset": offset})
                        held += len(data)
                        if held > 4 * READ_BYTES:
                            yield pd.DataFrame(out)
                            out, held = [], 0
                    if out:
                        yield pd.DataFrame(out)

    # A range for each task, as far as the session's partitions go.
    return ranges.repartition(min(tasks, 100_000), "path", "start").mapInPandas(read, RECORDS)


