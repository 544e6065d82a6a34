"""WARC archives: a writer that stores equal payloads once, and a reader that splits archives by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import table
from demandlens.sources.stores import path_exists
from demandlens.sources.workspace import run_dir, staged

MEMBER = b"\x1f\x8b\x08"  # how a gzip member begins
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STEP = 1 << 16
RECORDS = "record_id string, record_type string, url string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', v) if k == 'WARC-Target-URI' else v}\r\n" for k, v in headers.items() if v is not None]
    text = "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode()
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(text + block + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0) -> int:
    """Write one record per page into gzipped WARC files under ``folder``; returns the number of records.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is a response; the others are revisit records that refer
    to it and carry no payload.  A null payload counts as empty and a null url
    is left out.  Each task writes its own file under a temporary name and moves
    it into place when complete, so a repeated task replaces its file whole.
    The folder may be on any file system that pyarrow can write.
    """
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    owners = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("key").alias("owner"), F.count("*").alias("n"))
    owners = staged(owners.filter("n > 1").drop("n"), "payload_owners")
    rows = rows.join(owners, "digest", "left").select("id", "url", "payload", F.when(F.col("key") != F.col("owner"), F.col("owner").cast("string")).alias("owner"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, out, count = TaskContext.get(), None, 0
        store, place = fs.FileSystem.from_uri(folder)
        part = f"{place}/part-{task.partitionId():06d}.warc.gz"
        for batch in batches:
            for page, url, payload, owner in batch[["id", "url", "payload", "owner"]].itertuples(index=False):
                if out is None:
                    store.create_dir(place)
                    out = store.open_output_stream(f"{part}.{task.taskAttemptId()}", compression=None)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                revisit = owner is not None
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{page}>",
                    "WARC-Date": when,
                    "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Profile": PROFILE if revisit else None,
                    "WARC-Refers-To": f"<urn:page:{owner}>" if revisit else None,
                    "Content-Type": "application/http; msgtype=response",
                }
                out.write(_record(headers, http if revisit else http + payload))
                count += 1
        if out is not None:
            out.close()
            store.move(f"{part}.{task.taskAttemptId()}", part)
        yield pd.DataFrame({"n": [count]})

    return rows.mapInPandas(write, "n long").agg(F.sum("n")).first()[0] or 0


class _Range:
    """The bytes of a file from ``start`` on, read as far as they are asked for."""

    def __init__(self, file, start: int, size: int):
        self.file, self.start, self.data = file, start, file.read_at(size, start)

    def piece(self, at: int, size: int = STEP) -> bytes:
        missing = at - self.start + size - len(self.data)
        if missing > 0 and (more := self.file.read_at(max(missing, 16 * STEP), self.start + len(self.data))):
            self.data += more
        return self.data[at - self.start : at - self.start + size]

    def member(self, at: int) -> tuple[bytes, int]:
        """The decompressed gzip member at ``at`` and where it ends."""
        unpack, out = zlib.decompressobj(31), []
        while not unpack.eof:
            if not (piece := self.piece(at)):
                raise ValueError(f"the archive ends inside a record near byte {at}")
            out.append(unpack.decompress(piece))
            at += len(piece) - len(unpack.unused_data)
        return b"".join(out), at

    def first(self, end: int) -> int | None:
        """The first record that starts before ``end``: a gzip member whose content begins like a WARC header."""
        at = self.start
        self.piece(end, STEP)
        while (found := self.data.find(MEMBER, at - self.start)) >= 0 and (at := found + self.start) < end:
            try:
                if zlib.decompressobj(31).decompress(self.piece(at), 16).startswith(b"WARC/1."):
                    return at
            except zlib.error:
                pass
            at += 1
        return None


def _parsed(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = headers["WARC-Type"] == "revisit"
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    if not revisit and digest not in (None, base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    bare = lambda x: x and re.sub(r"^<(?:urn:page:)?|>$", "", x)
    return (
        bare(headers["WARC-Record-ID"]), headers["WARC-Type"], headers.get("WARC-Target-URI"), digest, bare(headers.get("WARC-Refers-To")),
        int(length[1]) if revisit and length else len(payload), None if revisit else payload,
    )


def read_warc(spark: SparkSession, folder: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Every response and revisit record of the gzipped WARC files in ``folder``, one row each.

    Large files are split: a task scans its byte range for the start of a gzip
    member and accepts it once its content begins with a WARC header.  It then
    follows the members one by one and owns those that start inside its range,
    so each record is read exactly once.  ``payload_bytes`` is the full payload's
    length also for revisits.  A payload that does not match its digest, or an
    archive that ends inside a record, raises an error.  An archive of no pages has
    no folder and gives no rows.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], RECORDS)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).filter("length > 0").select("path", "length")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    count = ranges.count()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for path, length, start in batch.itertuples(index=False):
                store, place = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with store.open_input_file(place) as file:
                    end, rows, size = min(start + split_bytes, length), [], 0
                    part = _Range(file, start, end - start)
                    at = part.first(end)
                    while at is not None and at < end:
                        data, at = part.member(at)
                        rows.append(_parsed(data))
                        size += len(data)
                        if size > split_bytes:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names)

    return ranges.repartition(max(1, count)).mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into WARC archives and list the records as read back."""
    folder = f"{run_dir(spark, 'archives')}"
    write_warc(table(spark, tables_dir, "pages"), folder)
    page = lambda c: F.col(c).cast("long")
    return read_warc(spark, folder).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
