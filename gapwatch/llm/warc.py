"""Web pages in WARC archives.

Records are sorted by page id and written in compressed archives of bounded
size, each record as its own gzip member.  Headers, digests and record ids
follow from the page alone, so a task that runs again writes the same bytes.
A payload that an earlier page has too is stored once; later pages refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import stored
from gapwatch.llm.shared_files import committed, whole
from gapwatch.session import workspace

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_PER_TASK = 128_000_000


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": "" if page_id is None else page_id,
        "Payload-Length": size,
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(refers_to, digest), "Refers-To-Page-ID": refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def records(archive: bytes) -> Iterator[dict]:
    """Read the records of an archive: their headers, and ``payload`` without the HTTP head."""
    with gzip.open(io.BytesIO(archive)) as file:
        while file.readline():
            headers = {}
            while (line := file.readline().rstrip(b"\r\n")) != b"":
                name, _, value = line.partition(b": ")
                headers[name.decode()] = value.decode("utf-8", "surrogatepass")
            block = file.read(int(headers["Content-Length"]))
            file.read(4)
            yield headers | {"payload": block.partition(b"\r\n\r\n")[2]}


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 32_000_000, least: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest id is a response and the others revisit it.  Where several rows
    share that id and payload, the first is the response.  A null html is
    empty; a row without an id is always a response.  The manifest has one row
    per archive: ``path``, ``records`` and ``bytes``.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"), F.length(html).cast("long").alias("size"), F.sha2(html, 256).alias("digest"))
    large = rows.where((F.col("size") >= least) & F.col("page_id").isNotNull()).select("page_id", "size", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    # A note goes ahead of each page that repeats another, so that the pages themselves are shuffled once.
    notes = large.distinct().join(first, "digest").where("page_id > first").select("page_id", "size", "digest", "first")
    rows = rows.unionByName(notes, allowMissingColumns=True)
    tasks = (rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]) // BYTES_PER_TASK + 1
    placed = rows.repartitionByRange(tasks, "page_id", "digest").sortWithinPartitions("page_id", "digest", F.col("payload").isNotNull(), "url")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, noted, before = TaskContext.get().partitionId(), 0, {}, None
        done, out, path, held, size = [], None, "", 0, 0
        with ExitStack() as stack:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    page = None if pd.isna(row.page_id) else int(row.page_id)
                    if row.payload is None:
                        noted = {(page, row.digest): int(row.first)}
                        continue
                    if out is None or size >= archive_bytes:
                        if out is not None:
                            stack.close()
                            done.append((path, held, size))
                        path, held, size, number = f"{folder}/pages-{part:06d}-{number:06d}.warc.gz", 0, 0, number + 1
                        out = stack.enter_context(committed(path))
                    repeats = before == (page, row.digest) and page is not None and row.size >= least
                    first = noted.get((page, row.digest), page if repeats else None)
                    again, before = first is not None, (page, row.digest)
                    payload = b"" if again else bytes(row.payload)
                    member = gzip.compress(record(page, row.url, payload, row.size, row.digest, first if again else None, date), 6, mtime=0)
                    out.write(member)
                    held, size = held + 1, size + len(member)
        if out is not None:
            done.append((path, held, size))
        yield pd.DataFrame(done, columns=["path", "records", "bytes"])

    columns = placed.select("page_id", "url", "payload", "size", "digest", "first")
    return stored(columns.mapInPandas(write, "path string, records long, bytes long"), "archive-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the archives of a manifest, one row per record.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, and
    a stored payload that doesn't match its digest is an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            rows = []
            for found in records(whole(path)):
                digest, revisit = found["WARC-Payload-Digest"].removeprefix("sha256:"), found["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha256(found["payload"]).hexdigest() != digest:
                    raise ValueError(f"damaged record {found['WARC-Record-ID']} in {path}")
                page, refers = found["Page-ID"], found.get("Refers-To-Page-ID")
                rows.append((int(page) if page else None, found["WARC-Target-URI"], int(found["Payload-Length"]), digest, found["WARC-Type"], int(refers) if refers else None, found["payload"]))
                if len(rows) == 500:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    files = manifest.count()
    return manifest.repartition(max(1, files), "path").mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
    return found.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def archived(pages: DataFrame) -> DataFrame:
    """Write pages to archives in a new folder of the shared storage and read them back."""
    return read_archives(write_archives(pages, workspace(pages.sparkSession, "archives")))
