"""Writes pages as WARC archives in which repeated payloads are stored once, and reads them back.

Only headers (page id, address, payload digest) are shuffled to find payloads that repeat. One
record of each such payload stays a response; the others become revisit records that refer to it
and carry no payload. Archives are written by the tasks that hold the records. Each task attempt
uses file names of its own, and only files in the returned list count, so repeated attempts and
lost executors leave no record twice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read, saved, split_by_ids
from tributary.session import new_work_dir

# A task begins a new archive once it wrote this much to one.
ARCHIVE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
HEADS = ["page_id", "url", "digest", "payload_bytes"]


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, the form WARC headers use."""
    digest = F.sha1(data)
    # Five hexadecimal digits make four base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _revisits(heads: DataFrame, repeated: DataFrame, pages_in_all: int) -> DataFrame:
    """Headers of all pages but the first of each repeated payload, with the page they refer to."""
    # At most 1000 payloads hold a thousandth of all pages each. They are joined without a shuffle,
    # which would bring all headers of such a payload to one task.
    is_hot = F.col("n") * 1000 >= pages_in_all
    hot, usual = F.broadcast(repeated.where(is_hot).select("digest", "first")), repeated.where(~is_hot).select("digest", "first")
    linked = heads.join(hot, "digest").unionByName(heads.join(hot, "digest", "left_anti").join(usual, "digest"))
    linked = linked.select(*HEADS, F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_to_url"))
    is_first = F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("url").eqNullSafe(F.col("refers_to_url"))
    # Rows that repeat the first page's id and address are revisits too, all but one.
    again = linked.where(is_first).groupBy(linked.columns).count().where("count > 1")
    again = again.withColumn("copy", F.explode(F.sequence(F.lit(2), "count"))).select(linked.columns)
    return linked.where(~is_first).unionByName(again)


def resolve_revisits(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One record per page (page_id, url, html): digest, size, and for revisits the page they refer to and no html.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id is
    the response. A null html counts as empty. Null page_ids come last; where rows repeat the
    smallest page_id, one of them is the response. Payloads that do not repeat are not shuffled.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html).cast("long").alias("payload_bytes")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", base32_sha1(html.cast("binary")).alias("digest"), size, html.alias("html"))
    heads = saved(spark, pages.select(HEADS), "headers")
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    payloads = heads.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    repeated = saved(spark, payloads.where("n > 1"), "repeated-payloads")

    hashed = F.xxhash64("digest").alias("digest_hash")
    copies, single = split_by_ids(pages.select("*", hashed), "digest_hash", repeated.select(hashed))
    if least_bytes:
        # A hash in common with a repeated payload can bring small ones here.
        small = F.col("payload_bytes") < least_bytes
        copies, single = copies.where(~small), single.union(copies.where(small))
    first = copies.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "url", "payload_bytes", "html")).alias("row"))
    responses = first.select("row.page_id", "row.url", "digest", "row.payload_bytes", "row.html").union(single.select(*HEADS, "html"))
    responses = responses.select("*", F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("refers_to_url"))
    revisits = _revisits(heads, repeated, heads.count())
    return responses.unionByName(revisits.withColumn("html", F.lit(None).cast("string")))


def _field(value: str) -> str:
    """An address on one header line: white space and control characters are percent-encoded."""
    return quote(value, safe="%:/?#[]@!$&'()*+,;=~") if not value.isascii() or not value.isprintable() or " " in value else value


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first] + [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _uuid(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _record(row, date: str) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    revisit = row.html is None
    payload = b"" if revisit else row.html.encode("utf-8")
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": row.payload_bytes})
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        # A payload has one response, so its digest names that record.
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if revisit else _uuid(row.digest, row.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if row.url is None else _field(row.url),
        "WARC-Payload-Digest": f"sha1:{row.digest}",
        "Page-ID": row.page_id,
    }
    if revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _uuid(row.digest, row.refers_to),
            "WARC-Refers-To-Target-URI": None if row.refers_to_url is None else _field(row.refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": row.refers_to,
        }
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}
    return gzip.compress(_headers("WARC/1.1", fields) + http + payload + b"\r\n\r\n", 6)


def write_archives(spark: SparkSession, records: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes records of ``resolve_revisits`` to ``.warc.gz`` files and returns the list of files.

    One row (path, records, bytes) per archive. ``folder`` may be in any store that Arrow's file
    systems open. All records carry one date, by default the time of the call.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        out = path = None
        records = size = 0
        for batch in batches:
            # Null ids would turn whole numbers into floats.
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None:
                    store.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, records, size = f"{folder}/{name}", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record = _record(row, stamp)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [records], "bytes": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records], "bytes": [size]})

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    records = records.select(*ids, "url", "digest", "payload_bytes", "html", "refers_to_url")
    return saved(spark, records.mapInPandas(write, "path string, records long, bytes long"), "archives")


def _fields(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Header fields up to the empty line, names in lower case; None at the end of the stream."""
    line = stream.readline()
    if not line:
        return None
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    while (fields := _fields(stream)) is not None:
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        stream.read(4)
        http = _fields(block) or {}
        payload, kind = block.read(), fields["warc-type"]
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        size = int(http.get("content-length", len(payload)))
        if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"the payload of record {fields['warc-record-id']} does not match its headers")
        number = [None if (n := fields.get(f)) is None else int(n) for f in ("page-id", "refers-to-page-id")]
        url = fields.get("warc-target-uri")
        yield number[0], url, size, digest, kind, number[1], payload.decode("utf-8") if kind == "response" else None


def read_archives(archives: DataFrame, html: bool = False) -> DataFrame:
    """One row per record of the listed archives (path); with ``html``, responses carry their payload.

    Addresses come back as headers hold them, with white space and non-ASCII letters percent-encoded.

    Each archive is read as a stream by one task. Fails where a payload does not match its digest.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        for path in (path for batch in batches for path in batch["path"]):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 20)) as stream:
                rows, size = [], 0
                for record in _records(io.BufferedReader(stream, 1 << 20)):
                    rows.append(record if html else record[:-1])
                    size += len(record[-1] or "") if html else 0
                    if len(rows) == 5000 or size > 4 << 20:
                        yield pd.DataFrame(rows, columns=columns[: len(rows[0])]).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns[: len(rows[0])]).astype({"page_id": "Int64", "refers_to": "Int64"})

    paths = archives.select("path")
    return paths.repartition(max(paths.count(), 1), "path").mapInPandas(run, RECORD_SCHEMA + (", html string" if html else ""))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages with repeated payloads stored once; returns the records read back from the archives."""
    records = resolve_revisits(spark, read(spark, tables_dir, "pages"))
    archives = write_archives(spark, records, new_work_dir(spark, "warc"))
    return read_archives(archives)
