"""Web pages as WARC files, and their capture history in global order.

Pages are written as WARC records by Spark's text writer: a record is a row,
and the two line breaks that end it are the line separator.  Of pages with
equal payloads one is a response, the others revisit it without a payload.

The history is made from the archives alone.  Each file is read record by
record and gives a run of captures sorted by URL key and time.  The runs are
cut at common boundaries, and the parts between two boundaries are merged with
a loser tree, which finds the next capture of k runs in log k comparisons.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.sources.storage import stored
from twinlens.sources.tables import fresh_dir, read_table

#: Text in an archive file, before compression.
FILE_BYTES = 32 << 20
#: Captures that one task merges.
MERGED = 100_000
RECORD_END = "\r\n\r\n"
CAPTURES = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, file string, offset long, run long, place long"
)


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in base 32, five digits at a time."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(sha1, x, 5), 16, 32), 4, "0") for x in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write a WARC record for each of ``pages`` (page_id, url, html) to a new ``folder``.

    Among equal payloads that with the largest page_id is the response; a null
    id is smaller than any other, and repeats of the same id are all responses.
    A null html is an empty payload, a null url an empty target.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).alias("size"),
    )
    small = stored(named.select("page_id", "digest", "size"), "payloads")
    rows, size = small.agg(F.count("*"), F.sum("size")).first()
    latest = small.groupBy("digest").agg(F.max("page_id").alias("latest"))
    first = small.select("page_id", "digest").distinct().join(latest, "digest").select(
        F.col("page_id").alias("id"), F.col("digest").alias("same"), "latest"
    )
    revisit = ~F.col("latest").eqNullSafe(F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    kept = F.when(revisit, "").otherwise(F.col("html"))
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page_urn(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("digest")), F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(profile + "WARC-Refers-To: "), page_urn(F.col("latest")), F.lit("\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(kept)).cast("string"), F.lit("\r\n\r\n"), http, kept,
    )
    (
        named.join(first, (F.col("digest") == F.col("same")) & F.col("page_id").eqNullSafe(F.col("id")))
        .select(record.alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(FILE_BYTES * rows / max(size or 0, 1))))
        .text(folder)
    )


def url_key(url: str) -> str:
    """A URL with its host's parts reversed, so that a domain's captures stand together."""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url.lower()
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record's offset, header fields and block."""
    at = 0
    while at < len(archive):
        begin = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(x.split(": ", 1) for x in archive[at:begin].decode().split("\r\n")[1:] if x)
        end = begin + int(fields["Content-Length"])
        if archive[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at {at} does not end where its header says")
        yield at, fields, archive[begin:end]
        at = end + 4


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _order(row: tuple) -> tuple:
    """Captures sort by URL key, time and page; without a page first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def _captures(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in CAPTURES.split(", ")]
    for some in files:
        for file, content in zip(some["path"], some["content"], strict=True):
            found = []
            for offset, fields, block in records(gzip.decompress(content)):
                head, _, payload = block.partition(b"\r\n\r\n")
                size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
                stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "revisit":
                    size, digest = int(head.rpartition(b"Content-Length: ")[2]), stated
                elif digest != stated:
                    raise ValueError(f"the payload at {offset} of {file} is damaged")
                url = fields.get("WARC-Target-URI", "")
                found.append(
                    (
                        url_key(url), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), url, size, digest,
                        fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), file, offset,
                    )
                )
            found.sort(key=_order)
            run = int.from_bytes(hashlib.sha1(file.encode()).digest()[:7])
            rows = pd.DataFrame([(*x, run, place) for place, x in enumerate(found)], columns=names)
            yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Leaf i is run i; each inner node keeps the run that lost there, and the
    winner moves on.  After a row is taken, only its run's path is replayed.
    """
    count = len(runs)
    at = [0] * count
    keys = [_order(run[0]) if run else None for run in runs]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and (keys[a], a) <= (keys[b], b)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and keys[best] is not None:
        run = runs[best]
        yield run[at[best]]
        at[best] += 1
        keys[best] = _order(run[at[best]]) if at[best] < len(run) else None
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs: dict[int, list[tuple]] = {}
    for part in parts:
        part = part.astype({"page_id": object, "refers_to": object}).where(part.notna(), None)
        for row in part.itertuples(index=False, name=None):
            runs.setdefault(row[-2], []).append(row)
    for run in runs.values():
        run.sort(key=lambda row: row[-1])  # blocks of a run may arrive in any order
    names = [x.split()[0] for x in CAPTURES.split(", ")]
    rows = pd.DataFrame(list(merged(list(runs.values()))), columns=names)
    yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the WARC files of ``folder``, in order of URL key, time and page.

    Partitions follow each other in that order too.  Returns url_key,
    captured_at, page_id, url, payload_bytes and payload_digest (of the full
    payload, also for revisits), record_type, refers_to, file and offset (in
    the file's uncompressed content).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    captures = stored(files.select("path", "content").mapInPandas(_captures, CAPTURES), "captures")
    ranges = max(1, -(-captures.count() // MERGED))
    return (
        captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
        .mapInPandas(_merge, CAPTURES)
        .drop("run", "place")
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list their captures as read back from the archives."""
    folder = fresh_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "offset"
    )
