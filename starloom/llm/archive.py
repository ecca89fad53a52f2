"""Web archives: writing pages as WARC records and merging what archives hold into one history.

Each writing task stores its pages, sorted by URL key and time, in archives of its own. Read
back, an archive is thus a sorted run of captures. The runs are merged as in an external sort:
the key space is cut into ranges, and within each a loser tree repeatedly yields the smallest
of the runs' next captures.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import in_slices, saved, with_group_minimum
from starloom.session import scratch_dir

LEAST_REVISIT = 100
ARCHIVE_BYTES = 64 << 20
CAPTURES_PER_RANGE = 50_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = ("run string, url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")
FIELDS = [part.split()[0] for part in CAPTURE.split(", ")]


def url_key(url: str | Column) -> Column:
    """Sort key of a URL: host labels from the top-level domain down, then path and query, in lower case."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^[^/?:]*", 0), r"^www\d*\.", "")
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path), F.lit(""))


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def _record(page: dict[str, Any]) -> bytes:
    """A gzipped WARC record. A revisit has the HTTP header of its page but no payload."""
    payload, first = page["html"].encode(), page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    header = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank"),
        "WARC-Date": page["captured_at"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        header |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record of an archive, one gzip member at a time."""
    store, path = _location(uri)
    with store.open_input_stream(path, compression=None) as source:
        rest = source.read(1 << 20)
        while rest:
            unpacker, parts = zlib.decompressobj(wbits=31), []
            while not unpacker.eof:
                if not rest and not (rest := source.read(1 << 20)):
                    raise EOFError(f"{uri} ends within a record")
                parts.append(unpacker.decompress(rest))
                rest = unpacker.unused_data
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield header, block[:int(header["Content-Length"])]
            rest = rest or source.read(1 << 20)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: str | None = None, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write one WARC record per page below ``folder`` and return the ``path`` and ``records`` of each archive.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    id is stored in full and the others refer to it. ``captured_at`` names a timestamp column;
    without it, all records carry the time of this call. A null html counts as empty; a null id
    is never referred to. Only archives of tasks that succeeded are listed, so repeated tasks
    leave no second copy in the result. ``folder`` must be a store that every executor reaches.
    """
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    time = F.date_format(F.col(captured_at), "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured_at else F.lit(now)
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("html"),
                        F.coalesce(time, F.lit(now)).alias("captured_at"), F.sha2(payload, 256).alias("digest"))
    large = saved(rows.filter(F.octet_length("html") >= least_revisit).select("page_id", "digest"), "payloads")
    revisits = with_group_minimum(large, "digest", "page_id", "refers_to").filter("page_id != refers_to").distinct()
    sorted_runs = rows.join(revisits, ["page_id", "digest"], "left").withColumn("key", url_key("url")).sortWithinPartitions(
        "key", "captured_at", "page_id")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, size, records, done = None, "", 0, 0, []
        for page in (row for batch in in_slices(batches) for row in batch.to_pylist()):
            if out is None:
                path, size, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                store, place = _location(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place, compression=None)
            record = _record(page)
            out.write(record)
            size, records = size + len(record), records + 1
            if size >= ARCHIVE_BYTES:
                out.close()
                out, done = None, [*done, (path, records)]
        if out is not None:
            out.close()
            done.append((path, records))
        columns = zip(*done) if done else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64()))], ["path", "records"])

    return saved(sorted_runs.drop("key").mapInArrow(written, "path string, records bigint"), "archives")


def read_captures(archives: DataFrame) -> DataFrame:
    """The captures that the archives at ``path`` hold, one sorted run per archive."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows = []
            for header, block in read_records(path):
                http, _, payload = block.partition(b"\r\n\r\n")
                first = header.get("WARC-Refers-To")
                length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = header["WARC-Payload-Digest"].removeprefix("sha256:")
                if first is None and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
                    raise ValueError(f"{header['WARC-Record-ID']} in {path} is damaged")
                page, refers_to = (int(i[10:-1]) if i and i != "<urn:page:None>" else None for i in (header["WARC-Record-ID"], first))
                rows.append((path, header["WARC-Target-URI"], header["WARC-Date"], page, length, digest, header["WARC-Type"], refers_to))
            yield _captures_batch(rows)

    files = archives.select("path").repartition(max(1, archives.count()), "path")
    return files.mapInArrow(captures, CAPTURE).withColumn("url_key", url_key("url_key"))


def _captures_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], FIELDS)


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order, by a tree in which each node keeps the loser of its match."""
    k = len(runs)
    tails = [iter(run) for run in runs]
    heads = [next(tail, None) for tail in tails]

    def beats(a: int, b: int) -> bool:
        return a >= 0 and (b < 0 or heads[a] is not None and (heads[b] is None or heads[a] <= heads[b]))

    winners = [-1] * k + list(range(k))
    losers = [-1] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(tails[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_history(captures: DataFrame, per_range: int = CAPTURES_PER_RANGE) -> DataFrame:
    """All captures in order of URL key, time and page id, across and within partitions.

    A range of the merge ends at a capture, not at a URL, so a URL with any number of
    captures is spread over as many ranges as it needs.
    """
    captures = saved(captures, "captures")
    order = ["url_key", "captured_at", "page_id"]
    ranges = captures.repartitionByRange(1 + captures.count() // per_range, *order).sortWithinPartitions("run", *order)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        # Null ids sort first, as they do in Spark.
        runs = [[((*r[1:3], r[3] is not None, r[3] or 0, n, i), r) for i, r in enumerate(run)]
                for n, (_, run) in enumerate(groupby(rows, key=lambda r: r[0]))]
        found = [row for _, row in merged(runs)]
        for at in range(0, len(found), 10_000):
            yield _captures_batch(found[at:at + 10_000])

    return ranges.mapInArrow(merge, CAPTURE)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the session's shared store."""
    return scratch_dir(spark, "warc")
