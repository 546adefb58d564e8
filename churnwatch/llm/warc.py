"""Web archives: write pages as WARC files, read them back, and index the captures.

Archives are written and read by Spark's own file sources, so they can lie in any
store that Spark reaches. Each archive yields a run of index entries sorted by
URL key and time. The runs are stored, and an external merge brings them into one
global order: ranges of the order, each of a bounded number of entries, are dealt
to tasks, and each task merges its stretches of all runs with a loser tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.session import workspace

#: Payloads below this size are stored again rather than referred to.
SMALL_PAYLOAD = 100
#: Payload sizes up to which pages share archives; still larger ones get one each.
SIZE_CLASSES = (1 << 15, 1 << 20)
#: Stands in a record for a page without an id.
NO_ID = "none"
END = "\r\n"
CAPTURES = ("url_key string, captured_at string, page_id long, archive string, offset long, "
            "length long, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long")


def write_archives(pages: DataFrame, folder: str, captured_at: str | None = None,
                   archive_bytes: int = 128 << 20) -> None:
    """Write one WARC record per (page_id, url, html) row below ``folder``.

    The payload is ``html`` in UTF-8, null counting as empty. Among records
    with equal payloads of at least ``SMALL_PAYLOAD`` bytes, the one with the
    smallest ``page_id`` is a response and the others are revisits that refer to
    it and repeat only its size and digest. ``captured_at`` names a timestamp
    column; without one, capture times are seconds counted by ``page_id``. Pages
    without an id are always responses, captured at second 0 if nothing tells more;
    pages that share one get a record each.
    The payloads of an archive have at most ``archive_bytes`` together, unless it holds a
    single page: this bounds what one reader holds in memory. Pages of each size class are
    written on their own for it, the larger ones only if there are any.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    when = F.col(captured_at) if captured_at else F.timestamp_seconds(F.col("page_id"))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), payload.alias("payload"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", "%20").alias("url"),
        F.date_format(F.coalesce(when, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        .alias("date"),
        F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    # Stored first: the true size of the repeated ones decides between a broadcast and a shuffled join.
    path = workspace(spark, "payloads")
    rows.select("page_id", "size", "digest").write.parquet(f"{path}/all")
    payloads = spark.read.parquet(f"{path}/all")
    (payloads.where(F.col("size") >= SMALL_PAYLOAD).groupBy("digest")
     .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
     .select("digest", "first").write.parquet(f"{path}/repeated"))
    joined = rows.join(spark.read.parquet(f"{path}/repeated"), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                          "Content-Length: "), F.col("size"), F.lit(END + END))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(NO_ID)),
        F.lit(f">{END}WARC-Target-URI: "), F.col("url"), F.lit(f"{END}WARC-Date: "), F.col("date"),
        F.lit(f"{END}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Refers-To: <urn:page:"), F.col("first"),
                                 F.lit(">"))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "),
        F.octet_length(body), F.lit(END + END), body)
    above, largest = -1, payloads.agg(F.max("size")).first()[0] or 0
    for limit in (*SIZE_CLASSES, None):
        if above < largest:
            within = F.col("size") > above if limit is None else F.col("size").between(above + 1, limit)
            (joined.where(within).select(record.alias("value")).write.mode("append")
             .option("lineSep", END + END)
             .option("maxRecordsPerFile", max(1, archive_bytes // limit) if limit else 1).text(folder))
            above = limit


def url_key(url: str) -> str:
    """Host labels from the top level down, then path and query, in lower case."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    labels = [label for label in host.split(".") if label and label != "www"]
    return ",".join(reversed(labels)) + ")" + (parts.path or "/") + (
        f"?{parts.query}" if parts.query else "")


def read_records(raw: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, header fields, payload) of each record in an archive."""
    at, blank = 0, b"\r\n\r\n"
    while at < len(raw):
        head = raw.index(blank, at)
        fields = dict(line.split(": ", 1) for line in
                      raw[at:head].decode().split(END)[1:])
        start = head + len(blank)
        end = start + int(fields["Content-Length"])
        block = raw[start:end]
        cut = block.index(blank)
        fields["payload-bytes"] = block[:cut].rsplit(b" ", 1)[1].decode()
        yield at, end - at, fields, block[cut + len(blank):]
        at = end + len(blank)


def _number(urn: str | None) -> int | None:
    number = urn[len("<urn:page:"):-1] if urn else NO_ID
    return None if number == NO_ID else int(number)


def _place(entry: tuple) -> tuple:
    """URL key, capture time and page, by which captures are ordered; pages without id come first."""
    key, time, page = entry[:3]
    return key, time, page is not None, page or 0


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One index entry per record of the archives, sorted within each archive.

    A response whose payload does not match its digest is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, raw in zip(batch.column(0), batch.column(1)):
                entries = []
                for offset, length, fields, payload in read_records(raw.as_py()):
                    kind = fields["WARC-Type"]
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {offset} in {path}")
                    entries.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"],
                                    _number(fields["WARC-Record-ID"]), path.as_py(), offset, length,
                                    int(fields["payload-bytes"]), digest, kind,
                                    _number(fields.get("WARC-Refers-To"))))
                entries.sort(key=_place)
                yield _batch(entries)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, CAPTURES)


_TYPES = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(),
          pa.string(), pa.string(), pa.int64()]
_NAMES = [field.split()[0] for field in CAPTURES.split(", ")]
_SCHEMA = pa.schema(list(zip(_NAMES, _TYPES)))


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    columns = zip(*entries) if entries else [()] * len(_TYPES)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: one comparison per level and item.

    Every inner node keeps the run that lost there, so after an item leaves,
    only its run's path to the root is played again.
    """
    sources = [iter(run) for run in runs]
    k = len(sources)
    heads = [next(source, None) for source in sources]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def ascending_runs(items: Iterable[tuple]) -> list[list[tuple]]:
    """Cut a sequence wherever an item is smaller than the one before it."""
    runs: list[list[tuple]] = []
    for item in items:
        if runs and runs[-1][-1] <= item:
            runs[-1].append(item)
        else:
            runs.append([item])
    return runs


def capture_histories(captures: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """All index entries in one order: URL key, capture time, page.

    Partitions hold successive ranges of that order, of about ``range_rows``
    entries each: that, not the size of the index, is what a task holds. Captures
    of one URL may span several ranges, so a URL with a third of all captures is
    no hot spot. The sorted runs are stored first, which parses every archive once.
    A shuffle delivers a stored run's entries in their order, so a range arrives as
    sorted stretches that only need merging.
    """
    spark = captures.sparkSession
    path = f"{workspace(spark, 'capture-runs')}/all"
    captures.write.parquet(path)
    runs = spark.read.parquet(path)
    ranges = max(1, -(-runs.count() // range_rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = pa.Table.from_batches(batches, schema=_SCHEMA)
        keys = zip(*(entries[name].to_pylist() for name in _NAMES[:3]))
        stretches = ascending_runs((*_place(key), at) for at, key in enumerate(keys))
        order = pa.array([item[-1] for item in merge_runs(stretches)], pa.int64())
        yield from entries.take(order).to_batches(max_chunksize=20_000)

    return (runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "offset")
            .mapInArrow(merge, CAPTURES))
