"""Web archives: writing pages as WARC records, one merged index, and reading them back.

Each task writes an archive and an index of its captures, sorted by URL key and
time. These runs are merged into one index: Spark deals ranges of keys to tasks,
and a task merges its slices of the runs with a loser tree. In the merged index the
captures of a page follow each other, whichever archives hold them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import one_by_one, stored, table
from shopseg.llm.shared_files import new_file, new_folder, read_file

ENTRY = pa.schema([("url_key", pa.string()), ("date", pa.string()), ("id", pa.int64()), ("archive", pa.string()),
                   ("start", pa.int64()), ("length", pa.int64())])
ENTRY_SQL = "url_key string, date string, id long, archive string, start long, length long"
RECORD = pa.schema([("id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("place", pa.int64())])
RECORD_SQL = ("id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, place long")
INDEX_ROWS = 200_000
PRINTABLE = "".join(map(chr, range(33, 127)))
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL with its host turned round, so that pages of a site sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if url else ""


def record_name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def page_of(name: str | None) -> int | None:
    page = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(page) if page else None


def record(page: dict) -> bytes:
    """One gzip member with the page's response, or a revisit that names the record with its payload."""
    payload, revisit = page["payload"], page["record_type"] == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [("WARC-Type", page["record_type"]), ("WARC-Record-ID", record_name(page["id"])),
            ("WARC-Date", page["date"]), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if page["url"] is not None:
        head.append(("WARC-Target-URI", quote(page["url"], safe=PRINTABLE)))
    if revisit:
        head += [("WARC-Refers-To", record_name(page["refers_to"])), ("WARC-Profile", IDENTICAL)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_head(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> dict:
    """The page that a record holds. A revisit has no payload, but tells its size and digest."""
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    head = parse_head(head)
    http, payload = rest[:int(head["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = head["WARC-Type"] == "revisit"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"id": page_of(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
            "payload": None if revisit else payload,
            "payload_bytes": int(parse_head(http)["Content-Length"]) if revisit else len(payload),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest,
            "record_type": head["WARC-Type"], "refers_to": page_of(head.get("WARC-Refers-To"))}


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: each inner node keeps the run that lost there.

    The next item takes one comparison for each level, against the losers on its way up.
    """
    runs = [iter(run) for run in runs]
    n = len(runs)
    heads = [next(run, None) for run in runs]
    losers = [-1] * n

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or (heads[a], a) < (heads[b], b))

    winner = -1
    for run in range(n):
        winner, node = run, (run + n) // 2
        while node:
            if losers[node] == -1:
                losers[node] = winner
                break
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + n) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def write_archives(pages: DataFrame, id_col: str, url_col: str, payload_col: str, date: str,
                   least_bytes: int = 0, date_col: str | None = None) -> DataFrame:
    """Writes a record for each page and returns the merged index of all captures.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest id
    is a response and the others revisit it; smaller payloads are all responses, and so
    are repeated rows of the largest id. A missing payload is empty. Pages without
    an id revisit one with an id, and without a URL come first in the index.
    ``date_col`` has the time of each capture as text, as in ``2026-01-01T00:00:00Z``, so that the index gives
    each URL's history; ``date`` is that of captures without one. The index has
    ``url_key``, ``date``, ``id``, ``archive``, ``start``, ``length`` and ``place``, whose order
    is that of key, date and id.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    when = F.coalesce(F.col(date_col), F.lit(date)) if date_col else F.lit(date)
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                         when.alias("date"))
    pages = pages.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    copies = stored(pages.where("digest is not null").groupBy("digest")
                    .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1 and original is not null").select("digest", "original"), "equal-payloads")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    decided = pages.join(copies, "digest", "left").select(
        "id", "url", "payload", "date", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"))
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, start = [], 0
        with new_file(folder, ".warc.gz") as (file, archive):
            for batch in batches:
                for i in range(len(batch)):
                    page = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    member = record(page)
                    file.write(member)
                    run.append((url_key(page["url"]), page["date"], page["id"], archive, start, len(member)))
                    start += len(member)
        run.sort(key=order_of)
        yield index_rows(run)

    return stored(merge_index(stored(decided.mapInArrow(write, ENTRY_SQL), "index-runs")), "index")


def order_of(entry: tuple) -> tuple:
    """Key, date and id of an index entry, those without an id first, then where it lies."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[3], entry[4]


def merge_index(runs: DataFrame) -> DataFrame:
    """One ordered index from the sorted runs of all archives."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = defaultdict(list)
        for batch in batches:
            for entry in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                slices[entry[3]].append((order_of(entry), entry))
        for run in slices.values():
            run.sort()  # takes one pass over a slice that arrives in order
        rows = []
        for _, entry in merge_runs(slices.values()):
            rows.append(entry)
            if len(rows) == 10_000:
                yield index_rows(rows)
                rows = []
        yield index_rows(rows)

    ranges = runs.count() // INDEX_ROWS + 1
    ranges = max(ranges, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (runs.repartitionByRange(ranges, "url_key", "date", "id").mapInArrow(merge, ENTRY_SQL)
            .withColumn("place", F.monotonically_increasing_id()))


def index_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], f.type) for i, f in enumerate(ENTRY)],
                                      schema=ENTRY)


def read_captures(index: DataFrame) -> DataFrame:
    """The captures that an index lists, read from the archives: see ``parse_record``, and ``place``.

    Each archive is read once, whatever the order of the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, data = None, b""
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["archive"] != archive:
                    archive, data = entry["archive"], read_file(entry["archive"])
                page = parse_record(data[entry["start"]:entry["start"] + entry["length"]])
                rows.append(page | {"place": entry["place"]})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    spread = one_by_one(index.select("archive", "start", "length", "place"), "archive")
    return spread.sortWithinPartitions("archive", "start").mapInArrow(read, RECORD_SQL)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as web archives and reports every capture, read back through the merged index."""
    index = write_archives(table(spark, tables_dir, "pages"), "page_id", "url", "html", "2026-03-01T00:00:00Z")
    return read_captures(index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                       "refers_to", "place")
