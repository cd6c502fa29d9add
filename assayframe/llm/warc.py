"""Web archives in the WARC format, and capture histories over all of them.

Pages are written as WARC files, each sorted by URL key and capture time.  A
payload that was stored before becomes a revisit record that refers to it.  Read
back, every file is a sorted run of index rows.  Runs are cut at the same keys,
and each range of keys is merged by a loser tree, so the index as a whole is in
order: all captures of a URL stand together, the oldest first.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.llm.common import staged
from assayframe.sources.tables import read_table, scratch_dir

ship_by_value(__name__)

#: Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT = 100
RECORDS_PER_FILE = 10_000
BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, run string, position bigint"


def url_key(url: str) -> Column:
    """A URL with its host's parts in reverse, in lower case, so that a site's pages sort together."""
    parts = lambda k: F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)(.*)$", k)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(parts(1), r"\.")), ","), F.lit(")"), parts(2)), F.lit(""))


def record_types(pages: DataFrame, captured_at: str) -> DataFrame:
    """``page_id``, ``url``, ``time``, ``html``, its size and digest, and ``refers_to`` for every page.

    ``refers_to`` is the smallest page_id with an equal payload, null for that page
    itself, for small payloads and for those that occur once.  Rows that repeat that
    smallest page_id, and rows without a page_id whose equals have none, are stored in full.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html, 256)
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns else F.lit(None)
    time = F.coalesce(time, F.lit(captured_at)).alias("time")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", time, html.alias("html"), F.octet_length(html).alias("size"), digest.alias("digest"))
    first = (
        rows.filter(F.col("size") >= MIN_REVISIT)
        .groupBy(F.col("digest").alias("known"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(first, F.col("digest") == F.col("known"), "left").select(*rows.columns, refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, captured_at: str = "2025-01-01T00:00:00Z") -> None:
    """Write each row of ``pages`` as a record of the compressed WARC files under ``path``.

    ``captured_at`` is the capture time of pages without a ``captured_at`` column
    (a timestamp) or with a null in it.  A null html has an empty payload.
    """
    rows = record_types(pages, captured_at)
    lines = lambda *parts: F.concat(*(p if isinstance(p, Column) else F.lit(p) for p in parts))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = lines(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: ", F.col("size").cast("string"), BREAK * 2)
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    safe_url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    head = lines(
        f"WARC/1.1{BREAK}WARC-Type: ", F.when(revisit, "revisit").otherwise("response"), f"{BREAK}WARC-Record-ID: ", urn("page_id"),
        f"{BREAK}WARC-Date: ", F.col("time"), f"{BREAK}WARC-Target-URI: ", safe_url, f"{BREAK}WARC-Payload-Digest: sha256:", F.col("digest"),
        F.when(revisit, lines(f"{BREAK}WARC-Refers-To: ", urn("refers_to"), f"{BREAK}WARC-Profile: {PROFILE}")).otherwise(""),
        f"{BREAK}Content-Type: application/http; msgtype=response{BREAK}Content-Length: ", F.octet_length(block).cast("string"), BREAK * 2,
    )
    sorted_rows = rows.sortWithinPartitions(url_key("url"), "time", "page_id")
    options = {"lineSep": BREAK * 2, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    sorted_rows.select(F.concat(head, block).alias("record")).write.options(**options).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of a compressed archive."""
    data = io.BytesIO(zlib.decompress(archive, 31))
    while first := data.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {first[:60]!r}")
        fields = {}
        while line := data.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, data.read(int(fields["Content-Length"]))
        if data.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is longer than it says")


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["url", "captured_at", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "run", "position"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for position, (fields, block) in enumerate(parse_records(content.as_py())):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} in {path} is damaged")
                ids = _page(fields["WARC-Record-ID"]), _page(fields.get("WARC-Refers-To"))
                rows.append((fields["WARC-Target-URI"], fields["WARC-Date"], ids[0], size, digest, fields["WARC-Type"], ids[1], path.as_py(), position))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark, path: str) -> DataFrame:
    """An index row for every record of the archives under ``path``, payloads checked against their digests."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInArrow(_index_batches, INDEX.replace("url_key", "url"))
    return rows.withColumn("url_key", url_key("url")).select(*(c.split()[0] for c in INDEX.split(", ")))


def loser_tree(runs: Iterable[list]) -> Iterator:
    """The items of sorted ``runs`` in order.

    Each inner node of the tree keeps the loser of its match, so the next item after
    a winner costs one match for each level.
    """
    runs = [iter(r) for r in runs]
    k = len(runs)
    end = object()
    advance = lambda i: (1,) if (x := next(runs[i], end)) is end else (0, x, i)  # a run that has ended is later than any item
    losers: list = [None] * k
    winner = None
    for i in range(k):  # each run climbs until it meets an empty node, or wins to the root
        item, node = advance(i), (i + k) // 2
        while node and losers[node] is not None:
            if losers[node] < item:
                losers[node], item = item, losers[node]
            node //= 2
        if node:
            losers[node] = item
        else:
            winner = item
    while winner and winner[0] == 0:
        _, value, i = winner
        yield value
        winner, node = advance(i), (i + k) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    columns = [table[c].to_pylist() for c in ("url_key", "captured_at", "page_id", "run", "position")]
    runs: dict[str, list] = {}
    for row, (key, time, page, run, position) in enumerate(zip(*columns)):
        runs.setdefault(run, []).append((key, time, page is not None, page or 0, position, row))
    for run in runs.values():
        run.sort()  # blocks of one run may arrive in any order
    order = [item[-1] for item in loser_tree(runs.values())]
    yield from table.take(pa.array(order)).to_batches(10_000)


def capture_histories(index: DataFrame) -> DataFrame:
    """``index`` in the order of URL key, capture time and page_id over all partitions."""
    return staged(index, "capture-index").repartitionByRange("url_key", "captured_at", "page_id", "position").mapInArrow(_merge_batches, INDEX)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Write all pages as archives, read these back and merge their indexes."""
    path = scratch_dir(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"]
    return capture_histories(read_archives(spark, path)).select(columns)
