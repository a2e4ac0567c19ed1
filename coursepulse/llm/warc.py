"""Web archives: write page captures as WARC/1.1 records and assemble captures from them.

A capture is three records: the response (or a revisit of an earlier, equal
payload), the request and a metadata record. The latter two name the first in
WARC-Concurrent-To, which is all that ties them together, so the records of a
capture may lie anywhere in the archives.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20

_RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, digest string, "
           "fields map<string,string>, payload binary")


def _record_id(kind: str, *identity: Column) -> Column:
    """A stable URN for one record of a capture, so that a repeated task writes the same ids."""
    told = F.to_json(F.struct(F.lit(kind).alias("kind"), *[c.alias(f"c{i}") for i, c in enumerate(identity)]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(told.cast("binary")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), kind, F.lit(f"{END}WARC-Record-ID: "), record_id,
        F.lit(f"{END}WARC-Date: "), F.col("captured_at"), F.lit(END), *headers,
        F.lit(f"Content-Type: {content_type}{END}Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(END + END), block)


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Digests of payloads that several captures carry, each with the capture that keeps the payload."""
    capture = F.struct("page_id", "uri")
    found = pages.where(F.octet_length("html") >= min_bytes).groupBy(F.col("digest").alias("of_digest")).agg(
        F.max(capture).alias("original"), F.min(capture).alias("_least"))
    return found.where(~F.col("original").eqNullSafe(F.col("_least"))).drop("_least")


def write_archives(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 1000,
                   records_per_file: int = 30_000) -> None:
    """Write every page (page_id, url, html) as gzipped WARC files under ``path``.

    The payload is the html in UTF-8, a null one empty. Of captures with equal
    payloads of at least ``min_revisit_bytes``, that with the largest page_id (then
    url) is written whole and the others as revisits of it. A null url becomes
    ``urn:unknown``; line breaks in it are percent-encoded. Pages that share a page_id
    or have none are captures of their own; only rows equal in page_id, url and html
    are one capture. Other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    uri = F.coalesce(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), F.lit("urn:unknown"))
    pages = pages.select(F.col("page_id").cast("long"), uri.alias("uri"), html.alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"))
    rows = pages.join(_originals(pages, min_revisit_bytes), F.col("digest") == F.col("of_digest"), "left").withColumn(
        "captured_at", F.lit(captured_at))
    own = [F.col("page_id"), F.col("uri"), F.col("digest")]
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.struct("page_id", "uri"))
    response_id = _record_id("response", *own)
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(END + END), F.when(revisit, "").otherwise(F.col("html")))
    original = F.when(revisit, _record_id("response", F.col("original.page_id"), F.col("original.uri"), F.col("digest")))
    target, together = _header("WARC-Target-URI", F.col("uri")), _header("WARC-Concurrent-To", response_id)
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), response_id, "application/http;msgtype=response", http,
        target, _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", original),
        F.when(revisit, f"WARC-Profile: {PROFILE}{END}").otherwise(""))
    request = _record(
        "request", _record_id("request", *own), "application/http;msgtype=request",
        F.concat(F.lit("GET "), F.col("uri"), F.lit(f" HTTP/1.1{END}{END}")), target, together)
    metadata = _record(
        "metadata", _record_id("metadata", *own), "application/warc-fields",
        F.concat(_header("page-id", F.col("page_id").cast("string")),
                 _header("refers-to-page-id", F.when(revisit, F.col("original.page_id").cast("string")))), target, together)
    (rows.select(F.explode(F.array(response, request, metadata)).alias("value"))
         .write.option("lineSep", END + END).option("compression", "gzip")
         .option("maxRecordsPerFile", records_per_file).text(path))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.strip().decode().lower(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_records(content: bytes) -> Iterator[dict]:
    """Records of one gzipped archive, decompressed piece by piece."""
    unzip, held, at, source = zlib.decompressobj(31), bytearray(), 0, memoryview(content)
    read = 0

    def more(size: int) -> bool:
        """Have ``size`` bytes ready from ``at`` on, as far as the archive goes."""
        nonlocal unzip, read, at
        while len(held) - at < size:
            if unzip.eof:
                if not unzip.unused_data:
                    return False
                rest, unzip = unzip.unused_data, zlib.decompressobj(31)
                held.extend(unzip.decompress(rest))
            elif read < len(source):
                if at > 1 << 20:
                    del held[:at]
                    at = 0
                held.extend(unzip.decompress(source[read:read + (1 << 18)]))
                read += 1 << 18
            else:
                return False
        return True

    while more(9):
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            if not more(len(held) - at + 1):
                raise ValueError("the archive ends within a record's header")
        head = _fields(bytes(held[at:end]))
        size, skip = int(head["content-length"]), end + 4 - at
        if not more(skip + size):
            raise ValueError("the archive ends within a record")
        block = bytes(held[at + skip:at + skip + size])
        at += skip + size + 4
        fields, payload = {}, None
        if head["warc-type"] in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(http)
        elif head["warc-type"] == "metadata":
            fields = _fields(block)
        yield {
            "record_id": head["warc-record-id"], "type": head["warc-type"],
            "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
            "uri": head.get("warc-target-uri"),
            "digest": head.get("warc-payload-digest"), "fields": list(fields.items()), "payload": payload}


_ARROW = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
    ("refers_to", pa.string()), ("uri", pa.string()),
    ("digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])


def _parse(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        for content in batch.column("content"):
            rows, size = [], 0
            for record in parse_records(content.as_buffer()):
                rows.append(record)
                size += 500 + len(record["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; one archive is read by one task."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
                 .select("content").mapInArrow(_parse, _RECORD))


def _first(condition: Column, value: Column) -> Column:
    return F.first(F.when(condition, value), ignorenulls=True)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its uri and the nested response, request and metadata.

    Records meet through the id of the response that they are concurrent to. A
    capture without a request or metadata record has null there; requests and
    metadata without a response are left out. Digest and length are those of the
    full payload, for a revisit as its record states them; ``refers_to`` is the
    capture_id of the response that it repeats.
    """
    main = F.col("type").isin("response", "revisit")
    # The payload is gathered by itself, so that only readers who select it shuffle it.
    summary = F.struct(
        F.col("type"),
        F.when(F.col("type") == "response", F.length("payload")).otherwise(
            F.col("fields")["content-length"].cast("long")).cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "response", F.sha1("payload")).otherwise(
            F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
        F.col("uri"), F.col("refers_to"))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        _first(main, summary).alias("summary"),
        _first(main, F.col("payload")).alias("payload"),
        _first(F.col("type") == "request", F.struct("record_id", "uri")).alias("request"),
        _first(F.col("type") == "metadata", F.struct("record_id", "fields")).alias("metadata"),
    ).where(F.col("summary").isNotNull()).select(
        "capture_id", F.struct("summary.*", "payload").alias("response"), "request", "metadata")
