"""WARC archives: writing pages as records and putting segmented records together again.

Equal payloads are stored once; the other records refer to it (revisits).
Long records are split into a first segment and continuation records.  The
payloads carry HTTP's chunked transfer framing.  Archives are written by
Spark's text writer and read by its text reader, split at the line that
starts each record, so files of any size stream through.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import read_table
from cadenza.session import shared_dir

START = b"WARC/1.1\r\n"
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
#: Digits of Spark's base-32 numbers and of RFC 4648.
_PLAIN32, _RFC32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of binary ``payload`` in upper-case base 32: five hex digits give four base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), _PLAIN32, _RFC32)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Find equal payloads: ``page_id, url, html, digest, refers_to``, the last being a page's own id where others refer to it.

    Of the pages with equal payloads of at least ``least_bytes``, the one with
    the largest ``page_id`` is stored in full and the others refer to it.  Null
    html counts as empty.  Where several rows have the largest id, or none has an
    id, all rows with the payload are stored in full: no one record could be
    referred to.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.encode("html", "UTF-8")))
    equal = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest", "page_id").agg(F.count("*").alias("rows"))
    kept = equal.groupBy("digest").agg(F.max(F.struct("page_id", "rows")).alias("kept")).where("kept.rows = 1").select("digest", "kept.page_id")
    kept = kept.select("digest", F.col("page_id").alias("refers_to"))
    return rows.join(kept, "digest", "left").select("page_id", "url", "html", "digest", "refers_to")


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in HTTP's chunked framing.

    Chunks end between characters, and inside any record start that the
    payload quotes, so that readers can split archives at record starts.
    """
    framed, start = [], 0
    while start < len(payload):
        end = min(start + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        quoted = payload.find(START, start, end + len(START))
        if start <= quoted < end:
            end = min(end, quoted + 4)
        framed.append(b"%x\r\n%b\r\n" % (end - start, payload[start:end]))
        start = end
    return b"".join([*framed, b"0\r\n\r\n"])


def dechunked(framed: bytes) -> bytes:
    """The payload inside HTTP's chunked framing; broken framing raises ``ValueError``."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        at = line + 2
        if not size:
            return b"".join(parts)
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(framed[at:at + size])
        at += size + 2


def _segments(block: bytes, size: int) -> list[bytes]:
    cuts = [0]
    while len(block) - cuts[-1] > size:
        cut = cuts[-1] + size
        while block[cut] & 0xC0 == 0x80:
            cut -= 1
        cuts.append(cut)
    return [block[a:b] for a, b in zip(cuts, [*cuts[1:], len(block)])]


def write_archives(pages: DataFrame, folder: str, captured: dt.datetime | None = None, segment_bytes: int = 65_536,
                   chunk_bytes: int = 16_384) -> None:
    """Write one record per row of ``with_revisits``, gzip-compressed, below ``folder``.

    ``captured`` is the time in UTC that records give as their date, by default
    now.  The record that others refer to is named after its page and payload,
    so that they can name it without looking it up; all other names are random.
    """
    date = f"{captured or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                yield pa.RecordBatch.from_pydict({"value": pa.array(
                    (r for row in batch.slice(i, 256).to_pylist() for r in record(**row)), pa.string())})

    def record(page_id, url, html, digest, refers_to) -> Iterator[str]:
        payload = html.encode()
        page = "" if page_id is None else page_id
        own = f"<urn:page:{page}:{uuid.uuid4().hex if refers_to is None or refers_to != page_id else digest}>"
        head = {"WARC-Date": date, "Content-Type": "application/http; msgtype=response", "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
                "WARC-Payload-Digest": f"sha1:{digest}"}
        if refers_to is None or refers_to == page_id:
            head["WARC-Type"] = "response"
            block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
        else:
            head |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}
            block = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
        parts = _segments(block, segment_bytes)
        for number, part in enumerate(parts, 1):
            extra = {"WARC-Record-ID": own, "Content-Length": len(part)}
            if len(parts) > 1:
                extra["WARC-Segment-Number"] = number
            if number > 1:
                extra |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": own}
                if number == len(parts):
                    extra["WARC-Segment-Total-Length"] = len(block)
            lines = [f"{name}: {value}" for name, value in (head | extra).items()]
            yield START.decode() + "\r\n".join(lines) + END + part.decode()

    (pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(records, "value string")
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record below ``folder``: ``record_id, record_type, url, digest, refers_to, head, payload``.

    Continuation records are grouped by the record they belong to, put in the
    order of their segment numbers and checked against the total length;
    ``payload`` is free of chunked framing and null for revisits.  A missing
    or damaged segment fails the read.
    """
    values = spark.read.option("lineSep", START.decode()).text(folder).where(F.col("value") != "")
    segmented = F.substring_index("value", END, 1).contains("WARC-Segment-Number: ")
    parts = "origin string, number bigint, total bigint, fields map<string,string>, block binary"
    # Only segmented records have to meet; the others are whole where they are read.
    joined = (values.where(segmented).mapInArrow(_parsed, parts).groupBy("origin")
              .agg(F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
                   F.max("total").alias("total"), F.max_by("fields", -F.col("number")).alias("fields")))
    block = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    complete = (F.col("total") == F.octet_length("block")) & (F.element_at("parts", -1)["number"] == F.size("parts"))
    joined = (joined.withColumn("block", block)
              .withColumn("block", F.when(complete, F.col("block")).otherwise(
                  F.raise_error(F.concat(F.lit("segments missing in "), F.col("origin"))))))
    columns = ["origin", "fields", "block"]
    records = values.where(~segmented).mapInArrow(_parsed, parts).select(columns).unionByName(joined.select(columns))
    http = F.arrow_udf(_http, "head: string, payload: binary")(F.col("fields")["WARC-Type"], F.col("block"))
    field = F.col("fields")
    return (records.withColumn("http", http)
            .select(F.col("origin").alias("record_id"), field["WARC-Type"].alias("record_type"), field["WARC-Target-URI"].alias("url"),
                    F.substring_index(field["WARC-Payload-Digest"], ":", -1).alias("digest"),
                    field["WARC-Refers-To"].alias("refers_to"), "http.head", "http.payload"))


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split records into named fields and block, cut to the length that the record states."""
    for batch in batches:
        rows = []
        for value in batch["value"].cast(pa.binary()).to_pylist():
            head, _, block = value.partition(END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            length = int(fields["Content-Length"])
            if len(block) < length:
                raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
            total = fields.get("WARC-Segment-Total-Length")
            rows.append((fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), int(fields.get("WARC-Segment-Number", 1)),
                         total and int(total), list(fields.items()), block[:length]))
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary())
        names = ("origin", "number", "total", "fields", "block")
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=names)


def _http(kinds: pa.Array, blocks: pa.Array) -> pa.Array:
    """HTTP head and payload of record blocks."""
    heads, payloads = [], []
    for kind, block in zip(kinds.to_pylist(), blocks.to_pylist()):
        head, _, body = block.partition(END.encode())
        heads.append(head.decode())
        payloads.append(None if kind == "revisit" else dechunked(body) if b"Transfer-Encoding: chunked" in head else body)
    return pa.StructArray.from_arrays([pa.array(heads, pa.string()), pa.array(payloads, pa.binary())], names=["head", "payload"])


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list what the records hold."""
    folder = shared_dir(spark, "warc")
    write_archives(with_revisits(read_table(spark, path, "pages")), folder)
    records = read_archives(spark, folder)
    number = lambda column, pattern: F.expr(f"try_cast(regexp_extract({column}, '{pattern}', 1) as bigint)")
    return records.select(
        number("record_id", "<urn:page:([^:>]*)").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), number("head", "Content-Length: ([0-9]+)")).alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), F.col("digest")).alias("payload_digest"), "record_type",
        number("refers_to", "<urn:page:([^:>]*)").alias("refers_to"))
