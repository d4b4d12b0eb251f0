"""Write pages as WARC archives and read archives back, joining segmented records.

Archives are written and read by Spark's text source, record by record, so they may lie in any
storage that Spark reaches and no file is held in memory. The version line that starts each record is
the separator when reading; the writer never leaves one inside a payload, because its chunked
transfer framing puts a chunk boundary there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("target_uri", T.StringType()),
    T.StructField("payload", T.BinaryType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("intact", T.BooleanType()),
])


def frame_chunks(payload: str, size: int = 32_768) -> str:
    """Chunked transfer framing with chunks of at most ``size`` characters."""
    parts = payload.split(VERSION)
    parts = [VERSION[4:] * (i > 0) + p + VERSION[:4] * (i < len(parts) - 1) for i, p in enumerate(parts)]
    chunks = [p[i : i + size] for p in parts for i in range(0, len(p), size)]
    return "".join(f"{len(c.encode()):x}\r\n{c}\r\n" for c in chunks) + "0\r\n\r\n"


def read_chunks(body: bytes) -> bytes | None:
    """Payload of a chunked body, or None if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        out.append(body[end + 2 : at])
        at += 2


def _record(kind: str, record_id: str, headers: list[tuple[str, str]], block: str) -> str:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), *headers, ("Content-Length", str(len(block.encode())))]
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n" + block


def page_records(record_id: str, uri: str | None, date: str, digest: str, first: str | None, payload: str, segment: int) -> list[str]:
    """The records of one page: a revisit of ``first``, or a response in segments of at most
    ``segment`` characters."""
    headers = [("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if uri:
        headers.append(("WARC-Target-URI", uri.replace("\r", "%0D").replace("\n", "%0A")))
    if first is not None:
        return [_record("revisit", record_id, [*headers, ("WARC-Refers-To", f"<{first}>")], "")]
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
             + frame_chunks(payload))
    headers.append(("Content-Type", "application/http; msgtype=response"))
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    if len(parts) == 1:
        return [_record("response", record_id, headers, block)]
    out = [_record("response", record_id, [*headers, ("WARC-Segment-Number", "1")], parts[0])]
    for i, part in enumerate(parts[1:], 2):
        own = [("WARC-Date", date), ("WARC-Segment-Origin-ID", f"<{record_id}>"), ("WARC-Segment-Number", str(i))]
        if i == len(parts):
            own.append(("WARC-Segment-Total-Length", str(len(block.encode()))))
        out.append(_record("continuation", f"{record_id}:{i}", own, part))
    return out


def page_of(record_id: Column) -> Column:
    """Page id in a record id that ``write_pages`` made; null for pages without one."""
    return F.nullif(F.regexp_extract(record_id, "^urn:page:(.*):[0-9a-f]{40}:[0-9a-f]+$", 1), F.lit(""))


def write_pages(pages: DataFrame, path: str, date: str, least_revisit: int = 1_000, segment: int = 100_000) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzip archives in the new
    folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one with the largest id holds
    the payload, and the others revisit it. A null page is an empty payload. A repeated row is written
    again in the same way. Record ids are made of page id, payload digest and a hash of the URL, so that
    pages without an id, or with the same one, stay apart (``page_of`` gives the page id). Which page holds a payload is decided on digests alone; payloads are
    shuffled once, by page.
    """
    pages = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").cast("long").alias("rank"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha1("html"), "place": F.hex(F.xxhash64(F.coalesce("url", F.lit(""))))})
    pages = pages.withColumn("place", F.lower("place"))
    prints = pages.where(F.octet_length("html") >= least_revisit).groupBy("digest", "page_id", "rank").agg(F.max("place").alias("place"))
    holders = prints.groupBy("digest").agg(F.max(F.struct("rank", "page_id", "place")).alias("holder"))
    visits = prints.join(holders, "digest").where("rank < holder.rank or rank is null and holder.rank is not null").select(
        "digest", F.coalesce("page_id", F.lit("")).alias("key"), F.concat_ws(":", "holder.page_id", "digest", "holder.place").alias("first"))
    rows = pages.withColumn("key", F.coalesce("page_id", F.lit(""))).join(visits, ["digest", "key"], "left").select(
        "key", "url", "digest", "place", "first", F.when(F.col("first").isNull(), F.col("html")).otherwise("").alias("html"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for cut in range(0, whole.num_rows, 1_000):
                out: list[str] = []
                for key, url, digest, place, first, html in zip(*(c.to_pylist() for c in whole.slice(cut, 1_000).columns), strict=True):
                    other = None if first is None else f"urn:page:{first}"
                    out += page_records(f"urn:page:{key}:{digest}:{place}", url, date, digest, other, html, segment)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])

    rows.mapInArrow(build, "value string").write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parse(value: bytes) -> tuple[dict[str, str], bytes, bool]:
    """Headers (names in lower case), block and whether the block has its stated length."""
    head, _, rest = value.partition(b"\r\n\r\n")
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, content = line.partition(":")
        headers[name.strip().lower()] = content.strip()
    size = headers.get("content-length", "")
    length = int(size) if size.isdecimal() else -1
    return headers, rest[: max(0, length)], 0 <= length <= len(rest)


def _number(headers: dict[str, str]) -> int:
    """Segment number; records without a usable one count as first."""
    text = headers.get("warc-segment-number", "")
    return int(text) if text.isdecimal() else 1


def _payload(block: bytes, kind: str) -> bytes | None:
    """Body of an HTTP response without its framing; other blocks are their own payload."""
    if "msgtype=response" not in kind.replace(" ", ""):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    return read_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body


def _finish(headers: dict[str, str], block: bytes, whole: bool) -> tuple:
    payload = _payload(block, headers.get("content-type", ""))
    digest = hashlib.sha1(payload or b"").hexdigest()
    kind, stated = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    intact = whole and payload is not None and (kind == "revisit" or len(stated) != 40 or stated == digest)
    refers = headers.get("warc-refers-to", "").strip("<>") or None
    return (headers.get("warc-record-id", "").strip("<>"), kind, refers, headers.get("warc-target-uri"), payload or b"",
            len(payload or b""), stated if kind == "revisit" else digest, intact)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=_RECORDS.names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder with their decoded payloads.

    Continuation records are grouped by the record they continue, ordered by segment number and
    joined; ``intact`` is false if a segment is missing, a length or digest differs from
    the stated one, or chunked framing is broken. For a revisit ``payload_digest`` is the stated one.
    """
    raw = spark.read.option("lineSep", VERSION).text(path).where("value <> ''").select(F.col("value").cast("binary").alias("value"))
    parted = F.col("value").contains(F.lit(b"\r\nWARC-Segment-Number:"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for cut in range(0, whole.num_rows, 1_000):
                yield _table([_finish(*_parse(v)) for v in whole.column(0).slice(cut, 1_000).to_pylist()])

    def origins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_pylist()
            heads = [_parse(v)[0] for v in values]
            keys = [h.get("warc-segment-origin-id") or h.get("warc-record-id") for h in heads]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(values, pa.binary())], names=["origin", "value"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0):
                # A record that was written several times has each segment as often.
                times = {part["value"]: part["times"] for part in own.as_py()}
                copies = min(times.values()) if len(set(times.values())) == 1 else 1
                parts = sorted(map(_parse, times), key=lambda p: _number(p[0]))
                block = b"".join(p[1] for p in parts)
                total = parts[-1][0].get("warc-segment-total-length", str(len(block)) if len(parts) == 1 else "")
                complete = [_number(p[0]) for p in parts] == list(range(1, len(parts) + 1)) and total == str(len(block))
                record = _table([_finish(parts[0][0], block, complete and all(p[2] for p in parts))])
                yield from (record for _ in range(copies))

    segments = raw.where(parted).mapInArrow(origins, "origin string, value binary")
    # Equal segments are counted first: however often a page was written, one task gets it once.
    counted = segments.groupBy("origin", "value").agg(F.count("*").alias("times"))
    joined = counted.groupBy("origin").agg(F.collect_list(F.struct("value", "times")).alias("parts")).select("parts").mapInArrow(join, _RECORDS)
    return raw.where(~parted).mapInArrow(single, _RECORDS).union(joined)
