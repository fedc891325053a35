"""Write web pages to WARC archives and read them back, oversized payloads in chunks.

A page becomes one or more rows of a chunked record table: the record's number, the chunk's number, some characters of
the payload, and the size and SHA-1 digest of the payload up to there.  Digests are carried from chunk to chunk, so no
step builds a whole payload again.  In the archive, a further chunk is a continuation record, as the format has it for
records in segments.

Of pages with equal payloads only one is stored; the others revisit it.

Every record is a gzip member of its own, as the format recommends: tools can start reading at any record.  Spark's text
files end each row with a separator.  A gzip member ends with the highest byte of its size, which is zero for records of
under 16 MB, so that byte is the separator here.

Archives are read as text that is split at the line that opens each record.  Where a payload itself has such a line, it
is cut within it, so that no stored block does; other writers' archives with such a payload come back as damaged.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.saved import saved
from stratum.sources.files import SharedFiles

CHUNK_BYTES = 32_768
_CHUNKS_AT_ONCE = 1024
#: Longer header values, such as URLs, are cut, which keeps every record under 16 MB.
LONGEST_VALUE = 500_000
_OPENING = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _carry_digest(rows: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Size and digest of a payload up to each chunk; chunk 0 starts a new payload."""
    size, digest = 0, hashlib.sha1()
    for numbers, chunks in rows:
        sizes, digests = [], []
        for number, chunk in zip(numbers.to_pylist(), chunks):
            if number == 0:
                size, digest = 0, hashlib.sha1()
            data = chunk.as_buffer()
            digest.update(data)
            size += data.size
            sizes.append(size)
            digests.append(base64.b32encode(digest.digest()).decode())
        yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], names=["bytes", "digest"])


def _running_digest(number: Column, data: Column) -> Column:
    return F.arrow_udf(_carry_digest, "bytes long, digest string").asNondeterministic()(number, data)


def _cuts(payload: memoryview, most: int) -> Iterator[int]:
    """Where chunks of at most ``most`` bytes end: between characters, and within all that looks like an opening."""
    start = 0
    for stop in chain((found.start() + 1 for found in re.finditer(rb"WARC/1\.1", payload)), [len(payload)]):
        while stop - start > most:
            start += next((size for size in range(most, most - 4, -1) if payload[start + size] & 0xC0 != 0x80), most)
            yield start
        yield stop
        start = stop


def _chunks(payloads: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int, bool, bytes, int, str]]:
    """The payload's place in the batch, the chunk's number, whether it is the last, its data, and size and digest up to it."""
    for row, value in enumerate(payloads):
        payload = memoryview(value.as_buffer() if value.is_valid else b"")
        start, digest = 0, hashlib.sha1()
        for number, end in enumerate(_cuts(payload, chunk_bytes)):
            data = bytes(payload[start:end])
            digest.update(data)
            yield row, number, end == len(payload), data, end, base64.b32encode(digest.digest()).decode()
            start = end


def chunk_table(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``record``, ``page_id``, ``url``, ``chunk``, ``last``, ``data``, and ``bytes`` and ``digest`` up to that chunk.

    Chunks are handed on a bounded number at a time, so a payload is never held in pieces beside the page itself.
    """
    if chunk_bytes < 4:
        raise ValueError("a chunk must have room for a character of four bytes")
    types = {"chunk": pa.int32(), "last": pa.bool_(), "data": pa.binary(), "bytes": pa.int64(), "digest": pa.string()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = _chunks(batch["html"], chunk_bytes)
            while some := list(islice(chunks, _CHUNKS_AT_ONCE)):
                rows, *values = zip(*some)
                page = [batch[name].take(pa.array(rows)) for name in ("record", "page_id", "url")]
                yield pa.RecordBatch.from_arrays([*page, *map(pa.array, values, types.values())], names=["record", "page_id", "url", *types])

    rows = pages.select(F.monotonically_increasing_id().alias("record"), F.col(page_id).alias("page_id"),
                        F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    return rows.mapInArrow(cut, f"record long, page_id {rows.schema['page_id'].dataType.simpleString()}, url string, "
                                "chunk int, last boolean, data binary, bytes long, digest string")


def _gzip_member(record: Column) -> Column:
    """Each record compressed on its own, without the last byte."""
    @F.arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array((zlib.compress(record.as_buffer(), wbits=31)[:-1] for record in records), pa.binary())

    return compress(record)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for null.  Line ends become spaces, and a value can't look like an opening."""
    value = F.replace(F.regexp_replace(F.substring(value.cast("string"), 1, LONGEST_VALUE), r"[\r\n]+", " "), F.lit("WARC/1.1"), F.lit("WARC%2F1.1"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _name(page_id: str, record: str, *chunk: Column) -> Column:
    parts = F.concat_ws(":", F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.col(record), *chunk)
    return F.concat(F.lit("<urn:page:"), parts, F.lit(">"))


def _revisits(chunks: DataFrame, smallest_shared: int) -> DataFrame:
    """The records that repeat another one's payload, and the name of that one: the first by page id."""
    whole = chunks.where(F.col("last") & (F.col("bytes") >= smallest_shared))
    firsts = whole.groupBy("digest").agg(F.count("*").alias("pages"), F.min(F.struct("page_id", "record")).alias("first"))
    shared = firsts.where("pages > 1").select("digest", F.col("first.record").alias("stored"), _name("first.page_id", "first.record").alias("refers_to"))
    return whole.select("record", "digest").join(shared, "digest").where("record != stored").select("record", "refers_to")


def write_warc(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
               chunk_bytes: int = CHUNK_BYTES, smallest_shared: int = 0) -> None:
    """Write a record for every page to archives named ``*.warc.gz`` in the new ``folder``.

    The payload is the page's HTML in UTF-8, empty for null.  Of equal payloads of at least ``smallest_shared`` bytes, that
    of the page with the smallest id is stored and the others become revisits of it.  A repeated row is a page of its own.
    """
    chunks = saved(chunk_table(pages, page_id=page_id, url=url, html=html, chunk_bytes=chunk_bytes), "chunks")
    rows = chunks.join(saved(_revisits(chunks, smallest_shared), "revisits"), "record", "left").where("refers_to IS NULL OR last")
    revisit = F.col("refers_to").isNotNull()
    opens = revisit | (F.col("chunk") == 0)
    segmented = ~revisit & ~(F.col("last") & (F.col("chunk") == 0))
    ends = F.col("last")
    block = F.concat(F.when(opens, _HTTP).otherwise(""), F.when(revisit, "").otherwise(F.col("data").cast("string")))
    header = F.concat(
        F.lit(_OPENING),
        _field("WARC-Type", F.when(revisit, "revisit").when(opens, "response").otherwise("continuation")),
        _field("WARC-Record-ID", F.when(opens, _name("page_id", "record")).otherwise(_name("page_id", "record", F.col("chunk")))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.when(opens, F.col("url"))),
        _field("WARC-Refers-To", F.col("refers_to")),
        _field("WARC-Profile", F.when(revisit, _REVISIT)),
        _field("WARC-Payload-Digest", F.when(ends, F.concat(F.lit("sha1:"), "digest"))),
        _field("WARC-Payload-Length", F.when(revisit, F.col("bytes"))),
        _field("WARC-Segment-Number", F.when(segmented, F.col("chunk") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(segmented & ~opens, _name("page_id", "record"))),
        _field("WARC-Segment-Total-Length", F.when(segmented & ends, F.col("bytes") + len(_HTTP))),
        _field("Content-Type", F.when(opens, "application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    record = F.concat(header, block, F.lit(_END)).cast("binary")
    rows.select(_gzip_member(record).cast("string")).write.text(folder, compression="none", lineSep="\0")
    files = SharedFiles(pages.sparkSession)
    for name in files.names(folder):
        if name.endswith(".txt"):
            files.rename(f"{folder}/{name}", name.removesuffix(".txt") + ".warc.gz")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every page in the archives: ``page_id`` and ``refers_to`` (text), ``url``, ``record_type``, ``bytes``, ``digest`` and
    ``damaged``.

    Size and digest are those of the full payload, worked out from what is stored; a revisit has those that it was written
    with.  A page is damaged if a block is shorter than announced or the digest isn't the one announced.
    """
    head = F.substring_index("value", _END, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract(head, rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))

    rows = spark.read.text(folder, lineSep=_OPENING).where("value != ''").select(
        field("WARC-Type").alias("record_type"), field("WARC-Target-URI").alias("url"), field("WARC-Refers-To").alias("refers_to"),
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("name"),
        field("WARC-Segment-Number").cast("int").alias("segment"), field("WARC-Payload-Length").cast("long").alias("written_bytes"),
        F.substring(field("WARC-Payload-Digest"), 6, 32).alias("written_digest"),
        field("Content-Length").cast("int").alias("length"), F.octet_length(head).alias("head"), "value")
    # A block starts after the header; the payload of its first record starts after the HTTP header in it.
    end = F.col("head") + 4 + F.col("length")
    start = F.when(F.col("record_type") == "continuation", F.col("head")).otherwise(F.octet_length(F.substring_index("value", _END, 2))) + 4
    rows = rows.withColumns({"short": F.octet_length("value") < end, "data": F.substring(F.col("value").cast("binary"), start + 1, end - start)})
    running = _running_digest(F.coalesce(F.col("segment") - 1, F.lit(0)), F.col("data")).alias("payload")
    kept = ["name", "record_type", "url", "refers_to", "written_bytes", "written_digest", "short"]
    whole = rows.where("segment IS NULL").select(*kept, running)
    segments = rows.where("segment IS NOT NULL").repartition("name").sortWithinPartitions("name", "segment").select(*kept, "segment", running)
    joined = segments.groupBy("name").agg(
        F.min_by("record_type", "segment").alias("record_type"), F.min_by("url", "segment").alias("url"),
        F.first("refers_to").alias("refers_to"), F.first("written_bytes").alias("written_bytes"),
        F.max_by("written_digest", "segment").alias("written_digest"), F.bool_or("short").alias("short"),
        F.max_by("payload", "segment").alias("payload"))
    revisit = F.col("record_type") == "revisit"
    digest = F.when(revisit, F.col("written_digest")).otherwise(F.col("payload.digest"))

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, "^<urn:page:(.*):[0-9]+>$", 1), F.lit(""))

    return whole.unionByName(joined).select(
        page("name").alias("page_id"), "url", "record_type", page("refers_to").alias("refers_to"),
        F.when(revisit, F.col("written_bytes")).otherwise(F.col("payload.bytes")).alias("bytes"), digest.alias("digest"),
        (F.col("short") | ~digest.eqNullSafe(F.col("written_digest"))).alias("damaged"))
