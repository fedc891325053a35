import base64
import hashlib
import zlib

from pyspark.sql import functions as F

from stratum.llm.saved import new_folder
from stratum.llm.warc import chunk_table, read_warc, write_warc

OPENING = "WARC/1.1\r\nWARC-Type: response\r\n\r\n"
PAYLOADS = ["hello", None, "", "hello", "é😀" * 40_000 + OPENING, "é😀" * 40_000 + OPENING, OPENING * 3, "WARC/1.1", "x" * 32_760 + "WARC/1.1 y", "\r\n\r\n", "\n"]


def digest(payload: str | None) -> str:
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def test_archives_return_what_was_written(spark):
    rows = [(i + 1, f"http://a/{i}\r\nX: y" if i else None, p, "x") for i, p in enumerate(PAYLOADS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record string").repartition(3)
    folder = new_folder(pages, "archives")
    write_warc(pages, folder)
    found = {int(row.page_id): row for row in read_warc(spark, folder).collect()}
    first = {}
    for i, payload in enumerate(PAYLOADS, 1):
        row = found.pop(i)
        stored = first.setdefault(payload or "", i)
        assert (row.bytes, row.digest, row.damaged) == (len((payload or "").encode()), digest(payload), False)
        assert (row.record_type, row.refers_to) == (("response", None) if stored == i else ("revisit", str(stored)))
        assert row.url == (f"http://a/{i - 1} X: y" if i > 1 else None)
    assert not found


def test_small_payloads_and_repeated_rows_keep_their_own_records(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (1, "u", "ab"), (2, "u", "ab"), (None, "u", "abcd"), (3, "u", "abcd")], "page_id long, url string, html string")
    folder = new_folder(pages, "archives")
    write_warc(pages, folder, smallest_shared=3)
    assert sorted((row.page_id or "", row.record_type) for row in read_warc(spark, folder).collect()) == [
        ("", "response"), ("1", "response"), ("1", "response"), ("2", "response"), ("3", "revisit")]


def test_the_smallest_number_is_stored(spark):
    pages = spark.createDataFrame([(i, "u", "ab") for i in (100, 10, 9)], "page_id long, url string, html string")
    folder = new_folder(pages, "archives")
    write_warc(pages, folder)
    assert {(row.page_id, row.record_type, row.refers_to) for row in read_warc(spark, folder).collect()} == {
        ("9", "response", None), ("10", "revisit", "9"), ("100", "revisit", "9")}


def test_digests_are_carried_from_chunk_to_chunk(spark):
    payload = "abcdefghij" * 5
    rows = chunk_table(spark.createDataFrame([(1, "u", payload)], "page_id long, url string, html string"), chunk_bytes=20).orderBy("chunk").collect()
    assert [(row.data, row.digest, row.last) for row in rows] == [(payload[i:i + 20].encode(), digest(payload[:i + 20]), i == 40) for i in (0, 20, 40)]


def test_every_record_is_a_gzip_member(spark):
    payloads = [*PAYLOADS, "long " * 400_000]
    pages = spark.createDataFrame([(i, "http://a/" + "x" * i, p) for i, p in enumerate(payloads)], "page_id long, url string, html string").repartition(2)
    folder = new_folder(pages, "archives")
    write_warc(pages, folder)
    chunks = 0
    for file in spark.read.format("binaryFile").load(f"{folder}/*.warc.gz").collect():
        rest = bytes(file.content)
        while rest:
            member = zlib.decompressobj(wbits=31)
            record, rest = member.decompress(rest), member.unused_data
            head, _, block = record.partition(b"\r\n\r\n")
            length = int(head.rpartition(b"Content-Length: ")[2])
            assert member.eof and head.startswith(b"WARC/1.1\r\n") and block[length:] == b"\r\n\r\n"
            chunks += 1
    assert chunks > len(payloads) + 2_000_000 // 32_768


def test_long_addresses_and_other_types_of_id(spark):
    pages = spark.createDataFrame([("a b", "http://" + "é" * 9_000_000, "x"), (None, None, None)], "page_id string, url string, html string")
    folder = new_folder(pages, "archives")
    write_warc(pages, folder)
    found = {row.page_id: (len(row.url or ""), row.bytes, row.damaged) for row in read_warc(spark, folder).collect()}
    assert found == {"a b": (500_000, 1, False), None: (0, 0, False)}


def test_reports_damage(spark):
    pages = spark.createDataFrame([(1, "u", "payload one"), (2, "u", "payload two")], "page_id long, url string, html string").coalesce(1)
    folder, broken = new_folder(pages, "archives"), new_folder(pages, "archives")
    write_warc(pages, folder)
    spark.read.text(folder, wholetext=True).select(F.replace("value", F.lit("payload two"), F.lit("payload 2xx"))).write.text(broken)
    assert {row.page_id: row.damaged for row in read_warc(spark, broken).collect()} == {"1": False, "2": True}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_folder(pages, "archives")
    write_warc(pages, folder)
    assert read_warc(spark, folder).isEmpty()
