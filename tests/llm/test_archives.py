"""Web archives: pages written and read back, on small invented pages."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from tidewater.llm.archives import payload_summary, read_archives, write_archives

PAGES = [(3, "http://a.example/", "<p>one</p>"), (1, "http://b.example/x y\r\nWARC-Type: no", "<p>one</p>"), (2, None, None), (4, "u", ""),
         (5, "u", "WARC/1.1\r\n\r\nWARC-Type: response\n" * 50), (6, "u", "é\n" * 4000), (7, "u", "x" * 9999), (8, "u", "\n"),
         (9, "u", "é\n" * 4000), (10, "u", "ends with a break\r\n\r\n")]


def digest(data):
    return b32encode(sha1(data).digest()).decode()


def read_back(spark, path, **options):
    return {int(r.key): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in
            payload_summary(read_archives(spark, path, **options)).collect()}


@pytest.mark.parametrize("least_bytes", [0, 11])
def test_pages_read_back(spark, scratch, least_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumnRenamed("html", "Data")
    path = f"{scratch}/archives"
    write_archives(pages.repartition(3), path, payload="Data", least_bytes=least_bytes, segment_bytes=1000)
    first = {}
    for number, _, text in sorted(PAGES):
        first.setdefault(text or "", number)
    want = {}
    for number, _, text in PAGES:
        data, own = (text or "").encode(), first[text or ""]
        again = own != number and len(data) >= least_bytes
        want[number] = (len(data), digest(data), "revisit" if again else "response", str(own) if again else None)
    assert read_back(spark, path, chunk_bytes=64) == want


def test_pages_without_key(spark, scratch):
    rows = [(None, "u", "alone"), (None, "u", "alone"), (None, "u", "shared"), (4, "u", "shared")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archives")
    found = [(r.key, r.record_type, r.refers_to) for r in payload_summary(read_archives(spark, f"{scratch}/archives")).collect()]
    assert sorted(found, key=repr) == [("4", "response", None), (None, "response", None), (None, "response", None), (None, "revisit", "4")]


def test_chunks_join_to_the_payload(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{scratch}/archives", segment_bytes=700)
    chunks = read_archives(spark, f"{scratch}/archives", chunk_bytes=100).where("record_id like '%:6'").orderBy("chunk_no").collect()
    assert b"".join(bytes(r.data) for r in chunks).decode() == "é\n" * 4000
    assert max(len(r.data) for r in chunks) < 110 and [r.payload_bytes for r in chunks][-1] == 12000
    assert [r.payload_digest is None for r in chunks] == [True] * (len(chunks) - 1) + [False]


def test_archive_of_another_writer(spark, scratch):
    # An invented archive with a header over two lines and records compressed one by one.
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n",
               b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://a.example/\r\nX-Note: one\r\n two\r\nContent-Length: 5\r\n\r\n\x00\xff\n\r\n\r\n\r\n"]
    with open(f"{scratch}/own.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, records)))
    rows = read_archives(spark, f"{scratch}/own.warc.gz").collect()
    assert [(r.record_type, r.payload_bytes, bytes(r.data)) for r in rows] == [("warcinfo", 4, b"a: b"), ("resource", 5, b"\x00\xff\n\r\n")]


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archives")
    assert payload_summary(read_archives(spark, f"{scratch}/archives")).count() == 0
