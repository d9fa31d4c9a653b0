"""The archive against plain Python digests, and exact round trips, on pages made up for the tests."""

import base64
import hashlib

import pytest

from casepanel.llm.warc import read_archive, write_archive
from casepanel.session import new_location

PAGES = [(5, "http://a/5", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (9, None, None), (7, "http://a/7", ""), (1, "http://b", "x\r\n" * 50_000),
         (3, "http://c", "one"), (3, "http://c", "one"), (None, "http://d", "one"), (None, None, "alone"), (4, "http://e\r\nWARC-Type: no", "four")]


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_records_come_back(spark, min_bytes):
    root = new_location(spark, "archive")
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    write_archive(pages, root, min_bytes=min_bytes)
    got = read_archive(spark, root).collect()
    payload = lambda p: (p[2] or "").encode()
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert sorted((str(r.page_id), bytes(r.payload), r.payload_digest) for r in got) == sorted(
        (str(p[0]), payload(p), digest(payload(p))) for p in PAGES)
    for r in got:
        equal = [p[0] for p in PAGES if payload(p) == bytes(r.payload)]
        first = min((i for i in equal if i is not None), default=None)
        head, _, content = bytes(r.record).partition(b"\r\n\r\n")
        assert bytes(r.header) == head + b"\r\n\r\n" and head.startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())
        if r.record_type == "response":
            assert r.refers_to is None and content == bytes(r.payload) + b"\r\n\r\n"
        else:
            assert r.refers_to == first and content == b"\r\n\r\n" and len(r.payload) >= min_bytes
    for data in {payload(p) for p in PAGES}:
        kinds = [r.record_type for r in got if bytes(r.payload) == data]
        assert kinds.count("response") == (1 if len(data) >= min_bytes else len(kinds))
    assert spark.read.parquet(f"{root}/payloads").count() == len({payload(p) for p in PAGES})


def test_damage_is_noticed(spark):
    root, other = new_location(spark, "archive"), new_location(spark, "archive")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archive(pages, root)
    spark.read.parquet(f"{root}/headers").write.parquet(f"{other}/headers")
    spark.read.parquet(f"{root}/payloads").selectExpr("digest", "cast(concat(payload, X'00') as binary) payload").write.parquet(f"{other}/payloads")
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, other).collect()


def test_empty_table(spark):
    root = new_location(spark, "archive")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), root)
    assert read_archive(spark, root).count() == 0
