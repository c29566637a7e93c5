from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from ledgerline.llm import warc

ROWS = [(5, "http://a.example/", "<p>same</p>", "x"), (3, "http://a.example/2", "<p>same</p>", None),
        (9, None, "<p>same</p>", "x"), (1, "http://b.example/\r\nWARC-Type: x", None, "x"), (2, "u", "", "x"),
        (4, "u", "ä\r\n\r\n" * 60_000, "x"), (4, "u", "other", "x"), (None, "u", "<p>same</p>", "x"),
        (None, "u", "lonely", "x")]


def test_pages_come_back(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, record_type string")
    found = warc.archive_pages(pages).drop("url").collect()
    payloads = {}
    for page_id, _, html, _ in ROWS:
        payloads.setdefault(html or "", []).append(page_id)
    expected = []
    for html, ids in payloads.items():
        first = min((i for i in ids if i is not None), default=None)
        data = html.encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected += [(i, len(data), digest, "response", None, data) if i == first else
                     (i, len(data), digest, "revisit", first, None) for i in ids]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_small_payloads_can_be_stored_each_time(spark):
    pages = spark.createDataFrame(ROWS[:3], "page_id long, url string, html string, record_type string")
    assert warc.archive_pages(pages, revisit_bytes=12).where("record_type = 'response'").count() == 3


def archive(*payloads: bytes) -> bytes:
    return b"".join(warc.page_record(n, "http://a.example/", p, None, "2020-01-01T00:00:00Z")
                    for n, p in enumerate(payloads))


def test_each_record_is_a_gzip_member_of_its_own():
    data = archive(b"one", b"two" * 99_999)
    records = list(warc.read_records(io.BytesIO(data)))
    assert [r.payload() for r in records] == [b"one", b"two" * 99_999]
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 2


# The records below are damaged on purpose for the test.
@pytest.mark.parametrize("old,new", [(b"payload", b"pAyload"), (b"payload", b"payload and more"),
                                     (b"WARC-Payload-Digest: sha1:", b"WARC-Payload-Digest: sha1:A")])
def test_damaged_records_are_found(old, new):
    data = gzip.decompress(archive(b"payload")).replace(old, new)
    with pytest.raises(warc.BrokenRecord):
        list(warc.read_records(io.BytesIO(gzip.compress(data))))


def test_archive_that_ends_early():
    with pytest.raises(warc.BrokenRecord):
        list(warc.read_records(io.BytesIO(archive(b"payload")[:-20])))
