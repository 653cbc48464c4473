import base64
import gzip
import hashlib
import io

import pytest

from conveyance.llm.warc import WarcError, read_archives, read_records, record_bytes, write_archives


def test_round_trip(spark, scratch):
    pages = [(1, "http://a", "<p>x</p>"), (2, "http://b\r\nX: y", "<p>x</p>"), (3, None, None), (4, "u", ""), (5, "u", "\r\n\r\né" * 9),
             (6, "u", "y" * 3_000_000), (7, "u", "y" * 3_000_000), (-8, "u", "<p>x</p>")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    archives = write_archives(frame, f"{scratch}/warc")
    rows = {r["page_id"]: r for r in read_archives(archives).collect()}
    assert len(rows) == len(pages) == sum(r["n_records"] for r in archives.collect())
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, other in pages if (other or "") == (html or ""))
        r = rows[page]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == page else ("revisit", first))
        assert r["payload"] == (payload if first == page else None)
    whole = write_archives(frame, f"{scratch}/all", least_revisit_bytes=1000)
    assert {r["page_id"] for r in read_archives(whole).where("record_type = 'revisit'").collect()} == {7}
    assert read_archives(write_archives(frame.limit(0), f"{scratch}/none")).count() == 0


def test_damaged_archives_are_refused():
    """Records deliberately damaged for the test."""
    good = record_bytes({"WARC-Type": "response", "WARC-Payload-Digest": "sha1:WRONG"}, b"HTTP/1.1 200 OK\r\n\r\nbody")
    with pytest.raises(WarcError, match="digest"):
        list(read_records(io.BytesIO(good)))
    plain = record_bytes({"WARC-Type": "warcinfo"}, b"hello")
    assert [b for _, b in read_records(io.BytesIO(plain * 3))] == [b"hello"] * 3
    with pytest.raises(WarcError, match="breaks off"):
        list(read_records(io.BytesIO(plain[:-9])))
    with pytest.raises(WarcError, match="as long"):
        list(read_records(io.BytesIO(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nhello\r\n\r\n"))))
    with pytest.raises(WarcError, match="header"):
        list(read_records(io.BytesIO(gzip.compress(b"no header"))))


def test_archives_are_read_in_many_tasks(spark, scratch):
    pages = spark.range(40).selectExpr("id page_id", "'u' url", "string(id) html").repartition(40, "page_id")
    archives = write_archives(pages, f"{scratch}/many", least_revisit_bytes=10)
    assert archives.count() > 8
    records = read_archives(archives)
    assert records.count() == 40
    assert records.rdd.getNumPartitions() >= 8
