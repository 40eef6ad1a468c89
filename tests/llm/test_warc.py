import base64
import gzip
import hashlib
import io
import os
import random

from trendscan.llm.warc import Gap, archived_pages, read_archives, record, salvage, with_revisits, write_archives

DATE = "2024-01-02T03:04:05Z"


def test_pages_come_back_whole(spark, tmp_path):
    long, short = "<p>é</p>" * 300, "<p>short</p>"
    rows = [(1, "http://a.example/", long), (2, "http://b.example/\r\nX: y", long), (9, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", ""), (-7, "u", "x" * 999), (None, "u", long)]
    rows += [(100, "u", "big " * 500_000)]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, digest string")
    found = {r.page_id: r for r in read_archives(write_archives(with_revisits(pages), str(tmp_path / "w"))).collect()}
    assert len(found) == len(rows) and all(r.damage is None for r in found.values())
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        revisit = page_id in (1, 2)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None)
        assert r.payload == (None if revisit else payload)
    assert read_archives(write_archives(with_revisits(pages.limit(0)), str(tmp_path / "e"))).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    copied, other = "copied " * 300, "other " * 300
    pages = spark.createDataFrame([(1, "u", copied), (1, "u", other), (9, "u", copied)], "page_id long, url string, html string")
    found = read_archives(write_archives(with_revisits(pages), str(tmp_path / "w"))).collect()
    assert {(r.page_id, r.refers_to, r.payload) for r in found} == {(1, 9, None), (1, None, other.encode()), (9, None, copied.encode())}


def test_salvage_recovers_all_records_around_damage():
    rng = random.Random(2)
    members = [record(i, "u", bytes(rng.randrange(256) for _ in range(3000)) + b"WARC/1.0\r\n\x1f\x8b\x08", None, DATE) for i in range(12)]
    plain = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    broken = bytearray(members[3])
    broken[1500] ^= 255  # deliberately corrupted for the test
    data = b"".join([b"noise", *members[:3], broken, members[4], members[5][:900], members[6], plain, plain[:60], *members[7:], members[0][:50]])
    found = list(salvage(io.BytesIO(data), len(data)))
    ids = [int(r.headers["WARC-Record-ID"][-13:-1], 16) if "WARC-Record-ID" in r.headers else "plain" for r in found if not isinstance(r, Gap)]
    assert ids == [0, 1, 2, 4, 6, "plain", 7, 8, 9, 10, 11]
    assert [g.end - g.start for g in found if isinstance(g, Gap)] == [5, len(broken), 900, 60, 50]
    assert [found[0].start, *(r.end for r in found)] == [0, *(r.start for r in found[1:]), len(data)]


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records in the forms that other writers use."""

    def plain(block, *fields):
        return b"\r\n".join([b"WARC/1.0", *fields, b"Content-Length: %d" % len(block), b"", block, b"", b""])

    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    base32 = base64.b32encode(hashlib.sha1(block).digest())
    foreign = b"<urn:uuid:6b1f7c3e-90ab-4cde-8f01-23456789abcd>"
    records = [
        plain(block, b"warc-type:response", b"warc-record-id: " + foreign, b"warc-block-digest: sha1:" + base32),
        plain(b"key: value", b"WARC-Type: warcinfo", b"WARC-Block-Digest: md5:abc"),
        plain(b"no type"),
        plain(b"http header", b"WARC-Type: revisit", b"WARC-Payload-Digest: SHA1:" + base32),
        plain(block, b"WARC-Type: response", b"X-Long: " + b"x" * 100_000),
        plain(block, b"WARC-Type: response", b"X-Longer: " + b"x" * 600_000),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    for name in ("plain.warc", "one-member.warc.gz"):
        found = read_archives(spark.createDataFrame([(str(tmp_path / name),)], "path string")).orderBy("start").collect()
        assert sorted((r.record_type or "", r.payload or b"", r.damage) for r in found) == sorted(
            [("response", b"hello", None)] * 3 + [("warcinfo", b"key: value", None), ("", b"no type", None), ("revisit", b"", None)]
        )
        assert {r.record_id for r in found} == {None, foreign.decode()} and {r.page_id for r in found} == {None}
        assert [r.payload_digest for r in found if r.record_type == "revisit"] == [hashlib.sha1(block).hexdigest()]


def test_pages_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    largest = {}
    for page_id, payload in pages.items():
        largest[payload] = max(page_id, largest.get(payload, page_id))
    rows = archived_pages(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = pages[r.page_id]
        again = len(payload) >= 1000 and largest[payload] != r.page_id
        assert tuple(r)[1:] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", largest[payload] if again else None)
