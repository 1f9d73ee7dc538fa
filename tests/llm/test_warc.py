import base64
import gzip
import hashlib
import os

from kiezmarkt.llm.warc import merged_ranges, read_records, write_archives

PAGES = "page_id long, url string, html string, offset int"


def test_pages_come_back(spark, scratch):
    same, html = "<p>same</p>", "<p>\r\n\r\nWARC/1.1 é漢</p>"
    pages = [(5, "http://a/ü b?x=1&y", html, 1), (9, None, same, 1), (3, "http://c", same, 1), (7, "u", same, 1),
             (1, "u", None, 1), (2, "u\r\nX: y", "", 1), (4, "u", "x" * 300_000, 1), (None, "n", "only", 1)]
    index = write_archives(spark.createDataFrame(pages, PAGES).repartition(3), scratch)
    rows = {r.page_id: r for r in read_records(index, scratch).collect()}
    assert len(rows) == len(pages)
    for key, url, text, _ in pages:
        payload = (text or "").encode()
        assert rows[key].payload_bytes == len(payload) and rows[key].url == url
        assert rows[key].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if rows[key].record_type == "response":
            assert rows[key].payload == payload
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {9: 3, 7: 3, 2: 1}
    for name in os.listdir(scratch):  # each archive is a sequence of gzip members holding whole records
        with gzip.open(os.path.join(scratch, name)) as archive:
            assert archive.read().startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_selection_and_small_payloads(spark, scratch):
    pages = spark.createDataFrame([(i, "u", "ab" if i % 2 else "abcdef", 1) for i in range(50)], PAGES)
    index = write_archives(pages, scratch, min_revisit_bytes=3)
    chosen = read_records(index.filter("page_id in (7, 30)"), scratch).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in chosen} == {(7, "response", None), (30, "revisit", 0)}
    assert read_records(index.filter("page_id < 0"), scratch).count() == 0
    assert write_archives(pages.limit(0), scratch).count() == 0


def test_neighbours_share_a_request():
    places = [{"file": f, "offset": o, "length": n} for f, o, n in
              [("a", 0, 10), ("a", 10, 10), ("a", 900_000, 10), ("b", 900_010, 9_000_000), ("b", 9_900_010, 10)]]
    assert [len(run) for run in merged_ranges(places)] == [2, 1, 1, 1]
