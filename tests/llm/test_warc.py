import gzip
import hashlib

import pytest

from cleanstar.llm import runs, warc
from cleanstar.sources.tables import fresh_root, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_come_back(spark, data_root, folder):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, f"{data_root}/{folder}", "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    rows = runs.archived_pages(spark, f"{data_root}/{folder}").collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        payload = pages[r.page_id]
        refers_to = first[payload] if len(payload) >= 100 and first[payload] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("response" if refers_to is None else "revisit", refers_to)


def test_odd_pages_and_selected_records(spark):
    long = "é" * 300_000
    rows = [(1, "http://a/\r\nX: y", "x" * 100), (2, None, "x" * 100), (None, "http://b/", "x" * 100), (3, "u", None), (4, "u", ""), (5, "u", long), (5, "u", long), (6, "u", "short"), (7, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_root(spark, "warc-test")
    index = warc.write_archives(spark, pages, folder)
    back = warc.read_records(index, folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in back) == [
        (0, "revisit", 1, 100), (1, "response", 0, 100), (2, "revisit", 1, 100), (3, "response", 0, 0), (4, "response", 0, 0),
        (5, "response", 0, 600_000), (5, "response", 0, 600_000), (6, "response", 0, 5), (7, "response", 0, 5),
    ]
    assert [r.payload.decode() for r in warc.read_records(index.where("page_id = 5"), folder).collect()] == [long] * 2
    empty = fresh_root(spark, "warc-test")
    assert warc.read_records(warc.write_archives(spark, pages.limit(0), empty), empty).count() == 0


def test_archives_are_plain_warc(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "<p>text</p>")], "page_id long, url string, html string")
    warc.write_archives(spark, pages, tmp_path.as_uri())
    (archive,) = (tmp_path / "archives").glob("*.warc.gz")
    text = gzip.decompress(archive.read_bytes()).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert text.endswith("\r\n\r\n<p>text</p>\r\n\r\n")
