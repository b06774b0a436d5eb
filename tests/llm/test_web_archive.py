"""Pages survive the way through web archives, whatever their payload."""

import gzip
import hashlib

import pytest

from fileintake.llm import web_archive
from fileintake.llm.queries import archive_round_trip

#: Invented pages: nulls, short and long copies, a record inside a payload, one page of several chunks, a missing and a repeated id.
PAGES = [
    (5, "http://a.example/1", "<p>" + "é" * 90), (3, "http://a.example/2", "<p>" + "é" * 90), (9, None, "<p>" + "é" * 90), (1, "u", None), (2, "", ""),
    (11, "u v\r\nX: y", "short"), (12, "u", "short"), (20, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 20), (30, "u", "x中" * 70_000), (31, "u", "x中" * 70_000),
    (None, "u", "<p>" + "é" * 90), (40, "u", "y" * 200), (40, "u", "y" * 200),
]


def by_hand(pages):
    first, out = {}, []
    for page_id, _, html in pages:
        if page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers_to = first.get(html) if len(data) >= 100 and (page_id is None or page_id > first[html]) else None
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if refers_to is None else "revisit", refers_to))
    return sorted(out, key=str)


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*row, 7) for row in PAGES], "page_id long, url string, html string, data int")


def test_round_trip(pages):
    archives = web_archive.write_archives(pages, chunk_bytes=10_000)
    rows = web_archive.read_records(archives).collect()
    assert sorted(map(tuple, rows), key=str) == by_hand(PAGES)
    assert sum(r.records for r in archives.collect()) == len(PAGES)
    assert web_archive.read_records(web_archive.write_archives(pages.limit(0))).count() == 0


def test_payload_in_chunks(pages):
    rows = web_archive.read_chunks(web_archive.write_archives(pages, chunk_bytes=7000), 10_000).where("page_id = 30").orderBy("chunk_no").collect()
    assert b"".join(r.data for r in rows).decode() == "x中" * 70_000
    assert [r.chunk_no for r in rows] == list(range(28)) and [r.last for r in rows] == [False] * 27 + [True]
    assert {len(r.data) for r in rows} == {10_000}


def test_broken_archive_is_an_error(spark, tmp_path):
    """Made-up archives: one that ends within a record, one with a wrong length."""
    head = b"WARC/1.1\r\nWARC-Type: response\r\nX-Payload-Length: 9\r\nWARC-Payload-Digest: sha256:0\r\nContent-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"
    for name, body in (("cut", head % 50 + b"text"), ("long", head % 21 + b"text and more")):
        (tmp_path / name).write_bytes(gzip.compress(body))
        with pytest.raises(Exception, match="ends within|longer than"):
            web_archive.read_records(spark.createDataFrame([(f"file://{tmp_path}/{name}",)], "path string")).collect()


def test_registered_query(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    result = archive_round_trip(spark, folder)
    assert result.dtypes == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"), ("record_type", "string"), ("refers_to", "bigint")]
    assert sorted(map(tuple, result.collect()), key=str) == by_hand(rows)
