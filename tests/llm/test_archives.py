import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from kpiforge.llm.archives import SKIPPABLE, compress, mark_revisits, read_archives, read_records, record, write_archives

SCHEMA = "page_id long, url string, html string, payload string, digest string, last string"


@pytest.fixture
def archived(spark, tmp_path):
    def run(pages):
        df = spark.createDataFrame([(*p, "x", "y", "z") for p in pages], SCHEMA)
        folder = f"file://{tmp_path}/archives"
        assert write_archives(mark_revisits(df), folder, "2026-01-01T00:00:00Z") == sum(p[0] is not None for p in pages)
        return {r["page_id"]: r for r in read_archives(spark, folder).collect()}

    return run


def test_round_trip(archived):
    """Nulls, empty pages, equal payloads, unusual addresses and a page larger than a dictionary's samples."""
    pages = [(i, f"http://example.com/{i}", f"<p>Page {i}</p>" * 50) for i in range(400)]
    pages += [(500, None, None), (501, "a b\r\nX: y", ""), (502, "http://ü.example/", "é" * 3_000_000), (-7, "u", "<p>ü</p>"), (None, "u", "lost")]
    pages += [(i, "http://example.com/copy", "<p>copied</p>") for i in range(600, 700)]
    found = archived(pages)
    assert len(found) == len(pages) - 1
    last = {}
    for i, _, html in pages:
        if i is not None:
            last[html or ""] = max(i, last.get(html or "", i))
    for i, _, html in pages:
        if i is None:
            continue
        payload, row = (html or "").encode(), found[i]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[html or ""] == i:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", last[html or ""], None)


def test_archive_layout():
    """The dictionary leads in a skippable frame, and every record is a frame that can be read alone with it."""
    records = [record(i, "http://example.com/", f"<div class='entry'>text {i}</div>".encode() * 9, None, "2026-01-01T00:00:00Z") for i in range(500)]
    archive = compress(records)
    magic, size = struct.unpack_from("<II", archive)
    assert magic == SKIPPABLE
    trained = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    first = zstandard.ZstdDecompressor(dict_data=trained).decompressobj().decompress(archive[8 + size :])
    assert first == records[0]
    assert len(archive) - size < 0.7 * sum(len(zstandard.compress(r)) for r in records)
    assert len(list(read_records(archive))) == 500
    assert list(read_records(compress([]))) == []


def test_no_pages(archived):
    assert archived([]) == {}


def test_writing_again_leaves_no_page_twice(spark, tmp_path, monkeypatch):
    """A second attempt over the same pages in another order, which needs fewer archives, replaces the first."""
    folder, pages = f"file://{tmp_path}/archives", [(i, "u", f"<p>{i}</p>" * 40, "x", "y", "z") for i in range(60)]
    for rows in (pages, pages[::-1]):
        monkeypatch.setattr("kpiforge.llm.archives.ARCHIVE_BYTES", 2_000 if rows is pages else 10**6)
        assert write_archives(mark_revisits(spark.createDataFrame(rows, SCHEMA)), folder, "2026-01-01T00:00:00Z") == 60
        assert sorted(r["page_id"] for r in read_archives(spark, folder).collect()) == list(range(60))
