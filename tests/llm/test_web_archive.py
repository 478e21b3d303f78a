"""Archives: what is read back equals what was written."""

import hashlib

import pytest

from returnlens.llm import web_archive
from returnlens.llm.web_archive import describe_archives, read_archive, record, write_archives


@pytest.mark.parametrize("small", [False, True])
def test_round_trip(spark, tmp_path, monkeypatch, small):
    """Small limits stand for many pages: several archives in a partition, and payloads of which none counts as common."""
    monkeypatch.setattr(web_archive, "COMMON_SHARE", 0.9 if small else 0.001)
    pages = [(k, f"http://a.example/{k}", f"<p>page {k % 7}</p>" * (k % 40)) for k in range(300)]
    pages += [(900, None, None), (901, "http://b.example/\r\nX: 1 é", ""), (902, "u", "é\r\n\r\n" * 60), (903, "u", "é\r\n\r\n" * 60),
              (904, "u", "x" * 3_000_000), (None, "u", "x" * 3_000_000), (905, "u", "y" * 99), (906, "u", "y" * 99)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), f"file://{tmp_path}/warc",
                   2 if small else 64)
    smallest = {}
    for page, _, html in pages:
        if page is not None and len((html or "").encode()) >= 100:
            smallest[html] = min(page, smallest.get(html, page))
    expected = set()
    for page, _, html in pages:
        raw, first = (html or "").encode(), smallest.get(html, page)
        revisit = page is not None and first != page
        expected.add((page, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    found = [tuple(r) for r in describe_archives(spark, f"file://{tmp_path}/warc").collect()]
    assert len(found) == len(pages) and set(found) == expected
    assert len([p for p in (tmp_path / "warc").iterdir() if p.name.startswith("part-") and p.stat().st_size]) > small
    file = next(p for p in (tmp_path / "warc").iterdir() if p.name.startswith("part-") and p.stat().st_size)
    assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in read_archive(file.read_bytes()))


def test_url_cannot_add_fields():
    assert b"\r\nX: 1" not in record(1, "http://x/\r\nX: 1", b"", "0", None)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert describe_archives(spark, f"file://{tmp_path}/none").count() == 0
