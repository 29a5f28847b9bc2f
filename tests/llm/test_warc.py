"""Archives written and read back, on made-up pages with copies, nulls and repeated ids."""

import gzip
import random
from datetime import datetime

import pytest

from tributary.llm import warc
from tributary.session import new_work_dir

SCHEMA = "page_id long, url string, html string, digest string, n int, revisit string"
PAGES = [
    (4, "http://a.example/x", "<p>one</p>"),
    (2, "http://a.example/y z", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (None, "http://a.example/q", "<p>one</p>"),
    (5, "http://b.example/\r\nWARC-Type: x", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"),
    (6, "http://b.example/é", "\xe9\x00 \x85\U0001d11e"),
    (7, "http://b.example/", None),
    (8, "http://b.example/", ""),
    (1, "http://c.example/", "<p>again</p>"),
    (1, "http://c.example/", "<p>again</p>"),
    (1, "http://c.example/2", "<p>again</p>"),
    (None, None, None),
    (3, "http://c.example/long", "x" * 3_000_000),
]


def archive(spark, pages, **options):
    records = warc.resolve_revisits(spark, pages, **options)
    return warc.write_archives(spark, records, new_work_dir(spark, "warc-test"), datetime(2026, 1, 1))


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "d", 1, "r") for p in PAGES], SCHEMA)


def test_round_trip(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    rows = warc.read_archives(archive(spark, pages), html=True).collect()
    got = sorted((str(r["page_id"]), r["record_type"], str(r["refers_to"]), r["payload_bytes"]) for r in rows)
    long, again, one = 3_000_000, len("<p>again</p>"), len("<p>one</p>")
    assert got == sorted(
        [("2", "response", "None", one), ("4", "revisit", "2", one), ("9", "revisit", "2", one), ("None", "revisit", "2", one)]
        + [("5", "response", "None", 35), ("6", "response", "None", 12), ("7", "response", "None", 0), ("8", "revisit", "7", 0), ("None", "revisit", "7", 0)]
        + [("1", "response", "None", again), ("1", "revisit", "1", again), ("1", "revisit", "1", again), ("3", "response", "None", long)]
    )
    assert {r["html"] for r in rows if r["record_type"] == "response"} == {html or "" for _, _, html in PAGES}
    assert all(r["html"] is None for r in rows if r["record_type"] == "revisit")


def test_small_payloads_stay_responses(spark, pages):
    kinds = {(r["page_id"], r["record_type"]) for r in warc.read_archives(archive(spark, pages, least_bytes=11)).collect()}
    assert {(2, "response"), (4, "response"), (7, "response"), (8, "response"), (1, "revisit")} <= kinds


def test_large_groups_equal_brute_force(spark):
    rng = random.Random(1)
    # A third of the pages share one payload.
    rows = [(i, "u", "hot" if rng.random() < 0.3 else f"text {rng.randrange(1500)}") for i in rng.sample(range(10_000), 3000)]
    first = {}
    for page_id, _, html in rows:
        first[html] = min(page_id, first.get(html, page_id))
    expected = {(i, None if first[html] == i else first[html]) for i, _, html in rows}
    got = warc.read_archives(archive(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    assert len(got) == len(rows) and {(r["page_id"], r["refers_to"]) for r in got} == expected


def test_empty_table(spark, pages):
    assert warc.read_archives(archive(spark, pages.where("false"))).count() == 0


def test_records_are_members_with_standard_headers(spark, pages):
    path = archive(spark, pages.where("page_id = 6").coalesce(1)).first()["path"]
    with open(path.removeprefix("file://"), "rb") as file:
        head, _, block = gzip.decompress(file.read()).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and fields["WARC-Date"] == "2026-01-01T00:00:00Z"
    assert fields["WARC-Target-URI"] == "http://b.example/%C3%A9" and int(fields["Content-Length"]) == len(block) - 4
