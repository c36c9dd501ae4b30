import hashlib
import random
import re

import pytest

from gridwatch.llm import warc as W

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: {}\r\n\r\n"


def odd_pages():
    """Pages made up for the test: record marks and whole false records in payloads, copies, and line ends at odd places."""
    draw = random.Random(5)
    copied = "<p>é漢</p>\r\n" * 120
    texts = [None, "", "\r\n", "\r\n\r\n", "\r", "WARC/1.1", "WARC/1.1\r\n", "WARC/1.1\r\n" * 400, copied, copied, copied, "x" * 999, "x" * 999]
    texts += ["a" * 1000, "a" * 1000, FAKE.format(0) * 3, FAKE.format(5) + "x" * 5 + "\r\n\r\n" + FAKE.format(70000), "y" * 30_000]
    for _ in range(150):
        parts = [FAKE.format(draw.choice([0, 3, 50, 900])), "text ", "\r\n\r\n", "WARC/1.1\r\n", "é" * draw.randrange(40), "z" * draw.randrange(900)]
        texts.append("".join(draw.choice(parts) for _ in range(draw.randrange(12))))
    return [(i, draw.choice([None, "http://a.b/c d", "x\r\nWARC-Type: y"]), text) for i, text in enumerate(texts)]


def read_in_order(data: bytes) -> list[tuple[bytes, bytes]]:
    """The records of one file, each found behind the one before."""
    found = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        found.append((header[10:], rest[:size]))
        assert rest[size : size + 4] == b"\r\n\r\n"
        data = rest[size + 4 :]
    return found


@pytest.fixture
def small_splits(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def test_pages_come_back_whatever_they_hold(spark, tmp_path, small_splits):
    rows = odd_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    W.write_pages(pages, f"{tmp_path}/archive")
    payload = {i: (html or "").encode() for i, _, html in rows}
    first = {}
    for i, data in payload.items():
        if len(data) >= 1000:
            first[data] = max(i, first.get(data, i))
    want = []
    for i, data in payload.items():
        other = first.get(data, i)
        kind = ("response", None) if other == i else ("revisit", other)
        want.append((i, data if other == i else None, len(data), hashlib.sha1(data).hexdigest(), *kind))
    for size in (1 << 27, 5000, 700):
        small_splits(size)
        assert sorted(map(tuple, W.read_pages(spark, f"{tmp_path}/archive").collect())) == sorted(want)


def test_records_equal_those_read_one_after_another(spark, tmp_path, small_splits):
    pages = spark.createDataFrame(odd_pages(), "page_id long, url string, html string").repartition(2)
    W.write_pages(pages, f"{tmp_path}/archive")
    want = [r for file in (tmp_path / "archive").glob("part-*") for r in read_in_order(file.read_bytes())]
    small_splits(2000)
    got = [(r.header.encode(), bytes(r.block)) for r in W.read_records(spark, f"{tmp_path}/archive").collect()]
    assert sorted(got) == sorted(want)


def test_damaged_and_empty_archives(spark, tmp_path):
    one = FAKE.format(3) + "abc\r\n\r\n"
    folder = tmp_path / "damaged"
    folder.mkdir()
    (folder / "good").write_bytes((one * 3).encode())
    (folder / "broken").write_bytes((one + "junk" + one).encode())
    (folder / "headless").write_bytes(("junk" + one).encode())
    (folder / "cut").write_bytes(one.encode()[:-5])
    (folder / "empty").write_bytes(b"")
    found = {}
    for r in W.read_records(spark, str(folder)).collect():
        found.setdefault(r.file.rsplit("/", 1)[1], []).append(bytes(r.block))
    assert found == {"good": [b"abc"] * 3, "broken": [b"abc"], "cut": [b"ab"]}
    none = spark.createDataFrame([], "page_id long, url string, html string")
    W.write_pages(none, f"{tmp_path}/none")
    assert W.read_pages(spark, f"{tmp_path}/none").count() == 0
