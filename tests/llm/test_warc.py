"""Archives give back every page, however they were compressed."""

import gzip
import hashlib
import json
import os

import pytest

from carelens.llm import warc
from carelens.llm.jobs import page_archives
from carelens.llm.storage import open_file

SCHEMA = "page_id long, url string, html string"


def expected(rows):
    data = {i: (text or "").encode() for i, _, text in rows}
    first = {}
    for i, payload in data.items():
        if len(payload) >= 1000:
            first[payload] = max(i, first.get(payload, i))
    return sorted((i, len(p), hashlib.sha1(p).hexdigest(), "response" if first.get(p, i) == i else "revisit", first[p] if first.get(p, i) != i else None)
                  for i, p in data.items())


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_archives_of_a_table(spark, data_root, table):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{table}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, page_archives(spark, f"{data_root}/{table}").collect())) == expected(rows)


def test_copies_odd_pages_and_several_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5000)
    long = "é\r\n\r\nWARC/1.0\r\n" * 80
    rows = [(i, f"http://h/{i}\n x", long if i % 3 == 0 else "short") for i in range(40)]
    rows += [(50, None, None), (51, "http://h/", ""), (52, "u", "x" * 999), (53, "u", "x" * 999), (54, "u", "y" * 1000), (55, "u", "y" * 1000)]
    pages = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, warc.archive_and_read(pages).collect())) == expected(rows)
    repeated = warc.archive_and_read(pages.filter("page_id = 55").union(pages.filter("page_id = 55"))).collect()
    assert [r.record_type for r in repeated] == ["response"] * 2
    nameless = warc.archive_and_read(spark.createDataFrame([(None, None, long)], SCHEMA)).collect()
    assert [tuple(r)[:2] for r in nameless] == [(None, len(long.encode()))]
    assert warc.archive_and_read(pages.limit(0)).count() == 0


def test_normalised_members_stand_alone(scratch):
    whole, target = os.path.join(scratch, "a.warc.gz"), os.path.join(scratch, "b.warc.gz")
    records = [warc.record(i, "http://h/", os.urandom(i * 40_000), "-", None, "2024-01-01T00:00:00Z") for i in range(5)]
    with open(whole, "wb") as out:
        out.write(gzip.compress(b"".join(records[:3])) + gzip.compress(b"".join(records[3:])))
    assert warc.normalise(whole, target) == 5
    assert gzip.decompress(open(target, "rb").read()) == b"".join(records)
    with pytest.raises(ValueError, match="damaged"), open_file(target) as archive:
        warc.read_record(archive, json.loads(open(f"{target}.index").readline()))
    with open(whole, "wb") as out:
        out.write(gzip.compress(records[1][:-9]))
    with pytest.raises(ValueError, match="ends within a record"):
        warc.normalise(whole, target)
