from __future__ import annotations

import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import warc


def archived(spark, rows, folder, chunk_bytes=warc.CHUNK_BYTES):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(warc.plan_records(pages), folder)
    return warc.read_archives(spark, folder, chunk_bytes)


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 64])
def test_payloads_come_back_in_chunks(spark, scratch_dir, chunk_bytes):
    long = "WARC/1.1\r\n\r\n<p>ü</p>" * 500
    pages = {1: "short", 2: "short", 3: None, 4: "", 5: long, 6: long, 7: "y" * 99, 8: "y" * 99, 9: "z" * 100, 10: "z" * 100, 11: long}
    urls = {5: None, 6: "http://a/\r\nX: y"}
    table = archived(spark, [(k, urls.get(k, "http://a/"), html, "x") for k, html in pages.items()], f"{scratch_dir}/archive", chunk_bytes)
    table = table.collect()
    for page_id, html in pages.items():
        payload = (html or "").encode()
        first = min(k for k, other in pages.items() if (other or "") == (html or "")) if len(payload) >= 100 else page_id
        rows = sorted((row for row in table if row.record_id == page_id), key=lambda row: row.chunk_no)
        assert (rows[-1].payload_bytes, rows[-1].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert [row.payload_digest for row in rows[:-1]] == [None] * (len(rows) - 1)
        if first == page_id:
            assert {(row.record_type, row.refers_to) for row in rows} == {("response", None)}
            assert b"".join(bytes(row.data) for row in rows) == payload
            assert max(len(row.data) for row in rows) <= chunk_bytes
        else:
            assert [(row.record_type, row.refers_to, bytes(row.data)) for row in rows] == [("revisit", first, b"")]


def test_files_are_gzipped_warc_and_unlisted_ones_are_ignored(spark, scratch_dir):
    folder = f"{scratch_dir}/archive"
    table = archived(spark, [(k, "http://a/", "<p>" + "x" * k, "") for k in range(50)], folder)
    files = glob.glob(f"{folder}/archives/*.warc.gz")
    records = b"".join(gzip.open(f).read() for f in files)
    assert records.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 50
    with open(f"{folder}/archives/lost.warc.gz", "wb") as lost:
        lost.write(b"the start of a file whose task was lost")
    assert table.count() == 50


def test_changed_payload_is_an_error(spark, scratch_dir):
    folder = f"{scratch_dir}/archive"
    table = archived(spark, [(1, "http://a/", "<p>right</p>", "")], folder)
    (file,) = (f for f in glob.glob(f"{folder}/archives/*.warc.gz") if b"right" in gzip.open(f).read())
    changed = gzip.open(file).read().replace(b"right", b"wrong")
    with gzip.open(file, "wb") as out:
        out.write(changed)
    with pytest.raises(Exception, match="stated digest"):
        table.collect()


@pytest.mark.parametrize("shipped", [200_000, 0])
def test_repeated_and_missing_page_ids(spark, monkeypatch, shipped):
    monkeypatch.setattr(warc, "SHIPPED_REVISITS", shipped)
    one, other = "a" * 100, "b" * 100
    rows = [(1, one), (1, one), (1, other), (0, other), (2, one), (2, one), (None, one), (None, "c" * 100), (3, "c" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://a/' url", "7 refers_to")
    planned = [(row.page_id, bytes(row.payload).decode(), row.refers_to) for row in warc.plan_records(pages).collect()]
    refers = [None, None, 0, None, 1, 1, None, None, None]
    assert sorted(map(repr, planned)) == sorted(repr((*row, to)) for row, to in zip(rows, refers))


def test_a_payload_on_most_pages_is_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHIPPED_REVISITS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = spark.range(2000).selectExpr("id page_id", "'http://a/' url", "if(id % 10 < 9, repeat('x', 200), repeat(cast(id as string), 100)) html")
    planned = warc.plan_records(pages.repartition(8)).where("refers_to = 0")
    try:
        sizes = planned.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sizes.sum() == 1799
    assert len(sizes) > 4 and sizes.max() < 600


def test_empty_table(spark, scratch_dir):
    assert archived(spark, [], f"{scratch_dir}/archive").count() == 0
