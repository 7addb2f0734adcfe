"""The image table: batch build and merge by path, and the continuous ingest stream."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tessera import schema
from tessera.plans import image_table, tables
from tessera.sources import files as landing
from tessera.streaming import jobs as streams

from pngs import png


def _decode_all(spark, files, tmp):
    out = tmp + "/ref"
    landing.decode_image_files(files, out)
    return {r.path: (r.modification_time, r.data) for r in spark.read.parquet(out).collect()}


def test_upsert_equals_decode_of_all_rows(spark, sf001, tmp_out):
    files = spark.read.parquet(os.path.join(sf001, "image_files.parquet"))
    got = image_table.build_and_merge(files, tmp_out + "/table", tables.UPSERT_CUTOFF)
    rows = {r.path: (r.modification_time, r.data) for r in got.collect()}
    assert rows == _decode_all(spark, files, tmp_out)


def test_late_older_version_does_not_replace_newer(spark, tmp_out):
    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    t1 = t0 + datetime.timedelta(hours=1)
    good = png(1, 1, 2, bytes([1, 2, 3]))
    table = tmp_out + "/table"
    newest_bad = spark.createDataFrame([("file:///x.png", t1, 3, b"bad")], schema.BINARY_FILES)
    older_good = spark.createDataFrame([("file:///x.png", t0, len(good), good)], schema.BINARY_FILES)
    image_table.upsert_image_files(newest_bad, table)
    image_table.upsert_image_files(older_good, table)
    image_table.upsert_image_files(older_good, table)
    assert image_table.read_image_table(spark, table).count() == 0
    assert [r.path for r in image_table.read_quarantine(spark, table).collect()] == ["file:///x.png"]


def test_ingest_stream_restart(spark, sf001, tmp_out):
    files = spark.read.parquet(os.path.join(sf001, "image_files.parquet"))
    src, table, ckpt = tmp_out + "/src", tmp_out + "/table", tmp_out + "/ckpt"
    late = files.where(F.col("modification_time") >= F.lit("2026-07-01").cast("timestamp"))
    early = files.where(F.col("modification_time") < F.lit("2026-07-01").cast("timestamp"))
    # Newer rows arrive first; older ones arrive later and must not win.
    late.coalesce(1).write.mode("append").parquet(src)
    q = streams.start_image_ingest_stream(spark, src, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    early.coalesce(1).write.mode("append").parquet(src)
    late.limit(3).coalesce(1).write.mode("append").parquet(src)
    q = streams.start_image_ingest_stream(spark, src, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.path: (r.modification_time, r.data) for r in image_table.read_image_table(spark, table).collect()}
    assert got == _decode_all(spark, files, tmp_out)


def test_compaction_keeps_the_table(spark, sf001, tmp_out):
    files = spark.read.parquet(os.path.join(sf001, "image_files.parquet"))
    table = tmp_out + "/table"
    image_table.build_and_merge(files, table, tables.UPSERT_CUTOFF)
    image_table.upsert_image_files(files, table)
    before = sorted((r.path, r.data) for r in image_table.read_image_table(spark, table).collect())
    image_table.compact(spark, table)
    after = sorted((r.path, r.data) for r in image_table.read_image_table(spark, table).collect())
    assert before == after
    assert image_table.read_log(spark, table).count() == files.select("path").distinct().count()


def test_compaction_keeps_what_arrives_and_survives_failure(spark, tmp_out, monkeypatch):
    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    table = tmp_out + "/a table"

    def load(name, hours, value):
        content = png(1, 1, 2, bytes([value] * 3)) if value else b"bad"
        row = (f"file:///{name}", t0 + datetime.timedelta(hours=hours), len(content), content)
        image_table.upsert_image_files(spark.createDataFrame([row], schema.BINARY_FILES), table)

    def log():
        return sorted((r.path, r.modification_time.hour, r.data and r.data[0]) for r in image_table.read_log(spark, table).collect())

    load("a", 1, 10), load("a", 3, 0), load("b", 1, 20)
    first = log()
    publish = image_table.manifest.publish

    def fail(*args):
        raise OSError("made up for the test")

    monkeypatch.setattr(image_table.manifest, "publish", fail)
    with pytest.raises(OSError):
        image_table.compact(spark, table)
    assert log() == first and len(first) == 3

    def late(*args):
        load("b", 2, 21)  # arrives after compaction has read the log
        publish(*args)

    monkeypatch.setattr(image_table.manifest, "publish", late)
    image_table.compact(spark, table)
    assert len(log()) == 3 and len(image_table.replaced_files(spark, table)) == 3
    monkeypatch.setattr(image_table.manifest, "publish", publish)
    load("a", 2, 11)  # older than the undecodable version: must not bring the path back
    for _ in range(2):
        image_table.compact(spark, table)
        assert [(path, value) for path, _, value in log()] == [("file:///a", None), ("file:///b", 21)]
    assert [r.path for r in image_table.read_image_table(spark, table).collect()] == ["file:///b"]
