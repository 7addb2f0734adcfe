"""Jobs that start from folders: text files, image files, and tables stored as several part files."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import tables, text_jobs
from tessera.sources.files import read_images
from tessera.sources.text import read_text_lines


def test_word_count_of_text_files_counts_repeated_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_text("one two\none two\n\nthree")
    (tmp_path / "in/b.txt").write_text("one two\n")
    text_jobs.run_word_count_job(read_text_lines(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    got = {r.word: r["count"] for r in text_jobs.read_word_counts(spark, str(tmp_path / "out")).collect()}
    assert got == {"one": 3, "two": 3, "three": 1}


def test_streams_read_tables_stored_as_part_files(spark, sf001, tmp_path):
    for name in ("text_lines", "image_files"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    for query in (tables.word_count_stream, tables.ingest_image_files_stream):
        columns = [c for c in query(spark, sf001).columns]
        whole, parts = query(spark, sf001), query(spark, str(tmp_path))
        total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        assert whole.agg(total).first()[0] == parts.agg(total).first()[0] is not None
