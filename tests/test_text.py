"""Tokens, word counts, top words, first lines and the running word count stream."""

import os

import pytest

from tessera import schema
from tessera.operators import words
from tessera.plans import text_jobs
from tessera.sources.text import head_of_file
from tessera.streaming import jobs as streams


def _lines(spark, rows):
    return spark.createDataFrame(rows, schema.TEXT_LINES)


def test_literal_tokens(spark):
    rows = [("p", 1, "red  Red\tred"), ("p", 2, "red, a\x0bb"), ("p", 3, ""), ("p", 4, None),
            ("p", 5, "   x　y \f z\r"), ("p", 1, "red  Red\tred")]
    counts = {r.word: r["count"] for r in words.word_count(_lines(spark, rows)).collect()}
    assert counts == {"red": 2, "Red": 1, "red,": 1, "a\x0bb": 1, " x　y": 1, "z": 1}
    toks = sorted((r.line_no, r.position, r.token) for r in words.tokenize(_lines(spark, rows)).collect())
    assert toks[:3] == [(1, 0, "red"), (1, 1, "Red"), (1, 2, "red")]
    assert (5, 0, " x　y") in toks and (5, 1, "z") in toks


def test_composed_and_decomposed_forms_differ(spark):
    rows = [("p", 1, "café café café")]
    counts = {r.word: r["count"] for r in words.word_count(_lines(spark, rows)).collect()}
    assert counts == {"café": 2, "café": 1}


def test_top_words_ties_by_bytes(spark):
    rows = [("p", 1, "b a c b a é Z")]
    top = [(r.rank, r.word, r["count"]) for r in
           words.top_words(words.word_count(_lines(spark, rows)), 4).collect()]
    assert top == [(1, "a", 2), (2, "b", 2), (3, "Z", 1), (4, "c", 1)]


def test_word_count_job_writes_ordered_lines(spark, tmp_out):
    rows = [("p", 1, "b a é a"), ("q", 1, "Z")]
    out = tmp_out + "/wc"
    text_jobs.run_word_count_job(_lines(spark, rows), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["Z\t1", "a\t2", "b\t1", "é\t1"]
    with pytest.raises(Exception):
        text_jobs.run_word_count_job(_lines(spark, rows), out)


def test_head_of_file_skips_copies(spark):
    rows = [("f", i, f"line {i}") for i in range(1, 30)] + [("f", i, f"line {i}") for i in range(1, 12)] * 3
    rows += [("f", 0, None), ("g", 1, "other")]
    got = [(r.line_no, r.value) for r in head_of_file(_lines(spark, rows), "f", 5).collect()]
    assert got == [(0, None), (1, "line 1"), (2, "line 2"), (3, "line 3"), (4, "line 4")]
    assert head_of_file(_lines(spark, rows), "missing", 5).count() == 0


def test_approx_distinct_words_within_five_percent(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet"))
    exact = words.word_count(lines).count()
    est = words.approx_distinct_words(lines).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_word_count_stream_survives_restart(spark, tmp_out, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet"))
    parts = lines.randomSplit([0.3, 0.3, 0.4], seed=5)
    src, ckpt = tmp_out + "/src", tmp_out + "/ckpt"
    parts[0].coalesce(1).write.mode("append").parquet(src)
    parts[1].coalesce(1).write.mode("append").parquet(src)
    q = streams.start_word_count_stream(spark, src, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    earlier = streams.read_word_counts(spark, ckpt)
    counted = parts[0].union(parts[1])
    assert {tuple(r) for r in earlier.collect()} == {tuple(r) for r in words.word_count(counted).collect()}
    # Stopped; more files land, one repeating rows already counted, then the query resumes.
    parts[2].coalesce(1).write.mode("append").parquet(src)
    parts[0].limit(200).coalesce(1).write.mode("append").parquet(src)
    q = streams.start_word_count_stream(spark, src, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.word: r["count"] for r in streams.read_word_counts(spark, ckpt).collect()}
    expected = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == expected
    # A third start with nothing new changes nothing.
    q = streams.start_word_count_stream(spark, src, ckpt)
    q.awaitTermination()
    assert {r.word: r["count"] for r in streams.read_word_counts(spark, ckpt).collect()} == expected


def test_head_lines_of_raw_files_in_file_order(spark, tmp_path):
    from tessera.sources.text import head_lines, read_text_lines

    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join(f"line {i}" for i in range(1, 2001)) + "\n")
    got = [r.value for r in head_lines(spark, str(folder / "a.txt"), 5).collect()]
    assert got == ["line 1", "line 2", "line 3", "line 4", "line 5"]
    lines = read_text_lines(spark, str(folder))
    assert lines.count() == 2000 and lines.columns == ["path", "value"]
