"""Word count and search index over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema
from tessera.operators import words
from tessera.sources import sinks


def run_word_count_job(lines: DataFrame, output: str) -> None:
    """Count tokens over the distinct lines and write 'word<TAB>count' lines in word order.

    The count combines per task before the shuffle; the ordered write is a
    range-partitioned sort, so no single task sorts the whole vocabulary.
    Refuses to replace an existing output.  Lines without a ``line_no``, as
    ``read_text_lines`` gives them, all count.
    """
    if "line_no" in lines.columns:
        lines = schema.check_schema(lines, schema.TEXT_LINES, "text lines")
    sinks.write_kv_text(words.word_count(lines), "word", "count", output)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read 'word<TAB>count' lines back as (word, count)."""
    text = spark.read.text(path)
    return text.select(F.substring_index("value", "\t", 1).alias("word"),
                       F.substring_index("value", "\t", -1).cast("bigint").alias("count"))


def run_text_index_job(lines: DataFrame, output: str) -> None:
    """Write the search index of the files, in the order of words and paths; never overwrites.

    Part files hold separate ranges of words, so that reading one word opens only the
    row groups whose range includes it.
    """
    lines = schema.check_schema(lines, schema.TEXT_LINES, "text lines")
    words.text_index(lines).orderBy("word", "path").write.mode("errorifexists").parquet(output)


def look_up(spark: SparkSession, index: str, word: str) -> DataFrame:
    """The files that hold ``word``, those that it marks most first."""
    return spark.read.parquet(index).where(F.col("word") == F.lit(word)).orderBy(F.desc("weight"), "path")
