"""Text sources: lines of plain-text files, and reading the first lines of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``: path, value."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no): rows equal in both are copies, so their values are equal too.

    Comparing whole rows lets Spark hash them, where keeping one value per key would sort.
    Lines without numbers are all kept.
    """
    return lines.select("path", "line_no", "value").distinct() if "line_no" in lines.columns else lines


def head_of_file(lines: DataFrame, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct (line_no, value) rows of one file, in line order.

    The filter on ``path`` reaches the Parquet scan.  Instead of removing
    duplicates over the whole file (a shuffle of all its lines), it takes the
    ``m`` smallest line numbers with a per-task top-m (no full shuffle) and
    grows ``m`` until ``n`` distinct lines are found or the file is exhausted.
    Copies of a row share their line number, so this is exact.
    """
    rows = lines.where(F.col("path") == F.lit(path)).select("line_no", "value")
    m = max(1, 4 * n)
    while True:
        cand = rows.orderBy("line_no").limit(m)
        got = cand.dropDuplicates(["line_no"]).orderBy("line_no").limit(n)
        # One small action per attempt: candidates are at most m rows.
        stats = cand.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("line_no").alias("lines")).first()
        if stats["lines"] >= n or stats["rows"] < m:
            return got
        m *= 4


def head_lines(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the text files under ``path``, in file order.

    Lines are numbered by their position in the file (file, then block start,
    then a per-task sequence), so the order holds across file splits.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value")
    return lines.orderBy("file", "block", "seq").limit(n).select("value")
