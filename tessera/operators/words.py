"""Tokens and word counts over text lines, all in Spark SQL built-ins.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed.  Vertical tab, no-break space, ideographic
space and every other character belong to tokens; case, punctuation and
Unicode form are kept, so 'Red' and 'red' are different words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.text import distinct_lines

# Token characters: anything but space, tab, LF, CR and form feed.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def tokens(value: Column | str) -> Column:
    """Array of the tokens of a line, in order (empty for null or blank lines)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token occurrence of the distinct lines: path, line_no, position, token."""
    return distinct_lines(lines).select(
        "path", "line_no", F.posexplode(tokens("value")).alias("position", "token")).select(
        "path", "line_no", F.col("position").cast("int").alias("position"), "token")


def word_count(lines: DataFrame) -> DataFrame:
    """(word, count) over the distinct lines; the count is partial per task before the shuffle."""
    words = distinct_lines(lines).select(F.explode(tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def text_index(lines: DataFrame) -> DataFrame:
    """(word, path, count, files, weight): how often each file holds a word, and how much it marks the file.

    ``files`` is the number of files with the word, and ``weight`` is count · ln(all files / files),
    where files without any word count too.  Words that every file holds weigh 0.
    """
    total = lines.agg(F.count_distinct("path")).first()[0]
    counts = (distinct_lines(lines).select("path", F.explode(tokens("value")).alias("word"))
              .groupBy("word", "path").agg(F.count(F.lit(1)).alias("count")))
    # reading ``count`` keeps both uses of the counts alike, so Spark splits and shuffles the lines once
    spread = counts.groupBy("word").agg(F.count_if(F.col("count") > 0).alias("files"))
    return counts.join(spread, "word").select(
        "word", "path", "count", "files", (F.col("count") * F.log(F.lit(float(total)) / F.col("files"))).alias("weight"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by UTF-8 byte order: rank, word, count.

    The sort-and-limit keeps only k rows per task before merging, so only
    k rows per task cross the network.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of the number of distinct tokens (HyperLogLog++).

    Sketches merge across tasks, so no token is shuffled.  Repeated lines do
    not change distinct tokens, so lines are not de-duplicated here.
    """
    words = lines.select(F.explode(tokens("value")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
