"""Exact duplicates: equal texts apart from white space, found with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
_LAST_ID = (1 << 63) - 1
_STEP = str(10 ** 20)


def without_space(text: Column) -> Column:
    """The text with space, tab, LF, VT, FF and CR deleted; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _precedence(text: Column, id_: Column) -> Column:
    """One number that is largest for the longest text, then for the smallest id.

    A decimal, because Spark can aggregate it in place, without sorting the texts.
    """
    length = F.length(F.coalesce(text, F.lit(""))).cast("decimal(10,0)")
    return length * F.lit(_STEP).cast("decimal(21,0)") + (F.lit(_LAST_ID).cast("decimal(20,0)") - id_)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find groups of documents whose texts are equal apart from white space.

    Rows are grouped by the 128-bit hash of the text without white space and, within
    a hash, by that text itself: the comparison of grouping keys is a comparison of
    bytes, so a hash collision cannot join different texts.  Copies collapse within
    each task before the shuffle, so the size of a group does not matter.  Of a group
    the row with the longest original text stays, then the smallest id.

    Returns one row per input row: ``id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null texts count as empty, and empty texts are one group.  Rows
    that share an id and a text stand or fall together; rows without an id are left
    out.  An empty table gives no rows.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.where(id_.isNotNull()).select(
        id_.alias("id"), without_space(text).alias("body"),
        _precedence(text, id_.cast("decimal(20,0)")).alias("precedence"))
    hashed = rows.select("id", F.unhex(F.md5("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    groups = (rows.groupBy(F.unhex(F.md5("body")).alias("hash"), "body")
              .agg(F.count("*").alias("group_size"), F.max("precedence").alias("best"))
              .select("hash", F.sha2("body", 256).alias("text_sha256"), "group_size",
                      (F.lit(_LAST_ID).cast("decimal(20,0)") - F.col("best") % F.lit(_STEP).cast("decimal(21,0)"))
                      .cast("long").alias("keep_id")))
    return (hashed.join(groups, ["hash", "text_sha256"])
            .select("id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"))
