"""Plain-text (P2) PGM ingest, entirely in Spark SQL built-ins.

A file parses when, after removing ``#`` comments (to the next LF or CR),
its tokens (split at space, tab, LF, CR, vertical tab and form feed) are
``P2``, width ≥ 1, height ≥ 1, maxval 255 as decimal integers, then exactly
width·height decimal samples in 0..255.  Samples become one byte each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import schema

_COMMENT = "#[^\\n\\r]*"
_SEPARATORS = "[ \\t\\n\\r\\x0B\\f]+"
_DECIMAL = "^[0-9]+$"


def _tokens(text: Column) -> Column:
    cleaned = F.regexp_replace(text, _COMMENT, "")
    return F.filter(F.split(cleaned, _SEPARATORS), lambda t: t != F.lit(""))


def parse_pgm(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add height, width, data (grey bytes) and reason (null when it parsed)."""
    toks = F.col("_toks")
    n = F.size(toks)
    head = [F.element_at(toks, i) for i in (2, 3, 4)]
    nums = [F.when(t.rlike(_DECIMAL), t.try_cast("bigint")) for t in head]
    width, height, maxval = nums
    n_samples = F.greatest(n - 4, F.lit(0))
    samples = F.slice(toks, 5, n_samples)
    samples_ok = F.forall(samples, lambda s: s.rlike(_DECIMAL)
                          & F.coalesce(s.try_cast("int") <= 255, F.lit(False)))
    reason = (F.when(F.col(text_col).isNull(), "null text")
              .when(n == 0, "empty")
              .when(F.element_at(toks, 1) != "P2", "bad magic")
              .when(n < 4, "truncated header")
              .when(width.isNull() | height.isNull() | maxval.isNull(), "bad header")
              .when((width < 1) | (height < 1), "empty image")
              .when(maxval != 255, "maxval is not 255")
              .when(F.try_multiply(width, height).isNull()
                    | (F.try_multiply(width, height) != (n - 4)), "wrong number of samples")
              .when(~samples_ok, "sample out of range"))
    data = F.unhex(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s.cast("int")), 2, "0")), ""))
    parsed = texts.withColumn("_toks", F.when(F.col(text_col).isNotNull(), _tokens(F.col(text_col)))
                              .otherwise(F.array().cast("array<string>")))
    parsed = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return parsed.select(*[c for c in texts.columns if c != text_col],
                         F.when(ok, height.cast("int")).alias("height"),
                         F.when(ok, width.cast("int")).alias("width"),
                         F.when(ok, data).alias("data"), "reason")


def pgm_images(texts: DataFrame) -> DataFrame:
    """(path, height, width, data) of every distinct path whose text parses."""
    texts = schema.check_schema(texts, schema.PGM_TEXTS, "pgm_texts").dropDuplicates(["path"])
    return parse_pgm(texts).where(F.col("reason").isNull()).select("path", "height", "width", "data")


def pgm_ingest(texts: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Write parsed grey images keyed by path; files that do not parse go to quarantine."""
    texts = schema.check_schema(texts, schema.PGM_TEXTS, "pgm_texts").dropDuplicates(["path"])
    parsed = parse_pgm(texts)
    parsed.where(F.col("reason").isNull()).select("path", "height", "width", "data") \
        .write.mode("errorifexists").parquet(output)
    parsed.where(F.col("reason").isNotNull()).select("path", "reason") \
        .write.mode("errorifexists").parquet(quarantine or output + "_quarantine")


def read_pgm(spark, path: str) -> DataFrame:
    """Plain PGM files under ``path`` read whole as text, then parsed: path, height, width, data."""
    texts = (spark.read.option("wholetext", "true").text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
    return parse_pgm(texts).where(F.col("reason").isNull()).select("path", "height", "width", "data")
