"""Text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_kv_text(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists",
                  order: bool = True) -> None:
    """Write unquoted ``key<TAB>value`` lines, in key order across the output files.

    Ordering is a range-partitioned sort, so part files are in key order and
    each is sorted.  Not CSV: nothing is quoted or escaped.
    """
    out = df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
                    .alias("value"), F.col(key).alias("_k"))
    if order:
        out = out.orderBy("_k")
    out.select("value").write.mode(mode).text(path)
