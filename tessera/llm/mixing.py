"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis sampling): in the order of these keys, any prefix of a
source is a sample in which better documents are likelier.  A source's budget
first buys complete epochs; the rest is filled in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 4000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources take the
    ``weights`` in turn, by code point with null last, and divide ``share`` times the
    total size by weight; none gets more than ``epochs`` times its own size, and what
    is cut off is shared again among the others.  In the order of limit per weight, the
    sources at their limit come first, so running sums give the level at which the rest
    stand.  This works on one row per source, not on documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    listed = sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0.0)
    filled = (listed.withColumn("limit", F.col("source_size") * float(epochs))
              .withColumn("level", (F.sum("source_size").over(everything) * float(share)
                                    - F.coalesce(F.sum("limit").over(before), zero))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero)))
              .withColumn("open", F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")))
              .withColumn("open", F.max("open").over(everything)))
    return filled.select("source", "source_size",
                         F.least("limit", F.coalesce(F.col("open") * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", size_col: str = "words", source_col: str = "source",
                quality_col: str | None = None, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: ``id``, ``source``, ``size`` (from ``size_col``, such as the number of words), ``source_size``,
    ``target`` (the source's), ``taken`` (how much of it the mix takes, repeats counted) and
    ``copies`` (the same in whole documents, for uses that cannot cut one).  The last
    document of a source is taken in part, so a source's taken sizes meet its target.
    ``quality_col`` names a positive weight; null and NaN count as 1, and values of 0
    or less put a document last.  Null and negative sizes count as 0, and
    rows of size 0 are never taken; a null source is a
    source.  The same rows and seed give the same mix on any cluster.  Rows that share an
    id are ordered by their size.  An empty table gives no rows.

    A source is cut into blocks of about ``BLOCK_ROWS`` documents by key; blocks are summed
    first, so no task orders a whole source.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    quality = F.col(quality_col).cast("double") if quality_col else F.lit(1.0)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        F.greatest(F.nanvl(F.coalesce(quality, F.lit(1.0)), F.lit(1.0)), F.lit(1e-6)).alias("quality"),
    ).checkpoint()
    summary = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"),
                                         F.avg("quality").alias("mean"))
    plan = (source_targets(summary.select("source", "source_size"), weights, share, epochs)
            .withColumnRenamed("source", "name").withColumn("same", F.struct("name")))
    plan = plan.join(summary.select(F.struct(F.col("source").alias("name")).alias("same"), "n", "mean"), "same")
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 1) / float(1 << 52)
    known = (rows.withColumn("same", F.struct(F.col("source").alias("name")))
             .join(plan.drop("name"), "same")
             .withColumn("key", -F.log(uniform) * F.col("mean") / F.col("quality"))
             .withColumn("block", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n") / BLOCK_ROWS)))
             # else the windows below would keep the join's partitions, a whole source in each
             .repartition("same", "block"))
    blocks = known.groupBy("same", "block").agg(F.sum("size").alias("block_size"))
    ahead = Window.partitionBy("same").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("same", "block", F.coalesce(F.sum("block_size").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("same", "block").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("full") * F.col("source_size") - F.col("before")
    part = F.greatest(F.lit(0.0), F.least(F.col("size").cast("double"), rest))
    return (known.join(blocks, ["same", "block"])
            .withColumn("full", full)
            .withColumn("before", F.col("ahead") + F.sum("size").over(inside) - F.col("size"))
            .withColumn("taken", (F.col("size") * F.col("full") + F.round(part)).cast("long"))
            .select("id", "source", "size", "source_size", "target", "taken",
                    F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(F.lit(0))
                    .cast("int").alias("copies")))
