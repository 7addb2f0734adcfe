"""Connected components of a distributed graph.

Components are found by repeated contraction.  In each pass every node joins the neighbour (or itself) with the smallest
hashed id, and the edges are rewritten between the nodes that remain.  Hashed
order makes a constant share of the nodes vanish in each pass, chains
included, so the number of passes grows with the logarithm of a component.
Nothing but an emptiness test reaches the driver.  Each pass is written as a table and read
again, which cuts its lineage and gives the planner true sizes; estimates inherited from the
joins of earlier passes would double in length with every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the shared folder named by ``spark.checkpoint.dir``; fail if there is none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        sc.setCheckpointDir(folder)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new table in the shared work folder and read it back."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` holds two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter, and rows with a null end are left out.  Returns one
    row per node: ``id`` and ``component``, the smallest id in its component.
    A graph without edges gives no rows.
    """
    edges = stored(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
                   .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    merged = None
    level = 0
    while not edges.isEmpty():
        order = F.xxhash64(F.col("b"), F.lit(level))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy(F.col("a").alias("id"))
                        .agg(F.min_by("b", order).alias("best"))
                        .select("id", F.when(F.xxhash64("best", F.lit(level)) < F.xxhash64("id", F.lit(level)),
                                             F.col("best")).otherwise(F.col("id")).alias("root")), "joined")
        left = joined.select(F.col("id").alias("a"), F.col("root").alias("x"))
        right = joined.select(F.col("id").alias("b"), F.col("root").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "edges")
        if merged is None:
            merged = joined
        else:
            step = joined.select(F.col("id").alias("root"), F.col("root").alias("next"))
            merged = stored(merged.join(step, "root", "left")
                            .select("id", F.coalesce("next", "root").alias("root")), "merged")
        level += 1
    if merged is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    least = merged.groupBy("root").agg(F.min("id").alias("component"))
    return stored(merged.join(least, "root").select("id", "component"), "components")
