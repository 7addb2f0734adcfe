"""Images that resemble each other in colour.

An image's histogram holds the share of its pixels in each of 64 colours, and the
similarity of two images is what their histograms have in common.  Comparing all
images with each other would cost the square of their number, so histograms are kept
in cells around a sample of them, and each image is compared with the cells nearest to it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import arrowio
from tessera.functions.image import image_struct
from tessera.session import work_dir

BINS = 64
# Histograms per cell while there are fewer than MAX_CELLS cells, and cells that each image is compared with.
CELL = 64
VISITS = 16
# Bounds the sample that every task holds: 4096 histograms are 2 MB.
MAX_CELLS = 4096
# Histograms of either side that one comparison of a crowded cell holds.
_BLOCK = 1024
# Histograms compared with all cells at a time: 4 MB for each array with MAX_CELLS cells.
_ASKING = 128


@functools.lru_cache(maxsize=None)
def _histogram_udf():
    @F.arrow_udf("binary")
    def histogram(arr: pa.Array) -> pa.Array:
        out = []
        for _, _, c, px in arrowio.image_rows(arr):
            if px is None or px.size == 0 or c < 3:
                out.append(None)
                continue
            level = px[:, :, :3] >> 6
            colour = level[:, :, 0] * 16 + level[:, :, 1] * 4 + level[:, :, 2]
            out.append((np.bincount(colour.ravel(), minlength=BINS) / colour.size).tobytes())
        return arrowio.binary_array(out)
    return histogram


def colour_histogram(image: Column | str) -> Column:
    """Share of pixels in each of 4×4×4 blue, green and red ranges, as 64 float64 values in a binary."""
    return _histogram_udf()(image_struct(image))


def overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of each histogram (row) of ``left`` with each of ``right``."""
    both = np.zeros((len(left), len(right)))
    for i in range(left.shape[1]):
        both += np.minimum(left[:, i, None], right[:, i])
    return both


def _matrix(histograms: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(h.as_py()) for h in histograms]).reshape(-1, BINS)


def _nearest_cells(batches: Iterator[pa.RecordBatch], centres: np.ndarray, visits: int):
    for batch in batches:
        for at in range(0, batch.num_rows, _ASKING):
            part = batch.slice(at, _ASKING)
            order = np.argsort(-overlap(_matrix(part.column(1)), centres), axis=1, kind="stable")[:, :visits]
            ends = np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]
            cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(order.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), cells], ["id", "histogram", "cells"])


def _compare(group: pa.Table, k: int) -> pa.Table:
    """The ``k`` most similar stored histograms for each one that asks, within one part of a cell."""
    group = group.combine_chunks()
    stored, asking = group.filter(group["stored"]), group.filter(pc.invert(group["stored"]))
    both = overlap(_matrix(asking["histogram"]), _matrix(stored["histogram"]))
    best = np.argsort(-both, axis=1, kind="stable")[:, :k]
    return pa.table({"id": asking["id"].take(pa.array(np.repeat(np.arange(len(best)), best.shape[1]))),
                     "other": stored["id"].take(pa.array(best.ravel())),
                     "similarity": np.take_along_axis(both, best, axis=1).ravel()})


def _first(rows: DataFrame, n: int, key: str, *order) -> DataFrame:
    """The first ``n`` rows per key; Spark applies the limit per task before it shuffles."""
    return (rows.withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
            .where(F.col("_n") <= n).drop("_n"))


def most_similar(histograms: DataFrame, k: int = 10, cell: int = CELL, visits: int = VISITS) -> DataFrame:
    """(path, rank, similar_path, similarity): the ``k`` images most like each one, best first.

    ``histograms`` has the columns ``path``, once each, and ``histogram``; rows without a
    histogram are left out.  Similarities are exact.  The search is not: it compares an image with the
    ``visits`` nearest cells of about ``cell`` histograms each, which is everything in
    a small collection.  Images with the same histogram are compared once, and as matches the first
    ``k + 1`` of them by path stand for all, so any number of copies costs no more.
    """
    if k < 1 or visits <= k:
        raise ValueError("k must be at least 1, and visits larger than k")
    spark = histograms.sparkSession
    folder = work_dir(spark, "similar-images")
    named = histograms.where("histogram is not null").select("path", F.md5("histogram").alias("id"), "histogram")
    named.write.parquet(f"{folder}/images")
    images = spark.read.parquet(f"{folder}/images")
    distinct = images.select("id", "histogram").distinct()

    # every centre is a member of its own cell, so the cells visited hold more than k histograms
    wanted = min(MAX_CELLS, -(-distinct.count() // cell))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(wanted).select("histogram").collect()
    centres = np.array([np.frombuffer(row[0]) for row in sample]).reshape(-1, BINS)
    distinct.mapInArrow(lambda batches: _nearest_cells(batches, centres, visits),
                        "id string, histogram binary, cells array<int>").write.parquet(f"{folder}/cells")
    near = (spark.read.parquet(f"{folder}/cells")
            .select("id", "histogram", F.posexplode("cells").alias("visit", "cell")))

    # crowded cells are compared in parts: blocks of what they store with chunks of what asks; at most MAX_CELLS sizes
    sizes = near.groupBy("cell").agg(F.ceil(F.count_if(F.col("visit") == 0) / _BLOCK).alias("blocks"),
                                     F.ceil(F.count("*") / _BLOCK).alias("chunks"))
    sized = near.join(F.broadcast(sizes), "cell")

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    part = ["cell", "block", "chunk"]
    stored = (sized.where("visit = 0").withColumn("block", dealt("blocks")).withColumn("chunk", each("chunks"))
              .select(*part, F.lit(True).alias("stored"), "id", "histogram"))
    asking = (sized.withColumn("chunk", dealt("chunks")).withColumn("block", each("blocks"))
              .select(*part, F.lit(False).alias("stored"), "id", "histogram"))
    found = stored.unionByName(asking).groupBy(*part).applyInArrow(
        lambda group: _compare(group, k + 1), "id string, other string, similarity double")
    best = _first(found, k + 1, "id", F.desc("similarity"), "other")

    standing = _first(images.select("id", "path"), k + 1, "id", "path")
    matches = (best.join(standing.select(F.col("id").alias("other"), "path"), "other").groupBy("id")
               .agg(F.slice(F.sort_array(F.collect_list(F.struct("similarity", "path")), False), 1, k + 1).alias("all")))
    others = F.slice(F.filter("all", lambda m: m["path"] != F.col("path")), 1, k)
    return (images.select("path", "id").join(matches, "id").select("path", F.posexplode(others).alias("rank", "m"))
            .select("path", (F.col("rank") + 1).alias("rank"), F.col("m.path").alias("similar_path"), "m.similarity"))
