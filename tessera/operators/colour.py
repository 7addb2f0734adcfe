"""Colour statistics of float image bundles.

The collection colour is a mean of per-image means: every image weighs the
same whatever its size.  Per-image means are computed before duplicate
removal, so only three doubles per image cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.image import channel_means
from tessera.sources.bundle import valid_rgb


def image_channel_mean(bundle: DataFrame, *extra: str) -> DataFrame:
    """(image_id, *extra, r, g, b) for every distinct valid RGB image."""
    means = valid_rgb(bundle).select("image_id", *extra, channel_means("raster").alias("m"))
    return means.dropDuplicates(["image_id"]).select("image_id", *extra, "m.r", "m.g", "m.b")


def collection_channel_mean(bundle: DataFrame) -> DataFrame:
    """One row (r, g, b, images): unweighted mean of per-image means; no row without images."""
    per_image = image_channel_mean(bundle)
    return (per_image.groupBy(F.lit(0).alias("_k"))
            .agg(F.avg("r").alias("r"), F.avg("g").alias("g"), F.avg("b").alias("b"),
                 F.count(F.lit(1)).alias("images"))
            .drop("_k"))


def channel_mean_by_source(bundle: DataFrame) -> DataFrame:
    """(source, r, g, b, images) per header source (null is its own group).

    Sources can be very unequal; the average is partial per task, so a
    dominant source costs no more than a small one in the shuffle.
    """
    per_image = image_channel_mean(bundle.withColumn("source", F.col("header.source")), "source")
    return per_image.groupBy("source").agg(F.avg("r").alias("r"), F.avg("g").alias("g"),
                                           F.avg("b").alias("b"), F.count(F.lit(1)).alias("images"))


def format_channel_mean(r: Column | str, g: Column | str, b: Column | str, decimal: str = ".") -> Column:
    """'Average pixel value: R G B', six decimals each, rounded half up.

    The number format is locale-independent; ``decimal`` replaces the point.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (r, g, b)]
    text = F.format_string("Average pixel value: %.6f %.6f %.6f", *cols)
    return text if decimal == "." else F.translate(text, ".", decimal)
