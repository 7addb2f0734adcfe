"""Float image bundles: one Parquet table of (image_id, header, raster) entries.

A raster holds row-major interleaved values in 0..1: RGB with 3 bands or
luminance with 1.  A null raster marks an entry that did not decode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema

SUPPORTED_COLOR_SPACES = ("RGB", "LUM")


def read_bundle(spark: SparkSession, path: str) -> DataFrame:
    """Read a bundle and check its schema before any row is read."""
    return schema.check_schema(spark.read.parquet(path), schema.FLOAT_BUNDLE, "bundle")


def write_bundle(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write entries keyed by image_id; by default refuse to replace an existing bundle."""
    df.write.mode(mode).parquet(path)


def distinct_entries(bundle: DataFrame) -> DataFrame:
    """One row per image_id (rows equal in image_id are copies)."""
    return bundle.dropDuplicates(["image_id"])


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False))


def entry_status(bundle: DataFrame) -> Column:
    """The first problem of an entry, or 'ok'.

    no_raster, shape_mismatch (raster vs header height, width, bands; a null
    differs from everything), size_mismatch (value count), bad_value (null,
    NaN or outside 0..1), unsupported_color_space (not exactly RGB or LUM).
    """
    r = F.col("raster")
    h = F.col("header")
    n = F.coalesce(F.size(r["values"]), F.lit(-1))
    expected = r["height"].cast("long") * r["width"].cast("long") * r["nChannels"].cast("long")
    bad = F.exists(r["values"], lambda v: v.isNull() | F.isnan(v) | (v < 0) | (v > 1))
    return (F.when(r.isNull(), "no_raster")
            .when(~(_same(r["height"], h["height"]) & _same(r["width"], h["width"])
                    & _same(r["nChannels"], h["bands"])), "shape_mismatch")
            .when(~_same(n.cast("long"), expected), "size_mismatch")
            .when(F.coalesce(bad, F.lit(True)), "bad_value")
            .when(~F.coalesce(h["color_space"].isin(*SUPPORTED_COLOR_SPACES), F.lit(False)),
                  "unsupported_color_space")
            .otherwise("ok"))


def validate_bundle(bundle: DataFrame) -> DataFrame:
    """(image_id, status) per distinct entry, after checking the bundle's schema."""
    bundle = schema.check_schema(bundle, schema.FLOAT_BUNDLE, "bundle")
    return bundle.select("image_id", entry_status(bundle).alias("status")).dropDuplicates(["image_id"])


def valid_rgb(bundle: DataFrame) -> DataFrame:
    """Entries fit for colour averaging: raster present, both sides > 1, exactly 3 bands.

    The colour space is not checked.  Not yet de-duplicated.
    """
    r = F.col("raster")
    return bundle.where(r.isNotNull() & (r["width"] > 1) & (r["height"] > 1) & (r["nChannels"] == 3))


def measurable_rgb(bundle: DataFrame) -> DataFrame:
    """Entries of ``valid_rgb`` with exactly height·width·3 values, all in 0..1.

    Not yet de-duplicated.
    """
    r = F.col("raster")
    complete = F.size(r["values"]) == r["height"].cast("long") * r["width"] * 3
    # NaN is greater than every number here
    in_range = F.forall(r["values"], lambda v: v.isNotNull() & (v >= 0) & (v <= 1))
    return valid_rgb(bundle).where(complete & in_range)


def supported_color_space(bundle: DataFrame) -> DataFrame:
    """Entries whose header colour space is exactly RGB or LUM and whose raster is present."""
    return bundle.where(F.col("raster").isNotNull()
                        & F.col("header.color_space").isin(*SUPPORTED_COLOR_SPACES))


def color_space_counts(bundle: DataFrame) -> DataFrame:
    """(color_space, images, kept) per distinct header colour space, null included."""
    cs = F.col("header.color_space")
    return (bundle.select("image_id", cs.alias("color_space")).dropDuplicates(["image_id"])
            .groupBy("color_space").agg(F.count(F.lit(1)).alias("images"))
            .withColumn("kept", F.coalesce(F.col("color_space").isin(*SUPPORTED_COLOR_SPACES),
                                           F.lit(False))))
