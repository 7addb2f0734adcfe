"""Operators on decoded image tables (Spark's image layout)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import image as imgf

# Image-source modes of decodable 8-bit images: grey, BGR, BGRA.
DECODED_MODES = (0, 16, 24)


def decoded_images(frames: DataFrame, image_col: str = "image") -> DataFrame:
    """Rows whose image decoded: not null, mode 0/16/24, both sides at least 1.

    The filter is on plain struct fields, so it stays below any Python step.
    """
    img = F.col(image_col)
    return frames.where(img.isNotNull() & img["mode"].isin(*DECODED_MODES)
                        & (img["height"] >= 1) & (img["width"] >= 1))


def distinct_images(frames: DataFrame, key: str = "image_id", image_col: str = "image") -> DataFrame:
    """Decoded images, one row per key (rows equal in the key are copies)."""
    return decoded_images(frames, image_col).dropDuplicates([key])


def image_checksums(frames: DataFrame, key: str = "image_id") -> DataFrame:
    """Per-image exact checksums of the pixel bytes.

    The checksums are computed before the duplicate removal, so only four
    integers per row cross the shuffle, not the pixels.
    """
    sums = decoded_images(frames).select(key, imgf.pixel_checksums(F.col("image.data")).alias("c"))
    return sums.dropDuplicates([key]).select(key, "c.samples", "c.sum_v", "c.sum_weighted")


def frames_profile(frames: DataFrame, key: str = "image_id") -> DataFrame:
    """Images per pixel mode with their size range (null image: its own row, mode null)."""
    meta = frames.select(key, F.col("image.mode").alias("mode"),
                         F.col("image.height").alias("height"), F.col("image.width").alias("width"))
    return (meta.dropDuplicates([key])
            .groupBy("mode")
            .agg(F.count(F.lit(1)).alias("images"),
                 F.min("height").alias("min_height"), F.max("height").alias("max_height"),
                 F.min("width").alias("min_width"), F.max("width").alias("max_width")))


def gray_images(frames: DataFrame, key: str = "image_id") -> DataFrame:
    """(key, height, width, gray): 8-bit grey of every distinct decoded image."""
    return decoded_images(frames).select(
        key, F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        imgf.to_gray("image").alias("gray")).dropDuplicates([key])


def raster_images(frames: DataFrame, key: str = "image_id") -> DataFrame:
    """(key, height, width, nChannels, values): float RGB raster of every decoded image."""
    return distinct_images(frames, key).select(
        key, F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.lit(3).alias("nChannels"), imgf.to_raster("image").alias("values"))


def median_images(frames: DataFrame, k: int = 3, key: str = "image_id") -> DataFrame:
    """(key, height, width, nChannels, data): k×k per-channel median of every image."""
    return distinct_images(frames, key).select(
        key, F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("nChannels"), imgf.median_filter("image", k).alias("data"))


def sobel_images(frames: DataFrame, k: int = 3, key: str = "image_id") -> DataFrame:
    """(key, height, width, gx, gy): clamped Sobel gradients of every image's grey form."""
    return distinct_images(frames, key).select(
        key, F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        imgf.sobel_gradients("image", k).alias("g")).select(key, "height", "width", "g.gx", "g.gy")


def edge_images(frames: DataFrame, k: int = 3, threshold: int = 50, key: str = "image_id") -> DataFrame:
    """(key, height, width, edges): binary edge map of every image's grey form."""
    return distinct_images(frames, key).select(
        key, F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        imgf.edge_map("image", k, threshold).alias("edges"))


def folder_of(origin) -> Column:
    """The folder part of a file URI: everything before its last '/'."""
    origin = F.col(origin) if isinstance(origin, str) else origin
    return F.regexp_extract(origin, r"^(.*)/[^/]*$", 1)


def edge_density_by_folder(frames: DataFrame, k: int = 3, threshold: int = 50,
                           key: str = "image_id") -> DataFrame:
    """Per source folder: images, pixels, edge pixels (black in the edge map) and their share.

    Edge counts are reduced to two integers per image before any shuffle;
    the per-folder sums are partial per task, so a folder holding a large
    share of the images costs no more in the shuffle than a small one.
    """
    per_image = decoded_images(frames).select(
        key, folder_of(F.col("image.origin")).alias("folder"),
        (F.col("image.height").cast("long") * F.col("image.width")).alias("pixels"),
        imgf.count_byte(imgf.edge_map("image", k, threshold), 0).alias("edge_pixels"))
    return (per_image.dropDuplicates([key]).groupBy("folder")
            .agg(F.count(F.lit(1)).alias("images"), F.sum("pixels").alias("pixels"),
                 F.sum("edge_pixels").alias("edge_pixels"))
            .withColumn("edge_fraction", F.col("edge_pixels") / F.col("pixels")))
