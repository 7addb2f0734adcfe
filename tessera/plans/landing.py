"""Image jobs over landing files: decode, then filter whole images or tiles.

Each job reads the landing files (path, modification_time, length,
content), keeps each path's latest version, decodes it to 8-bit BGR and
drops what does not decode, then writes one row per path.  Writes refuse to
replace existing output.

Whole-image jobs are map-only: no shuffle after the version choice.  Tiled
jobs split each image into a blocks×blocks grid (optionally with a halo),
filter every tile, crop halos and regroup the tile cores by path; the
regrouping is the only shuffle and moves cores only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema
from tessera.functions import image as imgf
from tessera.operators import objects, pyramid, similar
from tessera.operators import tiles as T
from tessera.sources import files as landing


def decoded_frames(files: DataFrame) -> DataFrame:
    """(path, image) for the decodable current version of every path.

    Tables that already hold decoded images, such as the result of
    ``read_images`` over a folder of photographs, pass through; their path is
    the image's origin.
    """
    if "image" in files.columns:
        return files.select(F.col("image.origin").alias("path"), "image")
    files = schema.check_schema(files, schema.BINARY_FILES, "landing files")
    return landing.as_frames(landing.image_table(landing.decode_current(files)))


def median_images(files: DataFrame, k: int = 3) -> DataFrame:
    """(path, height, width, data): whole-image k×k per-channel median (edge repeats)."""
    frames = decoded_frames(files)
    return frames.select("path", F.col("image.height").alias("height"),
                         F.col("image.width").alias("width"),
                         imgf.median_filter("image", k).alias("data"))


def sobel_images(files: DataFrame, k: int = 3) -> DataFrame:
    """(path, height, width, gx, gy): clamped Sobel gradients of the grey image."""
    frames = decoded_frames(files)
    return (frames.select("path", F.col("image.height").alias("height"),
                          F.col("image.width").alias("width"),
                          imgf.sobel_gradients("image", k).alias("g"))
            .select("path", "height", "width", "g.gx", "g.gy"))


def gray_frames(frames: DataFrame, key: str = "path") -> DataFrame:
    """(key, image) with the image replaced by its one-channel 8-bit grey form."""
    img = F.col("image")
    return frames.select(key, F.struct(img["origin"].alias("origin"), img["height"].alias("height"),
                                       img["width"].alias("width"), F.lit(1).alias("nChannels"),
                                       F.lit(0).alias("mode"), imgf.to_gray(img).alias("data"))
                         .alias("image"))


def filtered_cores(frames: DataFrame, fn, blocks: int = 8, halo: int = 0, key: str = "path",
                   partitions: int | None = None, core_fn=None) -> DataFrame:
    """Split, filter every tile with ``fn`` (an image column function) and crop the halos.

    With ``core_fn`` (a halo-in, core-out column function) halo tiles are
    filtered for their cores only, which is the crop fused into the filter.
    """
    tiles = T.split_tiles(frames, blocks=blocks, halo=halo, key=key)
    if halo and core_fn is not None:
        return T.map_tile_cores(tiles, core_fn, partitions=partitions, key=key)
    tiles = T.map_tiles(tiles, fn, partitions=partitions, key=key)
    if halo:
        return T.crop_halo(tiles)
    return tiles.drop("pad_top", "pad_bottom", "pad_left", "pad_right")


def tiled_filter(frames: DataFrame, fn, blocks: int = 8, halo: int = 0, key: str = "path",
                 partitions: int | None = None, core_fn=None) -> DataFrame:
    """Split, filter every tile with ``fn`` (an image column function), crop, reassemble.

    Returns key, height, width, nChannels, data.  With ``halo`` equal to the
    filter's radius the result equals filtering the whole image.
    """
    cores = filtered_cores(frames, fn, blocks, halo, key, partitions, core_fn)
    return T.assemble_tiles(cores, key=key)


def median_tiled_images(files: DataFrame, k: int = 13, blocks: int = 8, halo: bool = False,
                        partitions: int | None = None) -> DataFrame:
    """(path, height, width, data): tiled k×k median; seamless when ``halo``."""
    out = tiled_filter(decoded_frames(files), lambda img: imgf.median_filter(img, k), blocks,
                       k // 2 if halo else 0, partitions=partitions,
                       core_fn=lambda tile: imgf.median_filter_core(tile, k))
    return out.select("path", "height", "width", "data")


def edges_tiled_images(files: DataFrame, k: int = 7, threshold: int = 250, blocks: int = 8,
                       halo: bool = False, partitions: int | None = None) -> DataFrame:
    """(path, height, width, edges): tiled edge map of the grey image; seamless when ``halo``."""
    grey = gray_frames(decoded_frames(files))
    out = tiled_filter(grey, lambda img: imgf.edge_map(img, k, threshold), blocks,
                       k // 2 if halo else 0, partitions=partitions,
                       core_fn=lambda tile: imgf.edge_map_core(tile, k, threshold))
    return out.select("path", "height", "width", F.col("data").alias("edges"))


def _write(df: DataFrame, output: str) -> None:
    df.write.mode("errorifexists").parquet(output)


def run_median_job(files: DataFrame, output: str, k: int = 3) -> None:
    """Whole-image 3×3 median of every decodable landing file, keyed by path."""
    _write(median_images(files, k), output)


def run_median_tiled_job(files: DataFrame, output: str, k: int = 13, blocks: int = 8,
                         partitions: int | None = None) -> None:
    """Tiled 13×13 median without margins: every tile filtered alone, seams stay."""
    _write(median_tiled_images(files, k, blocks, False, partitions), output)


def run_median_tiled_halo_job(files: DataFrame, output: str, k: int = 13, blocks: int = 8,
                              partitions: int | None = None) -> None:
    """Seamless tiled 13×13 median: tiles carry a (k−1)/2 margin; equals the whole-image filter."""
    _write(median_tiled_images(files, k, blocks, True, partitions), output)


def blurred_images(files: DataFrame, kx: int = 5, ky: int = 5) -> DataFrame:
    """(path, height, width, nChannels, values): box blur of the float RGB form, never rounded."""
    img = F.col("image")
    raster = F.struct(img["height"].alias("height"), img["width"].alias("width"), F.lit(3).alias("nChannels"),
                      imgf.to_raster("image").alias("values"))
    return decoded_frames(files).select("path", img["height"].alias("height"), img["width"].alias("width"),
                                        F.lit(3).alias("nChannels"), imgf.box_blur(raster, kx, ky).alias("values"))


def run_blur_job(files: DataFrame, output: str, kx: int = 5, ky: int = 5) -> None:
    """5×5 box blur of every decodable file, 8-bit in and float out."""
    _write(blurred_images(files, kx, ky), output)


def run_sobel_job(files: DataFrame, output: str, k: int = 3) -> None:
    """Grey conversion and clamped k×k Sobel gradients of every decodable file."""
    _write(sobel_images(files, k), output)


def run_edges_tiled_job(files: DataFrame, output: str, k: int = 7, threshold: int = 250,
                        blocks: int = 8, partitions: int | None = None) -> None:
    """Tiled edge map without margins: each grey tile alone, 7×7 Sobel below 250 is white."""
    _write(edges_tiled_images(files, k, threshold, blocks, False, partitions), output)


def run_edges_tiled_halo_job(files: DataFrame, output: str, k: int = 3, threshold: int = 50,
                             blocks: int = 8, partitions: int | None = None) -> None:
    """Seamless tiled edge map: one-pixel halos, 3×3 Sobel below 50 is white."""
    _write(edges_tiled_images(files, k, threshold, blocks, True, partitions), output)


def run_tile_pyramid_job(files: DataFrame, output: str, side: int = pyramid.TILE_SIDE) -> None:
    """Tiles of every decodable file at successively halved sizes, for viewers that zoom and pan.

    The tiles of an image lie together, and a Bloom filter of the paths in each row group
    lets ``read_tiles`` pass over files without the image.
    """
    frames = decoded_frames(files).sortWithinPartitions("path")
    (pyramid.tile_pyramid(frames, side).write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#path", "true").parquet(output))


def read_tiles(spark: SparkSession, tiles: str, path: str, level: int, rows: tuple[int, int],
               columns: tuple[int, int]) -> DataFrame:
    """The tiles that cover a view of one image: first and last tile row and column of a level."""
    return spark.read.parquet(tiles).where((F.col("path") == F.lit(path)) & (F.col("level") == level)
                                           & F.col("tile_row").between(*rows) & F.col("tile_col").between(*columns))


def objects_in_images(files: DataFrame, k: int = 3) -> DataFrame:
    """(path, object, top, left, height, width, pixels): bright objects after a k×k median removed specks."""
    img = F.col("image")
    clean = F.struct(img["height"].alias("height"), img["width"].alias("width"), img["nChannels"].alias("nChannels"),
                     imgf.median_filter(img, k).alias("data"))
    return objects.count_objects(decoded_frames(files).select("path", clean.alias("image")))


def run_count_objects_job(files: DataFrame, output: str, k: int = 3) -> None:
    """Place and size of the bright objects in every decodable file."""
    _write(objects_in_images(files, k), output)


def run_similar_images_job(files: DataFrame, output: str, k: int = 10) -> None:
    """The k images of the collection most like each decodable file in colour."""
    histograms = decoded_frames(files).select("path", similar.colour_histogram("image").alias("histogram"))
    _write(similar.most_similar(histograms, k), output)
