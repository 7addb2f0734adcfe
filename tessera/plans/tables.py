"""Table-level entry points: each reads the tables under a data folder and returns a DataFrame.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``):
``image_files`` (landing files), ``image_frames`` (decoded images),
``float_bundle`` (float image bundle), ``text_lines`` and ``pgm_texts``.
Every function takes ``(spark, root)``.  Functions named after a job run
the job end to end, writing to a fresh folder under the session's
checkpoint root, and return what it wrote, read back.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema, session
from tessera.functions import image as imgf
from tessera.operators import colour, images, patches, words
from tessera.operators import tiles as T
from tessera.plans import bundle_jobs, image_table, landing, patch_statistics, text_jobs
from tessera.sources import bundle as bundles
from tessera.sources import files as landing_files
from tessera.sources import matrix, pgm
from tessera.sources.text import head_of_file
from tessera.streaming import jobs as streams

log = logging.getLogger(__name__)

# Parameters of the table-level queries.
HEAD_PATH = "/corpus/shared/archive_dump.txt"
FULL_SIZE = ("full_height", "full_width")
UPSERT_CUTOFF = datetime.datetime(2026, 7, 1, tzinfo=datetime.timezone.utc)
CAPTURE_CUTOFF = UPSERT_CUTOFF


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _stream_path(root: str, name: str) -> str:
    """A table's own path, as a pattern that a single file and a folder of part files both match."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _frames(spark, root):
    return schema.check_schema(_table(spark, root, "image_frames"), schema.IMAGE_FRAMES, "image_frames")


def _files(spark, root):
    return schema.check_schema(_table(spark, root, "image_files"), schema.BINARY_FILES, "image_files")


def _bundle(spark, root):
    return schema.check_schema(_table(spark, root, "float_bundle"), schema.FLOAT_BUNDLE, "float_bundle")


def _lines(spark, root):
    return schema.check_schema(_table(spark, root, "text_lines"), schema.TEXT_LINES, "text_lines")


# ---- decoded image table (image_frames) -------------------------------------------------------

def median_filter(spark: SparkSession, root: str) -> DataFrame:
    """3×3 per-channel median of every decoded image (alpha included)."""
    return images.median_images(_frames(spark, root), 3)


def sobel_gradients(spark: SparkSession, root: str) -> DataFrame:
    """Clamped 3×3 Sobel gradients of every decoded image's grey form."""
    return images.sobel_images(_frames(spark, root), 3)


def edge_map(spark: SparkSession, root: str) -> DataFrame:
    """Edge map (3×3 Sobel, threshold 50) of every decoded image."""
    return images.edge_images(_frames(spark, root), 3, 50)


def edge_map_k5(spark: SparkSession, root: str) -> DataFrame:
    """Edge map (5×5 Sobel, threshold 50) of every decoded image."""
    return images.edge_images(_frames(spark, root), 5, 50)


def to_gray(spark: SparkSession, root: str) -> DataFrame:
    """8-bit grey of every decoded image."""
    return images.gray_images(_frames(spark, root))


def to_raster(spark: SparkSession, root: str) -> DataFrame:
    """Float RGB raster (0..1) of every decoded image."""
    return images.raster_images(_frames(spark, root))


def image_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-image checksums of the decoded pixel bytes."""
    return images.image_checksums(_frames(spark, root))


def image_frames_profile(spark: SparkSession, root: str) -> DataFrame:
    """Images per pixel mode with their size range."""
    return images.frames_profile(_frames(spark, root))


def edge_density_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Share of edge pixels (3×3 Sobel, threshold 50) per source folder of the decoded images."""
    return images.edge_density_by_folder(_frames(spark, root), 3, 50)


def _split(spark, root, halo):
    return T.split_tiles(images.distinct_images(_frames(spark, root)), blocks=8, halo=halo)


def split_tiles(spark: SparkSession, root: str) -> DataFrame:
    """8×8 grid of disjoint tiles of every decoded image."""
    return _split(spark, root, 0).drop("pad_top", "pad_bottom", "pad_left", "pad_right", *FULL_SIZE)


def split_tiles_halo(spark: SparkSession, root: str) -> DataFrame:
    """8×8 grid tiles carrying a six-pixel margin on interior sides."""
    return _split(spark, root, 6).drop(*FULL_SIZE)


def crop_halo(spark: SparkSession, root: str) -> DataFrame:
    """Tiles with a six-pixel margin, cropped back to their cores."""
    return T.crop_halo(_split(spark, root, 6)).drop(*FULL_SIZE)


def assemble_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Tiles of every image put back together by position (tile order does not matter)."""
    return T.assemble_tiles(_split(spark, root, 0))


def map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """A 3×3 median applied to every tile of the 8×8 grid, tiles spread over tasks."""
    tiles = _split(spark, root, 0)
    partitions = spark.sparkContext.defaultParallelism
    out = T.map_tiles(tiles, lambda img: imgf.median_filter(img, 3), partitions=partitions)
    return out.drop("pad_top", "pad_bottom", "pad_left", "pad_right", *FULL_SIZE)


def median_seam_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per image: samples where the tiled 13×13 median (no margins) departs from the whole-image one."""
    frames = images.decoded_images(_frames(spark, root))
    return frames.select("image_id", (F.col("image.height").cast("long") * F.col("image.width")
                                      * F.col("image.nChannels")).alias("samples"),
                         imgf.seam_differences("image", "median", 13).alias("differing")).dropDuplicates(["image_id"])


def edge_seam_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per image: pixels where the tiled 7×7 edge map (no margins) departs from the whole-image one."""
    frames = images.decoded_images(_frames(spark, root))
    return frames.select("image_id", (F.col("image.height").cast("long") * F.col("image.width")).alias("pixels"),
                         imgf.seam_differences("image", "edges", 7, 250).alias("differing")).dropDuplicates(["image_id"])


# ---- landing files (image_files) --------------------------------------------------------------

def _run(spark, name, job, *args) -> str:
    out = session.work_dir(spark, name)
    job(*args, out)
    return out


def decode_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Decode every current landing file into the image table keyed by path."""
    out = _run(spark, "decode_image_files", landing_files.decode_image_files, _files(spark, root))
    return spark.read.parquet(out)


def median_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole-image 3×3 median of every decodable landing file."""
    return spark.read.parquet(_run(spark, "median_job", landing.run_median_job, _files(spark, root)))


def median_tiled_job(spark: SparkSession, root: str) -> DataFrame:
    """Tiled 13×13 median without margins (seams visible)."""
    return spark.read.parquet(_run(spark, "median_tiled_job", landing.run_median_tiled_job,
                                   _files(spark, root)))


def median_tiled_halo_job(spark: SparkSession, root: str) -> DataFrame:
    """Seamless tiled 13×13 median with six-pixel halos."""
    return spark.read.parquet(_run(spark, "median_tiled_halo_job", landing.run_median_tiled_halo_job,
                                   _files(spark, root)))


def sobel_job(spark: SparkSession, root: str) -> DataFrame:
    """Grey conversion and clamped 3×3 Sobel gradients of every decodable landing file."""
    return spark.read.parquet(_run(spark, "sobel_job", landing.run_sobel_job, _files(spark, root)))


def edges_tiled_job(spark: SparkSession, root: str) -> DataFrame:
    """Tiled 7×7 edge map, threshold 250, each tile alone."""
    return spark.read.parquet(_run(spark, "edges_tiled_job", landing.run_edges_tiled_job,
                                   _files(spark, root)))


def edges_tiled_halo_job(spark: SparkSession, root: str) -> DataFrame:
    """Seamless tiled 3×3 edge map, threshold 50, one-pixel halos."""
    return spark.read.parquet(_run(spark, "edges_tiled_halo_job", landing.run_edges_tiled_halo_job,
                                   _files(spark, root)))


def blur_job_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """5×5 box blur of every decodable landing file, as float RGB."""
    return spark.read.parquet(_run(spark, "blur_job_from_landing", landing.run_blur_job, _files(spark, root)))


def tile_pyramid_job(spark: SparkSession, root: str) -> DataFrame:
    """32×32 tiles of every decodable landing file at successively halved sizes."""
    return spark.read.parquet(_run(spark, "tile_pyramid_job", landing.run_tile_pyramid_job, _files(spark, root)))


def count_objects_job(spark: SparkSession, root: str) -> DataFrame:
    """Bright objects in every decodable landing file, after a 3×3 median."""
    return spark.read.parquet(_run(spark, "count_objects_job", landing.run_count_objects_job, _files(spark, root)))


def similar_images_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten landing images most like each decodable one in colour."""
    return spark.read.parquet(_run(spark, "similar_images_job", landing.run_similar_images_job, _files(spark, root)))


def image_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The image-table log of all file versions, replaced by its newest versions only."""
    table = session.work_dir(spark, "image_table_compaction")
    image_table.append_all_versions(_files(spark, root), table)
    image_table.compact(spark, table)
    return image_table.read_log(spark, table).select(
        "path", "modification_time", F.col("error").isNull().alias("decodable"), "height", "width", "data")


def select_files_by_glob(spark: SparkSession, root: str) -> DataFrame:
    """Current landing files whose name matches '*.png' (case-sensitive)."""
    return landing_files.select_files_by_glob(_files(spark, root), "*.png")


def image_read_check(spark: SparkSession, root: str) -> DataFrame:
    """Per extension: current files and how many decode."""
    return landing_files.image_read_check(_files(spark, root))


def upsert_image_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Image table built from files before 2026-07-01, then merged with the later ones."""
    table = session.work_dir(spark, "upsert_image_bundle")
    return image_table.build_and_merge(_files(spark, root), table, UPSERT_CUTOFF)


def ingest_image_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landing-file rows streamed into the image table, newest version per path winning."""
    work = session.work_dir(spark, "ingest_image_files_stream")
    q = streams.start_image_ingest_stream(spark, _stream_path(root, "image_files"), f"{work}/table",
                                          f"{work}/checkpoint")
    q.awaitTermination()
    return image_table.read_image_table(spark, f"{work}/table")


# ---- float bundle -----------------------------------------------------------------------------

def validate_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Validity status of every bundle entry."""
    return bundles.validate_bundle(_table(spark, root, "float_bundle"))


def filter_valid_rgb(spark: SparkSession, root: str) -> DataFrame:
    """Keys of entries fit for colour averaging."""
    return bundles.valid_rgb(_bundle(spark, root)).select("image_id").distinct()


def filter_color_space(spark: SparkSession, root: str) -> DataFrame:
    """Entries per colour space and whether the space is supported."""
    return bundles.color_space_counts(_bundle(spark, root))


def to_luma(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded luminance of every supported bundle image."""
    kept = bundles.supported_color_space(_bundle(spark, root))
    out = kept.select("image_id", F.col("raster.height").alias("height"),
                      F.col("raster.width").alias("width"), imgf.to_luma("raster").alias("values"))
    return out.dropDuplicates(["image_id"])


def image_channel_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean R, G, B of every valid bundle image."""
    return colour.image_channel_mean(_bundle(spark, root))


def collection_channel_mean(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight mean of per-image channel means, with the image count."""
    return colour.collection_channel_mean(_bundle(spark, root))


def channel_mean_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Collection colour per capture source."""
    return colour.channel_mean_by_source(_bundle(spark, root))


def format_channel_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each valid image's mean colour as report text with a decimal comma."""
    means = colour.image_channel_mean(_bundle(spark, root))
    return means.select("image_id", colour.format_channel_mean("r", "g", "b", ",").alias("value"))


def box_blur_job(spark: SparkSession, root: str) -> DataFrame:
    """5×5 box blur of every decoded bundle image, written as a bundle and read back flat."""
    out = _run(spark, "box_blur_job", bundle_jobs.run_box_blur_job, _bundle(spark, root))
    return spark.read.parquet(out).select("image_id", "raster.height", "raster.width",
                                          "raster.nChannels", "raster.values")


def balance_colour_job(spark: SparkSession, root: str) -> DataFrame:
    """Bundle images with their channel means brought to the collection's, written as a bundle and read back flat."""
    out = _run(spark, "balance_colour_job", bundle_jobs.run_balance_colour_job, _bundle(spark, root))
    return spark.read.parquet(out).select("image_id", "raster.height", "raster.width",
                                          "raster.nChannels", "raster.values")


def pixel_average_job(spark: SparkSession, root: str) -> DataFrame:
    """The collection's mean colour written as one '1<TAB>value' line, read back."""
    out = _run(spark, "pixel_average_job", bundle_jobs.run_pixel_average_job, _bundle(spark, root))
    text = spark.read.text(out)
    return text.select(F.substring_index("value", "\t", 1).cast("int").alias("key"),
                       F.substring_index("value", "\t", -1).alias("value"))


def _kept(spark, root):
    return patches.kept_images(_bundle(spark, root))


def extract_patches(spark: SparkSession, root: str) -> DataFrame:
    """100 grey 64×64 grid patches of every supported bundle image."""
    bundle = _bundle(spark, root)
    log.info("images skipped by extract_patches: %s", patches.skipped_images(bundle).first().asDict())
    return patches.extract_patches(patches.kept_images(bundle))


def image_mean_patch(spark: SparkSession, root: str) -> DataFrame:
    """Mean grid patch of every supported bundle image."""
    return patches.image_mean_patch(_kept(spark, root))


def _mean(spark, root):
    return patches.mean_patch(_kept(spark, root))


def center_patches(spark: SparkSession, root: str) -> DataFrame:
    """Grid patches minus the collection's mean patch."""
    return patches.centred_patches(_kept(spark, root), _mean(spark, root))


def gaussian_weight(spark: SparkSession, root: str) -> DataFrame:
    """Grid patches times the unit-norm Gaussian window (sigma 10, centre 32)."""
    return patches.weighted_patches(_kept(spark, root))


def weighted_centred_patches(spark: SparkSession, root: str) -> DataFrame:
    """z = (patch − mean)·window, the input of the scatter matrix."""
    return patches.weighted_centred_patches(_kept(spark, root), _mean(spark, root))


def image_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Per-image scatter matrix of centred, weighted patches, one matrix row per row."""
    return patches.image_scatter(_kept(spark, root), _mean(spark, root))


def compute_mean_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean 64×64 grid patch, stored as a matrix and read back as cells."""
    out = _run(spark, "compute_mean_job", bundle_jobs.run_compute_mean_job, _bundle(spark, root))
    return matrix.read_matrix(spark, out, cells=True)


def compute_covariance_job(spark: SparkSession, root: str) -> DataFrame:
    """Scatter matrix of centred, weighted patches using the stored mean, read back as cells."""
    bundle = _bundle(spark, root)
    mean_out = _run(spark, "compute_mean_job", bundle_jobs.run_compute_mean_job, bundle)
    out = session.work_dir(spark, "compute_covariance_job")
    bundle_jobs.run_compute_covariance_job(bundle, mean_out, out)
    return matrix.read_matrix(spark, out, cells=True)


def patch_covariance_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean pass then scatter pass; both stored matrices as (matrix, row, col, value)."""
    out = session.work_dir(spark, "patch_covariance_job")
    bundle_jobs.run_patch_covariance_job(_bundle(spark, root), out,
                                         input_path=f"{root}/float_bundle.parquet")
    return bundle_jobs.read_patch_covariance(spark, out)


def patch_covariance_update_job(spark: SparkSession, root: str) -> DataFrame:
    """Patch statistics of the images captured before July 2026, brought up to date with all later ones."""
    bundle, store = _bundle(spark, root), session.work_dir(spark, "patch_covariance_update_job")
    earlier = F.coalesce(F.col("header.captured_at") < F.lit(CAPTURE_CUTOFF).cast("timestamp"), F.lit(False))
    patch_statistics.run_patch_covariance_update_job(bundle.where(earlier), store)
    patch_statistics.run_patch_covariance_update_job(bundle.where(~earlier), store)
    return patch_statistics.read_patch_statistics(spark, store)


def read_matrix_cells(spark: SparkSession, root: str) -> DataFrame:
    """The stored mean matrix read back one row per cell."""
    out = _run(spark, "read_matrix_cells", bundle_jobs.run_compute_mean_job, _bundle(spark, root))
    return matrix.read_matrix(spark, out, cells=True)


def principal_components_job(spark: SparkSession, root: str) -> DataFrame:
    """The 15 largest eigenpairs of the patch scatter matrix."""
    out = _run(spark, "principal_components_job", bundle_jobs.run_principal_components_job,
               _bundle(spark, root))
    return spark.read.parquet(out)


def patch_component_fit(spark: SparkSession, root: str) -> DataFrame:
    """Share of each image's patch energy that the 15 principal components capture; low for unusual images."""
    return patches.component_fit(_kept(spark, root), _mean(spark, root), principal_components_job(spark, root))


# ---- text -------------------------------------------------------------------------------------

def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence of the distinct lines."""
    return words.tokenize(_lines(spark, root))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts written as ordered 'word<TAB>count' lines, read back."""
    out = _run(spark, "word_count_job", text_jobs.run_word_count_job, _lines(spark, root))
    return text_jobs.read_word_counts(spark, out)


def text_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Search index of the text files: word, path, count, files and weight."""
    return spark.read.parquet(_run(spark, "text_index_job", text_jobs.run_text_index_job, _lines(spark, root)))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return words.top_words(words.word_count(_lines(spark, root)), 100)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return words.approx_distinct_words(_lines(spark, root))


def head_lines(spark: SparkSession, root: str) -> DataFrame:
    """First five lines of the shared archive file."""
    return head_of_file(_lines(spark, root), HEAD_PATH, 5)


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts over the text lines read as a stream."""
    checkpoint = session.work_dir(spark, "word_count_stream")
    q = streams.start_word_count_stream(spark, _stream_path(root, "text_lines"), checkpoint)
    q.awaitTermination()
    return streams.read_word_counts(spark, checkpoint)


def pgm_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Plain PGM texts parsed into grey images; unparsable files quarantined."""
    out = _run(spark, "pgm_ingest", pgm.pgm_ingest, _table(spark, root, "pgm_texts"))
    return spark.read.parquet(out)


# ---- reference SQL ----------------------------------------------------------------------------

def reference_sql(name: str) -> str:
    """DuckDB SQL (in ``plans/sql/<name>.sql``) stating what a query returns over the same tables."""
    import importlib.resources

    return (importlib.resources.files("tessera.plans") / "sql" / f"{name}.sql").read_text()
