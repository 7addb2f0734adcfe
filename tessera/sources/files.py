"""Landing files: listing, current versions, decoding and the image table.

A landing folder is read as Spark's ``binaryFile`` source would list it:
``path, modification_time, length, content``.  A path can appear several
times: exact copies, and rewrites with a later ``modification_time``.  The
*current* version of a path is its latest one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema
from tessera.functions import arrowio
from tessera.sources import codec


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None,
                      recursive: bool = True) -> DataFrame:
    """Files under ``path`` as (path, modification_time, length, content).

    ``glob`` filters file names during listing, before any byte is read;
    content is read lazily, so jobs that never touch it never read it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", F.col("modificationTime").alias("modification_time"),
                                    "length", "content")


@functools.lru_cache(maxsize=None)
def _bgr_udf():
    @F.arrow_udf("binary")
    def bgr(arr: pa.Array) -> pa.Array:
        out = []
        for _, _, c, px in arrowio.image_rows(arr):
            if px is None:
                out.append(None)
            elif c == 1:
                out.append(np.repeat(px, 3, axis=2))
            else:
                out.append(px[:, :, :3])
        return arrowio.binary_array(out)
    return bgr


def read_images(spark: SparkSession, path: str, color: bool = True, on_invalid: str = "drop",
                glob: str | None = None) -> DataFrame:
    """Images under ``path`` decoded by Spark's image source, as (image_id, image).

    With ``color`` every image is 8-bit BGR: grey repeats into three
    channels and alpha is dropped (mode 16).  Without it every image is
    8-bit grey (mode 0) with the fixed-point weights of ``to_gray``.  Files
    that do not decode (dimensions -1) are dropped, or fail the job with
    ``on_invalid='error'``.  ``image_id`` is the file URI as the image
    source reports it.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError("on_invalid must be 'drop' or 'error'")
    reader = spark.read.format("image").option("dropInvalid", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(path)
    img = F.col("image")
    bad = (img["height"] < 0) | (img["width"] < 0) | (img["mode"] < 0)
    if on_invalid == "error":
        raw = raw.withColumn("image", F.when(bad, F.raise_error(F.concat(
            F.lit("undecodable image: "), img["origin"]))).otherwise(img))
    else:
        raw = raw.where(~bad)
    src = F.struct(img["height"].alias("height"), img["width"].alias("width"),
                   img["nChannels"].alias("nChannels"), img["data"].alias("data"))
    if color:
        channels, mode, data = 3, 16, _bgr_udf()(src)
    else:
        from tessera.functions.image import to_gray

        channels, mode, data = 1, 0, to_gray(src)
    return raw.select(img["origin"].alias("image_id"), F.struct(
        img["origin"].alias("origin"), img["height"].alias("height"), img["width"].alias("width"),
        F.lit(channels).alias("nChannels"), F.lit(mode).alias("mode"), data.alias("data")).alias("image"))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def file_extension(path: Column | str) -> Column:
    """Text after the file name's last '.', kept exactly, or '' without a '.'."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def glob_to_regex(glob: str) -> str:
    """Java regex for a name glob: '*' any run, '?' one character, the rest literal."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch if ord(ch) < 128 else ch)
    return "(?s)^" + "".join(out) + "\\z"


def current_versions(files: DataFrame, *columns: str) -> DataFrame:
    """One row per path: its latest version, carrying ``columns``.

    Exact copies share a path and time, so any of them is the current one.
    The aggregate is partial per task before the shuffle, so a path listed
    many times ships one version per task.
    """
    if not columns:
        columns = tuple(c for c in files.columns if c not in ("path", "modification_time"))
    latest = F.max_by(F.struct("modification_time", *columns), "modification_time")
    return files.groupBy("path").agg(latest.alias("v")).select("path", "v.*")


def select_files_by_glob(files: DataFrame, glob: str = "*.png") -> DataFrame:
    """Current (path, modification_time, length) of files whose name matches ``glob``.

    Case-sensitive; content is never read (the scan prunes it).
    """
    named = files.select("path", "modification_time", "length").where(
        file_name("path").rlike(glob_to_regex(glob)))
    return current_versions(named, "length")


_DECODED = "path string, modification_time timestamp, height int, width int, data binary, error string"
# Decoded pixels per output batch; a batch of well-compressed files can decode to gigabytes.
_BATCH_BYTES = 64 << 20


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "modification_time", "height", "width", "data", "error"]
    for batch in batches:
        rows, start, size = [], 0, 0

        def flush(end):
            heights, widths, datas, errors = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start),
                 pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), arrowio.binary_array(datas),
                 pa.array(errors, pa.string())], names)

        for i, v in enumerate(arrowio.binary_views(batch.column(2))):
            try:
                px = codec.decode_to_bgr(None if v is None else v.tobytes())
                rows.append((px.shape[0], px.shape[1], px, None))
                size += px.size
            except codec.Undecodable as exc:
                rows.append((None, None, None, str(exc)))
            if size >= _BATCH_BYTES:
                yield flush(i + 1)
                rows, start, size = [], i + 1, 0
        if rows:
            yield flush(batch.num_rows)


@functools.lru_cache(maxsize=None)
def _status_udf():
    @F.arrow_udf("string")
    def status(arr: pa.Array) -> pa.Array:
        out = []
        for v in arrowio.binary_views(arr):
            try:
                codec.decode_to_bgr(None if v is None else v.tobytes())
                out.append(None)
            except codec.Undecodable as exc:
                out.append(str(exc))
        return pa.array(out, pa.string())
    return status


def undecodable_reason(content: Column | str) -> Column:
    """Null when the content decodes, else a short reason."""
    content = F.col(content) if isinstance(content, str) else content
    return _status_udf()(content)


def decode_current(files: DataFrame) -> DataFrame:
    """Current version of every path, decoded: path, modification_time, height, width,
    nChannels, mode, data, error (null when it decoded)."""
    current = current_versions(files.select("path", "modification_time", "content"), "content")
    return decode_rows(current)


def decode_rows(versions: DataFrame) -> DataFrame:
    """Decode each row of (path, modification_time, content); see ``decode_current``."""
    return versions.select("path", "modification_time", "content").mapInArrow(_decode_batches, _DECODED).select(
        "path", "modification_time", "height", "width", F.lit(3).alias("nChannels"), F.lit(16).alias("mode"),
        "data", "error")


def image_table(decoded: DataFrame) -> DataFrame:
    """Decodable rows of ``decode_current`` in the image-table layout."""
    return decoded.where(F.col("error").isNull()).select(*schema.IMAGE_TABLE.fieldNames())


def quarantine_table(decoded: DataFrame) -> DataFrame:
    """Undecodable rows of ``decode_current``: path, modification_time, reason."""
    return decoded.where(F.col("error").isNotNull()).select(
        "path", "modification_time", F.col("error").alias("reason"))


def decode_image_files(files: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Decode the current version of every landing file into an image table at ``output``.

    Undecodable current versions go to ``quarantine`` (default
    ``output + '_quarantine'``) with their reason.  Both writes refuse to
    replace existing data.  The quarantine looks again only at the files that
    are not in the table, found by their paths, so no decoded image is kept
    outside the output.
    """
    files = schema.check_schema(files, schema.BINARY_FILES, "image_files")
    image_table(decode_current(files)).write.mode("errorifexists").parquet(output)
    done = files.sparkSession.read.parquet(output).select("path")
    rest = decode_current(files.join(done, "path", "left_anti"))
    quarantine_table(rest).write.mode("errorifexists").parquet(quarantine or output + "_quarantine")


def image_read_check(files: DataFrame) -> DataFrame:
    """Per file extension: current files and how many of them decode (content decides)."""
    current = current_versions(files.select("path", "modification_time", "content"), "content")
    checked = current.select(file_extension("path").alias("ext"),
                             undecodable_reason("content").isNull().alias("ok"))
    return checked.groupBy("ext").agg(F.count(F.lit(1)).alias("files"),
                                      F.sum(F.col("ok").cast("long")).alias("decodable"))


def as_frames(table: DataFrame, key: str = "path") -> DataFrame:
    """The image table as (key, image) in Spark's image layout, for the image operators."""
    return table.select(key, F.struct(F.col("path").alias("origin"), "height", "width", "nChannels",
                                      "mode", "data").alias("image"))
