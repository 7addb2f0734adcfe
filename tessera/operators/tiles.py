"""Tiling: split images into a grid, filter tiles, put them back.

``blocks`` is the number of tiles per side.  Row cuts are ``i·H div blocks``
and column cuts ``j·W div blocks``; empty tiles are not emitted.  A tile
with a halo also carries up to ``halo`` neighbouring pixels on every side
that is not an image border (corners included), so a filter of radius
``halo`` gives the same result on the tile's core as on the whole image.

Splitting happens in one Arrow UDF per image (the tiles of an image come
out as one array that is exploded by Spark), filtering is a column function
on each tile, and reassembly groups the tiles of an image by key and places
each by its ``y0, x0``.  Halos are cropped before the regrouping shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import arrowio, kernels

_TILE_FIELDS = ["tile_row", "tile_col", "y0", "x0", "height", "width",
                "pad_top", "pad_bottom", "pad_left", "pad_right", "nChannels",
                "full_height", "full_width"]
_TILE_TYPE = pa.struct([(n, pa.int32()) for n in _TILE_FIELDS] + [("data", pa.binary())])
_TILE_DDL = "array<struct<" + ",".join(f"{n}:int" for n in _TILE_FIELDS) + ",data:binary>>"


class TileError(ValueError):
    """Tiles of an image are missing, repeated or inconsistent."""


@functools.lru_cache(maxsize=None)
def _split_udf(blocks: int, halo: int):
    @F.arrow_udf(_TILE_DDL)
    def split(arr: pa.Array) -> pa.Array:
        cols = {n: [] for n in _TILE_FIELDS}
        datas = []
        offsets = [0]
        mask = []
        for h, w, c, px in arrowio.image_rows(arr):
            if px is None:
                offsets.append(offsets[-1])
                mask.append(True)
                continue
            mask.append(False)
            for i, j, y0, x0, th, tw, pads, view in kernels.split_image(px, blocks, halo):
                for name, v in zip(_TILE_FIELDS, (i, j, y0, x0, th, tw, *pads, c, h, w)):
                    cols[name].append(v)
                datas.append(view)
            offsets.append(len(datas))
        children = [pa.array(cols[n], pa.int32()) for n in _TILE_FIELDS] + [arrowio.binary_array(datas)]
        tiles = pa.StructArray.from_arrays(children, fields=list(_TILE_TYPE))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tiles,
                                        mask=pa.array(mask) if any(mask) else None)
    return split


def split_tiles(images: DataFrame, blocks: int = 8, halo: int = 0, key: str = "image_id",
                image_col: str = "image") -> DataFrame:
    """One row per non-empty tile of every image.

    Columns: key, tile_row, tile_col, y0, x0, height, width (the core),
    pad_top, pad_bottom, pad_left, pad_right (0 without a halo), nChannels,
    full_height, full_width (the image's size, by which reassembly notices
    missing tiles) and data (core plus halo, row-major, interleaved like the image).
    """
    if blocks < 1 or halo < 0:
        raise ValueError("blocks must be positive and halo non-negative")
    img = F.col(image_col)
    src = F.struct(img["height"].alias("height"), img["width"].alias("width"),
                   img["nChannels"].alias("nChannels"), img["data"].alias("data"))
    # The tile struct carries everything downstream needs, so the exploded
    # rows do not drag the whole image along.
    return (images.select(key, F.inline(_split_udf(int(blocks), int(halo))(src)))
            .select(key, *_TILE_FIELDS, "data"))


def tile_image() -> Column:
    """The image struct of a tile including its halo, for use with image column functions."""
    return F.struct((F.col("height") + F.col("pad_top") + F.col("pad_bottom")).alias("height"),
                    (F.col("width") + F.col("pad_left") + F.col("pad_right")).alias("width"),
                    F.col("nChannels").alias("nChannels"), F.col("data").alias("data"))


def halo_tile() -> Column:
    """A tile with its halo as one struct: full height and width, channels, data and pads."""
    return F.struct((F.col("height") + F.col("pad_top") + F.col("pad_bottom")).alias("height"),
                    (F.col("width") + F.col("pad_left") + F.col("pad_right")).alias("width"),
                    "nChannels", "data", "pad_top", "pad_bottom", "pad_left", "pad_right")


def map_tile_cores(tiles: DataFrame, core_fn: Callable[[Column], Column], partitions: int | None = None,
                   key: str = "image_id") -> DataFrame:
    """Filter every tile where only its core is computed and kept: halo in, core out.

    ``core_fn`` takes ``halo_tile()`` and returns the core's bytes, so no
    work is spent on halo pixels that would be cropped; the pad columns are
    dropped.  Equivalent to ``map_tiles`` followed by ``crop_halo``.
    """
    if partitions:
        tiles = tiles.repartition(int(partitions), key, "tile_row", "tile_col")
    return tiles.withColumn("data", core_fn(halo_tile())).drop(
        "pad_top", "pad_bottom", "pad_left", "pad_right")


def map_tiles(tiles: DataFrame, fn: Callable[[Column], Column], partitions: int | None = None,
              key: str = "image_id") -> DataFrame:
    """Apply a size-preserving image column function to every tile (halo included).

    ``fn`` takes an image struct column and returns the new ``data`` bytes
    with the same height, width and channels.  With ``partitions`` the tiles
    are first spread over that many tasks, hashed by tile, which helps when
    a few large images would otherwise sit in a few tasks.
    """
    if partitions:
        tiles = tiles.repartition(int(partitions), key, "tile_row", "tile_col")
    return tiles.withColumn("data", fn(tile_image()))


@functools.lru_cache(maxsize=None)
def _crop_udf():
    @F.arrow_udf("binary")
    def crop(arr: pa.Array) -> pa.Array:
        names = ["height", "width", "nChannels", "pad_top", "pad_bottom", "pad_left", "pad_right"]
        fields = arrowio.struct_fields(arr, *names, "data")
        ints = [arrowio.int_column(f) for f in fields[:-1]]
        views = arrowio.binary_views(fields[-1])
        out = []
        for i, v in enumerate(views):
            h, w, c, pt, pb, pl, pr = (int(a[i]) for a in ints)
            full_h, full_w = h + pt + pb, w + pl + pr
            if v is None or v.size != full_h * full_w * c:
                out.append(None)
                continue
            out.append(v.reshape(full_h, full_w, c)[pt:pt + h, pl:pl + w])
        return arrowio.binary_array(out)
    return crop


def crop_halo(tiles: DataFrame) -> DataFrame:
    """Strip each tile's halo, leaving its core; the pad columns are dropped."""
    src = F.struct(*[F.col(c) for c in ("height", "width", "nChannels", "pad_top", "pad_bottom",
                                        "pad_left", "pad_right", "data")])
    cols = [c for c in tiles.columns if c not in ("pad_top", "pad_bottom", "pad_left", "pad_right")]
    return tiles.withColumn("data", _crop_udf()(src)).select(*cols)


@functools.lru_cache(maxsize=None)
def _assemble_udf():
    @F.arrow_udf("struct<height:int,width:int,nChannels:int,data:binary>")
    def assemble(arr: pa.Array) -> pa.Array:
        offs = np.frombuffer(arr.buffers()[1], dtype=np.int32)[arr.offset:arr.offset + len(arr) + 1]
        parts = arr.values
        y0s, x0s, hs, ws, cs, full_hs, full_ws = (
            arrowio.int_column(parts.field(n))
            for n in ("y0", "x0", "height", "width", "nChannels", "full_height", "full_width"))
        views = arrowio.binary_views(parts.field("data"))
        heights, widths, chans, datas = [], [], [], []
        for r in range(len(arr)):
            lo, hi = int(offs[r]), int(offs[r + 1])
            if hi == lo:
                raise TileError("image without tiles")
            sl = slice(lo, hi)
            c = int(cs[lo])
            if (cs[sl] != c).any():
                raise TileError("tiles of one image differ in channels")
            full_h, full_w = int(full_hs[lo]), int(full_ws[lo])
            if (full_hs[sl] != full_h).any() or (full_ws[sl] != full_w).any():
                raise TileError("tiles of one image differ in its size")
            if ((y0s[sl] < 0) | (x0s[sl] < 0) | (y0s[sl] + hs[sl] > full_h) | (x0s[sl] + ws[sl] > full_w)).any():
                raise TileError("tile outside its image")
            img = np.zeros((full_h, full_w, c), dtype=np.uint8)
            cover = np.zeros((full_h, full_w), dtype=np.int32)
            for t in range(lo, hi):
                y0, x0, h, w = int(y0s[t]), int(x0s[t]), int(hs[t]), int(ws[t])
                v = views[t]
                if v is None or v.size != h * w * c:
                    raise TileError("tile data does not match its size")
                img[y0:y0 + h, x0:x0 + w] = v.reshape(h, w, c)
                cover[y0:y0 + h, x0:x0 + w] += 1
            if cover.min() != 1 or cover.max() != 1:
                raise TileError("missing or repeated tile")
            heights.append(full_h)
            widths.append(full_w)
            chans.append(c)
            datas.append(img)
        return pa.StructArray.from_arrays(
            [pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), pa.array(chans, pa.int32()),
             arrowio.binary_array(datas)], names=["height", "width", "nChannels", "data"])
    return assemble


def group_tiles(tiles: DataFrame, key: str = "image_id") -> DataFrame:
    """(key, tiles): the tiles of each image collected into one array, in any order.

    The result is hash-partitioned by key, so it joins with other tables
    keyed the same way without another exchange.
    """
    parts = F.collect_list(F.struct("y0", "x0", "height", "width", "nChannels", "full_height", "full_width",
                                    "data"))
    return tiles.groupBy(key).agg(parts.alias("tiles"))


def assembled(tiles_col: Column | str) -> Column:
    """Struct (height, width, nChannels, data) placing an array of tiles by (y0, x0).

    Fails on a missing or repeated tile.
    """
    tiles_col = F.col(tiles_col) if isinstance(tiles_col, str) else tiles_col
    return _assemble_udf()(tiles_col)


def assemble_tiles(tiles: DataFrame, key: str = "image_id") -> DataFrame:
    """Group tiles by key and place each at (y0, x0); fail on a missing or repeated tile.

    Returns key, height, width, nChannels, data.  Tiles may arrive in any
    order; the shuffle moves only tile cores (crop halos first).
    """
    return (group_tiles(tiles, key).select(key, assembled("tiles").alias("img"))
            .select(key, "img.height", "img.width", "img.nChannels", "img.data"))
